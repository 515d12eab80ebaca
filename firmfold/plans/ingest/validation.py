"""Check delivered files for header drift and malformed lines before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from firmfold.operators.frames import alias_columns, union_all
from firmfold.sources.catalog import SOURCE_SPECS
from firmfold.sources.extracts import (
    BADLY_QUOTED,
    BLANK,
    GOOD,
    LONG,
    QUARANTINE_COLUMNS,
    SHORT,
    Extract,
)
from firmfold.sources.landing import file_stem
from firmfold.sources.sinks import write_parquet
from firmfold.sources.tables import read_table
from firmfold.workspace import make_unique_path


def validate_extracts(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Count each file's lines by validation grade and write malformed ones to `quarantine_path`."""
    graded_df = union_all(
        extract.graded_lines() for extract in Extract.by_stem(lines, *SOURCE_SPECS)
    )
    is_malformed = col("grade").isin(BADLY_QUOTED, SHORT, LONG)
    malformed_df = graded_df.filter(is_malformed).withColumnRenamed("grade", "reason")
    write_parquet(malformed_df.select(*QUARANTINE_COLUMNS), quarantine_path)
    counts = {
        f"{grade}_lines": count_if(col("grade") == grade)
        for grade in (BLANK, BADLY_QUOTED, SHORT, LONG, GOOD)
    }
    stats_df = graded_df.groupBy("file_path", "header_ok").agg(*alias_columns(counts))
    return stats_df.select(
        "file_path", file_stem("file_path").alias("stem"), "header_ok", *counts
    )


def extract_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each delivered file's header against its declared schema and count malformed lines."""
    lines = read_table(spark, data_dir, "extract_lines")
    return validate_extracts(lines, output or make_unique_path(spark, "faulty-lines"))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered files with header drift, listing their missing and unexpected columns."""
    lines = read_table(spark, data_dir, "extract_lines")
    return union_all(
        extract.header_drift() for extract in Extract.by_stem(lines, *SOURCE_SPECS)
    )
