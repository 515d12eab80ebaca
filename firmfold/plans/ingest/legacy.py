"""Parse company files with legacy encodings and layouts into the common schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmfold.operators.frames import repartition_small_scan
from firmfold.sources.legacy import parse_csv_files, parse_fixed_files
from firmfold.sources.sinks import write_parquet
from firmfold.sources.tables import read_table
from firmfold.workspace import checkpoint, make_unique_path


def quarantine_rejected_records(
    parsed_df: DataFrame, quarantine_path: str
) -> DataFrame:
    """Write the rejected files and records to `quarantine_path`, and return the accepted records."""
    parsed_df = checkpoint(parsed_df)
    is_rejected = col("reason").isNotNull()
    rejected_df = parsed_df.filter(is_rejected).select(
        "file_id", "record_no", "record", "reason"
    )
    write_parquet(rejected_df, quarantine_path)
    return parsed_df.filter(~is_rejected).drop("record", "reason")


def parse_valid_records(files: DataFrame) -> DataFrame:
    """Parse CSV and fixed-width files according to `layout`, silently dropping invalid records."""
    csv_files, fixed_width_files = (
        files.filter(col("layout") == layout) for layout in ("csv", "fixed")
    )
    parsed_df = parse_csv_files(csv_files).unionByName(
        parse_fixed_files(fixed_width_files)
    )
    return parsed_df.filter(col("reason").isNull()).drop("record", "reason")


def _read_legacy_files(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "legacy_files").filter(col("layout") == layout)
    )


def read_encoded_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read CSV files with mixed encodings, quarantining rejected files and records in `output`."""
    parsed_df = parse_csv_files(_read_legacy_files(spark, data_dir, "csv"))
    return quarantine_rejected_records(
        parsed_df, output or make_unique_path(spark, "rejected-csv")
    )


def read_fixed_width(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read fixed-width files, listing undecodable files in `output`."""
    parsed_df = parse_fixed_files(_read_legacy_files(spark, data_dir, "fixed"))
    return quarantine_rejected_records(
        parsed_df, output or make_unique_path(spark, "rejected-fixed")
    )
