"""Read the Parquet tables in a data directory using explicit schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from firmfold.sources.catalog import SOURCE_SPECS, Sources, SourceSpec

SCHEMAS = {
    **{spec.table: spec.schema for spec in SOURCE_SPECS},
    "extract_lines": "file_path string, line_no bigint, delivered_on date, line_text string",
    "legacy_files": "file_id bigint, layout string, charset_name string, file_bytes binary",
    "source_changes": """
        change_id bigint, src string, op string, changed_at timestamp, received_at timestamp,
        domain string, country_code string, country_name string, city string, name string,
        region_name string, address string, phone string, category string""",
    "match_reviews": """
        review_id bigint, left_domain string, left_name string, left_city string,
        left_address string, left_phone string, right_src string, right_domain string,
        right_name string, right_city string, right_address string, right_phone string,
        tool_score int, is_match boolean""",
    "manual_fixes": """
        fix_id bigint, fixed_at timestamp, domain string, country_name string, city string,
        company_name string, field_name string, new_value string""",
    "gazetteer": """
        place_id bigint, country_code string, country_name string, region_code string,
        region_name string, city string, aliases array<string>""",
    "category_map": "raw_label string, sector string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` as a stream that picks up new files as they are added."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source only accepts a single file if the path is a glob, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_sources(
    spark: SparkSession, data_dir: str, specs: Iterable[SourceSpec] = SOURCE_SPECS
) -> Sources:
    """Read and harmonise the given sources, returning DataFrames keyed by source tag."""
    return {
        spec.tag: spec.harmonise(read_table(spark, data_dir, spec.table))
        for spec in specs
    }
