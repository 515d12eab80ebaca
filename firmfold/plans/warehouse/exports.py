"""Exports and reports for the directory's consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower

from firmfold.functions.text import is_non_empty
from firmfold.operators.frames import fan_out, alias_columns, union_all
from firmfold.plans.directory.addresses import consolidate
from firmfold.sources.catalog import MAP, union_sources
from firmfold.sources.folders import read_partitioned_csv, write_partitioned_csv
from firmfold.sources.sinks import write_parquet
from firmfold.sources.tables import read_sources, read_table
from firmfold.workspace import make_unique_path

GEOGRAPHY = ("country_name", "region_name", "city")
GEO_LEVELS = ("city", "region", "country", "total")


def aggregate_by_geography(addresses_df: DataFrame) -> DataFrame:
    """Compute directory size and contact coverage metrics at each of `GEO_LEVELS`.

    Each level's distinct domains and names are derived from the next finer level. A rollup with two
    distinct counts would instead expand every address into twelve rows, all in the same task.
    """
    counters = {
        "address_count": lit(1),
        "with_phone": is_non_empty("phone").cast("int"),
        "with_address": is_non_empty("address").cast("int"),
    }
    null_string = lit(None).cast("string")
    domain_row = {"domain": col("domain"), "name": null_string} | counters
    name_row = {"domain": null_string, "name": lower("company_name")} | dict.fromkeys(
        counters, 0
    )
    sums = {name: coalesce(F.sum(name), lit(0)) for name in counters}
    metrics = {
        "address_count": sums["address_count"],
        "domain_count": count("domain"),
        "name_count": count("name"),
    } | sums

    values_df = addresses_df.select(*GEOGRAPHY, fan_out([domain_row, name_row]))
    level_dfs = []
    for level_idx, level in enumerate(GEO_LEVELS):
        group_cols = GEOGRAPHY[: len(GEOGRAPHY) - level_idx]
        values_df = values_df.groupBy(*group_cols, "domain", "name").agg(
            *alias_columns(sums)
        )
        level_dfs.append(
            values_df.groupBy(*group_cols).agg(
                *alias_columns({"geo_level": level} | metrics)
            )
        )
    return union_all(level_dfs, pad=True).select("geo_level", *GEOGRAPHY, *metrics)


def company_geography_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the consolidated directory by city, region and country, with a grand total."""
    return aggregate_by_geography(consolidate(read_sources(spark, data_dir)))


def export_csv_by_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the map listings as CSV partitioned by country, and read them back."""
    output = output or make_unique_path(spark, "by-country")
    write_partitioned_csv(
        read_table(spark, data_dir, MAP.table), output, "country_name"
    )
    return read_partitioned_csv(spark, output, MAP.columns, "country_name")


def export_single_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export category counts per source as one Parquet file for the mapping table's maintainers."""
    categorised_df = union_sources(read_sources(spark, data_dir)).filter(
        col("category").isNotNull()
    )
    counts_df = categorised_df.groupBy("src", "category").agg(
        count("*").alias("row_count")
    )
    return write_parquet(
        counts_df, output or make_unique_path(spark, "categories"), single_file=True
    )
