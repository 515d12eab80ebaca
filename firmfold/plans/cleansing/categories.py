"""Map the sources' category labels to sectors and to each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_set,
    count,
    explode,
    sort_array,
    split,
    when,
)

from firmfold.functions.text import lower_trimmed
from firmfold.operators.frames import all_not_null
from firmfold.operators.joins import lookup
from firmfold.operators.votes import count_votes, elect
from firmfold.sources.catalog import (
    COMPANY_KEY,
    FB,
    GG,
    LOCATION_KEY,
    Sources,
    union_named_records,
    union_sources,
)
from firmfold.sources.sinks import write_parquet
from firmfold.sources.tables import read_sources, read_table
from firmfold.workspace import make_unique_path


def split_labels(records: DataFrame) -> DataFrame:
    """Return one row per record and distinct lowercase `label`, splitting social labels on '|'."""
    category = lower_trimmed("category")
    social_labels = array_distinct(split(category, r" *\| *"))
    labels = when(col("src") == FB, social_labels).otherwise(array(category))
    return records.withColumn("label", explode(labels)).filter(col("label") != "")


def map_to_sectors(sources: Sources, category_map: DataFrame) -> DataFrame:
    """Return the mention count and distinct labels for each company and sector."""
    labels = array_join(sort_array(collect_set("label")), "|")
    mentions = _with_sector(split_labels(union_named_records(sources)), category_map)
    return mentions.groupBy(*COMPANY_KEY, "sector").agg(
        count("*").alias("mentions"), labels.alias("labels")
    )


def find_unmapped_labels(sources: Sources, category_map: DataFrame) -> DataFrame:
    """Return the unmapped labels of named records, with their mention counts by source."""
    grouped_labels = split_labels(union_named_records(sources)).groupBy("src", "label")
    label_counts = _with_sector(
        grouped_labels.agg(count("*").alias("mentions")), category_map
    )
    return label_counts.filter(col("sector").isNull()).drop("sector")


def propose_crosswalk(sources: Sources) -> DataFrame:
    """Match each label of the other sources to the map source label it co-occurs with most.

    Only locations with a single map source label are counted, once each.
    """
    labels = split_labels(union_sources(sources).filter(all_not_null(*LOCATION_KEY)))
    single_label_locations = (
        labels.filter(col("src") == GG)
        .groupBy(*LOCATION_KEY)
        .agg(F.min("label").alias("gg_label"), F.max("label").alias("last_label"))
        .filter(col("gg_label") == col("last_label"))
    )
    other_labels = (
        labels.filter(col("src") != GG).select(*LOCATION_KEY, "src", "label").distinct()
    )
    vote_counts = count_votes(
        lookup(other_labels, single_label_locations, LOCATION_KEY, "inner"),
        "src",
        "label",
        "gg_label",
    )
    share = (col("votes") / col("total_votes")).alias("share")
    return elect(vote_counts, ["src", "label"], ["gg_label"]).select(
        *vote_counts.columns, share
    )


def _with_sector(labels: DataFrame, category_map: DataFrame) -> DataFrame:
    return lookup(
        labels, category_map.withColumnRenamed("raw_label", "label"), ["label"]
    )


def remap_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each company's sectors and write the unmapped labels to `output`."""
    write_parquet(
        unmapped_labels(spark, data_dir),
        output or make_unique_path(spark, "unmapped-labels"),
    )
    category_map = read_table(spark, data_dir, "category_map")
    return map_to_sectors(read_sources(spark, data_dir), category_map)


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category labels in use that are missing from the mapping table."""
    category_map = read_table(spark, data_dir, "category_map")
    return find_unmapped_labels(read_sources(spark, data_dir), category_map)


def category_crosswalk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a proposed crosswalk from the other sources' labels to the map source's."""
    crosswalk = propose_crosswalk(read_sources(spark, data_dir))
    return write_parquet(crosswalk, output or make_unique_path(spark, "crosswalk"))
