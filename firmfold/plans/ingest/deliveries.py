"""Reprocess successive full deliveries, compute their deltas and monitor data drift."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    count_if,
    explode,
    lag,
    lead,
    lit,
    sort_array,
    when,
)

from firmfold.operators.frames import fan_out, alias_columns, empty_dataframe, union_all
from firmfold.operators.joins import broadcast_if_small, lookup
from firmfold.plans.directory.addresses import ADDRESS_COLUMNS, consolidate
from firmfold.sources.batch_tables import BatchLog
from firmfold.sources.catalog import (
    COMMON_COLUMNS,
    RECORD_KEY,
    SOURCE_SPECS,
    SOURCE_TAGS,
    split_by_source,
    union_sources,
    build_string_schema,
)
from firmfold.sources.extracts import Extract, delivered_sources
from firmfold.sources.landing import list_files, read_lines
from firmfold.sources.sinks import write_parquet
from firmfold.sources.tables import read_table
from firmfold.workspace import SCRATCH, make_unique_path, releasing_stages, stage

log = logging.getLogger(__name__)

# Flag a column as suspect if its fill rate drops by more than this between consecutive deliveries.
MAX_FILL_DROP = 0.1

# Flag all columns if a source's row count is zero or below this percentage of its previous count.
MIN_ROWS_PERCENT = 80

_CONTENT_COLUMNS = ("region_name", "address", "phone", "category")


@releasing_stages()
def reload_deliveries(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Consolidate each new full delivery under `landing`, oldest first, and return the latest.

    Each delivery overwrites `<output>/addresses` and is then logged in `<output>/published`; its
    files are logged in `<output>/files`. Later runs read the deliveries with new or modified
    files. They also reprocess the last published delivery to recover from an interrupted publish.
    A late-arriving delivery older than the published one is checked for malformed lines but does
    not overwrite the table. Files with no date in their path belong to no delivery and are listed
    in `<output>/undated`.
    """
    stems = [spec.stem for spec in SOURCE_SPECS]
    partition_columns = ["delivered_on"]
    files = stage(list_files(spark, landing, *stems))
    undated_files = write_parquet(
        files.filter(col("delivered_on").isNull()), f"{output}/undated"
    )
    if count := undated_files.count():
        log.warning("%d files belong to no delivery; see %s/undated", count, output)

    publish_log = BatchLog(spark, f"{output}/published", "addresses bigint")
    file_log = BatchLog(spark, f"{output}/files", files.schema)
    new_files = files.dropna().join(file_log.read(), files.columns, "left_anti")
    new_dates = new_files.agg(collect_set("delivered_on")).first()[0]
    last_published = [
        datetime.date.fromordinal(batch) for batch in publish_log.batches()[-1:]
    ]
    lines = read_lines(spark, landing, *stems, dates=new_dates + last_published)
    extracts = Extract.by_stem(lines, *SOURCE_SPECS)

    rejected_df = union_all(extract.set_aside() for extract in extracts)
    write_parquet(
        rejected_df,
        f"{output}/quarantine",
        partition_by=partition_columns,
        keep_other_partitions=True,
    )
    records = _union_delivered_records(extracts)
    pending_df = write_parquet(
        records,
        make_unique_path(spark, f"{SCRATCH}/dated"),
        partition_by=partition_columns,
    )
    dates = pending_df.agg(sort_array(collect_set("delivered_on"))).first()[0]

    target_path = f"{output}/addresses"
    schema = build_string_schema(ADDRESS_COLUMNS)
    for date in dates:
        if last_published and date < last_published[0]:
            log.warning("The delivery of %s is older than the published one", date)
            continue
        delivery_df = pending_df.filter(col("delivered_on") == lit(date))
        addresses_df = write_parquet(
            consolidate(split_by_source(delivery_df)), target_path
        )
        publish_log.commit(
            date.toordinal(), addresses_df.agg(F.count("*").alias("addresses"))
        )
        log.info("Published the delivery of %s", date)
    if new_dates:
        file_log.commit(max(file_log.batches(), default=0) + 1, new_files)
    if not publish_log.batches():
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(target_path)


def diff_deliveries(records: DataFrame) -> DataFrame:
    """Return the records added, removed or changed between consecutive deliveries of a source.

    Each row is emitted twice: as new in its own delivery and as old in the next. Two aggregations
    then compare the contents without collecting a record's variants in one place.
    """
    source_window = Window.partitionBy("src").orderBy("delivered_on")
    delivery_dates_df = (
        records.select("src", "delivered_on")
        .distinct()
        .withColumn("previous", lag("delivered_on").over(source_window))
        .withColumn("following", lead("delivered_on").over(source_window))
    )
    diff_date = when(col("previous").isNotNull(), col("delivered_on"))
    diff_sides = fan_out(
        [
            {"delivered_on": diff_date, "is_new": True},
            {"delivered_on": col("following"), "is_new": False},
        ]
    )
    variants_df = (
        lookup(records, broadcast_if_small(delivery_dates_df), ["src", "delivered_on"])
        .select(*RECORD_KEY, *_CONTENT_COLUMNS, diff_sides)
        .filter(col("delivered_on").isNotNull())
        .groupBy("delivered_on", *RECORD_KEY, *_CONTENT_COLUMNS)
        .agg(bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new"))
    )
    comparison_df = variants_df.groupBy("delivered_on", *RECORD_KEY).agg(
        count_if("in_old").alias("old_variants"),
        count_if("in_new").alias("new_variants"),
        bool_or(col("in_old") != col("in_new")).alias("differs"),
    )
    change_kind = (
        when(col("old_variants") == 0, "added")
        .when(col("new_variants") == 0, "removed")
        .otherwise("changed")
    )
    return comparison_df.filter("differs").select(
        "delivered_on",
        *RECORD_KEY,
        change_kind.alias("change_kind"),
        "old_variants",
        "new_variants",
    )


def track_fill_rates(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Compute each common column's current and previous fill rate per source and delivery.

    `arrivals` holds the `src` and `delivered_on` of all lines, including unparseable ones. Once a
    source has appeared, it is expected in every delivery; if it has no records, its rates are 0.
    Records are aggregated first, so each window holds only one row per delivery.
    """
    delivery_key = ["src", "delivered_on"]
    source_window = Window.partitionBy("src").orderBy("delivered_on")
    expected_df = (
        arrivals.groupBy("delivered_on")
        .agg(collect_set("src").alias("arrived"))
        .withColumn("src", explode(lit(list(SOURCE_TAGS))))
        .withColumn(
            "is_known", F.max(array_contains("arrived", col("src"))).over(source_window)
        )
        .filter("is_known")
    )
    fill_rates = {column: F.count(column) / F.count("*") for column in COMMON_COLUMNS}
    stats_df = records.groupBy(*delivery_key).agg(
        F.count("*").alias("row_count"), *alias_columns(fill_rates)
    )

    attribute_window = Window.partitionBy("src", "attribute").orderBy("delivered_on")
    row_count = col("row_count")
    is_suspect = (
        (col("previous_fill_rate") - col("fill_rate") > MAX_FILL_DROP)
        | (100 * row_count < MIN_ROWS_PERCENT * lag(row_count).over(attribute_window))
        | (row_count == 0)
    )
    return (
        lookup(expected_df, stats_df, delivery_key, nulls_match=True)
        .fillna(0)
        .unpivot(
            [*delivery_key, "row_count"], list(fill_rates), "attribute", "fill_rate"
        )
        .withColumn("previous_fill_rate", lag("fill_rate").over(attribute_window))
        .withColumn("is_suspect", is_suspect.eqNullSafe(True))
    )


def _read_extracts(spark: SparkSession, data_dir: str) -> list[Extract]:
    return Extract.by_stem(read_table(spark, data_dir, "extract_lines"), *SOURCE_SPECS)


def _union_delivered_records(extracts: list[Extract]) -> DataFrame:
    return union_sources(delivered_sources(extracts), [*COMMON_COLUMNS, "delivered_on"])


def delivery_diff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deltas between successive full extracts, partitioned by delivery date."""
    deltas = diff_deliveries(_union_delivered_records(_read_extracts(spark, data_dir)))
    output = output or make_unique_path(spark, "deltas")
    return write_parquet(deltas, output, partition_by=["delivered_on"])


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's fill rate per delivery and flag sudden drops."""
    extracts = _read_extracts(spark, data_dir)
    arrivals = union_all(
        extract.lines.withColumn("src", lit(extract.spec.tag)) for extract in extracts
    )
    return track_fill_rates(_union_delivered_records(extracts), arrivals)
