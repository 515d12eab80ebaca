"""Maintain current-state tables from the change feed.

Each table is a streaming aggregation. Spark partially aggregates each micro-batch before the
shuffle and keeps one state row per key, so a hot key costs no more than any other. Only the keys
updated by a micro-batch are written.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, expr, when, window

from firmfold.functions.text import first_non_empty
from firmfold.operators.frames import all_not_null, alias_columns
from firmfold.plans.directory.addresses import ADDRESS_COLUMNS, ADDRESS_FIELDS, PRIORITY
from firmfold.sources.batch_tables import KeyedTable
from firmfold.sources.catalog import LOCATION_KEY, RECORD_KEY, SOURCE_TAGS
from firmfold.sources.feed import (
    DETAIL_COLUMNS,
    is_delete,
    latest_change_agg,
    get_latest_changes,
    deduplicate_changes,
)
from firmfold.sources.tables import stream_table
from firmfold.streaming.runner import LiveTable, start_stream
from firmfold.workspace import make_unique_path

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


def maintain_records(
    changes: DataFrame, output: str, interval: str | None = None
) -> LiveTable:
    """Maintain the latest version of each source record, excluding deleted records."""
    latest_df = get_latest_changes(changes).select(
        *RECORD_KEY,
        *DETAIL_COLUMNS,
        "change_id",
        "changed_at",
        col("deleted").alias("_removed"),
    )
    return _start_upsert_stream(latest_df, RECORD_KEY, output, interval)


def maintain_locations(
    changes: DataFrame, output: str, interval: str | None = None
) -> LiveTable:
    """Maintain one record per location, merging each source's latest change by source priority."""
    latest_by_source = {
        tag: latest_change_agg(*ADDRESS_FIELDS.values(), among=col("src") == tag)
        for tag in SOURCE_TAGS
    }

    def when_source_active(tag: str, value: Column | str) -> Column:
        return when(~col(tag)["deleted"], value)

    def resolve_field(field: str, column: str) -> Column:
        source_order = dict.fromkeys([*PRIORITY[field], *SOURCE_TAGS])
        return first_non_empty(
            *(when_source_active(tag, col(tag)[column]) for tag in source_order)
        )

    resolved_df = (
        changes.filter(col("src").isin(*SOURCE_TAGS) & all_not_null(*LOCATION_KEY))
        .groupBy(*LOCATION_KEY)
        .agg(*alias_columns(latest_by_source))
        .withColumns(
            {
                field: resolve_field(field, column)
                for field, column in ADDRESS_FIELDS.items()
            }
        )
        .withColumn(
            "sources",
            concat_ws("-", *(when_source_active(tag, tag) for tag in SOURCE_TAGS)),
        )
        .select(*ADDRESS_COLUMNS, "sources", (col("sources") == "").alias("_removed"))
    )
    return _start_upsert_stream(resolved_df, LOCATION_KEY, output, interval)


def maintain_hourly_counts(
    changes: DataFrame,
    output: str,
    interval: str | None = None,
    horizon: str | None = None,
) -> LiveTable:
    """Maintain deduplicated change, delete and late-arrival counts per source and UTC hour."""
    events_df = changes.select("change_id", "src", "op", "changed_at", "received_at")
    metrics = {
        "change_count": count("*"),
        "delete_count": count_if(is_delete()),
        "late_count": count_if(
            col("received_at") > col("changed_at") + expr(LATENESS_THRESHOLD)
        ),
    }
    counts_df = (
        deduplicate_changes(events_df, horizon)
        .groupBy("src", window("changed_at", "1 hour"))
        .agg(*alias_columns(metrics))
        .select("src", col("window.start").alias("window_start"), *metrics)
    )
    return _start_upsert_stream(counts_df, ["src", "window_start"], output, interval)


def _start_upsert_stream(
    rows: DataFrame, keys: Sequence[str], output: str, interval: str | None
) -> LiveTable:
    # Key lookups use the state store, never this table, so partitioning it has no benefit.
    schema = rows.drop("_removed").schema
    table = KeyedTable(rows.sparkSession, f"{output}/table", schema, keys, parts=1)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, batch_df)

    return LiveTable(start_stream(rows, output, write_batch, interval), table.read)


def stream_current_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all available changes and return the current version of each source record."""
    changes = stream_table(spark, data_dir, "source_changes")
    return maintain_records(
        changes, output or make_unique_path(spark, "current-records")
    ).result()


def stream_resolved_companies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all available changes and return one resolved record per location."""
    changes = stream_table(spark, data_dir, "source_changes")
    return maintain_locations(
        changes, output or make_unique_path(spark, "locations")
    ).result()


def stream_window_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all available changes and return the hourly counts per source."""
    changes = stream_table(spark, data_dir, "source_changes")
    return maintain_hourly_counts(
        changes, output or make_unique_path(spark, "hourly-counts")
    ).result()
