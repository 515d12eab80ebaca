"""Pair updates from the map and social sources for the same location within a time window.

A stream-stream join keeps all rows for a key in one state partition and must drop late rows to
bound its state. Instead, this module stores changes in a table and joins each micro-batch to it
with the batch operators, which split a skewed location across multiple tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    lit,
    sequence,
    unix_micros,
)

from firmfold.functions.text import extract_digits, filled
from firmfold.operators.frames import all_not_null, alias_columns, union_all
from firmfold.operators.joins import skew_join, build_key_filter
from firmfold.operators.linking import prefixed_name
from firmfold.sources.batch_tables import BatchLog
from firmfold.sources.catalog import FB, GG
from firmfold.sources.feed import CHANGE_ORDER, is_delete, deduplicate_changes
from firmfold.sources.tables import stream_table
from firmfold.streaming.runner import LiveTable, start_stream
from firmfold.workspace import make_unique_path

_MICROS_PER_SECOND = 1_000_000
MAX_LAG_MICROS = 24 * 3600 * _MICROS_PER_SECOND

_LINK_KEY = ("domain", "country_code", "country_name", "city")
_PAIR_SCHEMA = """
    gg_change_id bigint, fb_change_id bigint, domain string, city string,
    lag_seconds bigint, same_phone boolean"""


def pair_updates(
    changes: DataFrame,
    output: str,
    interval: str | None = None,
    horizon: str | None = None,
) -> LiveTable:
    """Append each matching pair of map and social upserts once, when both have arrived.

    `horizon` is passed to `deduplicate_changes`.
    """
    spark = changes.sparkSession
    eligible_df = changes.filter(
        col("src").isin(GG, FB) & ~is_delete() & all_not_null(*_LINK_KEY)
    )
    deduplicated_df = deduplicate_changes(
        eligible_df.select(*CHANGE_ORDER, "src", *_LINK_KEY, "phone"), horizon
    )
    derived_columns = {
        "at": unix_micros("changed_at"),
        "number": filled(extract_digits("phone")),
    }
    upserts_df = deduplicated_df.select(
        "change_id", "src", *_LINK_KEY, *alias_columns(derived_columns)
    )
    history_log = BatchLog(spark, f"{output}/seen", upserts_df.schema)
    pairs_log = BatchLog(spark, f"{output}/pairs", _PAIR_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_log.commit(batch_id, batch_df)
        new_df = history_log.read_batches([batch_id]).drop("batch")
        candidates_df = _filter_candidate_changes(
            history_log.read(before=batch_id), new_df
        )
        pairs_log.commit(batch_id, _find_new_pairs(new_df, candidates_df))

    return LiveTable(
        start_stream(upserts_df, output, write_batch, interval), pairs_log.read
    )


def _filter_candidate_changes(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Filter the history to locations and times that could match the new changes.

    The time range predicate lets the Parquet reader skip entire files.
    """
    start_micros, end_micros = new_df.agg(
        F.min("at") - MAX_LAG_MICROS, F.max("at") + MAX_LAG_MICROS
    ).first()
    in_range_df = history_df.filter(col("at").between(start_micros, end_micros))
    return in_range_df.transform(build_key_filter(new_df.select(*_LINK_KEY)))


def _find_new_pairs(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the pairs that contain at least one new change.

    The join key includes the day to avoid a Cartesian product over a location's full history.
    It also includes `fb_is_new`, so historical map changes only match new social changes.
    """
    upserts_df = union_all(
        df.withColumn("is_new", lit(is_new))
        for df, is_new in ((new_df, True), (history_df, False))
    )

    def build_join_side(tag: str, days: Column, fb_is_new_values: Column) -> DataFrame:
        prefixed_columns = {
            prefixed_name(tag, column): col(column)
            for column in ("change_id", "at", "number")
        }
        return (
            upserts_df.filter(col("src") == tag)
            .withColumn("day", explode(days))
            .select(
                *_LINK_KEY,
                "day",
                explode(fb_is_new_values).alias("fb_is_new"),
                *alias_columns(prefixed_columns),
            )
        )

    day = floor(col("at") / MAX_LAG_MICROS)
    lag_micros = col("fb_at") - col("gg_at")
    map_df = build_join_side(
        GG, array(day), array_distinct(array(lit(True), ~col("is_new")))
    )
    social_df = build_join_side(FB, sequence(day - 1, day + 1), array("is_new"))
    return (
        skew_join(map_df, social_df, [*_LINK_KEY, "day", "fb_is_new"])
        .filter(F.abs(lag_micros) <= MAX_LAG_MICROS)
        .withColumn("lag_seconds", (lag_micros / _MICROS_PER_SECOND).cast("long"))
        .withColumn("same_phone", col("gg_number") == col("fb_number"))
    )


def stream_source_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all available changes and return map/social pairs that may confirm each other."""
    changes = stream_table(spark, data_dir, "source_changes")
    return pair_updates(
        changes, output or make_unique_path(spark, "update-pairs")
    ).result()
