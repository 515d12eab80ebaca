"""SCD Type 2 history of changed source records, with a validity period for each version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from firmfold.operators.neighbours import OrderedGroups
from firmfold.sources.catalog import RECORD_KEY
from firmfold.sources.feed import CHANGE_ORDER, DETAIL_COLUMNS, is_delete
from firmfold.sources.sinks import write_parquet
from firmfold.sources.tables import read_table
from firmfold.workspace import make_unique_path


def build_versions(changes_df: DataFrame) -> DataFrame:
    """Return one row per state-changing upsert, valid until the next such upsert or a delete."""
    timeline = OrderedGroups(RECORD_KEY, CHANGE_ORDER)
    state = when(~is_delete(), struct(*DETAIL_COLUMNS)).alias("state")
    events_df = timeline.cut(
        changes_df.select(*RECORD_KEY, *CHANGE_ORDER, state).distinct()
    )
    transitions_df = timeline.with_previous(events_df, "before", col("state")).filter(
        ~col("state").eqNullSafe(col("before"))
    )
    return (
        timeline.with_next(transitions_df, "valid_to", col("changed_at"))
        .filter(col("state").isNotNull())
        .select(
            "change_id",
            *RECORD_KEY,
            "state.*",
            col("changed_at").alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )
    )


def record_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the history table from the change feed, write it to Parquet and return it."""
    versions_df = build_versions(read_table(spark, data_dir, "source_changes"))
    return write_parquet(versions_df, output or make_unique_path(spark, "history"))
