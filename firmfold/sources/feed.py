"""Change feed (CDC) helpers: payload columns, event ordering and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from firmfold.sources.catalog import RECORD_KEY

DETAIL_COLUMNS = ("country_code", "region_name", "address", "phone", "category")

# Changes take effect in this order, regardless of arrival time.
CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    """Return a predicate that matches deletes. Any other operation is an upsert."""
    return col("op") == "delete"


def latest_change_agg(*columns: str, among: Column | None = None) -> Column:
    """Aggregate a group's latest change as a struct of `CHANGE_ORDER`, `deleted` and `columns`."""
    change = struct(*CHANGE_ORDER, is_delete().alias("deleted"), *columns)
    return F.max(change if among is None else when(among, change))


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change per record in a batch or stream. Duplicates have no effect."""
    latest_df = changes_df.groupBy(*RECORD_KEY).agg(
        latest_change_agg(*DETAIL_COLUMNS).alias("last")
    )
    return latest_df.select(*RECORD_KEY, "last.*")


def deduplicate_changes(
    changes_df: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Drop duplicate changes from a stream.

    By default, every change ID is kept in state to handle arbitrarily late data. If the feed
    guarantees a maximum lateness, such as '30 days', pass it as `watermark_delay` so that Spark can
    evict older IDs.
    """
    if watermark_delay:
        changes_df = changes_df.withWatermark("changed_at", watermark_delay)
    return changes_df.dropDuplicates(list(CHANGE_ORDER))
