"""Incrementally update stored source records and consolidated addresses from the change feed."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, zeroifnull

from firmfold.functions.text import fingerprint
from firmfold.operators.frames import union_all
from firmfold.operators.joins import lookup
from firmfold.plans.directory.addresses import ADDRESS_COLUMNS, consolidate
from firmfold.sources.batch_tables import BatchLog, KeyedTable
from firmfold.sources.catalog import (
    LOCATION_KEY,
    RECORD_KEY,
    Sources,
    split_by_source,
    union_sources,
    build_string_schema,
)
from firmfold.sources.feed import CHANGE_ORDER, DETAIL_COLUMNS, get_latest_changes
from firmfold.sources.tables import read_sources, read_table
from firmfold.workspace import checkpoint, make_unique_path, release, stage

_INITIAL_LOAD = 0


class RecordStore:
    """Persistent store for the records of all sources.

    Deleted records are retained as tombstones so that an older, late-arriving change cannot
    restore them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            build_string_schema([*RECORD_KEY, *DETAIL_COLUMNS])
            .add("change_id", "long")
            .add("changed_at", "timestamp")
            .add("deleted", "boolean")
        )
        self.table = KeyedTable(spark, path, schema, RECORD_KEY, locality=LOCATION_KEY)

    def initialise(self, sources: Sources) -> None:
        """Run the initial load of source records if no batch has been committed yet."""
        if not self.table.batches():
            metadata_defaults = {
                "change_id": lit(None).cast("long"),
                "changed_at": lit(None).cast("timestamp"),
                "deleted": lit(False),
            }
            self.table.commit(
                _INITIAL_LOAD, union_sources(sources).withColumns(metadata_defaults)
            )

    def merge(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Apply each record's latest change in one batch, if newer than the stored version."""
        version = struct(*CHANGE_ORDER)
        stored_df = self.table.read(around=changes_df).filter(
            col("change_id").isNotNull()
        )
        stored_versions_df = stored_df.select(*RECORD_KEY, version.alias("seen"))
        joined_df = lookup(
            get_latest_changes(changes_df),
            stored_versions_df,
            RECORD_KEY,
            nulls_match=True,
        )
        newer_df = joined_df.filter(col("seen").isNull() | (version > col("seen")))
        self.table.commit(batch_id or self.table.batches()[-1] + 1, newer_df)

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Return non-deleted records, each with its last applied `change_id`, if any."""
        active_df = self.table.read(around).filter(~col("deleted"))
        return active_df.select(*RECORD_KEY, *DETAIL_COLUMNS, "change_id")


class IncrementalDirectory:
    """Stored source records and their incrementally maintained consolidated addresses.

    Each batch logs the fingerprints of its changes before applying them. Later runs process any
    change not logged by an applied batch, regardless of its reported arrival time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.records = RecordStore(spark, f"{path}/records")
        schema = build_string_schema(ADDRESS_COLUMNS)
        self.addresses = KeyedTable(spark, f"{path}/addresses", schema, LOCATION_KEY)
        self.taken = BatchLog(spark, f"{path}/taken", "change binary")

    def initialise(self, sources: Sources) -> None:
        """Run the initial load of source records and addresses, unless already loaded."""
        self.records.initialise(sources)
        if not self.addresses.batches():
            self.addresses.commit(_INITIAL_LOAD, consolidate(sources))

    def follow(self, changes_df: DataFrame, batches: int = 2) -> None:
        """Apply unprocessed changes, batched into equal intervals of arrival time."""
        self._refresh_addresses()
        next_batch_id = self.records.table.batches()[-1] + 1
        fingerprinted_df = changes_df.withColumn(
            "change", fingerprint(*changes_df.columns)
        )
        pending_df = stage(
            fingerprinted_df.join(
                self.taken.read(before=next_batch_id), "change", "left_anti"
            )
        )
        arrival_ts = zeroifnull(unix_micros("received_at"))
        min_ts, max_ts = pending_df.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
        if min_ts is not None:
            upper_bounds = {
                min_ts + (max_ts - min_ts) * (step + 1) // batches
                for step in range(batches)
            }
            for batch_id, (start, end) in enumerate(
                pairwise([min_ts - 1, *sorted(upper_bounds)]), next_batch_id
            ):
                batch_df = pending_df.filter((arrival_ts > start) & (arrival_ts <= end))
                self.taken.commit(batch_id, batch_df)
                self.records.merge(batch_df, batch_id)
                self._refresh_addresses()
        release(pending_df)

    def _refresh_addresses(self) -> None:
        """Recompute addresses only for the locations affected by the latest record batch.

        Records are linked only within a location, so no other address can have changed.
        """
        batch_id = self.records.table.batches()[-1]
        if batch_id in self.addresses.batches():
            return
        affected_locations_df = (
            self.records.table.written_by(batch_id).select(*LOCATION_KEY).distinct()
        )
        rebuilt_df = consolidate(
            split_by_source(checkpoint(self.records.read(around=affected_locations_df)))
        )
        tombstones_df = affected_locations_df.withColumn("_removed", lit(True))
        self.addresses.commit(
            batch_id, union_all([rebuilt_df, tombstones_df], pad=True)
        )


def merge_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the source records, merge the feed's upserts and deletes, and return the result."""
    store = RecordStore(spark, output or make_unique_path(spark, "records"))
    store.initialise(read_sources(spark, data_dir))
    store.merge(read_table(spark, data_dir, "source_changes"))
    return store.read()


def addresses_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change feed incrementally and return the stored addresses."""
    directory = IncrementalDirectory(
        spark, output or make_unique_path(spark, "directory")
    )
    directory.initialise(read_sources(spark, data_dir))
    directory.follow(read_table(spark, data_dir, "source_changes"))
    return directory.addresses.read()
