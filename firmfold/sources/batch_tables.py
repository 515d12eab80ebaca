"""Parquet tables written in numbered batches, so that an interrupted job can be rerun safely.

Each batch is a directory that is committed once its marker file exists. Partially written batches
are therefore invisible to readers, and rewriting a batch overwrites only that batch.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from firmfold.operators.frames import empty_dataframe, union_all
from firmfold.operators.joins import broadcast_if_small, build_key_filter, lookup
from firmfold.session import get_table_bucket_count
from firmfold.sources.files import list_folders_with_marker, list_matching_names, touch

_COMMIT_MARKER = "_COMMITTED"

# Maximum number of hashes pushed down to the Parquet reader, which skips pages using min/max stats.
_MAX_PUSHED_HASHES = 256


class BatchLog:
    """An append-only table. Batch IDs increase, but need not be consecutive."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        folders = list_folders_with_marker(self.spark, self.path, _COMMIT_MARKER)
        return sorted(int(folder.removeprefix("batch=")) for folder in folders)

    def commit(self, batch_id: int, rows: DataFrame) -> None:
        """Write `rows` as the given batch and mark it committed."""
        folder = f"{self.path}/batch={batch_id}"
        writer = self._writer(rows.select(*self.schema.names))
        writer.parquet(folder, mode="overwrite", compression="zstd")
        touch(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch` partition column."""
        return self._read_folders([f"batch={batch_id}" for batch_id in batch_ids])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than `before`."""
        batch_ids = [
            batch_id
            for batch_id in self.batches()
            if before is None or batch_id < before
        ]
        return self.read_batches(batch_ids).drop("batch")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add("batch", "long")
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))


class _BucketedLog(BatchLog):
    """A log with each batch partitioned by bucket (`_part`) and each file sorted by `_hash`."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        super().__init__(spark, path, schema)
        self._listed: dict[int, set[str]] = {}

    def commit(self, batch_id: int, rows: DataFrame) -> None:
        super().commit(batch_id, rows)
        self._listed.pop(batch_id, None)

    def batches_by_part(self, parts: Iterable[int]) -> dict[int, list[int]]:
        """Map each bucket in `parts` to the IDs of the batches that wrote to it."""
        batch_ids = self.batches()
        for batch_id in set(batch_ids) - set(self._listed):
            self._listed[batch_id] = set(
                list_matching_names(self.spark, f"{self.path}/batch={batch_id}/*")
            )
        return {
            bucket: [b for b in batch_ids if f"_part={bucket}" in self._listed[b]]
            for bucket in parts
        }

    def read_layers(self, layers: Iterable[tuple[int, int]]) -> DataFrame:
        """Read the given (batch ID, bucket) partitions."""
        return self._read_folders(
            [f"batch={batch_id}/_part={bucket}" for batch_id, bucket in layers]
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        sorted_df = rows.hint("rebalance", col("_part")).sortWithinPartitions(
            "_part", "_hash"
        )
        return sorted_df.write.partitionBy("_part").option(
            "partitionOverwriteMode", "static"
        )


class KeyedTable:
    """A merge-on-read table in which each batch replaces all earlier rows for its keys.

    Key comparison is null-safe. Rows are hashed into `parts` buckets on the `locality` columns,
    which are some or all of the keys; an existing table keeps its original bucket count. Each batch
    writes only its changes, as a delta layer in the affected buckets. A bucket with more than
    `snapshot_every` deltas is compacted independently into a snapshot to keep reads fast. Cleanup
    of superseded directories is left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 50,
        *,
        locality: Sequence[str] = (),
        parts: int | None = None,
    ) -> None:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        metadata_schema = StructType.fromDDL("_removed boolean, _hash long, _part long")
        self.spark = spark
        self.path = path
        self.columns = schema.names
        self.keys = list(keys)
        self.locality = list(locality or keys)
        self.snapshot_every = snapshot_every
        self._changes = _BucketedLog(
            spark, f"{path}/changes", StructType([*schema, *metadata_schema])
        )
        self._snapshots = _BucketedLog(spark, f"{path}/snapshots", self._changes.schema)

        stored_bucket_counts = [
            int(name.removeprefix("parts="))
            for name in list_folders_with_marker(spark, path, _COMMIT_MARKER)
        ]
        if self.batches() and not stored_bucket_counts:
            raise ValueError(
                f"The table {path} is not divided into parts; build it anew."
            )
        self.parts = (
            stored_bucket_counts[0]
            if stored_bucket_counts
            else parts or get_table_bucket_count(spark)
        )

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._changes.batches()

    def commit(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert `rows` by key. A row whose `_removed` is true is a tombstone for its key."""
        touch(self.spark, f"{self.path}/parts={self.parts}/{_COMMIT_MARKER}")
        self._changes.commit(batch_id, self._to_store(rows))
        layers = self._layers(range(self.parts))
        if buckets_to_compact := [
            bucket
            for bucket, (_, _, delta_ids) in layers.items()
            if len(delta_ids) > self.snapshot_every
        ]:
            self._snapshots.commit(
                batch_id, self._to_store(self._current(buckets_to_compact))
            )

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by the given batch, excluding `_removed` tombstones."""
        return (
            self._changes.read_batches([batch_id])
            .filter(~col("_removed"))
            .select(*self.columns)
        )

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Return the current rows. Base layers are not shuffled if few keys have changed.

        If `around` is given, prune buckets and filter rows by its values of the locality columns.
        The filter is hash-based, so it may very rarely return rows with other values.
        """
        if around is None:
            return self._current(range(self.parts))
        hashes_df = around.select(xxhash64(*self.locality).alias("_hash")).distinct()
        hash_values = [row[0] for row in hashes_df.take(_MAX_PUSHED_HASHES + 1)]
        if len(hash_values) <= _MAX_PUSHED_HASHES:
            buckets = {value % self.parts for value in hash_values}
            return self._current(
                buckets, lambda rows: rows.filter(col("_hash").isin(hash_values))
            )
        buckets = hashes_df.agg(collect_set(pmod("_hash", lit(self.parts)))).first()[0]
        return self._current(buckets, build_key_filter(hashes_df))

    def _to_store(self, rows: DataFrame) -> DataFrame:
        is_removed = (
            col("_removed").eqNullSafe(True)
            if "_removed" in rows.columns
            else lit(False)
        )
        hashed_df = rows.withColumns(
            {"_removed": is_removed, "_hash": xxhash64(*self.locality)}
        )
        return hashed_df.withColumn("_part", pmod("_hash", lit(self.parts)))

    def _current(
        self,
        parts: Iterable[int],
        row_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        base_layers = {self._changes: [], self._snapshots: []}
        delta_layers = []
        for bucket, (log, base_id, delta_ids) in self._layers(parts).items():
            base_layers[log].append((base_id, bucket))
            delta_layers += [(batch_id, bucket) for batch_id in delta_ids]
        apply_filter = row_filter or (lambda rows: rows)
        rows = apply_filter(
            union_all(log.read_layers(layers) for log, layers in base_layers.items())
        )
        if delta_layers:
            changes_df = apply_filter(self._changes.read_layers(delta_layers))
            latest_batch_df = changes_df.groupBy(*self.keys).agg(
                F.max("batch").alias("_newest")
            )
            latest_batch_df = (
                latest_batch_df if row_filter else broadcast_if_small(latest_batch_df)
            )
            joined_df = lookup(
                rows.unionByName(changes_df),
                latest_batch_df,
                self.keys,
                nulls_match=True,
            )
            rows = joined_df.filter(col("batch") == coalesce("_newest", "batch"))
        return rows.filter(~col("_removed")).select(*self.columns)

    def _layers(
        self, parts: Iterable[int]
    ) -> dict[int, tuple[_BucketedLog, int, list[int]]]:
        """Map each non-empty bucket to its (base log, base batch ID, delta batch IDs).

        The base layer is the bucket's latest snapshot, or its first batch if it has no snapshot.
        """
        batches_by_bucket = self._changes.batches_by_part(parts)
        layers = {}
        for bucket, snapshot_ids in self._snapshots.batches_by_part(
            batches_by_bucket
        ).items():
            if batch_ids := batches_by_bucket[bucket]:
                log = self._snapshots if snapshot_ids else self._changes
                base_id = max(snapshot_ids, default=batch_ids[0])
                layers[bucket] = (
                    log,
                    base_id,
                    [batch_id for batch_id in batch_ids if batch_id > base_id],
                )
        return layers
