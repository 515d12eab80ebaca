"""Contiguous sharding that minimizes the largest shard's size. All rows stay in the JVM."""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    spark_partition_id,
    struct,
)

from firmfold.llm.tasks import text_digest, sanitized_text
from firmfold.operators.joins import lookup
from firmfold.workspace import stage


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    passthrough_cols: Sequence[Column | str] = ("*",),
    *,
    cells_per_scan: int = 16_384,
) -> DataFrame:
    """Return each document's `passthrough_cols`, `size`, `shard` and `slot` within the shard.

    The size is the text's UTF-8 byte length plus 1. Identical texts form a group that is never
    split; null and empty texts share one group. Groups are ordered by their minimum doc_id, and
    rows within a group by doc_id, nulls first. Duplicate rows get adjacent slots. A binary search
    finds the minimum capacity at which greedily filling the shards in that order fits every group,
    and that capacity determines the split points. With few groups or one dominant group, trailing
    shards may be empty.

    A group may span any number of tasks. `cells_per_scan` limits how many buckets the search
    collects at a time and does not affect the result. Passthrough columns named `size`, `shard` or
    `slot` are overwritten.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    indexed = stage(_add_global_offsets(docs, passthrough_cols))
    start = col("start")
    total = indexed.agg(F.max(start + col("size"))).first()[0] or 0
    boundaries = _BoundaryIndex(
        indexed.filter("opens_group").select(start), total, cells_per_scan
    )

    capacities = range(1, total + 1)
    capacity = 1 + bisect_left(
        capacities, True, key=lambda size: boundaries.fit(size, n_shards)
    )
    sharded = indexed.withColumn(
        "shard", _shard_for_offset(start, boundaries.cuts(capacity, n_shards), capacity)
    )

    # Safe to broadcast: one row per shard.
    first_ranks = broadcast(
        sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    new_cols = {
        "size": col("size"),
        "shard": col("shard"),
        "slot": expr("rank - first_rank"),
    }
    row = col("row")
    for name, value in new_cols.items():
        row = row.withField(name, value)
    return sharded.join(first_ranks, "shard").select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as a new Parquet table partitioned by shard.

    A large shard spans several files; reading them in filename order preserves slot order.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _add_global_offsets(
    docs: DataFrame, passthrough_cols: Sequence[Column | str]
) -> DataFrame:
    """Return each `row` with its `size`, global byte offset (`start`) and row index (`rank`)."""
    rows = stage(
        docs.select(
            struct(*passthrough_cols).alias("row"),
            (octet_length(sanitized_text()).cast("long") + 1).alias("size"),
            text_digest().alias("key"),
            struct("doc_id", monotonically_increasing_id().alias("arrival")).alias(
                "place"
            ),
        )
    )
    group_heads = rows.groupBy("key").agg(F.min("place").alias("head"))
    order = ["head.doc_id", "key", "place"]
    range_partitioned = lookup(rows, group_heads, ["key"], "inner").repartitionByRange(
        *order
    )
    staged = stage(range_partitioned.withColumn("slice", spark_partition_id()))

    # One row per partition, so the shuffle partition count bounds this window and broadcast.
    totals = staged.groupBy("slice").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    totals_window = Window.orderBy("slice")
    offsets = {
        name: F.sum(name).over(totals_window) - col(name) for name in ("bytes", "rows")
    }
    window = (
        Window.partitionBy("slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return staged.join(broadcast(totals.withColumns(offsets)), "slice").select(
        "row",
        "size",
        (col("bytes") + F.sum("size").over(window) - col("size")).alias("start"),
        (col("rows") + F.count("*").over(window) - 1).alias("rank"),
        (col("place.arrival") == col("head.arrival")).alias("opens_group"),
    )


def _shard_for_offset(start: Column, splits: list[int], capacity: int) -> Column:
    """Count the split points at or before a byte offset, in constant time.

    Two consecutive greedily filled shards together exceed the capacity, so a range of that length
    contains at most two split points.
    """
    base_shards = [
        bisect_right(splits, offset) for offset in range(0, splits[-1] + 1, capacity)
    ]
    shard = get(
        lit(base_shards), call_function("div", start, lit(capacity)).cast("int")
    )
    shard_ends = lit([*splits, splits[-1]])
    return shard + sum(
        (start >= get(shard_ends, shard + step)).cast("int") for step in (0, 1)
    )


class _BoundaryBucket(NamedTuple):
    """A bucket of `count` boundaries from `first` to `last` that differ only in the low `bits`."""

    first: int
    last: int
    count: int
    bits: int


class _BoundaryIndex:
    """Histogram of group start offsets in bytes, refined lazily as the greedy check requires.

    Each bucket (cell) summarizes the boundaries in an offset range. Splitting shards only at
    bucket endpoints is always feasible, while splitting anywhere inside a bucket gives an
    optimistic bound. When the two disagree, the buckets containing the split points are refined
    with another scan of the staged offsets.
    """

    def __init__(self, starts: DataFrame, total: int, cells_per_scan: int):
        self._starts = starts
        self._total = total
        self._cells_per_scan = cells_per_scan
        self._cells = [_BoundaryBucket(total, total, 1, 0)]
        self._split({_BoundaryBucket(0, total, total, total.bit_length())})

    def fit(self, capacity: int, n_shards: int) -> bool:
        """Return whether all groups fit in `n_shards` shards of the given capacity."""
        while self._fill(capacity, n_shards, hopeful=False)[0][-1] < self._total:
            splits, unresolved = self._fill(capacity, n_shards, hopeful=True)
            if splits[-1] < self._total:
                return False
            self._split(unresolved)
        return True

    def cuts(self, capacity: int, n_shards: int) -> list[int]:
        """Return each shard's end offset when the shards are filled greedily."""
        while True:
            splits, unresolved = self._fill(capacity, n_shards, hopeful=True)
            if not unresolved:
                return splits
            self._split(unresolved)

    def _fill(
        self, capacity: int, n_shards: int, *, hopeful: bool
    ) -> tuple[list[int], set[_BoundaryBucket]]:
        splits, unresolved = [0], set()
        for _ in range(n_shards):
            limit = splits[-1] + capacity
            bucket = self._cells[
                bisect_right(self._cells, limit, key=attrgetter("first")) - 1
            ]
            if limit >= bucket.last:
                splits.append(bucket.last)
            elif hopeful and bucket.count > 2:
                splits.append(limit)
                unresolved.add(bucket)
            else:
                splits.append(bucket.first)
        return splits[1:], unresolved

    def _split(self, buckets: set[_BoundaryBucket]) -> None:
        start = col("start")
        extra_bits = max((self._cells_per_scan // len(buckets)).bit_length() - 1, 1)
        self._cells = [bucket for bucket in self._cells if bucket not in buckets]
        for bits, group in groupby(
            sorted(buckets, key=attrgetter("bits")), attrgetter("bits")
        ):
            child_bits = max(bits - extra_bits, 0)
            in_buckets = shiftright(start, bits).isin(
                [bucket.first >> bits for bucket in group]
            )
            children = self._starts.filter(in_buckets).groupBy(
                shiftright(start, child_bits)
            )
            child_stats = children.agg(
                F.min(start), F.max(start), F.count("*")
            ).collect()
            self._cells += [
                _BoundaryBucket(*row[1:], child_bits) for row in child_stats
            ]
        self._cells.sort()
