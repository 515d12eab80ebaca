"""`lag` and `lead` for ordered groups of any size.

A window processes each group in a single task. Here the rows are range-partitioned first, so a
large group spans several partitions and only each partition's boundary row is exchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from firmfold.operators.joins import lookup
from firmfold.workspace import checkpoint


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` (null-safe) and strictly ordered within each group by `order`."""

    keys: Sequence[str]
    order: Sequence[str]

    def cut(self, rows: DataFrame) -> DataFrame:
        """Range-partition the rows and add `_slice`, the partition ID the other methods require.

        The result is checkpointed and can safely be filtered afterwards.
        """
        partitioned = rows.repartitionByRange(*self._position())
        return checkpoint(partitioned.withColumn("_slice", spark_partition_id()))

    def with_previous(
        self, partitioned: DataFrame, name: str, value: Column
    ) -> DataFrame:
        """Add the `value` of the previous row in the group; null for the first row."""
        return self._with_neighbour(partitioned, name, value, step=-1)

    def with_next(self, partitioned: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the `value` of the next row in the group; null for the last row."""
        return self._with_neighbour(partitioned, name, value, step=1)

    def _position(self) -> list[Column | str]:
        return [xxhash64(*self.keys), *self.keys, *self.order]

    def _with_neighbour(
        self, partitioned: DataFrame, name: str, value: Column, step: int
    ) -> DataFrame:
        value_struct = struct(value.alias("value"))
        boundary_agg = max_by if step < 0 else min_by
        sort_key = struct(*self._position())
        boundary_row = boundary_agg(
            struct(*self.keys, value_struct.alias("_handed")), sort_key
        )
        # One row per partition, so the shuffle partition count bounds this window and broadcast.
        boundaries = (
            partitioned.groupBy("_slice")
            .agg(boundary_row.alias("edge"))
            .select(
                lag("_slice", step).over(Window.orderBy("_slice")).alias("_slice"),
                "edge.*",
            )
        )
        partition_keys = ["_slice", *self.keys]
        local_neighbour = lead(value_struct, step).over(
            Window.partitionBy(*partition_keys).orderBy(*self.order)
        )
        joined = lookup(
            partitioned, broadcast(boundaries), partition_keys, nulls_match=True
        )
        return joined.withColumn(
            name, coalesce(local_neighbour, "_handed")["value"]
        ).drop("_handed")
