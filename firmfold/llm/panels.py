"""Compute corpus-wide fingerprint counts and look them up for each text.

Joining every shingle in a corpus to its count would shuffle one row per word several times.
Instead, the distinct texts are hash-partitioned into panels of a few megabytes. Each panel sends
its packed partial counts to the fingerprint buckets and receives the totals greater than one. This
avoids skew: a bucket receives a fingerprint once per sender, regardless of its frequency.

There are as many buckets as panels, so in a large corpus a panel would have only one hash per
bucket and packing would save nothing. Each sender is therefore limited to `fan_out` receivers, and
the counts are routed through as many `relays` hops as that limit requires.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    equal_null,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmfold.llm.relays import REPLY_SCHEMA, REPORT_SCHEMA, Hop, lookup_totals
from firmfold.llm.tasks import Kernel, text_digest, sanitized_text
from firmfold.session import get_shuffle_partitions
from firmfold.workspace import stage

Counter = Callable[[np.ndarray], np.ndarray]

PANEL_BYTES = 4 << 20

# At this fan-out a panel has two or three words per bucket. Only with fewer does the per-row
# overhead exceed the cost of a second hop, so the second hop starts at 1 TiB of distinct text.
FAN_OUT = 1 << 18

# Maximum number of hot keys (the largest duplicate groups) to deduplicate before shuffling texts.
_MAX_HEAVY_GROUPS = 100_000


class DistinctTexts:
    """The distinct texts in `docs`, each identified by its digest `key`.

    `members` holds the `doc_id` and `key` of every row. `classes` has one row per `key`, with the
    row count as `copies` and the minimum doc_id as `first_id`. `tasks` is the number of partitions
    used to shuffle the texts.
    """

    def __init__(
        self, docs: DataFrame, panel_bytes: int = PANEL_BYTES, fan_out: int = FAN_OUT
    ):
        texts_df = docs.select(
            "doc_id", text_digest().alias("key"), sanitized_text().alias("text")
        )
        self.members = stage(
            texts_df.select("doc_id", "key", octet_length("text").alias("bytes"))
        )
        self.classes = stage(
            self.members.groupBy("key").agg(
                count("*").alias("copies"),
                F.min("doc_id").alias("first_id"),
                (F.max("bytes") + octet_length("key")).alias("bytes"),
            )
        )
        total_bytes = self.classes.agg(F.sum("bytes")).first()[0] or 0
        self.tasks = get_shuffle_partitions(docs.sparkSession, total_bytes)
        self._count = max(math.ceil(total_bytes / panel_bytes), self.tasks)
        self._fan_out = fan_out

        duplicate_bytes = (col("copies") - 1) * col("bytes")
        hot_keys_df = self.classes.where(
            duplicate_bytes > total_bytes / self._count / 16
        ).orderBy(duplicate_bytes.desc())
        hot_keys_df = hot_keys_df.limit(_MAX_HEAVY_GROUPS).select(
            col("key").alias("heavy"), "first_id"
        )
        is_duplicate = (col("key") == col("heavy")) & ~equal_null("doc_id", "first_id")
        self._panels = (
            texts_df.join(broadcast(hot_keys_df), is_duplicate, "left_anti")
            .select(
                pmod(xxhash64("key"), lit(self._count)).alias("panel"), "key", "text"
            )
            .repartition(self.tasks, "panel")
        )

    def map_with_counts(
        self,
        fingerprint_fn: Callable[[pa.Array], np.ndarray],
        kernel: Kernel,
        schema: str,
        *,
        exact: bool = False,
    ) -> DataFrame:
        """Apply `kernel(keys, texts, lookup_counts)` to each panel and return the resulting rows.

        `lookup_counts` returns the frequency of 64-bit hashes in the output of `fingerprint_fn`
        across all distinct texts. Unless `exact` is set, only 32 bits of each hash are sent to its
        bucket. This halves the shuffle size; about 1 in 10,000 counts is then overestimated, and
        none is underestimated.
        """
        route = Hop.route(self._count, self._fan_out, exact=exact)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def report_counts(panel: pa.Table) -> pa.Table:
            return route[0].report(
                panel["panel"][0].as_py(), fingerprint_fn(_deduplicate_texts(panel)[1])
            )

        def apply_kernel(panel: pa.Table, replies: pa.Table) -> pa.Table:
            def lookup_counts(hashes: np.ndarray) -> np.ndarray:
                return lookup_totals(replies, route[0].counted_as(hashes))

            return pa.table(kernel(*_deduplicate_texts(panel), lookup_counts)).cast(
                arrow_schema
            )

        panels = self._panels.groupBy("panel")
        replies_df = self._replies(
            panels.applyInArrow(report_counts, REPORT_SCHEMA), route
        )
        return panels.cogroup(replies_df.groupBy("asker")).applyInArrow(
            apply_kernel, schema
        )

    def _replies(self, reports_df: DataFrame, route: Sequence[Hop]) -> DataFrame:
        """Aggregate the reported counts along `route` and return the replies to their senders."""
        hop, *next_hops = route
        by_receiver = reports_df.repartition(self.tasks, "receiver").groupBy("receiver")
        if not next_hops:
            return by_receiver.applyInArrow(
                lambda reports: hop.answer(reports), REPLY_SCHEMA
            )
        forwarded_df = by_receiver.applyInArrow(
            lambda reports: next_hops[0].pass_on(hop, reports), REPORT_SCHEMA
        )
        cogrouped = by_receiver.cogroup(
            self._replies(forwarded_df, next_hops).groupBy("asker")
        )
        return cogrouped.applyInArrow(
            lambda reports, replies: hop.answer(reports, replies), REPLY_SCHEMA
        )


def _deduplicate_texts(panel: pa.Table) -> tuple[pa.Array, pa.Array]:
    keys = panel["key"].unique()
    return keys, panel["text"].take(pc.index_in(keys, panel["key"])).combine_chunks()
