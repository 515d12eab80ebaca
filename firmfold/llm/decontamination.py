"""Detect benchmark contamination using size-partitioned MinHash with exact verification.

See `containment` for how benchmark items are indexed. Documents are never shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from firmfold.llm.containment import ContainmentIndex
from firmfold.llm.tasks import annotate, share, unique_column_name, sanitized_text
from firmfold.workspace import stage

_LEAKS_SCHEMA = "array<struct<item_id: long, containment: double>>"


@dataclass(frozen=True)
class LeakDetector:
    """Finds benchmark items with at least `percent` of their distinct shingles in a document.

    Text is tokenized on ASCII whitespace and punctuation, and ASCII letters are lowercased. There
    are no false positives, and the false negative probability per leak is below `miss_rate`.

    About `index_bytes` of item text is indexed and broadcast at a time. A larger benchmark takes
    one pass over the documents per batch and produces the same result.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6
    index_bytes: int = 16 << 20

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and the percentage must be 1 to 100."
            )

    def find(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add a `contaminated` flag and a `leaks` array of (item_id, containment) to each document.

        The benchmark must have item_id and text. Its duplicate rows count once, and null IDs are
        reported as null. Items and documents that are null or shorter than one shingle never match.
        All document rows are preserved, and existing columns with the output names are overwritten.
        """
        items = benchmark.select(
            col("item_id").cast("long"), sanitized_text().alias("text")
        )
        items = items.distinct()
        # Apply a minimum size, since even the shortest item needs a full signature in the index.
        total_bytes = (
            items.agg(F.sum(greatest(octet_length("text"), lit(256)))).first()[0] or 1
        )
        n_batches = math.ceil(total_bytes / self.index_bytes)
        item_batch_id = pmod(xxhash64("item_id", "text"), lit(n_batches))

        docs = docs.withColumn("leaks", array().cast(_LEAKS_SCHEMA))
        for batch_id in range(n_batches):
            batch_items = items.filter(item_batch_id == batch_id).toArrow()
            index = ContainmentIndex(
                batch_items, self.shingle_words, self.percent, self.miss_rate
            )
            docs = _add_leaks(stage(docs) if batch_id else docs, index)
        return docs.withColumns(
            {"leaks": sort_array("leaks"), "contaminated": size("leaks") > 0}
        )


def _add_leaks(docs: DataFrame, index: ContainmentIndex) -> DataFrame:
    broadcast_index = share(docs.sparkSession, index)
    temp_col = unique_column_name(docs, "found")
    annotated = annotate(
        docs,
        lambda texts: {temp_col: broadcast_index.value.search(texts)},
        f"{temp_col} {_LEAKS_SCHEMA}",
    )
    return annotated.withColumn("leaks", concat("leaks", temp_col)).drop(temp_col)
