"""Substring deduplication by relative Lempel-Ziv parsing, with the corpus as its own reference.

Parsing every text against every reference block would be quadratic. Blocks are instead partitioned
by content, so that all occurrences of a window fall in the same block:

1. A window's anchor (minimizer) is its short word n-gram with the smallest hash, so identical
   windows have identical anchors. Consecutive windows with the same anchor form a segment.
2. A segment whose anchor is unique in the corpus has no long factor and is not shuffled.
3. The remaining segments are grouped by anchor into reference blocks. Each block is indexed, and
   its segments are factorized against it. Factors at least one window long are the repeated spans.
4. Segments with a hot anchor, one too frequent for a single block, are instead indexed across
   tasks by their full window hashes.

Words and windows are compared by 64-bit hash. Identical texts are parsed only once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, least, lit, struct, xxhash64

from firmfold.llm.panels import FAN_OUT, PANEL_BYTES, DistinctTexts
from firmfold.llm.segments import Segmenter
from firmfold.llm.tasks import annotate, text_digest, unique_column_name
from firmfold.operators.frames import union_all
from firmfold.operators.joins import lookup
from firmfold.workspace import stage

_SPANS_SCHEMA = "key binary, start int, end int"
_SEGMENTS_SCHEMA = f"{_SPANS_SCHEMA}, anchor long, crowded boolean, text string"
_ADDED_COLUMNS_SCHEMA = """
    n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>,
    kept_text string"""
_MAX_POSITION = 2**31 - 1


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Removes every sequence of `window` words that occurs more than once in the corpus.

    Anchors have `anchor_words` words, and a reference block holds about `block_segments` segments.
    These two settings, `panel_bytes` and `fan_out` control task size and do not affect the result.
    """

    window: int = 50
    anchor_words: int = 8
    block_segments: int = 2048
    panel_bytes: int = PANEL_BYTES
    # Only about one word in sixteen starts an anchor.
    fan_out: int = FAN_OUT // 16

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.window:
            raise ValueError(
                "An anchor needs at least one word, and at most those of a window."
            )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Add `n_words`, `n_removed`, `removed_spans` (in word positions) and `kept_text`.

        Words are split on ASCII whitespace and compared without normalization. Every occurrence is
        removed, including the first, whether the repeats are in different documents or overlap
        within one. `kept_text` omits each removed word and its trailing whitespace.

        Only the text is read, so ids may be null or duplicated; a duplicate row counts as another
        occurrence. Null text is treated as empty, and text shorter than a window is unchanged.
        Existing columns with the output names are overwritten.
        """
        temp_col = unique_column_name(docs, "repeats")
        repeats = col(temp_col)
        # A text has no more spans than segments, so the list size is bounded by the text length.
        spans = collect_list(struct("start", "end")).alias("spans")
        spans_by_text = stage(self._spans(docs).groupBy("key").agg(spans))
        nested_spans = spans_by_text.select(struct("*").alias(temp_col))
        joined = docs.join(nested_spans, text_digest() == repeats["key"], "left")
        return annotate(
            joined, self._kernel().cut_out, _ADDED_COLUMNS_SCHEMA, repeats["spans"]
        ).drop(temp_col)

    def _spans(self, docs: DataFrame) -> DataFrame:
        """Find each distinct text's repeated spans, which may overlap or extend past its end."""
        texts = DistinctTexts(docs, self.panel_bytes, self.fan_out)
        kernel = self._kernel()
        segments = stage(
            texts.map_with_counts(kernel.anchors, kernel.segments, _SEGMENTS_SCHEMA)
        )
        blocks = segments.filter("NOT crowded").repartition(texts.tasks, "anchor")
        full_span = lit(0).alias("start"), lit(_MAX_POSITION).alias("end")
        span_dfs = [
            blocks.sortWithinPartitions("anchor").mapInArrow(
                kernel.parse_blocks, _SPANS_SCHEMA
            ),
            texts.classes.filter("copies > 1").select("key", *full_span),
        ]
        if not (hot_segments := segments.filter("crowded")).isEmpty():
            span_dfs.append(self._crowded_spans(hot_segments))
        return union_all(span_dfs)

    def _crowded_spans(self, segments: DataFrame) -> DataFrame:
        """Find repeated spans for hot anchors by counting windows, treating segments as texts."""
        segment_docs = segments.withColumn("doc_id", xxhash64("key", "start"))
        texts = DistinctTexts(segment_docs, self.panel_bytes, self.fan_out)
        kernel = self._kernel()
        local_spans = texts.map_with_counts(
            kernel.windows, kernel.repeated_windows, _SPANS_SCHEMA, exact=True
        )
        duplicates = texts.classes.filter("copies > 1").select(
            "key", lit(0), lit(_MAX_POSITION)
        )
        local_spans = local_spans.join(duplicates, "key", "left_anti").union(duplicates)
        local_spans = local_spans.toDF("segment", "first", "last")
        segment_positions = segments.select(
            "key", "start", "end", text_digest().alias("segment")
        )
        start = col("start")
        return lookup(segment_positions, local_spans, ["segment"], "inner").select(
            "key",
            (start + col("first")).alias("start"),
            (start + least("last", col("end") - start)).alias("end"),
        )

    def _kernel(self) -> Segmenter:
        return Segmenter(self.window, self.anchor_words, self.block_segments)
