"""Document quality scoring with attention-based multiple instance learning over passages.

Labels apply to whole documents, but quality problems are often confined to one part. Each passage
is therefore featurized, and the model learns attention weights from the document labels alone.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from firmfold.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack,
    concat_ranges,
    totals_by_value,
    unpack,
)
from firmfold.llm.attention import GatedAttention
from firmfold.llm.tasks import annotate, bounded_sample, share
from firmfold.llm.words import Words, translate
from firmfold.workspace import stage

PASSAGE_WORDS = 64

# Byte classes whose frequencies are passage features. All other bytes fall into one extra class.
_BYTE_KINDS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(128, 256)),
    *(char.encode() for char in " \n" + string.punctuation),
)
_KIND_OF_BYTE = bytes(
    next((kind for kind, members in enumerate(_BYTE_KINDS, 1) if byte in members), 0)
    for byte in range(256)
)
_WORD_LENGTHS = 14
_WORD_BUCKETS = 32
_SUMMARIES = 5
_NUM_FEATURES = len(_BYTE_KINDS) + 1 + _WORD_LENGTHS + _WORD_BUCKETS + _SUMMARIES


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier that scores texts from 0 to 1; higher means label 1 is more likely."""

    network: GatedAttention

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        *,
        max_documents: int = 10_000,
        max_passages: int = 150_000,
        steps: int = 800,
    ) -> "QualityModel":
        """Train on the documents whose doc_id has a `label_col` value of 0 or 1 in `labels`.

        Training uses a hash-based sample of at most `max_documents` whole documents, with at most
        `max_passages` passages in total. Null ids and labels are ignored, and multiple labels for
        one id are averaged. If no text is labelled, the model scores everything 0.5.
        """
        doc_labels = labels.select(
            "doc_id", col(label_col).cast("double").alias("label")
        ).dropna()
        doc_labels = doc_labels.groupBy("doc_id").agg(avg("label").alias("label"))
        sampled_labels = broadcast(bounded_sample(doc_labels, max_documents))
        texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        texts = texts.select(
            xxhash64("doc_id", "text").alias("draw"), "text", "label"
        ).distinct()
        featurized = stage(
            annotate(
                texts, _pack_passage_features, "passages long, features binary"
            ).drop("text")
        )

        # An id can have any number of texts, so this limit is what bounds the window and broadcast.
        sizes = featurized.filter(col("passages") <= max_passages).select(
            "draw", "passages"
        )
        sizes = sizes.orderBy("draw").limit(max_documents)
        cumulative = sizes.withColumn(
            "so_far", F.sum("passages").over(Window.orderBy("draw"))
        )
        within_budget = broadcast(cumulative.filter(col("so_far") <= max_passages))
        sample = (
            featurized.join(within_budget, "draw", "left_semi")
            .toArrow()
            .sort_by("draw")
        )

        network = GatedAttention(_NUM_FEATURES)
        if len(sample):
            values, offsets = unpack(sample["features"], np.float16)
            features = values.reshape(-1, _NUM_FEATURES).astype(np.float32)
            network.fit(
                features, offsets // _NUM_FEATURES, sample["label"].to_numpy(), steps
            )
        return cls(network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add each document's `score`, `n_passages` and `top_passage` (by attention weight).

        The score depends only on the text. A null or empty text counts as one empty passage.
        Passage indices are zero-based, and ties go to the first. All rows are preserved, and
        existing columns with these names are overwritten.
        """
        broadcast_network = share(docs.sparkSession, self.network)

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            features, offsets = _extract_passage_features(texts)
            result = broadcast_network.value.forward(features, offsets)
            attention_order = np.lexsort((-result.attention, parent_indices(offsets)))
            top = attention_order[offsets[:-1]] - offsets[:-1]
            return {
                "score": result.score,
                "n_passages": np.diff(offsets),
                "top_passage": top,
            }

        return annotate(
            docs, score_batch, "score double, n_passages long, top_passage long"
        )


def _pack_passage_features(texts: pa.Array) -> dict:
    matrix, offsets = _extract_passage_features(texts)
    return {
        "passages": np.diff(offsets),
        "features": pack(matrix.ravel(), offsets * _NUM_FEATURES),
    }


def _extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage feature matrix and each text's row offsets into it.

    Each text is split evenly into passages of at most `PASSAGE_WORDS` words.
    """
    words = Words(texts)
    n_passages = np.maximum((words.counts + PASSAGE_WORDS - 1) // PASSAGE_WORDS, 1)
    offsets = lengths_to_offsets(n_passages)
    position = concat_ranges(0, n_passages)
    text_idx = parent_indices(offsets)
    word_starts = (
        words.bounds[text_idx]
        + position * words.counts[text_idx] // n_passages[text_idx]
    )
    byte_starts = np.where(
        position > 0,
        np.append(words.starts, 0)[word_starts],
        words.text_bounds[text_idx],
    )
    word_offsets = np.append(word_starts, len(words))
    byte_offsets = np.append(byte_starts, len(words.data))

    hashes = words.hashes()
    passage_idx = parent_indices(word_offsets)
    salted_hashes = hashes + passage_idx.astype(np.uint64)
    repeat_masks = (
        np.diff(salted_hashes, prepend=np.uint64(0)) == 0,
        totals_by_value(salted_hashes) > 1,
        words.in_repeated_window(hashes, 3),
    )
    features = [
        _sqrt_frequencies(
            translate(words.data, _KIND_OF_BYTE), byte_offsets, len(_BYTE_KINDS) + 1
        ),
        _sqrt_frequencies(
            np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1,
            word_offsets,
            _WORD_LENGTHS,
        ),
        _sqrt_frequencies(
            hashes.astype(np.uint8) % _WORD_BUCKETS, word_offsets, _WORD_BUCKETS
        ),
        *(_sqrt_frequencies(mask, word_offsets, 2)[:, 1] for mask in repeat_masks),
        np.diff(word_offsets) / PASSAGE_WORDS,
        (1 + words.counts[text_idx]) ** -0.25,
    ]
    return np.column_stack(features).astype(np.float16), offsets


def _sqrt_frequencies(bins: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the square root of each list's normalized histogram over `n_bins` bins."""
    lengths = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(lengths)) * n_bins, lengths) + bins
    counts = np.bincount(flat_indices, minlength=len(lengths) * n_bins).reshape(
        -1, n_bins
    )
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None])
