"""MinHash containment search for short items in long documents, with exact verification.

The Jaccard similarity of a short item and a long document is too low for MinHash to detect. Items
are therefore partitioned by size, as in LSH Ensemble (Zhu et al., 2016), and for each partition a
document is split into chunks of roughly the item size. Suppose a document contains a fraction t of
an item's q shingles, and each chunk has w shingles. A hash function then selects the same shingle
from the item and from some chunk with probability at least t * q / (q + w), regardless of shingle
positions or document length. This bound sets the number of hash functions per partition.
"""

import math
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from firmfold.llm.arrays import (
    filter_offsets,
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
    build_struct_lists,
    segment_sums,
)
from firmfold.llm.words import WHITE_SPACE, Words, ngram_hashes

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_FILTER_SLOTS_PER_KEY = 32
_MAX_FILTER_SLOTS = 1 << 24


class ContainmentIndex:
    """Index of (item_id, text) rows: size partitions for search, shingle sets for verification."""

    def __init__(
        self, items: pa.Table, shingle_words: int, percent: int, miss_rate: float
    ):
        self._shingle_words = shingle_words
        self._percent = percent
        self._ids = items["item_id"].combine_chunks()
        words = _split(items["text"])
        self._sets = words.shingle_sets(shingle_words)
        eligible_items = np.flatnonzero(words.counts >= shingle_words)
        widths = 1 << np.ceil(np.log2(np.diff(self._sets[1])[eligible_items])).astype(
            np.int64
        )
        self._partitions = [
            _Partition(
                width, eligible_items[widths == width], self._sets, percent, miss_rate
            )
            for width in np.unique(widths).tolist()
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the (item_id, containment) matches that meet the threshold for each text."""
        words = _split(texts)
        is_valid_start = words.fits(self._shingle_words)
        shingles = ngram_hashes(words.hashes(), self._shingle_words)[is_valid_start]
        offsets = filter_offsets(is_valid_start, words.bounds)

        matches = [np.zeros((3, 0), np.int64)]
        for partition in self._partitions:
            text_indices, buckets = _find_candidates(partition, shingles, offsets)
            for start, end in pairwise(run_offsets(text_indices)):
                text_idx = text_indices[start]
                items = partition.items_in(buckets[start:end])
                overlaps = self._count_held(
                    items, shingles[offsets[text_idx] : offsets[text_idx + 1]]
                )
                candidates = np.stack([np.full(len(items), text_idx), items, overlaps])
                matches.append(
                    candidates[:, 100 * overlaps >= self._percent * self._sizes(items)]
                )
        matches = np.concatenate(matches, axis=1)
        text_indices, items, overlaps = matches[:, np.argsort(matches[0])]
        list_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return build_struct_lists(
            list_offsets,
            item_id=self._ids.take(items),
            containment=overlaps / self._sizes(items),
        )

    def _sizes(self, items: np.ndarray) -> np.ndarray:
        offsets = self._sets[1]
        return offsets[items + 1] - offsets[items]

    def _count_held(self, items: np.ndarray, doc_shingles: np.ndarray) -> np.ndarray:
        """Count how many of each item's shingles occur anywhere in the document."""
        shingles, offsets = self._sets
        sizes = self._sizes(items)
        doc_shingles = np.sort(doc_shingles)
        item_shingles = shingles[concat_ranges(offsets[items], sizes)]
        is_present = (
            doc_shingles[
                np.searchsorted(doc_shingles, item_shingles) % len(doc_shingles)
            ]
            == item_shingles
        )
        return segment_sums(is_present, lengths_to_offsets(sizes))


class _Partition:
    """MinHash index of the `items` whose shingle count is in (`width` / 2, `width`]."""

    def __init__(
        self,
        width: int,
        items: np.ndarray,
        shingle_sets: tuple,
        percent: int,
        miss_rate: float,
    ):
        shingles, offsets = shingle_sets
        sizes = np.diff(offsets)[items]
        collision_prob = percent / 100 * sizes.min() / (sizes.min() + width)
        self.width = width
        self.functions = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))

        item_shingles = shingles[concat_ranges(offsets[items], sizes)].astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1]
        minhashes = [
            np.minimum.reduceat(item_shingles * multiplier, starts)
            for multiplier in _minhash_multipliers(self.functions)
        ]
        keys = (np.arange(self.functions)[:, None] << 32 | np.stack(minhashes)).ravel()
        order = np.argsort(keys)
        self._holders = np.tile(items, self.functions)[order]
        self._bounds = run_offsets(keys[order])
        self._keys = keys[order][self._bounds[:-1]]
        n_slots = min(
            1 << (_FILTER_SLOTS_PER_KEY * len(keys)).bit_length(), _MAX_FILTER_SLOTS
        )
        self._filter = np.zeros(n_slots, bool)
        self._filter[keys & n_slots - 1] = True

    def probe(self, hash_idx: int, minhashes: np.ndarray) -> np.ndarray:
        """Return the chunks that collide with an item under one hash function, and their buckets."""
        chunk_indices = np.flatnonzero(
            self._filter.take(minhashes & len(self._filter) - 1)
        )
        keys = minhashes[chunk_indices].astype(np.int64) | hash_idx << 32
        buckets = np.searchsorted(self._keys, keys) % len(self._keys)
        return np.stack([chunk_indices, buckets])[:, self._keys[buckets] == keys]

    def items_in(self, buckets: np.ndarray) -> np.ndarray:
        """Return the distinct items in the given buckets."""
        buckets = np.unique(buckets)
        starts = self._bounds[buckets]
        return np.unique(
            self._holders[concat_ranges(starts, self._bounds[buckets + 1] - starts)]
        )


def _find_candidates(
    partition: _Partition, shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and bucket of each chunk collision in the partition, sorted by text."""
    width = partition.width
    chunk_counts = (np.diff(offsets) + width - 1) // width
    text_indices = parent_indices(lengths_to_offsets(chunk_counts))
    # One column per chunk. Each text's last chunk is padded with its last shingle.
    positions = (
        offsets[text_indices]
        + width * concat_ranges(0, chunk_counts)
        + np.arange(width)[:, None]
    )
    chunks = shingles.astype(np.uint32)[
        np.minimum(positions, offsets[text_indices + 1] - 1)
    ]
    hits = [
        partition.probe(hash_idx, (chunks * multiplier).min(axis=0))
        for hash_idx, multiplier in enumerate(_minhash_multipliers(partition.functions))
    ]
    chunk_indices, buckets = np.concatenate(hits, axis=1)
    order = np.argsort(chunk_indices)
    return text_indices[chunk_indices[order]], buckets[order]


def _split(texts: pa.Array) -> Words:
    return Words(texts, fold_case=True, separators=_SEPARATORS)


def _minhash_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers. Each permutes the 32-bit hashes and so defines a MinHash function."""
    return mix64(np.arange(count)).astype(np.uint32) | 1
