"""Extract words and word n-grams from the UTF-8 bytes of a batch of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from firmfold.llm.arrays import (
    GOLDEN_GAMMA,
    filter_offsets,
    coverage_mask,
    hash_spans,
    mix64,
    parent_indices,
    run_offsets,
    totals_by_value,
    unpack,
)

WHITE_SPACE = b" \t\n\v\f\r"


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry translation table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in `byte_set`."""
    return translate(data, bytes(byte in byte_set for byte in range(256))).view(bool)


class Words:
    """The words in a batch of non-null texts, defined as maximal runs without `separators`.

    `data` holds the bytes of all texts, each followed by a newline, and `text_bounds` holds their
    offsets. Word `i` is `data[starts[i]:ends[i]]` and belongs to text `owners[i]`. `bounds` and
    `counts` are the per-text word offsets and word counts. `fold_case` lowercases ASCII letters.
    """

    def __init__(
        self,
        texts: pa.Array,
        *,
        fold_case: bool = False,
        separators: bytes = WHITE_SPACE
    ):
        data, offsets = unpack(texts, np.uint8)
        data = np.insert(data, offsets[1:], ord("\n"))
        self.data = translate(data, bytes(range(256)).lower()) if fold_case else data
        self.text_bounds = offsets + np.arange(len(offsets))
        boundaries = np.flatnonzero(
            np.diff(is_in_byte_set(data, separators), prepend=True)
        )
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.owners = parent_indices(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def fits(self, n: int) -> np.ndarray:
        """Return a mask of the words that start a complete n-gram within their text."""
        return self.bounds[1:][self.owners] - np.arange(len(self)) >= n

    def in_repeated_window(self, hashes: np.ndarray, n: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that repeats within their text."""
        starts = np.flatnonzero(self.fits(n))
        ngram_keys = ngram_hashes(hashes, n)[starts] + self.owners[starts].astype(
            np.uint64
        )
        repeated_starts = starts[totals_by_value(ngram_keys) > 1]
        return coverage_mask(len(self), repeated_starts, repeated_starts + n)

    def shingle_sets(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes of each text's distinct `n`-word shingles, and their offsets.

        A text with fewer than `n` words yields one shingle of all its words, or none if it has
        no words.
        """
        hashes, is_start = self.hashes(), self.fits(n)
        shingles = ngram_hashes(hashes, n)
        for count in range(1, n):
            starts = self.bounds[:-1][self.counts == count]
            sequences = hashes[(starts[:, None] + np.arange(count)).ravel()]
            shingles[starts], is_start[starts] = (
                ngram_hashes(sequences, count)[::count],
                True,
            )
        shingles = shingles[is_start]
        offsets = filter_offsets(is_start, self.bounds)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_indices = run_offsets(shingles, self.owners[is_start])[:-1]
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word. Valid only where `n` words remain in the text."""
    ngrams = hashes.copy()
    for step in range(1, n):
        ngrams *= GOLDEN_GAMMA
        ngrams[:-step] += hashes[step:]
    return mix64(ngrams)
