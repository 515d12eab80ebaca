"""Relative Lempel-Ziv parsing of word sequences against an indexed reference block."""

import numpy as np

from firmfold.llm.arrays import (
    coverage_mask,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from firmfold.llm.words import Words


class ReferenceBlock:
    """Word-level suffix array over a batch of texts, built by prefix doubling (Manber and Myers, 1993).

    Each text ends with a unique sentinel so that matches cannot cross text boundaries.
    """

    def __init__(self, words: Words):
        self._size = len(words) + len(words.counts)
        self._word_positions = np.arange(len(words)) + words.owners
        self._starts = words.bounds[:-1] + np.arange(len(words.counts))
        self._ends = self._starts + words.counts

        keys = mix64(np.arange(self._size))
        keys[self._word_positions] = words.hashes()
        # Level k ranks all suffixes by their first 2^k symbols.
        self._levels: list[np.ndarray] = []
        while True:
            self._suffixes = np.argsort(keys)
            runs = run_offsets(keys[self._suffixes])
            ranks = np.empty(self._size, np.int32)
            ranks[self._suffixes] = parent_indices(runs)
            shifted_ranks = np.roll(ranks, -(1 << len(self._levels)))
            self._levels.append(ranks)
            if len(runs) > self._size:
                break
            keys = ranks.astype(np.int64) * self._size + shifted_ranks

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match elsewhere in the block."""
        suffix_ranks = self._levels[-1][positions]
        neighbours = self._suffixes[
            np.stack([suffix_ranks - 1, (suffix_ranks + 1) % self._size])
        ]
        lengths = np.zeros_like(neighbours)
        for level, ranks in reversed(list(enumerate(self._levels[:-1]))):
            lengths += (ranks[positions + lengths] == ranks[neighbours + lengths]) * (
                1 << level
            )
        return lengths.max(axis=0)

    def repeated_words(self, window: int) -> np.ndarray:
        """Return a mask of the words in spans of at least `window` words that repeat in the block.

        All texts are parsed in lockstep against the block, excluding self-matches. The greedy parse
        takes the longest factor and resumes after it. This can split a repeated span, so windows
        that cross a factor boundary are also checked.
        """
        spans = []
        cursor = self._starts
        stop = self._ends - window + 1
        while (active := cursor < stop).any():
            cursor, stop = cursor[active], stop[active]
            factor_end = cursor + self.longest_match(cursor)
            boundary = np.maximum(factor_end, cursor + 1)
            first_start = np.maximum(cursor + 1, boundary - window + 1)
            crossing_starts = concat_ranges(
                first_start, np.maximum(np.minimum(boundary, stop) - first_start, 0)
            )
            spans += [
                (cursor, factor_end),
                (
                    crossing_starts,
                    crossing_starts + self.longest_match(crossing_starts),
                ),
            ]
            cursor = boundary
        starts, ends = np.concatenate([np.zeros((2, 0), np.int64), *spans], axis=1)
        is_long_enough = ends - starts >= window
        return coverage_mask(self._size, starts[is_long_enough], ends[is_long_enough])[
            self._word_positions
        ]
