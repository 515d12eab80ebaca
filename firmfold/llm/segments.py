"""Executor-side kernels that find and remove repeated windows. See `substrings` for the algorithm.

A span is a `start` and `end` word position in the text identified by `key`.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmfold.llm.arrays import (
    lengths_to_offsets,
    coverage_mask,
    find_true_runs,
    pack,
    concat_ranges,
    run_offsets,
    build_struct_lists,
    segment_sums,
    rebatch_by_key,
)
from firmfold.llm.lempel_ziv import ReferenceBlock
from firmfold.llm.panels import Counter
from firmfold.llm.words import Words, ngram_hashes


@dataclass(frozen=True)
class Segmenter:
    """Splits texts into segments by anchor (minimizer) to find and remove repeated windows.

    Windows have `window` words, anchors have `anchor_words` words, and reference blocks hold about
    `block_segments` segments.
    """

    window: int
    anchor_words: int
    block_segments: int

    def anchors(self, texts: pa.Array) -> np.ndarray:
        """Return the hashes of the n-grams that anchor at least one window, once per occurrence."""
        _, anchors, ngrams = self._window_anchors(Words(texts))
        max_anchors = _sliding_extremum(
            np.maximum, anchors[::-1], self._grams_per_window()
        )[::-1]
        return ngrams[ngrams == max_anchors]

    def segments(self, keys: pa.Array, texts: pa.Array, get_counts: Counter) -> dict:
        """Return segments with a repeated `anchor`, flagged `crowded` if it overflows one block."""
        words = Words(texts)
        max_run = self._grams_per_window()
        is_window_start, anchors, _ = self._window_anchors(words)
        runs = run_offsets(anchors, is_window_start, words.owners)
        run_starts, run_ends = runs[:-1], runs[1:]
        is_repeated = is_window_start[run_starts] & (
            get_counts(anchors[run_starts]) > 1
        )
        run_starts = run_starts[is_repeated]
        run_ends = run_ends[is_repeated]

        # Split runs whose anchor persists beyond its window, which only happens in periodic text.
        n_splits = (run_ends - run_starts + max_run - 1) // max_run
        starts = np.repeat(run_starts, n_splits) + max_run * concat_ranges(0, n_splits)
        ends = (
            np.minimum(starts + max_run, np.repeat(run_ends, n_splits))
            + self.window
            - 1
        )
        text_idx = words.owners[starts]
        data = words.data.tobytes()
        byte_ranges = zip(
            words.starts[starts].tolist(), words.ends[ends - 1].tolist(), strict=True
        )
        return {
            "key": keys.take(text_idx),
            "start": starts - words.bounds[text_idx],
            "end": ends - words.bounds[text_idx],
            "anchor": anchors[starts].view(np.int64),
            "crowded": get_counts(anchors[starts]) > self.block_segments,
            "text": pa.array(
                [data[start:end] for start, end in byte_ranges], pa.binary()
            ),
        }

    def parse_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the repeated spans in batches of segments, which must be sorted by anchor."""
        for block in rebatch_by_key(batches, "anchor", self.block_segments):
            words = Words(block["text"])
            is_repeated = ReferenceBlock(words).repeated_words(self.window)
            segment_idx, start, end = find_true_runs(is_repeated, words.bounds)
            offset = block["start"].to_numpy()[segment_idx]
            start = (offset + start).astype(np.int32)
            end = (offset + end).astype(np.int32)
            spans = pa.table(
                {"key": block["key"].take(segment_idx), "start": start, "end": end}
            )
            yield from spans.to_batches()

    def windows(self, texts: pa.Array) -> np.ndarray:
        """Return the hash of every window."""
        words = Words(texts)
        return ngram_hashes(words.hashes(), self.window)[words.fits(self.window)]

    def repeated_windows(
        self, keys: pa.Array, texts: pa.Array, get_counts: Counter
    ) -> dict:
        """Return the spans covered by windows that occur more than once."""
        words = Words(texts)
        starts = np.flatnonzero(words.fits(self.window))[
            get_counts(self.windows(texts)) > 1
        ]
        text_idx, start, end = find_true_runs(
            coverage_mask(len(words), starts, starts + self.window), words.bounds
        )
        return {"key": keys.take(text_idx), "start": start, "end": end}

    def cut_out(self, texts: pa.Array, spans: pa.Array) -> dict:
        """Remove `spans` from each text, ignoring any that cover fewer than `window` words."""
        words = Words(texts)
        text_idx = pc.list_parent_indices(spans).to_numpy()
        starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
        ends = np.minimum(ends, words.counts[text_idx])
        is_long = ends - starts >= self.window
        offsets = words.bounds[text_idx[is_long]]
        is_removed = coverage_mask(
            len(words), offsets + starts[is_long], offsets + ends[is_long]
        )

        text_idx, starts, ends = find_true_runs(is_removed, words.bounds)
        span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        newlines = words.text_bounds[1:] - 1
        byte_starts = words.starts[words.bounds[text_idx] + starts]
        next_word_starts = np.append(words.starts, len(words.data))[
            words.bounds[text_idx] + ends
        ]
        removed_sizes = np.minimum(next_word_starts, newlines[text_idx]) - byte_starts
        kept = np.delete(
            words.data, np.append(concat_ranges(byte_starts, removed_sizes), newlines)
        )
        kept_sizes = (
            np.diff(words.text_bounds) - 1 - segment_sums(removed_sizes, span_offsets)
        )
        return {
            "n_words": words.counts,
            "n_removed": segment_sums(ends - starts, span_offsets),
            "removed_spans": build_struct_lists(span_offsets, start=starts, end=ends),
            "kept_text": pack(kept, lengths_to_offsets(kept_sizes)).view(pa.string()),
        }

    def _window_anchors(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window-start mask, window anchor and n-gram hash at each word position."""
        ngrams = ngram_hashes(words.hashes(), self.anchor_words)
        mask = words.fits(self.window)
        return (
            mask,
            _sliding_extremum(np.minimum, ngrams, self._grams_per_window()) * mask,
            ngrams,
        )

    def _grams_per_window(self) -> int:
        return self.window - self.anchor_words + 1


def _sliding_extremum(reducer: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Return the forward rolling min or max over `width` values, with partial trailing windows."""
    result, current_width = values.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        result[:-step] = reducer(result[:-step], result[step:])
        current_width += step
    return result
