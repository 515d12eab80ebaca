"""Executor-side block multiplication of a sparse incidence matrix.

The input is sorted by `tile` and has one row per matrix row and tile. Each row holds `is_left` and
`is_right` flags for its side of the product, its set `size`, and its packed `columns`. In a
diagonal tile, every row is on both sides.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from firmfold.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    unpack,
    rebatch_by_key,
)

# Builds output rows from tile rows and their links (left indices, right indices, overlaps).
Summary = Callable[[pa.Table, np.ndarray], pa.Table]

_COLUMNS_PER_CHUNK = 2048
_ROWS_PER_BATCH = 512


def multiply_tiles(
    percent: int, summary: Summary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply `summary` to the row pairs whose Jaccard similarity meets the `percent` threshold."""
    for rows in rebatch_by_key(batches, "tile", _ROWS_PER_BATCH):
        cols, offsets = unpack(rows["columns"], np.int64)
        is_left = rows["is_left"].to_numpy()
        is_right = rows["is_right"].to_numpy()
        sizes, links = rows["size"].to_numpy(), []
        for start, end in pairwise(run_offsets(rows["tile"].to_numpy())):
            left = np.flatnonzero(is_left[start:end])
            right = np.flatnonzero(is_right[start:end])
            entries = (
                parent_indices(offsets[start : end + 1]),
                cols[offsets[start] : offsets[end]],
            )
            overlaps = _count_overlaps(*entries, left, right)
            left, right = left + start, right + start
            is_match = (100 + percent) * overlaps >= percent * (
                sizes[left, None] + sizes[right]
            )
            if is_left[start] and is_right[start]:
                is_match &= left[:, None] < right
            left_idx, right_idx = np.nonzero(is_match)
            links.append(
                np.stack(
                    [left[left_idx], right[right_idx], overlaps[left_idx, right_idx]]
                )
            )
        yield from summary(rows, np.concatenate(links, axis=1)).to_batches()


def as_pairs(rows: pa.Table, links: np.ndarray) -> pa.Table:
    """Return one row per link, with keys `a` and `b`, their `overlap` and `jaccard` similarity."""
    left, right, overlap = links
    sizes, keys = rows["size"].to_numpy(), rows["key"]
    metrics = {
        "overlap": overlap,
        "jaccard": overlap / (sizes[left] + sizes[right] - overlap),
    }
    return pa.table({"a": keys.take(left), "b": keys.take(right)} | metrics)


def as_forest(rows: pa.Table, links: np.ndarray) -> pa.Table:
    """Reduce the links to a forest with the same connected components.

    Each row emits at most one edge, from its own key `a` to its root's key `b`.
    """
    parent = np.arange(len(rows))
    while ((roots := parent[links[:2]])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    edges = pa.table({"a": rows["key"], "b": rows["key"].take(parent)})
    return edges.filter(parent != np.arange(len(rows)))


def as_counts(rows: pa.Table, links: np.ndarray) -> pa.Table:
    """Return each linked row's `key`, with the sum of its neighbours' `copies` as `links`."""
    degrees = np.zeros(len(rows), np.int64)
    np.add.at(
        degrees, links[:2].ravel(), rows["copies"].to_numpy()[links[1::-1].ravel()]
    )
    return pa.table({"key": rows["key"], "links": degrees}).filter(degrees > 0)


def _count_overlaps(
    rows: np.ndarray, cols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute dot products between a sparse matrix's `left` and `right` rows, in column chunks."""
    order = np.argsort(cols)
    col_nnz = np.diff(run_offsets(cols[order]))
    n_rows = rows[-1] + 1
    rows = rows[order][np.repeat(col_nnz > 1, col_nnz)]
    offsets = lengths_to_offsets(col_nnz[col_nnz > 1])
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for chunk_start in range(0, len(offsets) - 1, _COLUMNS_PER_CHUNK):
        chunk_offsets = offsets[chunk_start : chunk_start + _COLUMNS_PER_CHUNK + 1]
        dense_chunk = np.zeros((n_rows, len(chunk_offsets) - 1), np.float32)
        dense_chunk[
            rows[chunk_offsets[0] : chunk_offsets[-1]], parent_indices(chunk_offsets)
        ] = 1
        overlaps += (dense_chunk[left] @ dense_chunk[right].T).astype(np.int64)
    return overlaps
