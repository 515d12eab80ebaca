"""NumPy and Arrow helpers used inside Spark tasks.

Variable-length lists are stored as a flat `values` array and an `offsets` array, where list
`i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed, collision-free 64-bit hashes using SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, tail_counts)
    offset = 8 * concat_ranges(1, tail_counts)
    tails = (
        blocks[starts[span] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tails ^ mix64(offset)), lengths_to_offsets(tail_counts)[:-1]
    )
    return mix64(hashes + lengths.astype(np.uint64))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers; an empty list sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def filter_offsets(keep_mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Recompute list offsets after filtering the values by `keep_mask`."""
    return np.searchsorted(np.flatnonzero(keep_mask), offsets)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `lengths[i]` consecutive integers starting at `starts[i]`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def totals_by_value(
    values: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Group by value and return each element's group count, or its group's sum of `weights`."""
    order = np.argsort(values)
    group_offsets = run_offsets(values[order])
    counts = np.diff(group_offsets)
    group_totals = (
        counts if weights is None else segment_sums(weights[order], group_offsets)
    )
    totals = np.empty(len(values), np.int64)
    totals[order] = np.repeat(group_totals, counts)
    return totals


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas)[:size] > 0


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the list index and list-relative start and end of each maximal run of true values."""
    parents = parent_indices(offsets)
    boundaries = run_offsets(mask, parents)
    is_true_run = mask[boundaries[:-1]]
    starts = boundaries[:-1][is_true_run]
    ends = boundaries[1:][is_true_run]
    run_parents = parents[starts]
    return run_parents, starts - offsets[run_parents], ends - offsets[run_parents]


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list into a binary value, which Spark transfers far faster than a numeric array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    array: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array without nulls into flat values and offsets."""
    array = array.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def build_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build an Arrow list-of-structs array from flat field arrays."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def slices_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a string array into slices of about `target_bytes`, without splitting any string."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(starts // target_bytes))
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by `key` into tables of about `rows` rows, keeping key groups intact."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for offset in range(0, len(batch), rows):
            chunk = batch.slice(offset, rows)
            last_group_start = pc.index(chunk[key], chunk[key][-1]).as_py()
            if last_group_start or (
                buffered and buffered[-1][key][-1] != chunk[key][0]
            ):
                yield pa.Table.from_batches(
                    [*buffered, chunk[:last_group_start]]
                ).combine_chunks()
                buffered = []
            buffered.append(chunk[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
