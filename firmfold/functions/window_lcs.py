"""Sliding-window LCS, the only step of the similarity score with no native Spark expression.

For a batch of string pairs, find the longest common subsequence between the shorter string and
any equal-length window of the other. Seaweed combing (Tiskin, "Semi-local string comparison",
2008) computes this for all windows in one pass over the alignment grid. The pass is vectorized
along the grid's anti-diagonals and across pairs of similar lengths.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Batch size, measured in characters of the longer strings. This limits memory usage and keeps
# the working arrays in the CPU cache.
_CHUNK_CHARACTERS = 2**17


def window_scores(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return 100 * max window LCS / shorter length, rounded half up; 0 for null or empty input."""
    encoded = pa.concat_arrays([left, right]).fill_null("").dictionary_encode()
    texts = encoded.dictionary
    ids = encoded.indices.to_numpy().reshape(2, -1).astype(np.int64)
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)

    # Deduplicate pairs before scoring, since categories and regions repeat often.
    short_ids, long_ids = np.where(lengths[ids[0]] <= lengths[ids[1]], ids, ids[::-1])
    pair_keys, inverse_indices = np.unique(
        short_ids * len(texts) + long_ids, return_inverse=True
    )
    short_ids, long_ids = np.divmod(pair_keys, len(texts))

    window = lengths[short_ids]
    lcs_lengths = np.where(short_ids == long_ids, window, 0)
    pending = np.flatnonzero((short_ids != long_ids) & (window > 0))
    for batch in _batch_by_shape(pending, window, lengths[long_ids]):
        grid = _encode_code_points(texts, short_ids[batch], 0), _encode_code_points(
            texts, long_ids[batch], 1
        )
        lcs_lengths[batch] = _max_window_lcs(_comb_seaweeds(*grid), window[batch])
    scores = (200 * lcs_lengths + window) // np.maximum(2 * window, 1)
    return pa.array(scores[inverse_indices], pa.int32())


def _batch_by_shape(
    pair_ids: np.ndarray, heights: np.ndarray, widths: np.ndarray
) -> Iterator[np.ndarray]:
    """Batch pairs by their lengths, rounded up to powers of two, to minimize padding."""
    log_height, log_width = np.ceil(
        np.log2(np.maximum([heights[pair_ids], widths[pair_ids]], 16))
    )
    shape_keys = log_height * 64 + log_width
    for shape_key in np.unique(shape_keys):
        bucket = pair_ids[shape_keys == shape_key]
        bucket = bucket[np.argsort(widths[bucket])]
        batch_size = max(_CHUNK_CHARACTERS // widths[bucket[-1]], 1)
        yield from np.split(bucket, range(batch_size, len(bucket), batch_size))


def _encode_code_points(
    texts: pa.Array, text_ids: np.ndarray, pad_value: int
) -> np.ndarray:
    """Encode each selected text as a column. Pad values differ by side so they never match."""
    encoded = pa.array(text_ids).dictionary_encode()
    padded = texts.take(encoded.dictionary).to_numpy(zero_copy_only=False).astype(str)
    codes = np.maximum(padded.view(np.uint32).reshape(len(padded), -1), pad_value)
    return codes.astype(np.min_scalar_type(codes.max())).T.take(
        encoded.indices.to_numpy(), axis=1
    )


def _comb_seaweeds(short_codes: np.ndarray, long_codes: np.ndarray) -> np.ndarray:
    """Return the origin of the seaweed exiting each grid column; negative means the left edge.

    Two seaweeds (paths through the grid) meet in each cell. They turn if the cell's characters
    match or if they have already crossed; otherwise they cross.
    """
    height, width = len(short_codes), len(long_codes)
    labels = np.arange(height + width, dtype=np.min_scalar_type(height + width))
    seaweeds = np.repeat(labels[:, None], short_codes.shape[1], axis=1)
    by_row = seaweeds[:height]
    by_col = seaweeds[height:]
    short_reversed = short_codes[::-1].copy()
    for diagonal in range(height + width - 1):
        start = max(0, diagonal - height + 1)
        end = min(width, diagonal + 1)
        rows = slice(start + height - 1 - diagonal, end + height - 1 - diagonal)
        horizontal = by_row[rows]
        vertical = by_col[start:end]
        swap_mask = horizontal ^ vertical
        vertical *= (short_reversed[rows] != long_codes[start:end]).view(np.uint8)
        np.maximum(vertical, horizontal, out=vertical)
        np.bitwise_xor(swap_mask, vertical, out=horizontal)
    return by_col.astype(np.min_scalar_type(-2 * (height + width))) - height


def _max_window_lcs(origins: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Return the maximum LCS length over all windows for each pair.

    A column counts towards a window's LCS if its seaweed originates before the window. Each shift
    therefore drops the window's first column and adds the columns that start counting there.
    """
    (width, n_pairs), dtype = origins.shape, origins.dtype
    columns = np.arange(width, dtype=dtype)[:, None]
    first_window = np.maximum(
        np.maximum(origins, columns - window.astype(dtype)) + 1, 0
    )
    bins = np.multiply(first_window, n_pairs, dtype=np.intp)
    bins += np.arange(n_pairs)
    gains = np.bincount(bins.ravel(), minlength=(width + 1) * n_pairs).reshape(
        width + 1, n_pairs
    )
    current_lcs = max_lcs = gains[0]
    for gain in gains[1 : width - window.min() + 1]:
        current_lcs = current_lcs + gain - 1
        max_lcs = np.maximum(max_lcs, current_lcs)
    return max_lcs
