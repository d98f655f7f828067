"""NumPy helpers for processing a batch of texts or records within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

# Per-row overhead added to each text's size, so that slices of very short texts are also bounded.
ROW_BYTES = 128

_CACHED_VALUES = 1 << 15


def iter_batch_slices(texts: pa.Array, target_bytes: int = 1 << 18) -> Iterator[slice]:
    """Split a batch on row boundaries into slices of about ``target_bytes`` each."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(row_sizes) - row_sizes) // target_bytes)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null values and their boundary offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int
) -> np.ndarray:
    """Return the value for each query key, or ``default`` if missing. ``keys`` must be sorted."""
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def window_start_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Mark positions in concatenated strings where a window of ``width`` fits within one string."""
    window_counts = np.maximum(lengths - width + 1, 0)
    run_lengths = np.column_stack([window_counts, lengths - window_counts]).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), run_lengths)


def radix_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by several unsigned integer columns.

    NumPy's sort is many times faster than its argsort, so this radix sort packs each digit and its
    row index into one 64-bit key, using the widest digits that fit.
    """
    indices = np.arange(len(columns[0]), dtype=np.uint64)
    index_bits = len(indices).bit_length()
    order = None
    for digit in _iter_radix_digits(columns, 64 - index_bits) if index_bits else ():
        key = (digit if order is None else digit.take(order)) << index_bits
        key |= indices
        key.sort()
        key &= (1 << index_bits) - 1
        order = key.view(np.int64) if order is None else order.take(key.view(np.int64))
    return indices.view(np.int64) if order is None else order


def _iter_radix_digits(
    columns: Sequence[np.ndarray], width: int
) -> Iterator[np.ndarray]:
    """Yield radix digits, least significant first. Only the low ``width`` bits are valid."""
    digit, used_bits = 0, 0
    for column in reversed(columns):
        remainder = column.astype(np.uint64)
        remainder -= remainder.min()
        remaining_bits = int(remainder.max()).bit_length()
        while used_bits + remaining_bits >= width:
            yield digit | remainder << used_bits
            remainder >>= width - used_bits
            digit, used_bits, remaining_bits = (
                0,
                0,
                remaining_bits - (width - used_bits),
            )
        remainder <<= used_bits
        remainder |= digit
        digit = remainder
        used_bits = used_bits + remaining_bits
    if used_bits:
        yield digit


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix with full avalanche."""
    mixed = (values ^ values >> 30) * _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two 64-bit values into an order-dependent hash."""
    mixed = first * _GOLDEN
    mixed ^= mixed >> 32
    mixed *= _FIRST
    mixed += second
    return mixed


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def window_hashes(data: np.ndarray, width: int, rough: bool = False) -> np.ndarray:
    """Compute a 64-bit hash of the ``width``-byte window at each position, zero-padding the end.

    ``rough`` selects a faster polynomial hash, which can collide on highly regular strings.
    """
    lanes = _uint64_windows(np.concatenate([data, np.zeros(width, np.uint8)]))
    result = np.empty(len(data), np.uint64)
    for start in range(0, len(data), _CACHED_VALUES):
        output_chunk = result[start : start + _CACHED_VALUES]
        current_width = min(width, 8)
        hashes = lanes[
            start : start + len(output_chunk) + width - current_width
        ] << 8 * (8 - current_width)
        while current_width < width:
            step = min(current_width, width - current_width)
            if rough and current_width > 8:
                hashes = hashes[:-step] * (_GOLDEN + 2 * current_width) + hashes[step:]
            else:
                hashes = combine_hashes(hashes[:-step], hashes[step:])
                # Mix the sum too, or windows with two segments swapped could collide.
                hashes ^= hashes >> 29
                hashes *= _SECOND
            current_width += step
        output_chunk[:] = hashes
    return result


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each forward window of ``width`` values, truncated at the array's end."""
    minima = np.concatenate([values, np.repeat(values[-1:], width - 1)])
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the word count of each text."""
    data, offsets = flatten_bytes(texts)
    data = np.insert(data, offsets[1:], ord(" "))
    data |= (data - ord("A") < 26).view(np.uint8) << 5
    starts, stops = find_true_runs((data != ord(" ")) & (data - 9 > 4))
    word_counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))

    lane_counts = (stops - starts + 7) >> 3
    lane_starts = np.repeat(starts, lane_counts) + 8 * concat_ranges(lane_counts)
    remaining_bytes = (np.repeat(stops, lane_counts) - lane_starts).view(np.uint64)
    lanes = _uint64_windows(data)[lane_starts] << 8 * (
        8 - np.minimum(remaining_bytes, 8)
    )
    prefix_sums = np.cumsum(mix64(combine_hashes(remaining_bytes, lanes)))[
        np.cumsum(lane_counts) - 1
    ]
    return np.diff(prefix_sums, prepend=np.uint64(0)), word_counts
