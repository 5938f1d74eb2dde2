"""Utilities for ragged arrays stored as flat values plus offsets, matching Arrow's layout."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# The multipliers of the SplitMix64 finalizer (Steele, Lea and Flood, 2014).
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# The odd bases of two independent rolling hashes.
ROLLING_BASES = 0xD6E8FEB86659FD93, 0xA0761D6478BD642B


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_to_offsets(row_indices: np.ndarray, n_rows: int) -> np.ndarray:
    """Convert sorted per-element row indices to row offsets."""
    return lengths_to_offsets(np.bincount(row_indices, minlength=n_rows))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Return the sum of each row, or 0 for empty rows."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def distinct_per_row(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each row's sorted distinct values, their counts and the new offsets. Sorts in place."""
    sort_kind = "stable" if values.itemsize <= 2 else None
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort(kind=sort_kind)
    is_start = run_start_mask(values)
    is_start[offsets[offsets < len(values)]] = True
    starts = np.flatnonzero(is_start)
    return (
        values[starts],
        np.diff(starts, append=len(values)),
        np.searchsorted(starts, offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, length: int, base: int
) -> np.ndarray:
    """Return polynomial hashes, modulo 2 ** 64, of the windows of `length` values at `starts`."""
    factors = base, pow(base, -1, 2**64)
    powers, inverse_powers = (
        np.cumprod(np.full(len(values), factor, np.uint64)) for factor in factors
    )
    prefix_sums = np.insert(np.cumsum(values * powers), 0, 0)
    return mix64(
        (prefix_sums[starts + length] - prefix_sums[starts]) * inverse_powers[starts]
    )


def sliding_minima(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of each sliding window of `length` values."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string, stable across machines."""
    digests = map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64, len(strings))


def flatten_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a binary array, which must not contain nulls."""
    _, offsets, data = strings.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(strings.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, strings.offset + len(strings) + 1)[
        strings.offset :
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def flatten_list_array(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, treating null lists as empty."""
    return rows.flatten().to_numpy(), lengths_to_offsets(
        rows.value_lengths().fill_null(0).to_numpy()
    )


def binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one byte string per row of values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
