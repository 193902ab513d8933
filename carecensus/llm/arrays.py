"""NumPy helpers for ragged data: many short sequences stored in one flat array.

``bounds`` always refers to the sequence offsets, with n + 1 entries for n sequences.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, salt: np.ndarray | int = 1) -> np.ndarray:
    """Hash unsigned 64-bit values. Each salt selects a different bijective hash function."""
    mixed = values + np.atleast_1d(salt).astype(np.uint64) * GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def to_exponential(hashes: np.ndarray) -> np.ndarray:
    """Convert 64-bit hashes to samples from the exponential distribution with mean 1."""
    return -np.log(((hashes >> 12).view(np.int64) + 0.5) * 2.0**-52)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of sequences with the given sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    bounds = offsets(sizes)
    indices = np.repeat(starts - bounds[:-1], sizes)
    indices += np.arange(bounds[-1])
    return indices


def count_per_segment(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values in each sequence."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and each element where any sorted key changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def covered_intervals(
    starts: np.ndarray, stops: np.ndarray, depth: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges covered by at least ``depth`` of the half-open intervals."""
    starts = np.sort(starts)[depth - 1 :]
    stops = np.sort(stops)[: len(starts)]
    starts, stops = starts[starts < stops], stops[starts < stops]
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > stops[:-1]
    return starts[is_start], stops[np.roll(is_start, -1)]


def unpack(values: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into a flat array and offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = values.buffers()
    bounds = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]].view(
        dtype
    )
    return flat, (bounds - bounds[0]) // flat.itemsize


def pack(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each sequence into one binary value. Inverse of :func:`unpack`."""
    offset_buffer = pa.array(bounds * flat.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(flat))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offset_buffer, data_buffer]
    )


def to_list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Inverse of :func:`to_list_array`. Null lists are treated as empty."""
    return lists.flatten(), offsets(lists.value_lengths().fill_null(0).to_numpy())
