"""Vectorized conversions between Arrow batches and flat NumPy arrays within a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_binary(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten binary values into a ``dtype`` array and boundary offsets. Nulls are not allowed."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    items = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return items, (bounds - bounds[0]) // items.itemsize


def binary(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``items`` at ``bounds`` into an Arrow binary array. Inverse of ``flatten_binary``."""
    offsets = np.asarray(bounds, np.int64) * items.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ravel(items).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def chunk_slices(values: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Split binary values into consecutive slices of at most ``chunk_bytes`` plus one value."""
    bounds = flatten_binary(values)[1]
    return (
        slice(*pair)
        for pair in pairwise(run_bounds(bounds[:-1] // chunk_bytes).tolist())
    )


def bounds_from_sizes(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, stops, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of unsigned 64-bit integers."""
    hashes = left * _ODD_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    hashes += right
    hashes *= _ODD_MULTIPLIER
    return hashes


def pack_by_key(
    name: str, shuffle_keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per run of equal keys, with one binary value per column.

    Shuffling packed rows is much cheaper than shuffling each small entry as its own row.
    """
    bounds = run_bounds(shuffle_keys)
    packed = {column: binary(items, bounds) for column, items in columns.items()}
    return pa.record_batch({name: shuffle_keys[bounds[:-1]].astype(np.int64), **packed})
