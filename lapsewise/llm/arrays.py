"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MB = 1 << 20


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(np.asarray(sizes, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the last run's end index."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def find_sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search the sorted ``keys`` for each value, returning indices and a match mask."""
    if not len(keys):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return indices, keys[indices] == values


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def even_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of similar total size. Only a slice's last item can push it over ``limit``."""
    offsets = sizes_to_offsets(sizes)
    step = offsets[-1] // (offsets[-1] // limit + 1) + 1
    for start, stop in pairwise(run_bounds(offsets[:-1] // step).tolist()):
        yield slice(start, stop)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches while their combined size fits in ``max_bytes``."""
    buffer, buffered_bytes = [], 0

    def flush() -> pa.RecordBatch:
        combined = buffer[0] if len(buffer) == 1 else pa.concat_batches(buffer)
        buffer.clear()
        return combined

    for batch in batches:
        if buffer and buffered_bytes + batch.nbytes > max_bytes:
            yield flush()
            buffered_bytes = 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield flush()


def bounded_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``target_bytes`` of ``column`` each, to bound task memory usage."""
    for batch in _coalesce_batches(batches, target_bytes):
        # Trim the C heap, which retains memory freed by NumPy and the tokenizer.
        pa.system_memory_pool().release_unused()
        for row_slice in even_slices(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]
            # Arrow would retain freed memory, and Spark reuses the worker for other kinds of task.
            pa.default_memory_pool().release_unused()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the bytes of each ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(
    values: np.ndarray | pa.Array, offsets: Sequence[int] | np.ndarray
) -> pa.Array:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
