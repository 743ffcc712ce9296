"""Helpers for converting between Arrow and NumPy arrays in a task without creating per-value Python objects."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are roughly 30 times the size of the input text.
BLOCK_BYTES = 3 * 1024**2


def blocks(values: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `BLOCK_BYTES` each for a string or binary column. Values are never split."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    num_blocks = max(1, round(offsets[-1] / BLOCK_BYTES))
    starts = run_starts(offsets[:-1] * num_blocks // (offsets[-1] + 1)).tolist()
    for start, stop in zip(starts, [*starts[1:], len(values)]):
        # Arrow's allocator otherwise retains freed memory for the worker's lifetime, making it unavailable to NumPy.
        pa.default_memory_pool().release_unused()
        yield slice(start, stop)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `BLOCK_BYTES` of data in `column`."""
    return (
        batch[row_slice] for batch in batches for row_slice in blocks(batch[column])
    )


def unpack(
    values: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a flat array and row offsets. Nulls are treated as empty values."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return data, (offsets - offsets[0]) // data.itemsize


def pack(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from a flat array and row offsets. This is the inverse of `unpack`."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that can hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    shifted = np.empty_like(mixed)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= np.right_shift(mixed, shift, out=shifted)
        mixed *= np.uint64(multiplier)
    mixed ^= np.right_shift(mixed, 31, out=shifted)
    return mixed


def mix_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each hash in `first` with the corresponding value in `second`. Argument order matters."""
    return mix64(first * np.uint64(0xD6E8FEB86659FD93) + second)
