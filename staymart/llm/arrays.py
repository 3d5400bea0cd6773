"""Helpers for task-local ragged arrays, stored as flat values plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text that a task processes at a time. A single long document can exceed it.
CHUNK_BYTES = 4 * 1024 * 1024
# Maximum rows per chunk, so that a row index within a chunk fits in a 16-bit integer.
CHUNK_ROWS = 2**15 - 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_lists(list_array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating nulls as empty rows."""
    lengths = pc.list_value_length(list_array).fill_null(0)
    return np.asarray(pc.list_flatten(list_array)), lengths_to_offsets(
        np.asarray(lengths)
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary array containing each row's raw bytes."""
    buffers = [
        (offsets * values.itemsize).astype(np.int32),
        np.ascontiguousarray(values),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def from_binary(
    array: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow binary or string array that has no nulls."""
    if len(array) == 0:
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    array = array.cast(pa.large_binary())
    _, byte_offsets, data = array.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(array) + 1, 8 * array.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def chunk_slices(array: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of a binary or string array, each about ``chunk_bytes`` in size."""
    starts = lengths_to_offsets(np.asarray(pc.binary_length(array).fill_null(0)))[:-1]
    bounds = run_offsets(
        starts // chunk_bytes, np.arange(len(array)) // CHUNK_ROWS
    ).tolist()
    return map(slice, bounds, bounds[1:])
