"""NumPy helpers for ragged arrays: many short sequences concatenated in one flat array."""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_sequence_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def split_into_chunks(rows: np.ndarray, chunk_size: int = 5000) -> list[np.ndarray]:
    """Split into views of at most ``chunk_size`` rows, to keep temporary arrays small."""
    return np.split(rows, range(chunk_size, len(rows), chunk_size))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_starts(values)]


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys in ascending order, followed by each column's per-key sums."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], *(np.add.reduceat(column[order], starts) for column in columns)


def row_keys(columns: np.ndarray) -> np.ndarray:
    """Encode each row of 64-bit columns as one sort key that preserves unsigned lexicographic order."""
    keys = np.zeros(columns.shape[1], np.int64)
    for column in columns:
        column, is_wide = column.copy(), column >> 24 != 0
        ranks = np.unique(column[is_wide].view(np.uint64), return_inverse=True)[1]
        column[is_wide] = 0
        column[is_wide] = column.max(initial=0) + 1 + ranks
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >> 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    return keys


def sum_by_row(columns: np.ndarray, width: int) -> np.ndarray:
    """Group by the first ``width`` columns and sum the rest. Groups are returned in ``row_keys`` order."""
    keys = row_keys(columns[:width]) if width > 1 else columns[0].view(np.uint64)
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    sums = np.add.reduceat(columns[width:].take(order, axis=1), starts, axis=1)
    return np.vstack([columns[:width].take(order[starts], axis=1), sums])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array holding the raw bytes of each sequence."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    array: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a string or binary array without nulls. Inverse of ``to_binary``."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
