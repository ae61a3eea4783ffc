"""NumPy helpers for ragged arrays: many short lists stored in one flat array.

The lists are delimited by an offsets array, `bounds`: list i is `values[bounds[i]:bounds[i + 1]]`.
"""

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to bounds."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal rows."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def list_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def list_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list of integers, returning 0 for an empty list."""
    return np.diff(lengths_to_bounds(values)[bounds])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def argsort_by_group(group_ids: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative group ids. Downcasting lets NumPy sort small ids in linear time."""
    return np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each list as one binary value, which Spark transfers much faster than array elements."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, offsets, pa.py_buffer(values.view(np.uint8))],
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and bounds of a binary or string column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Like `to_binary`, but encode non-negative integers as varints (7 bits per byte) to keep small values compact."""
    values = values.astype(np.min_scalar_type(values.max(initial=0)))
    shifts = range(0, max(int(values.max(initial=0)).bit_length(), 1), 7)
    encoded = np.empty((len(values), len(shifts)), np.uint8)
    byte_mask = np.ones(encoded.shape, bool)
    widths = np.ones(len(values), np.uint8)
    for i, shift in enumerate(shifts[:-1]):
        has_more = values >> shift > 127
        encoded[:, i] = (values >> shift).astype(np.uint8) | (
            has_more.view(np.uint8) << 7
        )
        byte_mask[:, i + 1] = has_more
        widths += has_more
    encoded[:, -1] = values >> shifts[-1]
    return to_binary(
        np.compress(byte_mask.ravel(), encoded.ravel()),
        lengths_to_bounds(widths)[bounds],
    )


def from_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `to_varints` into values and bounds."""
    data, byte_bounds = from_binary(column, np.uint8)
    last_byte_positions = np.flatnonzero(data < 128)
    values = data[last_byte_positions].astype(np.int64)
    # The backward scan stops at each value's first byte: the preceding byte ends a value (wrapping around to the
    # final one at index 0), so it is below 128.
    pending = np.flatnonzero(data[last_byte_positions - 1] > 127)
    positions = last_byte_positions[pending] - 1
    while len(pending):
        values[pending] = (values[pending] << 7) | (data[positions] & 127)
        remaining = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return values, np.searchsorted(last_byte_positions, byte_bounds)


def pack_columns(columns: list[np.ndarray], bounds: np.ndarray) -> pa.Array:
    """Varint-encode lists of rows in row-major order."""
    return to_varints(np.column_stack(columns).ravel(), bounds * len(columns))


def unpack_columns(
    packed: pa.Array | pa.ChunkedArray, n_columns: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode the output of `pack_columns` into `n_columns` columns and their bounds."""
    values, bounds = from_varints(packed)
    return list(values.reshape(-1, n_columns).T), bounds // n_columns
