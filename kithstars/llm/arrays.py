"""NumPy and Arrow helpers for batches of variable-length values."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each item's start offset in a concatenated buffer, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and positions."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that each cost at most ``budget`` or contain a single item."""
    cum_costs, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(cum_costs, cum_costs[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_values(values: pa.Array) -> list:
    """Convert strings or bytes to Python objects, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()
