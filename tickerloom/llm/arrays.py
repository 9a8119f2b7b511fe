"""NumPy and Arrow helpers for ragged arrays, stored as flat values and segment offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that split `values` into runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_segment_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive segments with at most `max_size` values in total.

    A segment longer than `max_size` gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        end = int(np.searchsorted(offsets, int(offsets[start]) + max_size, "right")) - 1
        yield slice(start, start := max(end, start + 1))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array.

    NULL lists are treated as empty, and NULL elements become -1.
    """
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return (
        values.fill_null(-1) if values.null_count else values
    ).to_numpy(), lengths_to_offsets(lengths)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array as a zero-copy view of `data`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must have no NULLs."""
    is_large = pa.types.is_large_string(strings.type) or pa.types.is_large_binary(
        strings.type
    )
    _, offsets_buffer, data = strings.buffers()
    end = strings.offset + len(strings) + 1
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large else np.int32, end)[
        strings.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
