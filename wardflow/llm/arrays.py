"""NumPy helpers for ragged arrays, stored as a flat array of values and an array of segment offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers. Every input bit affects every output bit."""
    bits = values + GOLDEN_GAMMA
    bits ^= bits >> np.uint64(30)
    bits *= _FIRST
    bits ^= bits >> np.uint64(27)
    bits *= _SECOND
    bits ^= bits >> np.uint64(31)
    return bits


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    is_nonempty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(is_nonempty), dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    num_rows = len(columns[0])
    is_boundary = np.zeros(num_rows + 1, bool)
    is_boundary[[0, num_rows]] = True
    for column in columns:
        is_boundary[1:num_rows] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def count_in_segments(keys: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
    """Count the occurrences of each 64-bit hash in ``keys`` within its own segment."""
    salted_keys = keys + segment_ids.astype(np.uint64) * GOLDEN_GAMMA
    sort_indices = np.argsort(salted_keys)
    run_lengths = np.diff(run_offsets(salted_keys[sort_indices]))
    counts = np.empty(len(keys), np.int64)
    counts[sort_indices] = np.repeat(run_lengths, run_lengths)
    return counts


def unpack_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, without copying the bytes."""
    binary_array = strings.cast(pa.large_binary())
    if not len(binary_array):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of an Arrow string array."""
    data, offsets = unpack_bytes(strings)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(
        segment_sums(is_utf8_start_byte(data), offsets)
    )


def is_utf8_start_byte(utf8: np.ndarray) -> np.ndarray:
    return utf8 & 0xC0 != 0x80


def unpack_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array. A null list becomes an empty segment."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concatenate_lists(
    lists: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists selected by each segment of ``indices``."""
    selected = lists.take(indices)
    return to_list_array(selected.flatten(), selected.offsets.to_numpy()[offsets])


def append_to_each(lists: pa.Array, value: int) -> pa.ListArray:
    values, offsets = unpack_lists(lists)
    return to_list_array(
        np.insert(values, offsets[1:], value), offsets + np.arange(len(offsets))
    )


def find_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric boolean adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for start in np.flatnonzero(unvisited):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
