"""NumPy and Arrow helpers for code that runs in Python workers."""

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine hashes and integers element-wise into new hashes."""
    return mix64(hashes + values.astype(np.uint64) * GOLDEN_GAMMA)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of non-negative integers.

    NumPy sorts values several times faster than indices, so each index is packed below the leading
    bits of its key. This yields a nearly sorted array, which a merge sort finishes in one pass.
    """
    keys = keys.astype(np.uint64, copy=False)
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys << np.uint64(64 - int(keys.max(initial=1)).bit_length()) & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    presorted = keys[order]
    return (
        order[np.argsort(presorted, kind="stable")]
        if (presorted[1:] < presorted[:-1]).any()
        else order
    )


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and the count of each distinct key, sorted by key."""
    order = stable_argsort(keys)
    starts, counts = runs(keys[order])
    return order[starts], counts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the runs of true values as `start`/`end` spans within each segment of `offsets`."""
    positions = np.flatnonzero(mask)
    segment_ids = np.searchsorted(offsets, positions, "right") - 1
    run_starts, lengths = runs(positions - np.arange(len(positions)) + segment_ids)
    starts = positions[run_starts] - offsets[segment_ids[run_starts]]
    spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])
    return group_into_lists(segment_ids[run_starts], spans, len(offsets) - 1)


def group_into_lists(
    list_indices: np.ndarray, values: pa.Array | np.ndarray, n_lists: int
) -> pa.Array:
    """Group values into lists by `list_indices`, which must be sorted in ascending order."""
    offsets = np.searchsorted(list_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a record batch or table column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def get_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column, treating nulls as empty."""
    values = to_contiguous_array(column).cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a `pa.string()` or `pa.binary()` array; the inverse of `get_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, n_vertices: int
) -> np.ndarray:
    """Return the smallest vertex in each vertex's connected component, given an edge list."""
    roots = np.arange(n_vertices)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
