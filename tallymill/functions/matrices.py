"""Convert between Arrow arrays of equal-length lists and NumPy matrices in Python workers."""

import numpy as np
import pyarrow as pa


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow list array to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
