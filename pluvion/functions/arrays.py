"""Helpers for the NumPy code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Log-odds as probabilities."""
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))


def take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The values at some places along the last axis. The places are not checked, which is quicker."""
    return values.take(places, axis=-1, mode="wrap")


def columns_to_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Arrow columns as the rows of a float matrix, with NaN for null."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=np.float64
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of lists."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def flatten_list_array(lists: pa.ChunkedArray) -> np.ndarray:
    """The elements of an Arrow column of lists, end to end, with 0 for null."""
    return lists.combine_chunks().flatten().fill_null(0).to_numpy()


def build_single_row_batch(
    numbers: Mapping[str, int], /, **arrays: np.ndarray
) -> pa.RecordBatch:
    """One Arrow row with some integers, followed by the elements of each array as a list."""
    lists = {
        name: matrix_to_list_array(values.reshape(1, -1))
        for name, values in arrays.items()
    }
    return pa.record_batch(
        {name: pa.array([number], pa.int32()) for name, number in numbers.items()}
        | lists
    )
