"""Helpers for embedding columns, whose vectors may be null, contain missing values or vary in length."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from racketlab.functions.arrow import to_numpy


def is_finite_vector(vector: Column | str) -> Column:
    """Return whether the vector is non-empty and all its elements are finite. Spark sorts NaN above infinity."""
    has_no_null = F.array_contains(vector, float("inf")).isNotNull()
    is_bounded = (F.array_min(vector) > float("-inf")) & (
        F.array_max(vector) < float("inf")
    )
    return (has_no_null & is_bounded).eqNullSafe(True)


def group_by_length(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group the finite vectors by length, yielding the row indices and a float64 matrix for each group."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        row_indices = np.flatnonzero(lengths == length)
        matrix = to_numpy(vectors.take(row_indices)).astype(np.float64)
        is_finite = np.isfinite(matrix).all(axis=1)
        yield row_indices[is_finite], matrix[is_finite]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged.

    Rows are first scaled by a power of two to avoid overflow or underflow when squaring.
    """
    scaled = np.ldexp(
        matrix.astype(np.float64),
        -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1],
    )
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)
