"""Conversions between Arrow list columns and NumPy, for operations that Spark's built-in functions cannot express."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from racketlab.runtime import ship_package

NUMPY_TYPES = {"double": np.float64, "bigint": np.int64, "int": np.int32}


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a scalar column to a vector, or a column of equal-length lists to a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_nested(column.type):
        return column.to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def to_vectors(column: pa.Array) -> list[np.ndarray]:
    """Convert a column of variable-length lists to one vector per row."""
    return np.split(
        to_numpy(column.flatten()), np.cumsum(to_numpy(column.value_lengths()))
    )[:-1]


def from_numpy(values: np.ndarray) -> pa.Array:
    """Convert a vector to a scalar column, or a matrix to a list column."""
    if values.ndim == 1:
        return pa.array(values)
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1) * values.shape[1], values.ravel()
    )


def from_vectors(
    vectors: Sequence[np.ndarray], is_null: pa.Array | None = None
) -> pa.Array:
    offsets = pa.array(accumulate(map(len, vectors), initial=0), pa.int32())
    return pa.ListArray.from_arrays(offsets, np.concatenate(vectors), mask=is_null)


def chunk_by_bytes[T](items: Iterable[T], target_bytes: int) -> Iterator[list[T]]:
    """Group consecutive items into chunks, yielding each once its total ``nbytes`` reaches ``target_bytes``."""
    chunk, chunk_bytes = [], 0
    for item in items:
        chunk.append(item)
        if (chunk_bytes := chunk_bytes + item.nbytes) >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``target_bytes``. The last table may be smaller."""
    return map(pa.Table.from_batches, chunk_by_bytes(batches, target_bytes))


def map_matrix(
    func: Callable[..., np.ndarray],
    *columns: Column | str,
    element_type: str = "double",
) -> Column:
    """Apply ``func`` to each batch of ``columns`` and return the result rows as arrays of ``element_type``."""
    ship_package(SparkSession.active())

    @F.arrow_udf(f"array<{element_type}>")
    def process_batch(*batch: pa.Array) -> pa.Array:
        return from_numpy(func(*map(to_numpy, batch)).astype(NUMPY_TYPES[element_type]))

    return process_batch(*columns)


def map_vectors(func: Callable[..., np.ndarray], *columns: Column | str) -> Column:
    """Apply ``func`` to each row's variable-length arrays. Return ``array<double>``, or null if any input is null."""
    ship_package(SparkSession.active())

    @F.arrow_udf("array<double>")
    def process_batch(*batch: pa.Array) -> pa.Array:
        is_null = np.any([to_numpy(column.is_null()) for column in batch], axis=0)
        results = map(func, *(to_vectors(column.filter(~is_null)) for column in batch))
        return from_vectors(
            [np.empty(0) if has_null else next(results) for has_null in is_null],
            pa.array(is_null),
        )

    return process_batch(*columns)


def map_vectors_by_length(
    func: Callable[[np.ndarray], np.ndarray], column: Column | str
) -> Column:
    """Like ``map_vectors``, but stack each batch's equal-length arrays and call ``func`` once per resulting matrix."""
    ship_package(SparkSession.active())

    @F.arrow_udf("array<double>")
    def process_batch(batch: pa.Array) -> pa.Array:
        lengths = batch.value_lengths().fill_null(-1).to_numpy()
        results = [pa.nulls(batch.null_count, pa.list_(pa.float64()))]
        for length in np.unique(lengths[lengths >= 0]):
            results.append(from_numpy(func(to_numpy(batch.filter(lengths == length)))))
        return pa.concat_arrays(results).take(lengths.argsort(kind="stable").argsort())

    return process_batch(column)
