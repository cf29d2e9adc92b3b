"""PCA whitening: rotate embeddings to decorrelate their components, then scale each component to unit variance.

Spark computes the covariance over all rows in one scan. Each batch is centred on its own mean before multiplication,
and batches are merged pairwise with a correction for the difference in their means (Chan, Golub and LeVeque, 1979), so
the result is numerically stable even far from the origin. Only the final matrix is collected to the driver (``eigen``).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racketlab.functions.arrow import from_numpy, to_numpy
from racketlab.llm.batches import map_batches, prepare_workers
from racketlab.llm.eigen import compute_refined_eigenpairs
from racketlab.llm.vectors import group_by_length, is_finite_vector
from racketlab.runtime import parallelism

# Components with a lower explained variance ratio contain only rounding error.
MIN_EXPLAINED_VARIANCE = 1e-12
PARTIAL_MOMENTS_SCHEMA = (
    "source int, n bigint, sums array<double>, scatter array<double>"
)


class Moments(NamedTuple):
    """The count, sum and scatter matrix (summed outer products of deviations from the mean) of a set of vectors."""

    n: int
    sums: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors_df: DataFrame, length: int) -> Self:
        """Compute the moments of the finite vectors of the given length in a single-column DataFrame.

        Uses tree aggregation so that no single task merges many partial results.
        """
        prepare_workers(vectors_df.sparkSession)
        n_reducers = math.isqrt(parallelism(vectors_df.sparkSession))

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matrices = (
                matrix
                for batch in batches
                for _, matrix in group_by_length(batch.column(0))
            )
            partials = (
                cls._of_rows(matrix)
                for matrix in matrices
                if matrix.shape[1] == length and len(matrix)
            )
            yield reduce(cls.merged, partials, cls._none(length)).as_row(
                TaskContext.get().partitionId() % n_reducers
            )

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield reduce(
                cls.merged,
                (moments for batch in batches for moments in cls._read(batch)),
            ).as_row(0)

        partial_df = vectors_df.mapInArrow(aggregate_partition, PARTIAL_MOMENTS_SCHEMA)
        merged_df = partial_df.groupBy("source").applyInArrow(
            merge_partials, PARTIAL_MOMENTS_SCHEMA
        )
        total = (
            merged_df.groupBy("source")
            .applyInArrow(merge_partials, PARTIAL_MOMENTS_SCHEMA)
            .toArrow()
        )
        return next(cls._read(total)) if len(total) else cls._none(length)

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / max(self.n, 1)

    def merged(self, other: Self) -> Self:
        n = self.n + other.n
        mean_diff = self.mean - other.mean
        correction = np.outer(mean_diff, mean_diff) * (self.n * other.n / max(n, 1))
        return Moments(
            n, self.sums + other.sums, self.scatter + other.scatter + correction
        )

    def as_row(self, source: int) -> pa.RecordBatch:
        arrays = {
            "sums": from_numpy(self.sums[None]),
            "scatter": from_numpy(self.scatter.reshape(1, -1)),
        }
        return pa.record_batch(
            {"source": pa.array([source], pa.int32()), "n": [self.n], **arrays}
        )

    @classmethod
    def _none(cls, length: int) -> Self:
        return cls(0, np.zeros(length), np.zeros((length, length)))

    @classmethod
    def _of_rows(cls, matrix: np.ndarray) -> Self:
        centred = matrix - matrix.mean(axis=0)
        return cls(len(matrix), matrix.sum(axis=0), centred.T @ centred)

    @classmethod
    def _read(cls, batch: pa.RecordBatch | pa.Table) -> Iterator[Self]:
        for n, sums, scatter in zip(
            *(to_numpy(batch[name]) for name in cls._fields), strict=True
        ):
            yield cls(int(n), sums, scatter.reshape(len(sums), -1))


@dataclass(frozen=True)
class Whitening:
    """A whitening model: the top principal ``components`` as unit columns, with ``variances`` in descending order."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, n_components: int | None = None, column: str = "embedding"
    ) -> Self:
        """Fit on all finite vectors of the most common length (the shorter on a tie), including duplicates.

        Null and empty vectors, and those with a null or non-finite element, are excluded. Zero-variance directions are
        dropped, so fewer than two vectors yield no components. The basis is arbitrary where variances are equal.
        """
        vectors_df = df.select(F.col(column).alias("vector"))
        length_counts_df = (
            vectors_df.where(is_finite_vector("vector"))
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        most_common = length_counts_df.orderBy(F.desc("count"), "length").first()
        moments = Moments.of(vectors_df, most_common.length if most_common else 1)
        if not np.isfinite(moments.scatter).all():
            raise ValueError(
                "the vectors are too large for their covariance to fit a double"
            )
        variances, components = compute_refined_eigenpairs(moments.covariance)
        tolerance = MIN_EXPLAINED_VARIANCE * (
            variances.sum() + MIN_EXPLAINED_VARIANCE * moments.mean @ moments.mean
        )
        selected_indices = np.flatnonzero(variances > tolerance)[:n_components]
        return cls(
            moments, variances[selected_indices], components[:, selected_indices]
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def whiten(self, vector: Column) -> Column:
        """Return the whitened vector as an array, or null if ``fit`` would exclude it. Requires no shuffle."""
        projection = self.components / np.sqrt(self.variances)
        params_broadcast = SparkSession.active().sparkContext.broadcast(
            (self.moments.mean, projection)
        )
        return map_batches(
            lambda vectors: _project(vectors, *params_broadcast.value),
            "array<double>",
            vector,
        )

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add or replace the ``whitened`` column. Identical vectors produce identical results."""
        return df.withColumn("whitened", self.whiten(F.col(column)))

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened data's covariance and the identity matrix."""
        if not (n_components := len(self.variances)):
            return 0.0
        covariance = Moments.of(
            df.select(self.whiten(F.col(column)).alias("whitened")), n_components
        ).covariance
        return float(np.abs(covariance - np.eye(n_components)).max())


def _project(
    vectors: pa.ListArray, mean: np.ndarray, projection: np.ndarray
) -> pa.ListArray:
    is_valid = np.zeros(len(vectors), bool)
    values = np.empty(0)
    for row_indices, matrix in group_by_length(vectors):
        if matrix.shape[1] == len(mean):
            is_valid[row_indices], values = True, ((matrix - mean) @ projection).ravel()
    offsets = projection.shape[1] * np.cumulative_sum(is_valid, include_initial=True)
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_valid))
