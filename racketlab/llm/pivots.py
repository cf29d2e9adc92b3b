"""Permutation indexing: represent each vector by its nearest reference points (pivots), ordered by distance.

Similar vectors rank the pivots in a similar order (Chávez, Figueroa and Navarro, 2008), so the number of nearest
pivots that two vectors share indicates whether they are a candidate pair. This holds only if the pivots are much
further apart than near duplicates, so a large duplicate cluster must not contribute many pivots.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racketlab.functions.numeric import SEED
from racketlab.llm.batches import map_batches
from racketlab.llm.vectors import group_by_length, normalize_rows

N_PIVOTS = 2048
PIVOT_BITS = 15
N_NEAREST_PIVOTS = 8
MAX_PIVOT_COSINE = 0.5
ROWS_PER_CHUNK = 512


@dataclass(frozen=True)
class Pivots:
    """Unit vectors, one per row of ``directions``, that are all at least 60 degrees apart."""

    directions: np.ndarray

    @classmethod
    def fit(cls, embeddings: DataFrame, n_pivots: int = N_PIVOTS) -> Self:
        """Greedily select pivots from a sample of up to ``n_pivots`` distinct embeddings, then from random directions.

        ``embeddings`` must already be deduplicated. The pivots have the sample's most common dimension. In low
        dimensions, only a few pivots can satisfy the minimum separation.
        """
        if not 0 < n_pivots < 2**PIVOT_BITS:
            raise ValueError(f"n_pivots must lie between 1 and {2**PIVOT_BITS - 1}")
        sample_hash = F.xxhash64("embedding")
        sample_df = embeddings.select("embedding").where(
            F.pmod(sample_hash, F.lit(embeddings.count() + 1)) < n_pivots
        )
        sample = (
            sample_df.orderBy(sample_hash)
            .limit(n_pivots)
            .toArrow()["embedding"]
            .combine_chunks()
        )
        candidates = max(
            (matrix for _, matrix in group_by_length(sample)),
            key=len,
            default=np.empty((0, 1)),
        )
        random_vectors = np.random.default_rng(SEED).normal(
            size=(n_pivots, candidates.shape[1])
        )
        candidates = normalize_rows(
            np.vstack([candidates[candidates.any(axis=1)], random_vectors])
        ).astype(np.float32)

        n_selected = 0
        for candidate in candidates:
            if (
                n_selected < n_pivots
                and (candidates[:n_selected] @ candidate <= MAX_PIVOT_COSINE).all()
            ):
                candidates[n_selected] = candidate
                n_selected += 1
        return cls(candidates[:n_selected].copy())

    def permutation(self, embedding: Column) -> Column:
        """Return the ``N_NEAREST_PIVOTS`` nearest pivot indices, nearest first, or null if the vector has no direction.

        Vectors all get the same indices if their dimension differs from the pivots', or if there are too few pivots
        to distinguish them. This falls back to comparing all pairs.
        """
        pivots_bc = SparkSession.active().sparkContext.broadcast(self)
        return map_batches(
            lambda vectors: pivots_bc.value.describe(vectors),
            "array<smallint>",
            embedding,
        )

    def describe(self, vectors: pa.ListArray) -> pa.ListArray:
        nearest = np.tile(
            np.arange(N_NEAREST_PIVOTS, dtype=np.int16), (len(vectors), 1)
        )
        has_direction = np.zeros(len(vectors), bool)
        for row_indices, matrix in group_by_length(vectors):
            has_direction[row_indices] = matrix.any(axis=1)
            if (
                matrix.shape[1] == self.directions.shape[1]
                and len(self.directions) > 2 * N_NEAREST_PIVOTS
            ):
                for start in range(0, len(row_indices), ROWS_PER_CHUNK):
                    chunk = slice(start, start + ROWS_PER_CHUNK)
                    nearest[row_indices[chunk]] = self._nearest(matrix[chunk])
        offsets = N_NEAREST_PIVOTS * np.cumulative_sum(
            has_direction, include_initial=True
        )
        return pa.ListArray.from_arrays(
            offsets, nearest[has_direction].ravel(), mask=pa.array(~has_direction)
        )

    def _nearest(self, matrix: np.ndarray) -> np.ndarray:
        similarities = normalize_rows(matrix).astype(np.float32) @ self.directions.T
        pivot_indices = []
        for _ in range(N_NEAREST_PIVOTS):
            pivot_indices.append(similarities.argmax(axis=1))
            similarities[np.arange(len(matrix)), pivot_indices[-1]] = -np.inf
        return np.column_stack(pivot_indices)


def count_shared_pivots(
    left: np.ndarray, right: np.ndarray, max_pivot: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of left and right permutations, count the shared pivots up to index ``max_pivot`` and in total.

    Builds an inverted index of ``right`` by pivot, then sums the index rows for the pivots of each left permutation.
    The two counts are packed into the high and low nibbles of one byte.
    """
    inverted_index = np.zeros((max(left.max(), right.max()) + 1, len(right)), np.uint8)
    inverted_index[right, np.arange(len(right))[:, None]] = 1 + 16 * (
        right <= max_pivot
    )
    packed_counts = inverted_index[left].sum(axis=1, dtype=np.uint8)
    return packed_counts >> 4, packed_counts & 15
