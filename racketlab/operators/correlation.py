"""Pairwise-complete Pearson correlations and collinear feature pruning."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racketlab.functions.arrow import to_numpy
from racketlab.functions.numeric import literal_at_index
from racketlab.runtime import ship_package
from racketlab.sources.tables import create_small_dataframe

HIGH_CORRELATION_THRESHOLD = 0.8
COLLINEARITY_THRESHOLDS = {"linear": 0.8, "tree": 0.95}

PARTIAL_MOMENTS_SCHEMA = "i int, j int, n double, mean_x double, mean_y double, xx double, yy double, xy double"


class CoMoments(NamedTuple):
    """Square matrices whose entry ``[i, j]`` describes feature i on the rows where feature j is also present."""

    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` for each feature with itself and every later feature, in one scan.

    Each pair uses the rows where both are finite, and is null if either is constant on them. A thousand ``corr``
    aggregates would be too many to compile, so each partition computes its co-moments with matrix products and
    Spark merges them per pair.
    """
    ship_package(df.sparkSession)
    partials_df = df.selectExpr(*(f"double({name})" for name in features)).mapInArrow(
        _compute_partition_moments, PARTIAL_MOMENTS_SCHEMA
    )
    # Centre the means on the largest partition's mean, so a constant feature's variance stays exactly 0.
    pair_window = Window.partitionBy("i", "j")
    mean_deltas = {
        f"d{side}": F.col(f"mean_{side}")
        - F.max_by(f"mean_{side}", "n").over(pair_window)
        for side in "xy"
    }
    merged_moments = [
        F.expr(
            f"sum({a}{b} + n * d{a} * d{b}) - try_divide(sum(n * d{a}) * sum(n * d{b}), sum(n)) AS {a}{b}"
        )
        for a, b in ("xx", "yy", "xy")
    ]
    coefficient = F.expr(
        "CASE WHEN xx > 0 AND yy > 0 THEN greatest(-1D, least(1D, xy / sqrt(xx) / sqrt(yy))) END"
    )
    return (
        partials_df.withColumns(mean_deltas)
        .groupBy("i", "j")
        .agg(F.sum("n").cast("bigint").alias("n_pairs"), *merged_moments)
        .select(
            literal_at_index(features, "i").alias("feature_1"),
            literal_at_index(features, "j").alias("feature_2"),
            "n_pairs",
            F.when(F.col("i") == F.col("j"), F.round(coefficient))
            .otherwise(coefficient)
            .alias("correlation"),
        )
    )


def to_symmetric_matrix(pairs: DataFrame) -> DataFrame:
    """Expand the pairs into the full symmetric matrix in long format."""
    symmetric_pairs = F.array_distinct(
        F.array(F.array("feature_1", "feature_2"), F.array("feature_2", "feature_1"))
    )
    return pairs.withColumn("pair", F.explode(symmetric_pairs)).selectExpr(
        "pair[0] AS feature_1", "pair[1] AS feature_2", "n_pairs", "correlation"
    )


def find_high_correlation_pairs(
    pairs: DataFrame, threshold: float = HIGH_CORRELATION_THRESHOLD
) -> DataFrame:
    """Return pairs of distinct features whose absolute correlation exceeds ``threshold``, ranked by strength."""
    abs_correlation = F.abs("correlation")
    rank_window = Window.orderBy(
        F.round(abs_correlation, 9).desc(), "feature_1", "feature_2"
    )  # Only one row per pair.
    return pairs.where(
        (F.col("feature_1") != F.col("feature_2")) & (abs_correlation > threshold)
    ).select(
        "feature_1",
        "feature_2",
        "correlation",
        F.row_number().over(rank_window).alias("rank_no"),
    )


def prune_collinear(
    df: DataFrame,
    features: Sequence[str],
    thresholds: Mapping[str, float] = COLLINEARITY_THRESHOLDS,
) -> DataFrame:
    """For each threshold, flag the features to drop because they are collinear with an earlier retained feature."""
    pairs = compute_correlations(
        df, features
    ).collect()  # Only one row per feature pair.
    correlations = {
        (pair.feature_1, pair.feature_2): pair.correlation for pair in pairs
    }
    decisions = []
    for family, threshold in thresholds.items():
        retained = []
        for feature in features:
            collinear_with = next(
                (
                    other
                    for other in retained
                    if abs(correlations.get((other, feature)) or 0) > threshold
                ),
                None,
            )
            if collinear_with is None:
                retained.append(feature)
            decisions.append(
                (
                    family,
                    feature,
                    collinear_with is None,
                    collinear_with,
                    correlations.get((collinear_with, feature)),
                )
            )
    schema = "model_family string, feature string, is_kept boolean, dropped_for string, correlation double"
    return create_small_dataframe(df.sparkSession, decisions, schema)


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_moments = (
        _compute_co_moments(np.stack([to_numpy(column) for column in batch.columns]))
        for batch in batches
    )
    if (first := next(batch_moments, None)) is None:
        return
    count, mean, squares, products = reduce(_merge_co_moments, batch_moments, first)
    i, j = (index.astype(np.int32) for index in np.triu_indices(len(count)))
    yield pa.record_batch(
        [
            i,
            j,
            count[i, j],
            mean[i, j],
            mean[j, i],
            squares[i, j],
            squares[j, i],
            products[i, j],
        ],
        names=["i", "j", "n", "mean_x", "mean_y", "xx", "yy", "xy"],
    )


def _compute_co_moments(values: np.ndarray) -> CoMoments:
    """Compute the co-moments of a features-by-rows matrix, shifting each feature by its first finite value."""
    is_finite = np.isfinite(values)
    origin = np.nan_to_num(
        np.take_along_axis(values, is_finite.argmax(axis=1)[:, None], axis=1),
        posinf=0,
        neginf=0,
    )
    shifted = np.where(is_finite, values - origin, 0.0)
    mask = is_finite.astype(np.float64)
    count = mask @ mask.T
    sums = shifted @ mask.T
    raw_squares = shifted**2 @ mask.T
    offset = sums / np.maximum(count, 1)
    moments = CoMoments(
        count,
        origin + offset,
        raw_squares - sums * offset,
        shifted @ shifted.T - sums * offset.T,
    )
    if not is_finite.all():
        # A pair whose shared rows lie far from the origin suffers catastrophic cancellation; recompute on those rows.
        for pair in np.argwhere(moments.squares < 1e-4 * raw_squares):
            pair_moments = _compute_co_moments(
                values[pair][:, is_finite[pair].all(axis=0)]
            )
            for matrix, recomputed in zip(moments, pair_moments, strict=True):
                matrix[pair, pair[::-1]] = recomputed[0, 1], recomputed[1, 0]
    return moments


def _merge_co_moments(a: CoMoments, b: CoMoments) -> CoMoments:
    count = a.count + b.count
    weight_b = b.count / np.maximum(count, 1)
    delta = b.mean - a.mean
    return CoMoments(
        count,
        np.where(a.count > 0, a.mean + delta * weight_b, b.mean),
        a.squares + b.squares + a.count * weight_b * delta**2,
        a.products + b.products + a.count * weight_b * delta * delta.T,
    )
