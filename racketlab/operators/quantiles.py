"""Exact quantiles without a full sort or collecting a group's values into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.operators.ordered import SkewSafeWindow
from racketlab.runtime import materialise

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# A KLL sketch of this size is exact for smaller groups. For larger ones, the rank standard error is about 0.015%.
SKETCH_SIZE = 8_000
BRACKET_MARGIN = 0.0015
MAX_MARGIN = 0.1  # Wider brackets save little, so above this all values are ranked and no quartile can be missed.
MIN_VALUES_FOR_BRACKETING = 2_000


def approximate_quantiles(probs: Sequence[float]) -> Column:
    """Aggregate ``value`` into an array of approximate quantiles, or null if there are no non-null values."""
    sketch = F.kll_sketch_agg_double("value", SKETCH_SIZE)
    return F.when(
        F.count("value") > 0,
        F.kll_sketch_get_quantile_double(sketch, F.lit(list(probs))),
    )


def quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute linearly interpolated quantiles and any ``extra_aggs`` per group from ``(value, n_values)`` rows.

    The extra aggregates may use ``contains_quantile``.
    """
    cumulative = (
        SkewSafeWindow.of(counts, keys, ["value"])
        .running(sums={"reached": F.col("n_values")})
        .rows
    )

    def interpolate(prob: float) -> Column:
        neighbours = F.when(contains_quantile(prob), F.col("value"))
        position = _quantile_position(prob)
        return F.min(neighbours) + (F.max(neighbours) - F.min(neighbours)) * F.max(
            position - F.floor(position)
        )

    return cumulative.groupBy(*keys).agg(
        *(interpolate(prob).alias(name) for name, prob in quantiles.items()),
        *extra_aggs,
    )


def contains_quantile(prob: float, count_column: str = "n_values") -> Column:
    """Check whether the last ``count_column`` ranks covered by a row include one used to interpolate the quantile."""
    cum_count = F.col("reached")
    return (cum_count > F.floor(_quantile_position(prob))) & (
        cum_count - F.col(count_column) <= F.ceil(_quantile_position(prob))
    )


def exact_quartiles(
    values: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    margin: float = BRACKET_MARGIN,
) -> DataFrame:
    """Compute ``n_values``, the exact quartiles of ``value`` and any ``extra_aggs`` per group.

    The first scan brackets each quartile with a mergeable sketch. The second rounds every value outside the brackets
    down to the nearest bracket's upper bound, which preserves ranks inside the brackets but leaves under one percent
    of the values distinct. Those are counted and ranked exactly. The brackets span ten standard errors each way. If a
    quartile still falls on a rounded value, both scans are retried with a wider ``margin``.

    The brackets are broadcast, so the cardinality of ``keys`` must be bounded by the schema, e.g. features and classes.
    """
    bracket_probs = [
        min(max(prob + sign * margin, 0.0), 1.0)
        for prob in QUARTILES.values()
        for sign in (-1, 1)
    ]
    summary = materialise(
        values.groupBy(*keys).agg(
            F.count("value").alias("n_values"),
            approximate_quantiles(bracket_probs).alias("brackets"),
            *extra_aggs,
        )
    )
    value = F.col("value")
    brackets = F.col("brackets")
    rounded = F.when(
        (F.col("n_values") < MIN_VALUES_FOR_BRACKETING) | F.lit(margin > MAX_MARGIN),
        value,
    )
    for lower_index in reversed(range(0, len(bracket_probs), 2)):
        rounded = rounded.when(
            value >= brackets[lower_index], F.least(value, brackets[lower_index + 1])
        )
    counts = (
        values.where(value.isNotNull())
        .join(F.broadcast(summary), list(keys))
        .withColumn("coarse", rounded.otherwise(float("-inf")))
        .groupBy(*keys, F.col("coarse").alias("value"))
        .agg(
            F.count("*").alias("n_values"),
            F.nullifzero(F.count_if(value > F.col("coarse"))).alias("n_moved"),
        )
    )
    n_misses = sum(
        F.count_if(contains_quantile(prob, "n_moved")) for prob in QUARTILES.values()
    )
    quartiles = materialise(
        quantiles_from_counts(counts, keys, QUARTILES, n_misses.alias("misses"))
    )
    if not quartiles.where("misses > 0").isEmpty():
        return exact_quartiles(values, keys, *extra_aggs, margin=10 * margin)
    return summary.join(F.broadcast(quartiles), list(keys), "left").drop(
        "brackets", "misses"
    )


def _quantile_position(prob: float) -> Column:
    return prob * (F.col("reached_overall") - 1)
