"""Feature distributions: summary statistics, histograms, box plots and kernel density estimates."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racketlab.operators.cleaning import filter_labelled, existing_columns
from racketlab.operators.joins import lookup_join
from racketlab.operators.profiling import (
    unpivot_features,
    numeric_features,
    player_sizes,
    separability,
    append_null_row,
)
from racketlab.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    exact_quartiles,
)
from racketlab.runtime import materialise
from racketlab.schema import AXES, LABEL_COLUMN

KEY_FEATURES = tuple(
    f"{axis}_{statistic}" for statistic in ("mean", "var", "rms") for axis in AXES
)

# Prevents rounding errors from moving a value on a bin edge or an outlier fence to the wrong side.
EDGE_TOLERANCE = 1e-9

DENSITY_POINTS = 100
CELLS_PER_BANDWIDTH = 32
KERNEL_CUTOFF_BANDWIDTHS = 9


def describe(swings: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of every numeric feature."""
    return exact_quartiles(
        unpivot_features(append_null_row(swings), numeric_features(swings)),
        ["feature"],
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ).select(
        "feature",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def describe_approx(swings: DataFrame) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles (0.1% rank error), in a single scan."""
    approx_quartiles = approximate_quantiles(list(QUARTILES.values()))
    return (
        unpivot_features(append_null_row(swings), numeric_features(swings))
        .groupBy("feature")
        .agg(
            F.count("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *(
                approx_quartiles[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ),
        )
    )


def compute_histograms(
    df: DataFrame,
    keys: Sequence[str],
    n_bins: int,
    count_column: str,
    tolerance: float = EDGE_TOLERANCE,
) -> DataFrame:
    """Compute an equal-width histogram over each group's range of ``value``, including empty bins.

    Bins are closed on the left and the last one on both sides. A constant group's range is widened by 0.5 each way.
    """
    df = df.where("value IS NOT NULL")
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges_df = df.groupBy(*keys).agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    low = F.col("low")
    width = F.col("high") - F.col("low")
    bin_no = F.col("bin_no")
    raw_bin_no = F.floor(
        F.try_divide(n_bins * (F.col("value") - low), width) + tolerance
    )
    return (
        lookup_join(df, ranges_df, keys)
        .groupBy(
            *keys,
            "low",
            "high",
            F.least(raw_bin_no, F.lit(n_bins - 1)).cast("int").alias("bin_no"),
        )
        .count()
        .groupBy(*keys, "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "counts"
            )
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))))
        .select(
            *keys,
            bin_no,
            (low + width * bin_no / n_bins).alias("bin_low"),
            (low + width * (bin_no + 1) / n_bins).alias("bin_high"),
            F.zeroifnull(F.try_element_at("counts", bin_no)).alias(count_column),
        )
    )


def histograms_of_features(swings: DataFrame, n_bins: int = 30) -> DataFrame:
    return compute_histograms(
        unpivot_features(swings, numeric_features(swings)),
        ["feature"],
        n_bins,
        "n_values",
    )


def histogram_of_player_sizes(swings: DataFrame, n_bins: int = 20) -> DataFrame:
    # Sizes are integers, so binning is exact without a tolerance. Every player has a swing, so they form one group.
    sizes_df = player_sizes(swings).select(
        (F.col("n_swings") > 0).alias("played"), F.col("n_swings").alias("value")
    )
    return compute_histograms(
        sizes_df, ["played"], n_bins, "n_players", tolerance=0.0
    ).drop("played")


def boxplots(swings: DataFrame, features: Sequence[str] = KEY_FEATURES) -> DataFrame:
    """Compute exact quartiles, whiskers within 1.5 IQR, and outlier counts per feature and class."""
    keys = ["feature", LABEL_COLUMN]
    values_df = unpivot_features(
        filter_labelled(swings), existing_columns(swings, features), [LABEL_COLUMN]
    ).where("value IS NOT NULL")
    value = F.col("value")
    fence_offset = 1.5 * (F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - fence_offset
    high_fence = F.col("q3") + fence_offset
    is_low_outlier = value < low_fence - EDGE_TOLERANCE * F.abs(low_fence)
    is_high_outlier = value > high_fence + EDGE_TOLERANCE * F.abs(high_fence)
    return (
        values_df.join(
            F.broadcast(exact_quartiles(values_df, keys)), keys
        )  # Broadcasts one row per feature and class.
        .groupBy(*keys)
        .agg(
            *(F.max(name).alias(name) for name in ("n_values", *QUARTILES)),
            F.min(F.least(F.when(~is_low_outlier, value), "q1")).alias("whisker_low"),
            F.max(F.greatest(F.when(~is_high_outlier, value), "q3")).alias(
                "whisker_high"
            ),
            F.count_if(is_low_outlier).alias("n_low_outliers"),
            F.count_if(is_high_outlier).alias("n_high_outliers"),
        )
    )


def top_features_by_separability(swings: DataFrame, n_features: int = 8) -> list[str]:
    ranked_df = separability(swings, undefined=None).orderBy(
        F.desc_nulls_last("separability_ratio"), "feature"
    )
    return [row.feature for row in ranked_df.select("feature").take(n_features)]


def estimate_densities(swings: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate Gaussian kernel density curves per feature and class, using Scott's rule for the bandwidth.

    All values are used, but they are first binned into cells 1/32 of a bandwidth wide. The kernel is evaluated per
    cell instead of per row, and only at grid points within its cutoff. The resulting error is well under one percent.
    """
    keys = ["feature", LABEL_COLUMN]
    values_df = unpivot_features(
        filter_labelled(swings), features, [LABEL_COLUMN]
    ).where("value IS NOT NULL")
    bandwidth = F.col("bandwidth")
    start = F.col("start")
    step = F.col("step")
    kde_params_df = materialise(
        values_df.groupBy(*keys)
        .agg(
            F.count("*").alias("n_values"),
            (F.stddev_samp("value") * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .where("low < high")
        .withColumn("start", F.col("low") - 2 * bandwidth)
        .withColumn(
            "step", (F.col("high") + 2 * bandwidth - start) / (DENSITY_POINTS - 1)
        )
    )
    cells_df = (
        values_df.join(
            F.broadcast(kde_params_df), keys
        )  # Broadcasts one row per feature and class.
        .groupBy(
            *keys, F.floor((F.col("value") - start) / bandwidth * CELLS_PER_BANDWIDTH)
        )
        .agg(F.avg("value").alias("centre"), F.count("*").alias("weight"))
        .join(F.broadcast(kde_params_df), keys)
    )
    offset = F.col("centre") - start
    x = start + F.col("point_no") * step
    first_point = F.greatest(
        F.floor((offset - KERNEL_CUTOFF_BANDWIDTHS * bandwidth) / step), F.lit(0)
    )
    last_point = F.least(
        F.ceil((offset + KERNEL_CUTOFF_BANDWIDTHS * bandwidth) / step),
        F.lit(DENSITY_POINTS - 1),
    )
    kernel_sums_df = (
        cells_df.withColumn(
            "point_no",
            F.explode(F.sequence(first_point.cast("int"), last_point.cast("int"))),
        )
        .groupBy(*keys, "point_no")
        .agg(
            F.sum(
                F.col("weight") * F.exp(-(((x - F.col("centre")) / bandwidth) ** 2) / 2)
            ).alias("mass")
        )
    )
    density = F.zeroifnull("mass") / (
        F.col("n_values") * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        kde_params_df.withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(DENSITY_POINTS - 1)))
        )
        .join(kernel_sums_df, [*keys, "point_no"], "left")
        .select(*keys, "point_no", bandwidth, x.alias("x"), density.alias("density"))
    )
