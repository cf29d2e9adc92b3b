"""Profiling statistics for swings: missing values, class balance, player counts and class separability."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from racketlab.functions.numeric import finite_or_null, is_missing_sql, literal_at_index
from racketlab.operators.cleaning import filter_labelled
from racketlab.operators.quantiles import quantiles_from_counts
from racketlab.schema import (
    CLASS_NAMES,
    CLASS_TITLES,
    CLASSES,
    ID_COLUMNS,
    LABEL_COLUMN,
    UNANSWERED_MARKER,
)

CLASS_COUNT_COLUMNS = tuple(f"n_{name.replace(' ', '_')}" for name in CLASS_NAMES)


def numeric_features(swings: DataFrame) -> list[str]:
    """Return the numeric column names, excluding the IDs and the label."""
    numeric_columns = [
        field.name for field in swings.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_columns if name not in ID_COLUMNS]


def unpivot_features(
    rows: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the features into ``(feature, value)`` rows, replacing non-finite values with null.

    Aggregating in long format keeps the query plan small for any number of features, and partial aggregation
    reduces the data to one row per feature before the shuffle.
    """
    as_doubles = rows.selectExpr(
        *keep, *(f"double({name}) AS {name}" for name in features)
    )
    return as_doubles.unpivot(list(keep), None, "feature", "value").withColumn(
        "value", finite_or_null("value")
    )


def append_null_row(swings: DataFrame) -> DataFrame:
    """Append an all-null row so every feature is reported even for empty input, without affecting its statistics."""
    return swings.unionByName(
        swings.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def missing_counts(rows: DataFrame) -> DataFrame:
    """Count the missing (null or non-finite) and unanswered values in each column."""
    column_stats = []
    for name, dtype in rows.dtypes:
        unanswered = (
            f"count_if({name} = '{UNANSWERED_MARKER}')" if dtype == "string" else "0L"
        )
        missing = f"count_if({is_missing_sql(name, dtype)})"
        column_stats.append(
            f"struct('{name}' AS column_name, {missing} AS n_missing, {unanswered} AS n_unanswered)"
        )
    return (
        rows.selectExpr(
            "count(*) AS n_rows", f"array({', '.join(column_stats)}) AS columns"
        )
        .select("n_rows", F.inline("columns"))
        .selectExpr(
            "column_name",
            "n_missing",
            "try_divide(100 * n_missing, n_rows) AS pct_missing",
            "n_unanswered",
        )
    )


def class_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count the rows of each class."""
    return [
        F.count_if(F.col(LABEL_COLUMN) == label).alias(name)
        for label, name in zip(CLASSES, CLASS_COUNT_COLUMNS, strict=True)
    ]


def class_balance(swings: DataFrame) -> DataFrame:
    """Compute each class's row count, percentage and balanced training weight."""
    global_window = (
        Window.partitionBy()
    )  # Safe without partition keys: three rows at most.
    class_size = F.col("n_swings")
    total = F.sum("n_swings").over(global_window)
    return (
        filter_labelled(swings)
        .groupBy(LABEL_COLUMN)
        .agg(F.count("*").alias("n_swings"))
        .select(
            LABEL_COLUMN,
            literal_at_index(CLASS_TITLES, LABEL_COLUMN).alias("class_name"),
            class_size,
            (100 * class_size / total).alias("pct_swings"),
            (total / (F.count("*").over(global_window) * class_size)).alias(
                "balanced_weight"
            ),
            (
                F.max(class_size).over(global_window)
                / F.min(class_size).over(global_window)
            ).alias("imbalance_ratio"),
        )
    )


def player_sizes(swings: DataFrame) -> DataFrame:
    return swings.groupBy("player_id").agg(F.count("*").alias("n_swings"))


def classes_per_player(swings: DataFrame) -> DataFrame:
    return filter_labelled(swings).groupBy("player_id").agg(*class_count_aggregates())


def class_moments(swings: DataFrame) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each numeric feature per class."""
    return (
        unpivot_features(
            filter_labelled(swings), numeric_features(swings), [LABEL_COLUMN]
        )
        .groupBy("feature", LABEL_COLUMN)
        .agg(
            F.count("value").alias("n_values"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
        )
    )


def separability(swings: DataFrame, undefined: float | None = 0.0) -> DataFrame:
    """Rank features by the ratio of the variance of their class means to their overall variance.

    Constant features get the ratio ``undefined``.
    """
    mean_columns = [f"class_{label}_mean" for label in CLASSES]
    moments = (
        unpivot_features(
            append_null_row(swings), numeric_features(swings), [LABEL_COLUMN]
        )
        .groupBy("feature")
        .agg(
            F.when(F.min("value") < F.max("value"), F.var_samp("value")).alias(
                "variance"
            ),
            *(
                F.avg(F.when(F.col(LABEL_COLUMN) == label, F.col("value"))).alias(
                    mean_columns[label]
                )
                for label in CLASSES
            ),
        )
    )
    means = F.array_compact(F.array(*mean_columns))
    grand_mean = F.aggregate(means, F.lit(0.0), lambda acc, mean: acc + mean) / F.size(
        means
    )
    between_var = F.aggregate(
        means, F.lit(0.0), lambda acc, mean: acc + (mean - grand_mean) ** 2
    ) / (F.size(means) - 1)
    ratio = F.when(
        F.col("variance") > 0,
        F.when(F.size(means) > 1, between_var / F.col("variance")),
    ).otherwise(undefined)
    rank_window = Window.orderBy(
        F.round("separability_ratio", 9).desc_nulls_last(), "feature"
    )  # One row per feature.
    ratios = moments.select("feature", ratio.alias("separability_ratio"), *mean_columns)
    return ratios.withColumn("rank_no", F.row_number().over(rank_window))


def summarise_dataset(swings: DataFrame) -> DataFrame:
    """Return a one-row summary of dataset size, class balance and the distribution of swings per player."""
    swing_count_histogram = (
        swings.groupBy("player_id")
        .agg(F.count("*").alias("value"), *class_count_aggregates())
        .groupBy("value")
        .agg(
            F.count("*").alias("n_values"),
            *(F.sum(name).alias(name) for name in CLASS_COUNT_COLUMNS),
        )
    )
    totals = quantiles_from_counts(
        swing_count_histogram,
        [],
        {"median_per_player": 0.5},
        F.zeroifnull(F.sum(F.col("value") * F.col("n_values"))).alias("n_swings"),
        F.zeroifnull(F.sum("n_values")).alias("n_players"),
        F.min("value").alias("min_per_player"),
        F.max("value").alias("max_per_player"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in CLASS_COUNT_COLUMNS),
    )
    n_labelled = F.expr(" + ".join(CLASS_COUNT_COLUMNS))
    nonzero_counts = F.array_remove(F.array(*CLASS_COUNT_COLUMNS), 0)
    return totals.select(
        "n_swings",
        F.lit(len(numeric_features(swings))).alias("n_features"),
        "n_players",
        *CLASS_COUNT_COLUMNS,
        *(
            F.try_divide(100 * F.col(name), n_labelled).alias(
                f"pct_{name.removeprefix('n_')}"
            )
            for name in CLASS_COUNT_COLUMNS
        ),
        (F.array_max(nonzero_counts) / F.array_min(nonzero_counts)).alias(
            "imbalance_ratio"
        ),
        F.try_divide("n_swings", "n_players").alias("mean_per_player"),
        "median_per_player",
        "min_per_player",
        "max_per_player",
    )
