"""Classifier evaluation: predicted classes, confusion matrices, metrics, calibration and uncertainty.

The functions take a predictions table with ``y_true`` and ``proba`` and evaluate every model in it at once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.functions import confusion
from racketlab.functions.numeric import literal_at_index
from racketlab.functions.probabilities import (
    confidence,
    has_valid_probabilities,
    is_uncertain,
    predicted_class,
    uncertainty,
)
from racketlab.operators.distributions import compute_histograms
from racketlab.schema import CLASS_NAMES, CLASS_TITLES, CLASSES, LABEL_COLUMN, RUN_KEY

CALIBRATION_BINS = 10


def decided(
    scored_df: DataFrame,
    ids: Sequence[str] = ("swing_id", "player_id"),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Select the ids, true class, extra columns, predicted class and probabilities from scored rows."""
    return scored_df.select(
        *ids,
        F.col(LABEL_COLUMN).alias("y_true"),
        *extra_columns,
        predicted_class().alias("y_pred"),
        "proba",
    )


def compute_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of correct predictions, ignoring rows with a null prediction or label."""
    return predictions.selectExpr("avg(double(y_pred = y_true))").first()[0]


def select_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep the predictions with a valid label and probabilities, and add the predicted class as ``y_pred``."""
    valid_df = predictions.where(
        F.col("y_true").isin(*CLASSES) & has_valid_probabilities()
    )
    return valid_df.withColumn("y_pred", predicted_class())


def explode_class_scores(
    predictions: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return one row per valid prediction and class, with that class's probability as ``score``."""
    return select_valid_predictions(predictions).select(
        *keys, "y_true", F.posexplode("proba").alias("class_id", "score")
    )


def with_player_id(predictions: DataFrame, swings: DataFrame) -> DataFrame:
    """Add ``player_id``. Both sides are plain scans, so adaptive query execution can split a skewed join key."""
    return predictions.join(swings.select("swing_id", "player_id"), "swing_id")


def decisions(predictions: DataFrame) -> DataFrame:
    """Return each swing's predicted class and confidence, whether or not its true class is known."""
    classified_df = predictions.where(has_valid_probabilities()).select(
        *RUN_KEY,
        "swing_id",
        "y_true",
        predicted_class().alias("y_pred"),
        literal_at_index(CLASS_TITLES, predicted_class()).alias("class_name"),
        confidence().alias("confidence"),
        uncertainty().alias("uncertainty"),
        is_uncertain().alias("is_uncertain"),
    )
    return classified_df.distinct()


def confusion_counts(
    predictions: DataFrame, keys: Sequence[str] = RUN_KEY, *extra_aggregates: Column
) -> DataFrame:
    """Return one row per group with its nine confusion matrix counts and any extra aggregates."""
    return (
        select_valid_predictions(predictions)
        .groupBy(*keys)
        .agg(*confusion.cell_count_aggregates(), *extra_aggregates)
    )


def unpivot_confusion_counts(
    counts_df: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Unpivot each confusion matrix into nine rows, with each cell's count and its share of the true class."""
    cell_structs = [
        F.struct(
            F.lit(y_true).alias("y_true"),
            F.lit(y_pred).alias("y_pred"),
            F.col(name).alias("n_rows"),
            F.try_divide(name, confusion.support(y_true)).alias("row_share"),
        )
        for (y_true, y_pred), name in confusion.CELL_COLUMNS.items()
    ]
    return counts_df.select(*keys, F.inline(F.array(*cell_structs)))


def build_classification_report(
    counts_df: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Report precision, recall, F1 and support for each class present, then accuracy and macro and weighted averages."""

    def build_row(name: str, scores: list[Column], support: Column) -> Column:
        score_columns = [
            score.alias(f"{metric}_score")
            for metric, score in zip(confusion.CLASS_METRICS, scores, strict=True)
        ]
        return F.struct(
            F.lit(name).alias("row_name"), *score_columns, support.alias("support")
        )

    def build_class_row(label: int) -> Column:
        scores = [
            confusion.class_score(metric, label) for metric in confusion.CLASS_METRICS
        ]
        return F.when(
            confusion.is_class_present(label),
            build_row(CLASS_NAMES[label], scores, confusion.support(label)),
        )

    report_rows = F.array(
        *map(build_class_row, CLASSES),
        build_row(
            "accuracy",
            [confusion.accuracy()] * len(confusion.CLASS_METRICS),
            confusion.total(),
        ),
        build_row(
            "macro avg",
            [confusion.macro(metric) for metric in confusion.CLASS_METRICS],
            confusion.total(),
        ),
        build_row(
            "weighted avg",
            [confusion.weighted(metric) for metric in confusion.CLASS_METRICS],
            confusion.total(),
        ),
    )
    return counts_df.select(*keys, F.inline(report_rows)).where("row_name IS NOT NULL")


def overall_metric_columns() -> list[Column]:
    """Return the expressions that compute overall metrics from a row of confusion counts."""
    return [
        confusion.macro("f1").alias("f1_macro"),
        confusion.accuracy().alias("f1_micro"),
        confusion.weighted("f1").alias("f1_weighted"),
        confusion.macro("precision").alias("precision_macro"),
        confusion.macro("recall").alias("recall_macro"),
    ]


def build_evaluation_records(
    counts_df: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Build one nested record per model, with its overall metrics, per-class metrics and confusion matrix."""
    return counts_df.select(
        *keys,
        *overall_metric_columns(),
        *(
            F.array(*(confusion.class_score(metric, label) for label in CLASSES)).alias(
                f"{metric}_per_class"
            )
            for metric in ("f1", "precision", "recall")
        ),
        F.array(*map(confusion.support, CLASSES)).alias("support_per_class"),
        confusion.confusion_matrix_column().alias("confusion_matrix"),
        F.lit([name.replace(" ", "_") for name in CLASS_NAMES]).alias("class_names"),
    )


def errors_per_player(predictions: DataFrame, swings: DataFrame) -> DataFrame:
    keys = [*RUN_KEY, "player_id"]
    counts_df = confusion_counts(
        with_player_id(predictions, swings),
        keys,
        F.avg(uncertainty()).alias("mean_uncertainty"),
    )
    return counts_df.select(
        *keys,
        confusion.total().alias("n_rows"),
        (confusion.total() - confusion.correct_count()).alias("n_wrong"),
        confusion.accuracy().alias("accuracy"),
        confusion.macro("f1").alias("f1_macro"),
        "mean_uncertainty",
    )


def compute_calibration_bins(
    predictions: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute the mean predicted probability and observed frequency per class and non-empty right-closed bin."""
    bin_no = F.greatest(F.ceil(CALIBRATION_BINS * F.col("score")) - 1, F.lit(0)).cast(
        "int"
    )
    return (
        explode_class_scores(predictions, keys)
        .groupBy(*keys, "class_id", bin_no.alias("bin_no"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("score").alias("mean_predicted"),
            (F.count_if(F.col("y_true") == F.col("class_id")) / F.count("*")).alias(
                "fraction_positive"
            ),
        )
    )


def compute_calibration_errors(
    bins_df: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute each reliability curve's mean absolute calibration error, both unweighted and weighted by bin size."""
    abs_error = F.abs(F.col("mean_predicted") - F.col("fraction_positive"))
    return bins_df.groupBy(*keys, "class_id").agg(
        F.count("*").cast("int").alias("n_bins"),
        F.avg(abs_error).alias("calibration_error"),
        (F.sum(abs_error * F.col("n_rows")) / F.sum("n_rows")).alias("weighted_error"),
    )


def uncertainty_statistics(
    predictions: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    return (
        select_valid_predictions(predictions)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(uncertainty()).alias("mean_uncertainty"),
            F.stddev_pop(uncertainty()).alias("std_uncertainty"),
            F.min(uncertainty()).alias("min_uncertainty"),
            F.max(uncertainty()).alias("max_uncertainty"),
            F.avg(confidence()).alias("mean_confidence"),
            F.count_if(is_uncertain()).alias("n_high"),
        )
        .withColumn("pct_high", 100 * F.col("n_high") / F.col("n_rows"))
    )


def uncertainty_distributions(
    predictions: DataFrame, model: str = "gaussian", n_bins: int = 30
) -> DataFrame:
    """Compute histograms of one model's uncertainty and confidence in each experiment."""
    quantities = F.create_map(
        F.lit("uncertainty"), uncertainty(), F.lit("confidence"), confidence()
    )
    values_df = (
        select_valid_predictions(predictions)
        .where(F.col("model") == model)
        .select("experiment_id", F.explode(quantities).alias("quantity", "value"))
    )
    return compute_histograms(
        values_df, ["experiment_id", "quantity"], n_bins, "n_rows"
    )
