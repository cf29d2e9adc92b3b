"""Evaluation metrics for the saved predictions of each experiment and model."""

from pyspark.sql import DataFrame, SparkSession

from racketlab.operators import bootstrap, curves, evaluation
from racketlab.operators.curves import Thresholds
from racketlab.operators.head_to_head import compare_model_pairs
from racketlab.runtime import scratch_dir
from racketlab.sources.sinks import write_json_lines
from racketlab.sources.tables import read_table


def prediction_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's predicted class and confidence for each swing."""
    return evaluation.decisions(_read_predictions(spark, data_dir))


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full confusion matrix, as counts and normalised by true class."""
    return evaluation.unpivot_confusion_counts(
        evaluation.confusion_counts(_read_predictions(spark, data_dir))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus accuracy and macro and weighted averages."""
    return evaluation.build_classification_report(
        evaluation.confusion_counts(_read_predictions(spark, data_dir))
    )


def evaluation_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write evaluation metrics as JSON Lines, partitioned by model, and return the records read back."""
    records = evaluation.build_evaluation_records(
        evaluation.confusion_counts(_read_predictions(spark, data_dir))
    )
    return write_json_lines(
        records, f"{output_dir or scratch_dir(spark, 'quality')}/evaluations", "model"
    )


def roc_auc_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each class."""
    return curves.areas_against_rest(
        Thresholds.of(_read_predictions(spark, data_dir)).pair_wins()
    )


def roc_auc_one_vs_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-one ROC AUC for each class pair, which is insensitive to class imbalance."""
    return curves.areas_of_pairs(
        Thresholds.of(_read_predictions(spark, data_dir)).pair_wins()
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each class's ROC AUC to within 0.005, without sorting the predictions."""
    return curves.approximate_areas(_read_predictions(spark, data_dir))


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each model's one-vs-rest ROC curves."""
    return Thresholds.of(_read_predictions(spark, data_dir)).roc_points()


def precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each model's one-vs-rest precision-recall curves."""
    return Thresholds.of(_read_predictions(spark, data_dir)).precision_recall_points()


def precision_recall_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under each precision-recall curve, with class prevalence as the random baseline."""
    return Thresholds.of(_read_predictions(spark, data_dir)).precision_recall_areas()


def calibration_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with observed frequency for each model and class."""
    return evaluation.compute_calibration_bins(_read_predictions(spark, data_dir))


def calibration_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's calibration error per class."""
    return evaluation.compute_calibration_errors(calibration_curves(spark, data_dir))


def uncertainty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's uncertainty and count the swings where every class probability is below 0.5."""
    return evaluation.uncertainty_statistics(_read_predictions(spark, data_dir))


def uncertainty_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the Gaussian-process model's uncertainty and confidence."""
    return evaluation.uncertainty_distributions(_read_predictions(spark, data_dir))


def player_error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's errors by player to show where it underperforms."""
    return evaluation.errors_per_player(
        _read_predictions(spark, data_dir), read_table(spark, data_dir, "swings")
    )


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each experiment's models pairwise on swings both scored, testing whether a gap holds across players."""
    return compare_model_pairs(
        _read_predictions(spark, data_dir), read_table(spark, data_dir, "swings")
    )


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for each model's accuracy and macro-F1 by resampling swings."""
    return bootstrap.bootstrap_swing_intervals(_read_predictions(spark, data_dir))


def player_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% macro-F1 confidence intervals per model, resampling players since their swings are correlated."""
    swings = read_table(spark, data_dir, "swings")
    return bootstrap.bootstrap_player_intervals(
        evaluation.with_player_id(_read_predictions(spark, data_dir), swings)
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")
