"""Reports on experiment logs: results, hyperparameter searches, feature importances and coefficients."""

from pyspark.sql import DataFrame, SparkSession

from racketlab.operators import forest_size, importances, results, tuning
from racketlab.runtime import materialise, scratch_dir
from racketlab.sources.sinks import write_csv
from racketlab.sources.tables import read_table


def model_results_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether outputs are complete for each experiment and model, and which are missing or unreadable."""
    tables = ("run_results", "predictions", "trials", "grid_scores")
    return results.inventory(*(read_table(spark, data_dir, table) for table in tables))


def timing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's models by training time and by inference time per row."""
    return results.ranked_timings(
        results.current_results(read_table(spark, data_dir, "run_results"))
    )


def trial_table_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return scored trials with typed hyperparameters and write them as CSV partitioned by model."""
    trials = materialise(
        tuning.parse_trial_params(read_table(spark, data_dir, "trials"))
    )
    write_csv(
        trials,
        f"{output_dir or scratch_dir(spark, 'export')}/trials",
        partition_by=["model"],
    )
    return trials


def grid_search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fold results per grid search candidate and flag the best candidate in each experiment."""
    return tuning.flag_best_params(
        tuning.aggregate_grid_scores(read_table(spark, data_dir, "grid_scores"))
    )


def tuning_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-trial convergence history of each hyperparameter search."""
    return tuning.build_tuning_histories(
        read_table(spark, data_dir, "trials"),
        read_table(spark, data_dir, "grid_scores"),
    )


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial and its hyperparameters for each logged search."""
    return tuning.select_best_trials(read_table(spark, data_dir, "trials"))


def boosting_learning_rate_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each boosting search with the learning rate of every trial."""
    return tuning.learning_rate_traces(read_table(spark, data_dir, "trials"))


def forest_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation error by forest size, along with the final forest's out-of-bag error."""
    return forest_size.error_curves(
        read_table(spark, data_dir, "trials"),
        read_table(spark, data_dir, "run_results"),
    )


def forest_error_plateau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the forest size at which each experiment's observed error plateaus."""
    return forest_size.plateaus(
        forest_size.error_points(read_table(spark, data_dir, "trials"))
    )


def forest_error_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential decay curve of error against forest size for each experiment."""
    return forest_size.decay_fits(read_table(spark, data_dir, "trials")).drop(
        "smallest", "largest"
    )


def forest_fitted_plateau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the forest size at which each experiment's fitted decay curve plateaus. Robust to noisy trials."""
    return forest_size.fitted_plateaus(read_table(spark, data_dir, "trials"))


def top_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by importance for each saved tree model."""
    return importances.most_important(read_table(spark, data_dir, "importances"))


def top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 coefficients by absolute value per class for each saved logistic model."""
    return importances.strongest_coefficients(
        read_table(spark, data_dir, "coefficients")
    )


def combined_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feature by the geometric mean of its forest and boosting importances, so both must be high."""
    return importances.combined_scores(read_table(spark, data_dir, "importances"))


def diverse_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of important, non-redundant features for each experiment's kernel model."""
    feature_groups = read_table(spark, data_dir, "feature_groups")
    return importances.diverse_picks(
        read_table(spark, data_dir, "importances"), feature_groups
    )
