"""Analysis of hyperparameter search logs: trial parameters, best trials and convergence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.functions.documents import STRICT_JSON, json_fields
from racketlab.functions.numeric import finite_or_null, is_finite
from racketlab.operators.joins import lookup_join
from racketlab.operators.ordered import SkewSafeWindow
from racketlab.schema import RUN_KEY

HYPERPARAMETER_TYPES = {
    "n_estimators": "int",
    "max_depth": "int",
    "max_features": "string",
    "min_samples_leaf": "int",
    "num_leaves": "int",
    "learning_rate": "double",
    "feature_fraction": "double",
    "bagging_fraction": "double",
    "bagging_freq": "int",
    "min_child_samples": "int",
    "lambda_l1": "double",
    "lambda_l2": "double",
    "length_scale": "double",
}


def setting(name: str) -> Column:
    """Extract one typed hyperparameter from a trial's ``params`` JSON."""
    return json_fields("params", f"{name} {HYPERPARAMETER_TYPES[name]}")[name]


def select_scored_trials(trials: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the key, score and ``columns`` of trials with a finite score, and deduplicate the result."""
    return (
        trials.where(is_finite("score"))
        .select(*RUN_KEY, "trial_no", "score", *columns)
        .distinct()
    )


def parse_trial_params(trials: DataFrame) -> DataFrame:
    """Return the scored trials with their duration and one typed column per hyperparameter."""
    types = {**HYPERPARAMETER_TYPES, "length_scale_bounds": "array<double>"}
    param_columns = {name: F.col(f"settings.{name}") for name in HYPERPARAMETER_TYPES}
    # The JSON parser would reformat numbers and stringify nested values. Rewrite string and numeric values of
    # max_features as strings prefixed with "=", then let the parser extract the top-level one.
    prefixed_json = F.regexp_replace("params", r'("max_features"\s*:\s*)"', '$1"=')
    prefixed_json = F.regexp_replace(
        prefixed_json, r'("max_features"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"=$2"'
    )
    prefixed_value = F.from_json(
        prefixed_json, "max_features string", STRICT_JSON
    ).max_features
    is_scalar = F.col("settings").isNotNull() & prefixed_value.startswith("=")
    param_columns["max_features"] = F.when(
        is_scalar, F.substr(prefixed_value, F.lit(2))
    )
    has_valid_bounds = F.expr("size(bounds) = 2 AND size(array_compact(bounds)) = 2")
    return (
        select_scored_trials(trials, "trial_state", _duration_seconds(), "params")
        .withColumn(
            "settings",
            json_fields(
                "params", ", ".join(f"{name} {dtype}" for name, dtype in types.items())
            ),
        )
        .withColumn("bounds", F.col("settings.length_scale_bounds"))
        .select(
            *RUN_KEY,
            "trial_no",
            "trial_state",
            "score",
            "duration_seconds",
            *(column.alias(name) for name, column in param_columns.items()),
            F.when(has_valid_bounds, F.get("bounds", 0)).alias("bounds_low"),
            F.when(has_valid_bounds, F.get("bounds", 1)).alias("bounds_high"),
        )
    )


def select_best_trials(trials: DataFrame) -> DataFrame:
    """Return each search's best trial (the earliest on ties) with its total and scored trial counts."""
    deduplicated = trials.select(
        *RUN_KEY, "trial_no", finite_or_null("score").alias("score"), "params"
    ).distinct()
    sort_key = F.when(F.col("score").isNotNull(), F.struct(-F.col("score"), "trial_no"))
    best_trial = F.min_by(F.struct("trial_no", "score", "params"), sort_key)
    return deduplicated.groupBy(*RUN_KEY).agg(
        F.count("*").alias("n_trials"),
        F.count("score").alias("n_scored"),
        *(
            best_trial[name].alias(f"best_{name}")
            for name in ("trial_no", "score", "params")
        ),
    )


def build_trial_documents(trials: DataFrame) -> DataFrame:
    """Build one nested row per search with its best trial and its sorted, deduplicated ``trials``.

    Failed and unfinished trials are included.
    """
    trial_struct = F.struct(
        "trial_no",
        "trial_state",
        finite_or_null("score").alias("score"),
        "params",
        "started_at",
        "completed_at",
        _duration_seconds(),
    )
    best_trial = F.min_by(
        trial_struct, F.when(is_finite("score"), F.struct(-F.col("score"), "trial_no"))
    )
    searches = trials.distinct().groupBy(*RUN_KEY)
    return searches.agg(
        F.count("*").alias("n_trials"),
        *(
            best_trial[name].alias(f"best_{name}")
            for name in ("trial_no", "score", "params")
        ),
        F.sort_array(F.collect_list(trial_struct)).alias("trials"),
    )


def aggregate_grid_scores(grid_scores: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of fold scores and fit times for each grid point.

    The score statistics are null if any fold failed.
    """
    score = finite_or_null("score")
    fit_seconds = finite_or_null("fit_seconds")
    all_folds_scored = F.count(score) == F.count("*")
    return (
        grid_scores.distinct()
        .groupBy("experiment_id", "c_value")
        .agg(
            F.count("*").alias("n_folds"),
            F.when(all_folds_scored, F.avg(score)).alias("mean_score"),
            F.when(all_folds_scored, F.stddev_pop(score)).alias("std_score"),
            F.avg(fit_seconds).alias("mean_fit_seconds"),
            F.stddev_pop(fit_seconds).alias("std_fit_seconds"),
        )
    )


def flag_best_params(grid_results: DataFrame) -> DataFrame:
    """Flag each experiment's highest mean score, breaking ties by the strongest regularisation (lowest C)."""
    best = (
        grid_results.where("mean_score IS NOT NULL")
        .groupBy("experiment_id")
        .agg(
            F.min_by("c_value", F.struct(-F.round("mean_score", 9), "c_value")).alias(
                "best_c_value"
            )
        )
    )
    is_best = F.col("c_value").eqNullSafe(F.col("best_c_value"))
    return lookup_join(grid_results, best, ["experiment_id"], "left").select(
        *grid_results.columns, is_best.alias("is_best")
    )


def build_tuning_histories(trials: DataFrame, grid_scores: DataFrame) -> DataFrame:
    """Return every scored trial, numbered from 1, with the running and overall best scores.

    For the logistic model, each grid point counts as a trial, in ascending order of C.
    """
    scored = select_scored_trials(trials.where("model != 'logistic'"))
    grid = aggregate_grid_scores(grid_scores).selectExpr(
        "experiment_id", "'logistic' AS model", "c_value", "mean_score AS score"
    )
    window = SkewSafeWindow.of(
        scored.unionByName(grid, allowMissingColumns=True),
        RUN_KEY,
        ["trial_no", "c_value"],
    )
    return (
        window.running(sums={"step_no": F.lit(1)}, maxima={"best": F.col("score")})
        .rows.where("score IS NOT NULL")
        .selectExpr(
            *RUN_KEY,
            "coalesce(trial_no + 1, step_no) AS trial_number",
            "score",
            "best AS best_so_far",
            "best_overall AS best_score",
        )
    )


def learning_rate_traces(trials: DataFrame) -> DataFrame:
    """Return boosting trials with their learning rate, the running best score and a flag on each search's best."""
    boosting_trials = trials.where("model = 'boosting'")
    scored = select_scored_trials(
        boosting_trials, setting("learning_rate").alias("learning_rate")
    )
    sort_key = F.struct("score", (-F.col("trial_no")).alias("earliness"))
    return (
        SkewSafeWindow.of(
            scored, ["experiment_id"], ["trial_no"], sized_like=boosting_trials
        )
        .running(maxima={"best": sort_key})
        .rows.select(
            "experiment_id",
            (F.col("trial_no") + 1).alias("trial_number"),
            "score",
            "learning_rate",
            F.col("best.score").alias("best_so_far"),
            (sort_key == F.col("best_overall")).alias("is_best"),
        )
    )


def _duration_seconds() -> Column:
    return ((F.unix_micros("completed_at") - F.unix_micros("started_at")) / 1e6).alias(
        "duration_seconds"
    )
