"""DuckDB reference queries for ``experiments``, ``result_store`` and ``comparison``."""

from racketlab.operators.importances import FALLBACK_FEATURES
from racketlab.operators.tuning import HYPERPARAMETER_TYPES
from racketlab.plans.common_sql import (
    LATEST_RESULTS_CTE,
    expand_template,
    json_number_sql,
    json_object_sql,
)
from racketlab.plans.quality_sql import (
    ROC_AUC_ONE_VS_REST,
    ROC_AUC_ONE_VS_ONE,
    EVALUATION_DOCUMENTS,
)

_RUN_KEY = "experiment_id, model"
_TIMING_COLUMNS = "training_seconds / 60 AS training_minutes, 1000 * inference_seconds / nullif(n_scored, 0) AS inference_ms"
_SCORED_TRIALS_CTE = f"scored AS (SELECT DISTINCT * REPLACE ({json_object_sql('params')} AS params) FROM trials WHERE isfinite(score))"

_HYPERPARAMETER_COLUMNS = ", ".join(
    (
        f"params ->> '{name}' AS {name}"
        if dtype == "string"
        else f"{json_number_sql('params', name, dtype.upper())} AS {name}"
    )
    for name, dtype in HYPERPARAMETER_TYPES.items()
)

_FOREST_POINTS_CTE = f"""
    {_SCORED_TRIALS_CTE},
    errors AS (
        SELECT experiment_id, trial_no, {json_number_sql("params", "n_estimators", "INT")} AS n_estimators,
            (1 - score) * 100 AS error_pct
        FROM scored WHERE model = 'forest'
    ),
    points AS (
        SELECT *, row_number() OVER along AS point_no, round(abs(error_pct - lag(error_pct) OVER along), 9) AS change
        FROM errors WHERE n_estimators > 0
        WINDOW along AS (PARTITION BY experiment_id ORDER BY n_estimators, error_pct, trial_no)
    )
"""

CURRENT_RESULTS = f"""
    WITH {LATEST_RESULTS_CTE}
    SELECT {_RUN_KEY}, result_id, saved_at, cv_score, n_features, n_scored, oob_score, n_estimators, best_iteration,
        training_seconds, inference_seconds
    FROM results
"""

MODEL_PERFORMANCE_STATS = f"""
    WITH {LATEST_RESULTS_CTE}
    SELECT model, count(*) AS n_experiments, avg(cv_score) AS mean_cv_score, stddev_pop(cv_score) AS std_cv_score,
        max(cv_score) AS best_cv_score,
        first(experiment_id ORDER BY cv_score DESC, experiment_id) FILTER (cv_score IS NOT NULL) AS best_experiment_id,
        avg(training_seconds / 60) AS mean_training_minutes,
        avg(1000 * inference_seconds / nullif(n_scored, 0)) AS mean_inference_ms
    FROM results WHERE model IN ('logistic', 'forest', 'boosting', 'gaussian') GROUP BY model
"""

RESULT_INVENTORY = f"""
    WITH {LATEST_RESULTS_CTE},
    experiments AS (
        {expand_template("SELECT experiment_id FROM @", ("run_results", "predictions", "trials", "grid_scores"), " UNION ")}
    ),
    counted AS (
        SELECT *,
            (SELECT count(DISTINCT result_id) FROM run_results WHERE ({_RUN_KEY}) = (m.experiment_id, m.model)) AS n_saves,
            (SELECT count(*) FROM predictions WHERE ({_RUN_KEY}) = (m.experiment_id, m.model)) AS n_predictions,
            if(
                model = 'logistic',
                (SELECT count(DISTINCT c_value) FROM grid_scores WHERE experiment_id = m.experiment_id),
                (SELECT count(DISTINCT trial_no) FROM trials WHERE ({_RUN_KEY}) = (m.experiment_id, m.model))
            ) AS n_trials
        FROM (SELECT *, unnest(['logistic', 'forest', 'boosting', 'gaussian']) AS model FROM experiments) m
    )
    SELECT {_RUN_KEY},
        CASE WHEN n_saves = 0 THEN 'no_result' WHEN result_id IS NULL THEN 'unreadable'
            WHEN n_predictions = 0 THEN 'no_predictions' WHEN n_trials = 0 THEN 'no_trials' ELSE 'ok' END AS status,
        n_saves, n_predictions, n_trials, result_id, doc ->> 'model_type' AS model_type, cv_score
    FROM counted LEFT JOIN results USING ({_RUN_KEY})
"""

TIMING_RANKS = f"""
    WITH {LATEST_RESULTS_CTE},
    costs AS (
        SELECT {_RUN_KEY}, {_TIMING_COLUMNS}, try_cast((doc ->> '$.timing.start_time') || 'Z' AS TIMESTAMPTZ) AS started_at,
            try_cast((doc ->> '$.timing.end_time') || 'Z' AS TIMESTAMPTZ) AS ended_at
        FROM results
    )
    SELECT *,
        if(training_minutes IS NULL, NULL, rank() OVER (experiment ORDER BY training_minutes))::INT AS training_rank,
        if(inference_ms IS NULL, NULL, rank() OVER (experiment ORDER BY inference_ms))::INT AS inference_rank
    FROM costs WINDOW experiment AS (PARTITION BY experiment_id)
"""

MODEL_SUMMARY = f"""
    WITH {LATEST_RESULTS_CTE}
    SELECT {_RUN_KEY}, coalesce(cv_score, 0) AS cv_score, f1_macro, f1_micro, f1_weighted, precision_macro, recall_macro,
        roc_auc_ovr, roc_auc_ovo, {_TIMING_COLUMNS}, coalesce(n_features, 0) AS n_features
    FROM results
    JOIN ({EVALUATION_DOCUMENTS}) USING ({_RUN_KEY})
    JOIN (SELECT {_RUN_KEY}, max(macro_auc) AS roc_auc_ovr FROM ({ROC_AUC_ONE_VS_REST}) GROUP BY ALL) USING ({_RUN_KEY})
    JOIN (SELECT {_RUN_KEY}, max(macro_auc) AS roc_auc_ovo FROM ({ROC_AUC_ONE_VS_ONE}) GROUP BY ALL) USING ({_RUN_KEY})
"""

TYPED_TRIALS = f"""
    WITH {_SCORED_TRIALS_CTE},
    bounded AS (
        SELECT *, {json_number_sql("params", "length_scale_bounds[0]")} AS low,
            {json_number_sql("params", "length_scale_bounds[1]")} AS high,
            json_array_length(params, '$.length_scale_bounds') = 2 AND low + high IS NOT NULL AS is_pair
        FROM scored
    )
    SELECT {_RUN_KEY}, trial_no, trial_state, score,
        (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS duration_seconds, {_HYPERPARAMETER_COLUMNS},
        if(is_pair, low, NULL) AS bounds_low, if(is_pair, high, NULL) AS bounds_high
    FROM bounded
"""

GRID_SUMMARY = """
    WITH folds AS (
        SELECT DISTINCT experiment_id, c_value, fold_no, if(isfinite(score), score, NULL) AS score,
            if(isfinite(fit_seconds), fit_seconds, NULL) AS seconds
        FROM grid_scores
    ),
    settings AS (
        SELECT experiment_id, c_value, count(*) AS n_folds, if(count(score) = count(*), avg(score), NULL) AS mean_score,
            if(count(score) = count(*), stddev_pop(score), NULL) AS std_score, avg(seconds) AS mean_fit_seconds,
            stddev_pop(seconds) AS std_fit_seconds
        FROM folds GROUP BY ALL
    )
    SELECT *, mean_score IS NOT NULL AND row_number() OVER best_first = 1 AS is_best
    FROM settings WINDOW best_first AS (PARTITION BY experiment_id ORDER BY round(mean_score, 9) DESC, c_value)
"""

TUNING_HISTORIES = f"""
    WITH {_SCORED_TRIALS_CTE},
    steps AS (
        SELECT {_RUN_KEY}, trial_no + 1 AS trial_number, score FROM scored WHERE model != 'logistic'
        UNION ALL
        SELECT experiment_id, 'logistic', row_number() OVER (PARTITION BY experiment_id ORDER BY c_value), mean_score
        FROM ({GRID_SUMMARY})
    )
    SELECT *, max(score) OVER (run ORDER BY trial_number) AS best_so_far, max(score) OVER run AS best_score
    FROM steps WHERE score IS NOT NULL WINDOW run AS (PARTITION BY {_RUN_KEY})
"""

BEST_TRIALS = f"""
    WITH best AS (
        SELECT {_RUN_KEY}, trial_no AS best_trial_no, score AS best_score, params AS best_params
        FROM trials WHERE isfinite(score)
        QUALIFY row_number() OVER (PARTITION BY {_RUN_KEY} ORDER BY score DESC, trial_no) = 1
    )
    FROM (
        SELECT {_RUN_KEY}, count(DISTINCT trial_no) AS n_trials,
            count(DISTINCT trial_no) FILTER (isfinite(score)) AS n_scored
        FROM trials GROUP BY ALL
    )
    LEFT JOIN best USING ({_RUN_KEY})
"""

LEARNING_RATE_TRACES = f"""
    WITH {_SCORED_TRIALS_CTE}
    SELECT experiment_id, trial_no + 1 AS trial_number, score,
        {json_number_sql("params", "learning_rate")} AS learning_rate,
        max(score) OVER (experiment ORDER BY trial_no) AS best_so_far,
        row_number() OVER (experiment ORDER BY score DESC, trial_no) = 1 AS is_best
    FROM scored WHERE model = 'boosting' WINDOW experiment AS (PARTITION BY experiment_id)
"""

FOREST_ERROR_CURVES = f"""
    WITH {_FOREST_POINTS_CTE}, {LATEST_RESULTS_CTE}
    SELECT experiment_id, point_no, trial_no, points.n_estimators, error_pct, finals.n_estimators AS final_trees,
        (1 - oob_score) * 100 AS oob_error_pct
    FROM points LEFT JOIN (FROM results WHERE model = 'forest') finals USING (experiment_id)
"""

FOREST_ERROR_PLATEAUS = f"""
    WITH {_FOREST_POINTS_CTE},
    marked AS (
        SELECT *, point_no - 1 >= 10 AND change < 0.05 AND coalesce(max(change) OVER ahead, 0) <= 0.05 AS is_flat
        FROM points
        WINDOW ahead AS (PARTITION BY experiment_id ORDER BY point_no ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING)
    )
    SELECT experiment_id, count(*) AS n_points, bool_or(is_flat) AS plateau_found,
        coalesce(arg_min(n_estimators, point_no) FILTER (is_flat), 250) AS plateau_trees
    FROM marked GROUP BY experiment_id
"""

TOP_IMPORTANCES = f"""
    SELECT {_RUN_KEY}, row_number() OVER (PARTITION BY {_RUN_KEY} ORDER BY importance DESC, feature)::INT AS rank_no, feature,
        importance
    FROM (SELECT DISTINCT * FROM importances WHERE isfinite(importance)) QUALIFY rank_no <= 20
"""

TOP_COEFFICIENTS = """
    SELECT experiment_id, class_name,
        row_number() OVER (PARTITION BY experiment_id, class_name ORDER BY abs(coefficient) DESC, feature)::INT
            AS rank_no,
        feature, coefficient, abs(coefficient) AS abs_coefficient
    FROM (SELECT DISTINCT * FROM coefficients WHERE isfinite(coefficient)) QUALIFY rank_no <= 10
"""

COMBINED_IMPORTANCES = """
    SELECT experiment_id, feature,
        coalesce(max(importance) FILTER (model = 'forest' AND isfinite(importance)), 0) AS forest_importance,
        coalesce(max(importance) FILTER (model = 'boosting' AND isfinite(importance)), 0) AS boosting_importance,
        sqrt(greatest(forest_importance, 0) * greatest(boosting_importance, 0)) AS combined_score
    FROM importances
    WHERE model IN ('forest', 'boosting')
        AND experiment_id IN (SELECT experiment_id FROM importances WHERE model = 'forest')
        AND experiment_id IN (SELECT experiment_id FROM importances WHERE model = 'boosting')
    GROUP BY experiment_id, feature
"""

DIVERSE_FEATURES = f"""
    WITH ordered AS (
        SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY combined_score DESC, feature) AS place
        FROM ({COMBINED_IMPORTANCES}) LEFT JOIN feature_groups USING (feature)
    ),
    leaders AS (
        FROM ordered
        QUALIFY feature_group IS NULL OR place = min(place) OVER (PARTITION BY experiment_id, feature_group)
    ),
    options AS (
        SELECT experiment_id, row_number() OVER (PARTITION BY experiment_id ORDER BY place) AS pick_no, feature,
            combined_score, 1 AS choice
        FROM leaders QUALIFY pick_no <= 8
        UNION ALL SELECT experiment_id, place, feature, combined_score, 2
        FROM ordered WHERE place <= 6 AND combined_score > 0
        UNION ALL SELECT experiment_id, unnest(range(1, 7)), unnest({list(FALLBACK_FEATURES)}), NULL, 3
        FROM (SELECT DISTINCT experiment_id FROM importances)
    ),
    enough AS (FROM options QUALIFY count(*) OVER (PARTITION BY experiment_id, choice) >= 5)
    SELECT experiment_id, pick_no::INT AS pick_no, feature, feature_group, combined_score,
        ['diverse', 'top', 'fallback'][choice] AS picked_by
    FROM enough LEFT JOIN feature_groups USING (feature) QUALIFY choice = min(choice) OVER (PARTITION BY experiment_id)
"""
