"""Batch equivalents of the streaming aggregations, as DuckDB SQL over the full tables."""

from racketlab.plans.common_sql import (
    SENSOR_VALUES_CTE,
    VALID_SAMPLES_CTE,
    VALID_PREDICTIONS_CTE,
    expand_template,
)
from racketlab.plans.quality_sql import class_metrics_sql
from racketlab.schema import AXES

DAILY_FEATURE_PROFILE = f"""
    WITH {SENSOR_VALUES_CTE}
    SELECT test_date, feature, count(x) AS n_values, count(*) - count(x) AS n_missing, avg(x) AS mean_value,
        stddev_pop(x) AS std_value, min(x) AS min_value, max(x) AS max_value
    FROM sensor_cells WHERE test_date IS NOT NULL GROUP BY ALL
"""

RECORDING_SUMMARIES = f"""
    WITH {VALID_SAMPLES_CTE}
    SELECT player_id, recording_id, count(*) AS n_samples, min(sampled_at) AS first_at, max(sampled_at) AS last_at,
        {expand_template("avg(@) AS @_mean", AXES)}, {expand_template("var_samp(@) AS @_var", AXES)},
        {expand_template("sqrt(avg(@ * @)) AS @_rms", AXES)}, max(a) AS a_max, max(g) AS g_max
    FROM physical GROUP BY ALL
"""

DAILY_METRICS = f"""
    WITH {VALID_PREDICTIONS_CTE},
    dated AS (
        SELECT *, make_timestamp(epoch_us(scored_at))::DATE AS scored_date FROM scored WHERE scored_at IS NOT NULL
    )
    SELECT experiment_id, model, scored_date, n_rows, sum(hits) / n_rows AS accuracy,
        avg(f1_score) FILTER (occurs) AS f1_macro, n_uncertain
    FROM ({class_metrics_sql("experiment_id, model, scored_date", "dated")})
    GROUP BY experiment_id, model, scored_date, n_rows, n_uncertain
"""
