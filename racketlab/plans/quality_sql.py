"""DuckDB SQL equivalents of the ``quality`` plans."""

from racketlab.plans.common_sql import VALID_PREDICTIONS_CTE, expand_template, histogram

_RUN_KEY = "experiment_id, model"
_MODEL_PAIR_KEY = "experiment_id, model_a, model_b"
_CLASS_F1_TEMPLATE = "2 * count_if(by_@ = k AND y_true = k) / nullif(count_if(by_@ = k) + count_if(y_true = k), 0) AS f1_@"


def class_metrics_sql(group_keys: str, relation: str = "scored") -> str:
    """Build a query that computes precision, recall and F1 per group and class."""
    return f"""
        SELECT {group_keys}, class_id, count(*) AS n_rows, count(*) FILTER (positive) AS support,
            count(*) FILTER (y_pred = class_id) AS predicted, count(*) FILTER (positive AND y_pred = class_id) AS hits,
            support + predicted > 0 AS occurs, coalesce(hits / nullif(predicted, 0), 0) AS precision_score,
            coalesce(hits / nullif(support, 0), 0) AS recall_score,
            coalesce(2 * hits / nullif(predicted + support, 0), 0) AS f1_score,
            avg(1 - confidence) AS mean_uncertainty, count(*) FILTER (confidence < 0.5) AS n_uncertain
        FROM {relation} GROUP BY {group_keys}, class_id
    """


_METRIC_NAMES = ("precision", "recall", "f1")
_CLASS_METRICS_CTE = (
    f"{VALID_PREDICTIONS_CTE}, classes AS ({class_metrics_sql(_RUN_KEY)})"
)

_THRESHOLDS_CTE = f"""
    {VALID_PREDICTIONS_CTE},
    steps AS (
        SELECT {_RUN_KEY}, class_id, score AS threshold, count(*) FILTER (positive) AS pos,
            count(*) FILTER (NOT positive) AS neg
        FROM scored GROUP BY ALL
    ),
    thresholds AS (
        SELECT *, sum(pos) OVER down AS tp, sum(neg) OVER down AS fp,
            sum(pos) OVER curve AS p, sum(neg) OVER curve AS n,
            row_number() OVER down AS step_no, pos = lead(pos) OVER down AND neg = lead(neg) OVER down AS repeats
        FROM steps WINDOW curve AS (PARTITION BY {_RUN_KEY}, class_id), down AS (curve ORDER BY threshold DESC)
    )
"""

PREDICTED_LABELS = f"""
    WITH {VALID_PREDICTIONS_CTE}
    SELECT DISTINCT {_RUN_KEY}, swing_id, y_true, y_pred, ['Air Swing', 'Full Power', 'Stable'][y_pred + 1] AS class_name,
        confidence, 1 - confidence AS uncertainty, 1 - confidence > 0.5 AS is_uncertain
    FROM decided
"""

CONFUSION_MATRICES = f"""
    WITH {VALID_PREDICTIONS_CTE}
    SELECT {_RUN_KEY}, class_id AS y_true, chosen AS y_pred, count(*) FILTER (positive AND y_pred = chosen) AS n_rows,
        n_rows / nullif(count(*) FILTER (positive), 0) AS row_share
    FROM (SELECT *, unnest([0, 1, 2]) AS chosen FROM scored) GROUP BY {_RUN_KEY}, class_id, chosen
"""

CLASSIFICATION_REPORT = f"""
    WITH {_CLASS_METRICS_CTE}
    SELECT {_RUN_KEY}, ['air swing', 'full power', 'stable'][class_id + 1] AS row_name, {expand_template("@_score", _METRIC_NAMES)}, support
    FROM classes WHERE occurs
    UNION ALL SELECT {_RUN_KEY}, 'accuracy', {expand_template("sum(hits) / n_rows", _METRIC_NAMES)}, n_rows
    FROM classes GROUP BY {_RUN_KEY}, n_rows
    UNION ALL SELECT {_RUN_KEY}, 'macro avg', {expand_template("avg(@_score)", _METRIC_NAMES)}, n_rows
    FROM classes WHERE occurs GROUP BY {_RUN_KEY}, n_rows
    UNION ALL SELECT {_RUN_KEY}, 'weighted avg', {expand_template("sum(@_score * support) / n_rows", _METRIC_NAMES)}, n_rows
    FROM classes GROUP BY {_RUN_KEY}, n_rows
"""

EVALUATION_DOCUMENTS = f"""
    WITH {_CLASS_METRICS_CTE}
    SELECT {_RUN_KEY}, avg(f1_score) FILTER (occurs) AS f1_macro, sum(hits) / sum(support) AS f1_micro,
        sum(f1_score * support) / sum(support) AS f1_weighted,
        {expand_template("avg(@_score) FILTER (occurs) AS @_macro", ("precision", "recall"))},
        {expand_template("list(@_score ORDER BY class_id) AS @_per_class", ("f1", "precision", "recall"))},
        list(support ORDER BY class_id) AS support_per_class, list(counts ORDER BY class_id) AS confusion_matrix,
        ['air_swing', 'full_power', 'stable'] AS class_names
    FROM classes JOIN (
        SELECT {_RUN_KEY}, y_true AS class_id, list(n_rows ORDER BY y_pred) AS counts
        FROM ({CONFUSION_MATRICES}) GROUP BY ALL
    ) USING ({_RUN_KEY}, class_id)
    GROUP BY {_RUN_KEY}
"""

ROC_AUC_ONE_VS_REST = f"""
    WITH {_THRESHOLDS_CTE},
    areas AS (
        SELECT {_RUN_KEY}, class_id, p::BIGINT AS n_positive, n::BIGINT AS n_negative,
            sum(neg * (tp - pos / 2)) / nullif(p * n, 0) AS auc
        FROM thresholds GROUP BY {_RUN_KEY}, class_id, p, n
    )
    SELECT *, if(count(auc) OVER run = 3, avg(auc) OVER run, 0) AS macro_auc
    FROM areas WINDOW run AS (PARTITION BY {_RUN_KEY})
"""

ROC_AUC_ONE_VS_ONE = f"""
    WITH {VALID_PREDICTIONS_CTE},
    contests AS (
        SELECT *, y_true IN (class_id, rival) AS takes_part
        FROM (SELECT *, unnest([0, 1, 2]) AS rival FROM scored) WHERE rival != class_id
    ),
    ranked AS (
        SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank
        FROM contests WINDOW up AS (PARTITION BY {_RUN_KEY}, class_id, rival, takes_part ORDER BY score)
    ),
    areas AS (
        SELECT {_RUN_KEY}, class_id, rival, count(*) FILTER (positive) AS p, count(*) FILTER (y_true = rival) AS n,
            (sum(mid_rank) FILTER (positive) - p * (p + 1) / 2) / nullif(p * n, 0) AS auc
        FROM ranked GROUP BY {_RUN_KEY}, class_id, rival
    ),
    pairs AS (
        SELECT {_RUN_KEY}, a.class_id AS class_a, b.class_id AS class_b, a.p AS n_a, b.p AS n_b, a.auc AS auc_a,
            b.auc AS auc_b, (a.auc + b.auc) / 2 AS pair_auc
        FROM areas a JOIN areas b USING ({_RUN_KEY})
        WHERE a.rival = b.class_id AND b.rival = a.class_id AND a.rival > b.rival
    )
    SELECT *, if(count(pair_auc) OVER run = 3, avg(pair_auc) OVER run, 0) AS macro_auc
    FROM pairs WINDOW run AS (PARTITION BY {_RUN_KEY})
"""

ROC_CURVES = f"""
    WITH {_THRESHOLDS_CTE}, drawn AS (FROM thresholds WHERE p > 0 AND n > 0 AND (step_no = 1 OR repeats IS NOT TRUE))
    SELECT {_RUN_KEY}, class_id, row_number() OVER (PARTITION BY {_RUN_KEY}, class_id ORDER BY step_no) AS point_no, threshold,
        fp / n AS fpr, tp / p AS tpr
    FROM drawn
    UNION ALL SELECT DISTINCT {_RUN_KEY}, class_id, 0, NULL, 0, 0 FROM drawn
"""

PRECISION_RECALL_CURVES = f"""
    WITH {_THRESHOLDS_CTE}
    SELECT {_RUN_KEY}, class_id, step_no AS point_no, threshold, tp / (tp + fp) AS precision_score, tp / p AS recall_score
    FROM thresholds WHERE p > 0
    UNION ALL SELECT DISTINCT {_RUN_KEY}, class_id, 0, NULL, 1, 0 FROM thresholds WHERE p > 0
"""

PRECISION_RECALL_AUC = f"""
    WITH {VALID_PREDICTIONS_CTE},
    strips AS (
        SELECT *, (recall_score - lag(recall_score) OVER along)
            * (precision_score + lag(precision_score) OVER along) / 2 AS area
        FROM ({PRECISION_RECALL_CURVES}) WINDOW along AS (PARTITION BY {_RUN_KEY}, class_id ORDER BY point_no)
    )
    FROM (
        SELECT {_RUN_KEY}, class_id, count(*) FILTER (positive) AS n_positive, avg(positive::INT) AS prevalence
        FROM scored GROUP BY ALL
    )
    LEFT JOIN (SELECT {_RUN_KEY}, class_id, sum(area) AS pr_auc FROM strips GROUP BY ALL) USING ({_RUN_KEY}, class_id)
"""

CALIBRATION_CURVES = f"""
    WITH {VALID_PREDICTIONS_CTE}
    SELECT {_RUN_KEY}, class_id, greatest(ceil(10 * score) - 1, 0)::INT AS bin_no, count(*) AS n_rows,
        avg(score) AS mean_predicted, avg(positive::INT) AS fraction_positive
    FROM scored GROUP BY ALL
"""

CALIBRATION_ERRORS = f"""
    SELECT {_RUN_KEY}, class_id, count(*)::INT AS n_bins, avg(abs(mean_predicted - fraction_positive)) AS calibration_error,
        sum(n_rows * abs(mean_predicted - fraction_positive)) / sum(n_rows) AS weighted_error
    FROM ({CALIBRATION_CURVES}) GROUP BY ALL
"""

UNCERTAINTY_SUMMARY = f"""
    WITH {VALID_PREDICTIONS_CTE}
    SELECT {_RUN_KEY}, count(*) AS n_rows, avg(1 - confidence) AS mean_uncertainty,
        stddev_pop(1 - confidence) AS std_uncertainty, min(1 - confidence) AS min_uncertainty,
        max(1 - confidence) AS max_uncertainty, avg(confidence) AS mean_confidence,
        count(*) FILTER (1 - confidence > 0.5) AS n_high, 100 * n_high / n_rows AS pct_high
    FROM usable GROUP BY {_RUN_KEY}
"""

UNCERTAINTY_HISTOGRAMS = f"""
    WITH {VALID_PREDICTIONS_CTE},
    quantities AS (
        SELECT experiment_id, unnest(['uncertainty', 'confidence']) AS quantity,
            unnest([1 - confidence, confidence]) AS x
        FROM usable WHERE model = 'gaussian'
    )
    FROM ({histogram("quantities", "experiment_id, quantity", 30, "n_rows")})
"""

PLAYER_ERRORS = f"""
    WITH {VALID_PREDICTIONS_CTE}, classes AS ({class_metrics_sql(_RUN_KEY + ", player_id", "scored JOIN swings USING (swing_id)")})
    SELECT {_RUN_KEY}, player_id, n_rows, (n_rows - sum(hits))::BIGINT AS n_wrong, sum(hits) / n_rows AS accuracy,
        avg(f1_score) FILTER (occurs) AS f1_macro, avg(mean_uncertainty) AS mean_uncertainty
    FROM classes GROUP BY {_RUN_KEY}, player_id, n_rows
"""

PAIRWISE_MODEL_COMPARISON = f"""
    WITH {VALID_PREDICTIONS_CTE},
    votes AS (SELECT DISTINCT {_RUN_KEY}, swing_id, player_id, y_true, y_pred FROM usable JOIN swings USING (swing_id)),
    shared AS (
        SELECT experiment_id, a.model AS model_a, b.model AS model_b, player_id, y_true, a.y_pred AS by_a,
            b.y_pred AS by_b
        FROM votes a JOIN votes b USING (experiment_id, swing_id, player_id, y_true) WHERE a.model < b.model
    ),
    counts AS (
        SELECT {_MODEL_PAIR_KEY}, count(*) AS n_swings, count(DISTINCT player_id) AS n_players,
            count(*) FILTER (by_a != by_b) AS n_disagree,
            count(*) FILTER (by_a = y_true AND by_b != y_true) AS only_a_right,
            count(*) FILTER (by_a != y_true AND by_b = y_true) AS only_b_right,
            count(*) FILTER (by_a != y_true AND by_b != y_true) AS both_wrong
        FROM shared GROUP BY ALL
    ),
    classes AS (
        SELECT {_MODEL_PAIR_KEY}, {expand_template(_CLASS_F1_TEMPLATE, "ab")} FROM shared, unnest([0, 1, 2]) AS labels(k) GROUP BY {_MODEL_PAIR_KEY}, k
    ),
    leads AS (
        SELECT {_MODEL_PAIR_KEY}, sum((by_a = y_true)::INT - (by_b = y_true)::INT) AS lead FROM shared GROUP BY {_MODEL_PAIR_KEY}, player_id
    )
    FROM counts
    JOIN (SELECT {_MODEL_PAIR_KEY}, avg(f1_a) - avg(f1_b) AS f1_gap FROM classes GROUP BY ALL) USING ({_MODEL_PAIR_KEY})
    JOIN (SELECT {_MODEL_PAIR_KEY}, sum(lead) / nullif(sqrt(sum(lead * lead)), 0) AS z_score FROM leads GROUP BY ALL)
        USING ({_MODEL_PAIR_KEY})
"""
