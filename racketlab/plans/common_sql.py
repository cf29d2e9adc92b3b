"""Shared SQL fragments for the ``*_sql`` modules.

Those modules define the expected output of each exact report in single-node DuckDB SQL, not optimised for scale.
No job runs these reference queries: they document the results, and the tests compare Spark's output against them.
"""

from collections.abc import Iterable

from racketlab.schema import AXES, BUCKET_COLUMNS, SENSOR_COLUMNS


def expand_template(template: str, values: Iterable, separator: str = ", ") -> str:
    """Substitute each value for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", str(value)) for value in values)


def unit_factor_sql(column_name_expr: str) -> str:
    """Return SQL for the unit conversion factor, given an expression that evaluates to a sensor column name."""
    return f"(CASE WHEN {column_name_expr} LIKE 'a%' THEN 2 / 32768 * 9.81 ELSE 250 / 32768 * pi() / 180 END)"


def cells(table: str, columns: Iterable[str]) -> str:
    """Return SQL that unpivots swing columns to long format, replacing non-finite values with null."""
    return f"""
        SELECT swing_id, testmode, test_date, feature, CASE WHEN isfinite(x) THEN x END AS x
        FROM (SELECT swing_id, testmode, test_date, {expand_template("@::DOUBLE AS @", columns)} FROM {table})
        UNPIVOT INCLUDE NULLS (x FOR feature IN ({expand_template("@", columns)}))
    """


def json_number_sql(json_expr: str, path: str, sql_type: str = "DOUBLE") -> str:
    """Return SQL for the number at ``path`` in valid JSON (null if missing or incompatible with ``sql_type``)."""
    allowed_types = (
        "'BIGINT', 'UBIGINT', 'DOUBLE'"
        if sql_type == "DOUBLE"
        else "'BIGINT', 'UBIGINT'"
    )
    cast_expr = f"try_cast({json_expr} ->> '$.{path}' AS {sql_type})"
    return f"CASE WHEN json_type({json_expr}, '$.{path}') IN ({allowed_types}) THEN {cast_expr} END"


def json_object_sql(json_expr: str) -> str:
    return f"CASE WHEN json_valid({json_expr}) AND ltrim({json_expr}, e' \\n\\t\\r') LIKE '{{%' THEN {json_expr} END"


def histogram(
    table: str, group_keys: str, n_bins: int, count_column: str, nudge: float = 1e-9
) -> str:
    """Return SQL for an equal-width histogram of ``x`` for each group in ``table``."""
    return f"""
        WITH ranges AS (
            SELECT {group_keys}, min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
            FROM {table} WHERE x IS NOT NULL GROUP BY ALL
        ), counts AS (
            SELECT {group_keys}, least(floor({n_bins} * (x - low) / (high - low) + {nudge}), {n_bins - 1})::INT AS bin_no,
                count(*) AS n
            FROM {table} JOIN ranges USING ({group_keys}) WHERE x IS NOT NULL GROUP BY ALL
        )
        SELECT {group_keys}, bin_no, low + (high - low) * bin_no / {n_bins} AS bin_low,
            low + (high - low) * (bin_no + 1) / {n_bins} AS bin_high, coalesce(n, 0) AS {count_column}
        FROM (SELECT *, unnest(range({n_bins}))::INT AS bin_no FROM ranges) LEFT JOIN counts USING ({group_keys}, bin_no)
    """


ANSWERED_SWINGS_CTE = f"""kept AS (SELECT * FROM swings WHERE {expand_template("@ IS DISTINCT FROM '???'", BUCKET_COLUMNS, " AND ")})"""

SPLIT_SWINGS_CTE = f"""
    {ANSWERED_SWINGS_CTE},
    test_players AS (SELECT player_id FROM swings JOIN split_entries USING (swing_id) WHERE side = 'test'),
    sided AS (SELECT *, if(player_id IN (FROM test_players), 'test', 'train') AS side FROM kept)
"""

SENSOR_VALUES_CTE = f"""
    {ANSWERED_SWINGS_CTE}, sensor_cells AS (SELECT * REPLACE (x * {unit_factor_sql("feature")} AS x) FROM ({cells("kept", SENSOR_COLUMNS)}))
"""

CLASS_COUNT_AGGREGATES = """
    count(*) FILTER (testmode = 0) AS n_air_swing,
    count(*) FILTER (testmode = 1) AS n_full_power,
    count(*) FILTER (testmode = 2) AS n_stable
"""

VALID_SAMPLES_CTE = f"""
    sound AS (
        SELECT DISTINCT *, sqrt(ax ^ 2 + ay ^ 2 + az ^ 2) AS a, sqrt(gx ^ 2 + gy ^ 2 + gz ^ 2) AS g
        FROM imu_samples WHERE ax ^ 2 + ay ^ 2 + az ^ 2 <= 262144 ^ 2 AND {expand_template("@ IS NOT NULL", AXES, " AND ")}
    ),
    physical AS (SELECT * REPLACE ({expand_template("@ * " + unit_factor_sql("'@'") + " AS @", [*AXES, "a", "g"])}) FROM sound)
"""

VALID_PREDICTIONS_CTE = """
    decided AS (
        SELECT *, list_position(proba, list_max(proba))::INT - 1 AS y_pred, list_max(proba) AS confidence
        FROM predictions
        WHERE len(proba) = 3 AND proba[1] BETWEEN 0 AND 1 AND proba[2] BETWEEN 0 AND 1 AND proba[3] BETWEEN 0 AND 1
    ),
    usable AS (SELECT * FROM decided WHERE y_true IN (0, 1, 2)),
    scored AS (
        SELECT *, proba[class_id + 1] AS score, y_true = class_id AS positive
        FROM (SELECT *, unnest([0, 1, 2]) AS class_id FROM usable)
    )
"""

LATEST_RESULTS_CTE = f"""
    latest AS (
        SELECT * FROM (SELECT DISTINCT * REPLACE ({json_object_sql("doc")} AS doc) FROM run_results) WHERE doc IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY experiment_id, model ORDER BY saved_at DESC, result_id DESC) = 1
    ),
    results AS (
        SELECT *, {json_number_sql("doc", "cv_score")} AS cv_score,
            {json_number_sql("doc", "n_features", "INT")} AS n_features,
            {json_number_sql("doc", "n_scored", "BIGINT")} AS n_scored,
            {json_number_sql("doc", "oob_score")} AS oob_score,
            {json_number_sql("doc", "n_estimators", "INT")} AS n_estimators,
            {json_number_sql("doc", "best_iteration", "INT")} AS best_iteration,
            {json_number_sql("doc", "timing.total_training_time_seconds")} AS training_seconds,
            {json_number_sql("doc", "timing.inference_time_seconds")} AS inference_seconds
        FROM latest
    )
"""
