"""DuckDB reference queries for ``preparation``."""

from itertools import combinations

from racketlab.plans.common_sql import (
    ANSWERED_SWINGS_CTE,
    SENSOR_VALUES_CTE,
    SPLIT_SWINGS_CTE,
    expand_template,
    unit_factor_sql,
)
from racketlab.schema import BINARY_COLUMNS, BUCKET_COLUMNS, ID_COLUMNS, SENSOR_COLUMNS
from racketlab.sources.tables import SWING_TYPES


def _standardise_sql(
    input_table: str, fit_table: str, leading_columns: str, trailing_columns: str = ""
) -> str:
    moments = expand_template(
        "avg(f_@) AS m_@, if(min(f_@) < max(f_@), stddev_pop(f_@), NULL) AS s_@",
        SENSOR_COLUMNS,
    )
    indicators = expand_template(
        f"if(@ IN (SELECT @ FROM {fit_table}) AND @ > (SELECT min(@) FROM {fit_table}), '@_' || @, NULL)",
        BUCKET_COLUMNS,
    )
    return f"""
        SELECT {leading_columns}, {expand_template("if(isfinite(@), coalesce((@ - m_@) / s_@, 0), NULL) AS @", SENSOR_COLUMNS)}, {trailing_columns}
            list_filter([{indicators}], lambda name: name IS NOT NULL) AS indicators
        FROM {input_table},
            (SELECT {moments} FROM (SELECT {expand_template("if(isfinite(@), @, NULL) AS f_@", SENSOR_COLUMNS)} FROM {fit_table}))
    """


def _count_missing_sql(columns: list[str]) -> str:
    predicates = (
        f"isfinite({name})" if SWING_TYPES[name] == "double" else f"{name} IS NOT NULL"
        for name in columns
    )
    return expand_template("count(*) FILTER ((@) IS NOT TRUE)", predicates, " + ")


_VOCABULARY_CTE = f"""
    {ANSWERED_SWINGS_CTE},
    categories AS ({expand_template(
        "SELECT '@' AS column_name, @::TEXT AS category, (row_number() OVER (ORDER BY @) - 1)::INT AS category_no, "
        "count(*) AS n_swings FROM kept WHERE @ IS NOT NULL GROUP BY @",
        BUCKET_COLUMNS + BINARY_COLUMNS,
        " UNION ALL ",
    )}),
    vocabulary AS (
        SELECT *, if(category_no > 0 AND column_name IN {BUCKET_COLUMNS}, column_name || '_' || category, NULL)
            AS indicator
        FROM categories
    ),
    grip AS (SELECT count(*) > 0 AS is_kept FROM kept WHERE hold_racket_handed IS DISTINCT FROM handedness)
"""

CATEGORY_VOCABULARY = f"WITH {_VOCABULARY_CTE} FROM vocabulary"

CLEAN_PHYSICAL_SWINGS = f"""
    WITH {ANSWERED_SWINGS_CTE}
    SELECT swing_id, player_id, testmode, {expand_template("if(isfinite(@), @ * " + unit_factor_sql("'@'") + ", NULL) AS @", SENSOR_COLUMNS)},
        gender, age, play_years, height, weight, handedness, hold_racket_handed
    FROM kept
"""

PROCESSED_SWINGS = f"WITH {ANSWERED_SWINGS_CTE} {_standardise_sql('kept', 'kept', expand_template('@', ID_COLUMNS), 'gender, handedness,')}"

TRAIN_FITTED_SWINGS = f"""
    WITH {SPLIT_SWINGS_CTE}, training AS (FROM sided WHERE side = 'train')
    {_standardise_sql("sided", "training", "swing_id, player_id, side, testmode")}
"""

SCALER_PARAMETERS = f"""
    WITH {SENSOR_VALUES_CTE}
    SELECT feature, {unit_factor_sql("feature")} AS unit_factor, count(x) AS n_values, avg(x) AS mean_value,
        if(min(x) < max(x), stddev_pop(x), 1) AS scale_value
    FROM (SELECT unnest({list(SENSOR_COLUMNS)}) AS feature) LEFT JOIN sensor_cells USING (feature) GROUP BY feature
"""

_COLUMN_PAIRS = ", ".join(
    f"{{earlier: '{a}', later: '{b}', same: count(*) FILTER ({a} IS DISTINCT FROM {b}) = 0}}"
    for a, b in combinations(SWING_TYPES, 2)
    if SWING_TYPES[a] == SWING_TYPES[b]
)

DUPLICATE_COLUMNS = f"""
    WITH {ANSWERED_SWINGS_CTE}, compared AS (SELECT [{_COLUMN_PAIRS}] AS pairs FROM kept)
    SELECT column_name, list_position({list(SWING_TYPES)}, column_name)::INT AS column_no,
        list_filter(pairs, lambda pair: pair.later = column_name AND pair.same)[1].earlier AS duplicate_of
    FROM (SELECT pairs, unnest({list(SWING_TYPES)}) AS column_name FROM compared)
"""

_COUNT_AGGREGATES = "count(*), count(DISTINCT player_id), " + expand_template(
    "count(*) FILTER (testmode = @)", range(3)
)

PREPROCESS_VALIDATION = f"""
    WITH {_VOCABULARY_CTE},
    width AS (SELECT 43 + (FROM grip)::INT + count(indicator) AS n FROM vocabulary)
    SELECT unnest(['rows', 'players', 'class_0', 'class_1', 'class_2', 'columns', 'features', 'missing_values'])
            AS metric,
        unnest((SELECT [{_COUNT_AGGREGATES}, 55, 52, {_count_missing_sql(list(SWING_TYPES))}] FROM swings)) AS raw_value,
        unnest((
            SELECT [{_COUNT_AGGREGATES}, (FROM width), (FROM width) - 3,
                {_count_missing_sql([*ID_COLUMNS, *SENSOR_COLUMNS, *BINARY_COLUMNS])}
                + if((FROM grip), {_count_missing_sql(["hold_racket_handed"])}, 0)]
            FROM kept
        )) AS processed_value
"""

FEATURE_AVAILABILITY = f"""
    WITH {_VOCABULARY_CTE},
    available AS (
        SELECT unnest({list(SENSOR_COLUMNS + BINARY_COLUMNS)})
        UNION SELECT indicator FROM vocabulary WHERE indicator IS NOT NULL
        UNION SELECT 'hold_racket_handed' FROM grip WHERE is_kept
    )
    SELECT experiment_id, count(*) AS n_requested, count(*) FILTER (found) AS n_available,
        coalesce(list(feature ORDER BY feature) FILTER (NOT found), []) AS missing_features
    FROM (SELECT DISTINCT experiment_id, feature, feature IN (FROM available) AS found FROM importances)
    GROUP BY experiment_id
"""
