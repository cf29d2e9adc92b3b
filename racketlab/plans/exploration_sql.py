"""DuckDB reference queries for ``exploration``."""

from racketlab.plans.common_sql import (
    CLASS_COUNT_AGGREGATES,
    cells,
    expand_template,
    histogram,
)
from racketlab.schema import ID_COLUMNS
from racketlab.sources.tables import SWING_TYPES

_FEATURES = [
    column
    for column, dtype in SWING_TYPES.items()
    if dtype in ("int", "double") and column not in ID_COLUMNS
]
_FEATURE_VALUES_CTE = f"cells AS ({cells('swings', _FEATURES)})"
_QUARTILE_AGGREGATES = "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3"
_CLASS_NAMES = ("air_swing", "full_power", "stable")


def _missing_values_sql(column: str, dtype: str) -> str:
    is_present = f"isfinite({column})" if dtype == "double" else f"{column} IS NOT NULL"
    return f"""
        SELECT '{column}' AS column_name, count(*) FILTER (({is_present}) IS NOT TRUE) AS n_missing,
            100 * n_missing / nullif(count(*), 0) AS pct_missing, count(*) FILTER ({column}::TEXT = '???') AS n_unanswered
        FROM swings
    """


DATASET_SUMMARY = f"""
    WITH totals AS (
        SELECT count(*) AS n_swings, {len(_FEATURES)} AS n_features, count(DISTINCT player_id) AS n_players,
            {CLASS_COUNT_AGGREGATES}
        FROM swings
    ), sizes AS (
        SELECT avg(n) AS mean_per_player, median(n) AS median_per_player, min(n) AS min_per_player,
            max(n) AS max_per_player
        FROM (SELECT count(*) AS n FROM swings GROUP BY player_id)
    )
    SELECT totals.*, {expand_template("100 * n_@ / nullif(n_air_swing + n_full_power + n_stable, 0) AS pct_@", _CLASS_NAMES)},
        greatest({expand_template("n_@", _CLASS_NAMES)}) / least({expand_template("nullif(n_@, 0)", _CLASS_NAMES)}) AS imbalance_ratio, sizes.*
    FROM totals, sizes
"""

MISSING_VALUES = " UNION ALL ".join(
    _missing_values_sql(column, dtype) for column, dtype in SWING_TYPES.items()
)

CLASS_DISTRIBUTION = """
    SELECT testmode, ['Air Swing', 'Full Power', 'Stable'][testmode + 1] AS class_name, n AS n_swings,
        100 * n / sum(n) OVER () AS pct_swings, sum(n) OVER () / (count(*) OVER () * n) AS balanced_weight,
        max(n) OVER () / min(n) OVER () AS imbalance_ratio
    FROM (SELECT testmode, count(*) AS n FROM swings WHERE testmode IN (0, 1, 2) GROUP BY testmode)
"""

PLAYER_SIZE_HISTOGRAM = f"""
    WITH sizes AS (SELECT 0 AS everyone, count(*)::DOUBLE AS x FROM swings GROUP BY player_id)
    SELECT * EXCLUDE (everyone) FROM ({histogram("sizes", "everyone", 20, "n_players", nudge=0)})
"""

PLAYER_CLASS_COUNTS = f"SELECT player_id, {CLASS_COUNT_AGGREGATES} FROM swings WHERE testmode IN (0, 1, 2) GROUP BY player_id"

FEATURE_DESCRIPTIONS = f"""
    WITH {_FEATURE_VALUES_CTE}
    SELECT feature, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
        {_QUARTILE_AGGREGATES}, max(x) AS max_value
    FROM cells GROUP BY feature
"""

CLASS_FEATURE_STATS = f"""
    WITH {_FEATURE_VALUES_CTE}
    SELECT feature, testmode, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value
    FROM cells WHERE testmode IN (0, 1, 2) GROUP BY ALL
"""

FEATURE_SEPARABILITY = f"""
    WITH {_FEATURE_VALUES_CTE},
    means AS (SELECT feature, testmode, avg(x) AS mean FROM cells WHERE testmode IN (0, 1, 2) GROUP BY ALL),
    overall AS (SELECT feature, var_samp(x) AS variance, min(x) < max(x) AS varies FROM cells GROUP BY feature),
    ratios AS (
        SELECT feature, if(varies, var_samp(mean) / variance, 0) AS separability_ratio,
            {expand_template("max(mean) FILTER (testmode = @) AS class_@_mean", range(3))}
        FROM overall LEFT JOIN means USING (feature) GROUP BY feature, variance, varies
    )
    SELECT *, row_number() OVER (ORDER BY round(separability_ratio, 9) DESC NULLS LAST, feature)::INT AS rank_no
    FROM ratios
"""

CORRELATION_MATRIX = f"""
    WITH {_FEATURE_VALUES_CTE},
    pairs AS (
        SELECT a.feature AS feature_1, b.feature AS feature_2, if(b.x IS NULL, NULL, a.x) AS x,
            if(a.x IS NULL, NULL, b.x) AS y
        FROM cells a JOIN cells b USING (swing_id)
    )
    SELECT feature_1, feature_2, count(x) AS n_pairs,
        if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
    FROM pairs GROUP BY ALL
"""

HIGH_CORRELATION_PAIRS = f"""
    SELECT feature_1, feature_2, correlation,
        row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, feature_1, feature_2)::INT AS rank_no
    FROM ({CORRELATION_MATRIX})
    WHERE abs(correlation) > 0.8 AND list_position({_FEATURES}, feature_1) < list_position({_FEATURES}, feature_2)
"""

FEATURE_HISTOGRAMS = (
    f"WITH {_FEATURE_VALUES_CTE} FROM ({histogram('cells', 'feature', 30, 'n_values')})"
)

CLASS_BOXPLOTS = f"""
    WITH {_FEATURE_VALUES_CTE},
    known AS (
        FROM cells
        WHERE x IS NOT NULL AND testmode IN (0, 1, 2) AND regexp_full_match(feature, '[ag][xyz]_(mean|var|rms)')
    ),
    boxes AS (
        SELECT feature, testmode, {_QUARTILE_AGGREGATES}, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM known GROUP BY feature, testmode
    )
    SELECT feature, testmode, count(*) AS n_values, q1, q2, q3,
        least(q1, min(x) FILTER (x >= low - 1e-9 * abs(low))) AS whisker_low,
        greatest(q3, max(x) FILTER (x <= high + 1e-9 * abs(high))) AS whisker_high,
        count(*) FILTER (x < low - 1e-9 * abs(low)) AS n_low_outliers,
        count(*) FILTER (x > high + 1e-9 * abs(high)) AS n_high_outliers
    FROM known JOIN boxes USING (feature, testmode) GROUP BY feature, testmode, q1, q2, q3
"""
