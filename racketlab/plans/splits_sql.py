"""DuckDB SQL equivalents of the ``splits`` plans."""

from racketlab.plans.common_sql import CLASS_COUNT_AGGREGATES, SPLIT_SWINGS_CTE

SPLIT_AUDIT = """
    SELECT player_id, count(*) AS n_swings, count(*) FILTER (train) AS n_train, count(*) FILTER (test) AS n_test,
        count(*) FILTER (train AND test) AS n_both, count(*) FILTER (NOT train AND NOT test) AS n_unlisted,
        bool_or(train) AND bool_or(test) AS leaks
    FROM (
        SELECT player_id, swing_id IN (SELECT swing_id FROM split_entries WHERE side = 'train') AS train,
            swing_id IN (SELECT swing_id FROM split_entries WHERE side = 'test') AS test
        FROM swings
    )
    GROUP BY player_id
"""

SPLIT_CLASS_BALANCE = f"""
    WITH {SPLIT_SWINGS_CTE}, labelled AS (FROM sided WHERE testmode IN (0, 1, 2))
    SELECT side, count(swing_id) AS n_swings, count(DISTINCT player_id) AS n_players, {CLASS_COUNT_AGGREGATES},
        100 * count(swing_id) / nullif((SELECT count(*) FROM labelled), 0) AS pct_swings
    FROM (SELECT unnest(['train', 'test']) AS side) LEFT JOIN labelled USING (side) GROUP BY side
"""
