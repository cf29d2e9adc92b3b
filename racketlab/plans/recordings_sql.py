"""DuckDB SQL equivalents of the ``recordings`` plans. The Fourier transform is computed by direct summation."""

from racketlab.plans.common_sql import (
    VALID_SAMPLES_CTE,
    expand_template,
    unit_factor_sql,
)
from racketlab.schema import AXES, SENSOR_COLUMNS

_CHANNELS_CTE = f"""
    {VALID_SAMPLES_CTE},
    counts AS (
        SELECT player_id, recording_id, sample_no, channel, x, {unit_factor_sql("channel")} AS factor
        FROM (SELECT * REPLACE ({expand_template("@::DOUBLE AS @", AXES)}) FROM sound)
        UNPIVOT (x FOR channel IN ({expand_template("@", AXES)}, a, g))
    ),
    series AS (
        SELECT *, count(*) OVER whole AS n, x - avg(x) OVER whole AS deviation,
            min(x) OVER whole < max(x) OVER whole AS varies,
            least(floor(20 * (x - min(x) OVER whole) / nullif(max(x) OVER whole - min(x) OVER whole, 0)), 19) AS bin,
            row_number() OVER (whole ORDER BY sample_no) - 1 AS j
        FROM counts WINDOW whole AS (PARTITION BY recording_id, channel)
    ),
    channels AS (
        SELECT player_id, recording_id, channel, n, avg(x) * factor AS mean, var_samp(x) * factor ^ 2 AS var,
            stddev_samp(x) * factor AS std, sqrt(avg(x * x)) * factor AS rms, min(x) * factor AS min,
            max(x) * factor AS max, if(varies, avg(deviation ^ 3) / avg(deviation ^ 2) ^ 1.5, NULL) AS skewn,
            if(varies, avg(deviation ^ 4) / avg(deviation ^ 2) ^ 2 - 3, NULL) AS kurt,
            count(DISTINCT bin)::INT AS n_bins_used, avg(ln(n / in_bin)) AS entropy
        FROM (SELECT *, count(*) OVER (PARTITION BY recording_id, channel, bin) AS in_bin FROM series)
        GROUP BY player_id, recording_id, channel, n, factor, varies
    ),
    transform AS (
        SELECT recording_id, channel, n, varies, k,
            factor * sqrt(sum(x * cos(2 * pi() * (j * k % n) / n)) ^ 2 + sum(x * sin(2 * pi() * (j * k % n) / n)) ^ 2)
                AS magnitude
        FROM (SELECT *, unnest(range(n)) AS k FROM series WHERE channel IN ('a', 'g'))
        GROUP BY recording_id, channel, n, varies, k, factor
    )
"""

_PIVOT_COLUMNS = ", ".join(
    f"max({name.split('_')[1]}) FILTER (channel = '{name.split('_')[0]}') AS {name}"
    for name in SENSOR_COLUMNS
)

VALID_SAMPLES = f"""
    WITH {VALID_SAMPLES_CTE}
    SELECT recording_id, sample_no, player_id, sampled_at, testmode, {expand_template("@", AXES)}, a AS a_length, g AS g_length
    FROM physical
"""

AXIS_STATISTICS = f"""
    WITH {_CHANNELS_CTE}
    SELECT recording_id, channel AS axis, n AS n_samples, mean AS mean_value, var AS var_value, std AS std_value, rms,
        min AS min_value, max AS max_value, skewn AS skew, kurt AS excess_kurtosis
    FROM channels WHERE channel IN {AXES}
"""

AXIS_ENTROPIES = f"""
    WITH {_CHANNELS_CTE}
    SELECT recording_id, channel AS axis, n AS n_samples, n_bins_used, entropy AS entropy_nats
    FROM channels WHERE channel IN {AXES}
"""

SPECTRA = f"""
    WITH {_CHANNELS_CTE}
    SELECT recording_id, channel AS sensor, k::INT AS frequency_no, 50 * k / n AS frequency_hz, magnitude,
        magnitude ^ 2 / n AS power_value
    FROM transform WHERE k <= n // 2
"""

DOMINANT_FREQUENCIES = f"""
    WITH {_CHANNELS_CTE},
    powers AS (
        SELECT *, 50 * k / n AS hz, if(varies AND k BETWEEN 1 AND n // 2, magnitude ^ 2, NULL) AS p FROM transform
    )
    SELECT recording_id, channel AS sensor, n AS n_samples, min(hz) FILTER (p >= peak * (1 - 1e-9)) AS dominant_hz,
        max(p) / sum(p) AS dominant_share, sum(p * hz) / sum(p) AS centroid_hz
    FROM (SELECT *, max(p) OVER (PARTITION BY recording_id, channel) AS peak FROM powers)
    GROUP BY recording_id, channel, n
"""

SWING_FEATURES = f"""
    WITH {_CHANNELS_CTE},
    levels AS (
        SELECT recording_id, channel, avg(magnitude) AS fft, avg(magnitude ^ 2 / n) AS psdx FROM transform GROUP BY ALL
    )
    SELECT player_id, recording_id, n AS n_samples, {_PIVOT_COLUMNS}
    FROM channels LEFT JOIN levels USING (recording_id, channel) GROUP BY player_id, recording_id, n
"""
