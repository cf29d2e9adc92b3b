"""Per-swing statistics, entropy and spectral features computed from raw six-axis sensor readings."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.functions.arrow import map_vectors_by_length
from racketlab.functions.numeric import literal_at_index
from racketlab.operators.fourier import distributed_fft_magnitudes
from racketlab.operators.joins import lookup_join
from racketlab.operators.ordered import SkewSafeWindow
from racketlab.runtime import materialise
from racketlab.schema import (
    AXES,
    CLASS_TITLES,
    COUNTS_PER_G,
    LABEL_COLUMN,
    SAMPLES_PER_SECOND,
    SENSOR_COLUMNS,
    SENSORS,
    unit_factor,
)

SWING_KEY = ("player_id", "recording_id")
MAX_ACCELERATION_G = 16
ENTROPY_BINS = 20
PEAK_TOLERANCE = 1e-9

# Over a minute of samples. A swing takes a second or two, so nearly every recording fits in one segment.
SEGMENT_SAMPLES = 4_096

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

# Maps each sensor column suffix to its source statistic.
FEATURE_SOURCES = {
    "mean": "mean_value",
    "var": "var_value",
    "std": "std_value",
    "rms": "rms",
    "max": "max_value",
    "fft": "mean_magnitude",
    "psdx": "mean_square",  # By Parseval's theorem, the mean of |X|^2 / n is the mean square of the series.
    "kurt": "excess_kurtosis",
    "skewn": "skew",
    "entropy": "entropy_nats",
}


def squared_magnitude(sensor: str) -> Column:
    """Return a sensor's squared magnitude in raw counts. Uses doubles because corrupt readings overflow integers."""
    return F.expr(
        " + ".join(
            f"double({axis}) * {axis}" for axis in AXES if axis.startswith(sensor)
        )
    )


def filter_valid_samples(
    samples: DataFrame, max_g: float = MAX_ACCELERATION_G
) -> DataFrame:
    """Keep samples with all six readings and an acceleration of at most ``max_g``. Does not deduplicate."""
    is_complete = F.expr(" AND ".join(f"{axis} IS NOT NULL" for axis in AXES))
    return samples.where(
        is_complete & (squared_magnitude("a") <= (max_g * COUNTS_PER_G) ** 2)
    )


def convert_to_si_units(samples: DataFrame) -> DataFrame:
    """Convert readings to SI units and add the sensors' vector magnitudes as ``a_length`` and ``g_length``."""
    return samples.withColumns(
        {
            **{axis: F.col(axis) * unit_factor(axis) for axis in AXES},
            **{
                f"{sensor}_length": F.sqrt(squared_magnitude(sensor))
                * unit_factor(sensor)
                for sensor in SENSORS
            },
        }
    )


def estimate_distinct_counts(samples: DataFrame) -> DataFrame:
    """Count rows and estimate distinct players and recordings per class, merging the HLL sketches for the total."""
    distinct_columns = {"n_players": "player_id", "n_recordings": "recording_id"}
    return (
        samples.groupBy(
            F.coalesce(
                literal_at_index(CLASS_TITLES, LABEL_COLUMN), F.lit("Unlabelled")
            ).alias("class_name")
        )
        .agg(
            F.count("*").alias("n_rows"),
            *(F.hll_sketch_agg(key, SKETCH_BITS).alias(key) for key in SWING_KEY),
        )
        .rollup("class_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(key)).alias(name)
                for name, key in distinct_columns.items()
            ),
        )
        .fillna({"class_name": "All"})
    )


@dataclass(frozen=True)
class SegmentedRecordings:
    """The valid, deduplicated samples of each recording, grouped into segments of bounded size.

    A single shuffle deduplicates the samples and groups them by segment. Usually every recording fits in one segment
    and no further shuffle is needed. Statistics for multi-segment recordings (``long_ones``) are merged from partial
    aggregates, so even the recording of a sensor that was left running never has to fit in one task.

    A *channel* is one of the six axes, or 'a' or 'g' for that sensor's vector magnitude.
    """

    samples: DataFrame
    keys: Sequence[str]
    segment_samples: int
    long_ones: DataFrame | None

    @classmethod
    def of(
        cls,
        samples: DataFrame,
        keys: Sequence[str] = ("recording_id",),
        segment_samples: int = SEGMENT_SAMPLES,
    ) -> Self:
        # Parquet statistics usually resolve this filter without reading any rows.
        overflow_samples = samples.where(
            ~F.col("sample_no").between(0, segment_samples - 1)
        )
        long_keys = (
            None
            if overflow_samples.isEmpty()
            else materialise(overflow_samples.select(*keys).distinct())
        )
        return cls(filter_valid_samples(samples), keys, segment_samples, long_keys)

    def statistics(self, channels: Sequence[str]) -> DataFrame:
        """Compute moments, min and max (SI units) and entropy (20 equal-width bins) per recording and channel."""
        return self._statistics(
            [self._series(subset, channels, in_order=False) for subset in self._parts],
            channels,
        )

    def _statistics(
        self, subsets: list[DataFrame], channels: Sequence[str]
    ) -> DataFrame:
        extrema = {
            "low": (F.min, F.array_min("values")),
            "high": (F.max, F.array_max("values")),
        }
        series = self._with_overall(subsets, extrema)
        value = F.col("value")
        factor = literal_at_index(
            [unit_factor(name) for name in channels], "channel_no"
        )
        bin_index = F.floor(
            F.try_divide(
                ENTROPY_BINS * (value - F.col("low")), F.col("high") - F.col("low")
            )
        )
        has_variance = F.min(value) < F.max(value)
        bin_counts_sql = ", ".join(
            f"count_if(bin_no = {i})" for i in range(ENTROPY_BINS)
        )
        entropy = F.expr(
            "aggregate(bin_sizes, 0D, (total, n) -> total + n / n_samples * ln(n_samples / n))"
        )
        return (
            series.select("*", F.explode("values").alias("value"))
            .withColumn("bin_no", F.least(bin_index, F.lit(ENTROPY_BINS - 1)))
            .groupBy(*self.keys, "channel_no")
            .agg(
                literal_at_index(channels, "channel_no").alias("channel"),
                F.count("*").alias("n_samples"),
                (F.avg(value) * factor).alias("mean_value"),
                (F.var_samp(value) * factor * factor).alias("var_value"),
                (F.sqrt(F.var_samp(value)) * factor).alias("std_value"),
                (F.avg(value * value) * factor * factor).alias("mean_square"),
                (F.sqrt(F.avg(value * value)) * factor).alias("rms"),
                (F.min(value) * factor).alias("min_value"),
                (F.max(value) * factor).alias("max_value"),
                F.when(has_variance, F.skewness(value)).alias("skew"),
                F.when(has_variance, F.kurtosis(value)).alias("excess_kurtosis"),
                F.expr(f"array_remove(array({bin_counts_sql}), 0)").alias("bin_sizes"),
            )
            .withColumns({"n_bins_used": F.size("bin_sizes"), "entropy_nats": entropy})
            .drop("bin_sizes")
        )

    def summaries(self, names: Sequence[str]) -> DataFrame:
        """Return one row per recording with ``n_samples`` and the requested sensor columns, such as ``ax_rms``."""
        specs = {
            name: (name.split("_")[0], FEATURE_SOURCES[name.split("_")[1]])
            for name in names
        }
        short_df, *long_dfs = self._parts
        summary_dfs = [
            self._short_summaries(short_df, specs),
            *(self._long_summaries(df, specs) for df in long_dfs),
        ]
        return reduce(DataFrame.unionByName, summary_dfs)

    def spectrum(self) -> DataFrame:
        """Return the magnitude and power spectra of each sensor's vector magnitude, up to the Nyquist frequency."""
        magnitude = F.col("magnitude") * literal_at_index(
            [unit_factor(sensor) for sensor in SENSORS], "channel_no"
        )
        return _explode_spectra(reduce(DataFrame.unionByName, self._spectra())).select(
            *self.keys,
            literal_at_index(SENSORS, "channel_no").alias("sensor"),
            F.col("frequency_no").cast("int"),
            "frequency_hz",
            magnitude.alias("magnitude"),
            (magnitude * magnitude / F.col("n_samples")).alias("power_value"),
        )

    def dominant_frequencies(self) -> DataFrame:
        """Return each spectrum's dominant frequency, its share of the power and the spectral centroid, excluding DC."""
        peak = F.expr(
            "array_max(slice(magnitudes, IF(first_no = 0, 2, 1), size(magnitudes)))"
        )
        frequency_bins = _explode_spectra(
            self._with_overall(self._spectra(), {"peak": (F.max, peak)})
        )
        power = F.expr("IF(frequency_no > 0 AND varies, magnitude * magnitude, NULL)")
        is_peak = power >= (1 - PEAK_TOLERANCE) * F.col("peak") * F.col("peak")
        spectral_stats = frequency_bins.groupBy(*self.keys, "channel_no").agg(
            literal_at_index(SENSORS, "channel_no").alias("sensor"),
            F.max("n_samples").alias("n_samples"),
            F.min(F.when(is_peak, F.col("frequency_hz"))).alias("dominant_hz"),
            F.try_divide(F.max(power), F.sum(power)).alias("dominant_share"),
            F.try_divide(F.sum(power * F.col("frequency_hz")), F.sum(power)).alias(
                "centroid_hz"
            ),
        )
        return spectral_stats.drop("channel_no")

    def features(self) -> DataFrame:
        """Return one row per recording with ``n_samples`` and all 38 sensor columns."""
        return self.summaries(SENSOR_COLUMNS)

    @cached_property
    def _parts(self) -> list[DataFrame]:
        """The samples of single-segment recordings, followed by those of multi-segment recordings if any exist."""
        if self.long_ones is None:
            return [self.samples]
        return [
            lookup_join(self.samples, self.long_ones, self.keys, how)
            for how in ("left_anti", "left_semi")
        ]

    def _segments(
        self, samples: DataFrame, channels: Sequence[str], in_order: bool = True
    ) -> DataFrame:
        """Return one row per segment with a deduplicated ``samples`` array holding the channels in raw counts."""
        segment_key = (
            []
            if self.long_ones is None
            else [F.expr(f"sample_no DIV {self.segment_samples} AS segment_no")]
        )
        readings = [
            F.sqrt(squared_magnitude(name)).alias(name) if name in SENSORS else name
            for name in channels
        ]
        sample_array = F.collect_set(F.struct("sample_no", *readings))
        sample_array = F.sort_array(sample_array) if in_order else sample_array
        return samples.groupBy(*self.keys, *segment_key).agg(
            sample_array.alias("samples")
        )

    def _series(
        self, samples: DataFrame, channels: Sequence[str], in_order: bool = True
    ) -> DataFrame:
        """Return one row per segment and channel with its ``values`` in raw counts."""
        per_channel = F.posexplode(F.array(*map(_channel_values, channels))).alias(
            "channel_no", "values"
        )
        return (
            self._segments(samples, channels, in_order)
            .select("*", per_channel)
            .drop("samples")
        )

    def _with_overall(
        self, subsets: list[DataFrame], aggs: Mapping[str, tuple[Callable, Column]]
    ) -> DataFrame:
        """Union the subsets and add series-level aggregates, given as ``(aggregate function, per-row expression)``."""
        short_df, *long_dfs = (
            df.withColumns({name: expr for name, (_, expr) in aggs.items()})
            for df in subsets
        )
        if not long_dfs:
            return short_df
        series_key = [*self.keys, "channel_no"]
        series_stats = (
            long_dfs[0]
            .groupBy(*series_key)
            .agg(*(fn(name).alias(name) for name, (fn, _) in aggs.items()))
        )
        return short_df.unionByName(
            lookup_join(long_dfs[0].drop(*aggs), series_stats, series_key)
        )

    def _short_summaries(
        self, samples: DataFrame, specs: Mapping[str, tuple[str, str]]
    ) -> DataFrame:
        """Compute the ``(channel, statistic)`` features in ``specs`` row-wise for single-segment recordings."""
        channels = sorted({channel for channel, _ in specs.values()})
        stat_names = {
            channel: [stat for source, stat in specs.values() if source == channel]
            for channel in channels
        }
        stat_arrays = [
            map_vectors_by_length(
                partial(_compute_statistics, names, unit_factor(channel)),
                _channel_values(channel),
            ).alias(channel)
            for channel, names in stat_names.items()
        ]
        feature_columns = [
            F.nanvl(F.col(channel)[stat_names[channel].index(stat)], F.lit(None)).alias(
                name
            )
            for name, (channel, stat) in specs.items()
        ]
        n_samples = F.size("samples").cast("bigint").alias("n_samples")
        summarised = self._segments(samples, channels).select(
            *self.keys, n_samples, *stat_arrays
        )
        return summarised.select(*self.keys, "n_samples", *feature_columns)

    def _long_summaries(
        self, samples: DataFrame, specs: Mapping[str, tuple[str, str]]
    ) -> DataFrame:
        """Compute the same features as ``_short_summaries`` by aggregating across each recording's segments."""
        channels = sorted({channel for channel, _ in specs.values()})
        fft_features = {
            name: channel
            for name, (channel, stat) in specs.items()
            if stat == FEATURE_SOURCES["fft"]
        }
        pivot_columns = [
            F.max(F.when(F.col("channel") == channel, F.col(stat))).alias(name)
            for name, (channel, stat) in specs.items()
            if name not in fft_features
        ]
        series = self._series(samples, channels, in_order=bool(fft_features))
        statistics = self._statistics([series.limit(0), series], channels)
        summaries = statistics.groupBy(*self.keys).agg(
            F.max("n_samples").alias("n_samples"), *pivot_columns
        )
        if fft_features:
            # The FFT of a real signal is symmetric, so count every bin twice except DC and Nyquist.
            term = F.expr(
                "IF(frequency_no > 0 AND 2L * frequency_no < n_samples, 2, 1) / n_samples * magnitude"
            )
            fft_aggs = [
                (
                    F.sum(F.when(F.col("channel_no") == SENSORS.index(sensor), term))
                    * unit_factor(sensor)
                ).alias(name)
                for name, sensor in fft_features.items()
            ]
            mean_magnitudes = (
                _explode_spectra(self._long_spectra(samples))
                .groupBy(*self.keys)
                .agg(*fft_aggs)
            )
            summaries = lookup_join(summaries, mean_magnitudes, self.keys, "left")
        return summaries.select(*self.keys, "n_samples", *specs)

    def _spectra(self) -> list[DataFrame]:
        """Return each subset's spectra as chunks of ``magnitudes`` in raw counts, starting at bin ``first_no``.

        A single-segment series has exactly one chunk.
        """
        short_df, *long_dfs = self._parts
        return [
            self._short_spectra(short_df),
            *(materialise(self._long_spectra(df)) for df in long_dfs),
        ]

    def _short_spectra(self, samples: DataFrame) -> DataFrame:
        return self._series(samples, SENSORS).select(
            *self.keys,
            "channel_no",
            F.size("values").cast("bigint").alias("n_samples"),
            (F.array_min("values") < F.array_max("values")).alias("varies"),
            F.lit(0).cast("bigint").alias("first_no"),
            map_vectors_by_length(
                lambda series: np.abs(np.fft.rfft(series)), "values"
            ).alias("magnitudes"),
        )

    def _long_spectra(self, samples: DataFrame) -> DataFrame:
        series_key = [*self.keys, "channel_no"]
        segments = materialise(self._series(samples, SENSORS))
        segment_stats = segments.selectExpr(
            *series_key,
            "segment_no",
            "size(values) AS size",
            "array_max(values) AS top",
            "-array_min(values) AS depth",
        )
        offsets = (
            SkewSafeWindow.of(segment_stats, series_key, ["segment_no"])
            .running(
                sums={"reached": F.col("size")},
                maxima={"high": F.col("top"), "deep": F.col("depth")},
            )
            .rows.selectExpr(
                *series_key,
                "segment_no",
                "high_overall > -deep_overall AS varies",
                "reached_overall AS n_samples",
                "reached - size AS first_no",
            )
        )
        return distributed_fft_magnitudes(
            segments.join(offsets, [*series_key, "segment_no"]), [*series_key, "varies"]
        )


def _channel_values(channel: str) -> Column:
    return F.col(f"samples.{channel}").cast("array<double>")


def _compute_statistics(
    names: Sequence[str], factor: float, series: np.ndarray
) -> np.ndarray:
    """Compute the named statistics in SI units for equal-length series of raw counts. Undefined values are NaN."""
    n = series.shape[1]
    low = series.min(axis=1)
    high = series.max(axis=1)
    shifted = series - low[:, None]
    centred = shifted - shifted.mean(axis=1, keepdims=True)
    squared_devs = centred * centred
    mean_square = (series * series).mean(axis=1)
    sum_squared_devs = squared_devs.sum(axis=1)

    def compute_entropy() -> np.ndarray:
        bins = np.fmin(
            ENTROPY_BINS * shifted / (high - low)[:, None], ENTROPY_BINS - 1
        ).astype(int)
        flat_indices = bins + ENTROPY_BINS * np.arange(len(series))[:, None]
        bin_counts = np.bincount(
            flat_indices.ravel(), minlength=ENTROPY_BINS * len(series)
        ).reshape(-1, ENTROPY_BINS)
        return (bin_counts / n * np.log(n / np.maximum(bin_counts, 1))).sum(axis=1)

    formulas = {
        "mean_value": lambda: series.mean(axis=1) * factor,
        "var_value": lambda: sum_squared_devs / (n - 1) * factor * factor,
        "std_value": lambda: np.sqrt(sum_squared_devs / (n - 1)) * factor,
        "mean_square": lambda: mean_square * factor * factor,
        "rms": lambda: np.sqrt(mean_square) * factor,
        "max_value": lambda: high * factor,
        "skew": lambda: np.sqrt(n)
        * (squared_devs * centred).sum(axis=1)
        / sum_squared_devs**1.5,
        "excess_kurtosis": lambda: n
        * (squared_devs * squared_devs).sum(axis=1)
        / sum_squared_devs**2
        - 3,
        "entropy_nats": compute_entropy,
        "mean_magnitude": lambda: np.abs(np.fft.fft(series)).mean(axis=1) * factor,
    }
    with np.errstate(invalid="ignore"):
        return np.column_stack([formulas[name]() for name in names])


def _explode_spectra(spectra: DataFrame) -> DataFrame:
    """Return one row per frequency bin. An inner explode would add a filter on the array and run the FFT twice."""
    return (
        spectra.select(
            "*", F.posexplode_outer("magnitudes").alias("offset", "magnitude")
        )
        .withColumn("frequency_no", F.col("first_no") + F.col("offset"))
        .withColumn(
            "frequency_hz",
            SAMPLES_PER_SECOND * F.col("frequency_no") / F.col("n_samples"),
        )
    )
