"""Feature extraction and summary statistics for raw sensor recordings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racketlab.operators import signals
from racketlab.operators.signals import SegmentedRecordings
from racketlab.runtime import scratch_dir
from racketlab.schema import AXES, LABEL_COLUMN
from racketlab.sources.sinks import write_parquet
from racketlab.sources.tables import read_with_schema, read_table, table_path


def extract_features(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Extract the 38 sensor features of each swing from raw IMU samples and write them to ``swing_features``."""
    recordings = SegmentedRecordings.of(
        read_with_schema(spark, "imu_samples", source), signals.SWING_KEY
    )
    return write_parquet(recordings.features(), f"{output_dir}/swing_features")


def swing_feature_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features of every recorded swing, in SI units, to a scratch table and return it."""
    return extract_features(
        spark, table_path(data_dir, "imu_samples"), scratch_dir(spark, "features")
    )


def sample_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete samples and those with acceleration above 16 g, then deduplicate and convert to SI units."""
    samples = signals.filter_valid_samples(read_table(spark, data_dir, "imu_samples"))
    columns = [
        "recording_id",
        "sample_no",
        "player_id",
        "sampled_at",
        LABEL_COLUMN,
        *AXES,
    ]
    return signals.convert_to_si_units(samples.select(*columns).distinct())


def recording_axis_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for each recording and axis."""
    stat_columns = [
        "mean_value",
        "var_value",
        "std_value",
        "rms",
        "min_value",
        "max_value",
        "skew",
        "excess_kurtosis",
    ]
    return _select_axis_statistics(spark, data_dir, stat_columns)


def recording_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram entropy, in nats, for each recording and axis."""
    return _select_axis_statistics(spark, data_dir, ["n_bins_used", "entropy_nats"])


def recording_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency spectrum of acceleration and angular velocity for each recording."""
    return _read_recordings(spark, data_dir).spectrum()


def recording_dominant_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dominant frequency and spectral centroid of acceleration and angular velocity for each recording."""
    return _read_recordings(spark, data_dir).dominant_frequencies()


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players and recordings in the IMU samples, per class and overall."""
    return signals.estimate_distinct_counts(read_table(spark, data_dir, "imu_samples"))


def _read_recordings(spark: SparkSession, data_dir: str) -> SegmentedRecordings:
    return SegmentedRecordings.of(read_table(spark, data_dir, "imu_samples"))


def _select_axis_statistics(
    spark: SparkSession, data_dir: str, figures: list[str]
) -> DataFrame:
    statistics = _read_recordings(spark, data_dir).statistics(AXES)
    return statistics.select(
        "recording_id", F.col("channel").alias("axis"), "n_samples", *figures
    )
