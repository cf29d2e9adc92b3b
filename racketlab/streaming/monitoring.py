"""Streaming metrics for sensor samples and predictions.

Neither stream has a watermark, because samples and predictions can arrive days late and must still be included.
State therefore grows without bound and is stored in RocksDB.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racketlab.functions import confusion
from racketlab.functions.probabilities import HIGH_UNCERTAINTY_THRESHOLD, confidence
from racketlab.operators.evaluation import confusion_counts
from racketlab.operators.signals import (
    SWING_KEY,
    convert_to_si_units,
    filter_valid_samples,
)
from racketlab.runtime import scratch_dir
from racketlab.schema import AXES, RUN_KEY, SENSORS
from racketlab.sources.tables import read_stream_with_schema, table_path
from racketlab.streaming.first_arrivals import deduplicate_samples
from racketlab.streaming.sinks import upsert_into_table

SECONDS_PER_DAY = 86_400


def summarise_feed(
    spark: SparkSession, source: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Deduplicate incoming samples and upsert running statistics for each recording."""
    samples = deduplicate_samples(
        filter_valid_samples(read_stream_with_schema(spark, "imu_samples", source))
    )
    statistics = (
        convert_to_si_units(samples)
        .groupBy(*SWING_KEY)
        .agg(
            F.count("*").alias("n_samples"),
            F.min("sampled_at").alias("first_at"),
            F.max("sampled_at").alias("last_at"),
            *(F.avg(axis).alias(f"{axis}_mean") for axis in AXES),
            *(F.var_samp(axis).alias(f"{axis}_var") for axis in AXES),
            *(
                F.sqrt(F.avg(F.col(axis) * F.col(axis))).alias(f"{axis}_rms")
                for axis in AXES
            ),
            *(F.max(f"{sensor}_length").alias(f"{sensor}_max") for sensor in SENSORS),
        )
    )
    return upsert_into_table(statistics, list(SWING_KEY), output_dir, every)


def monitor_predictions(
    spark: SparkSession, source: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert each model's accuracy, macro-F1 and number of uncertain predictions per UTC day."""
    utc_date = F.date_from_unix_date(
        F.floor(F.unix_seconds("scored_at") / SECONDS_PER_DAY).cast("int")
    )
    predictions = (
        read_stream_with_schema(spark, "predictions", source)
        .where("scored_at IS NOT NULL")
        .withColumn("scored_date", utc_date)
    )
    keys = [*RUN_KEY, "scored_date"]
    n_uncertain = F.count_if(confidence() < 1 - HIGH_UNCERTAINTY_THRESHOLD).alias(
        "n_uncertain"
    )
    metrics = confusion_counts(predictions, keys, n_uncertain).select(
        *keys,
        confusion.total().alias("n_rows"),
        confusion.accuracy().alias("accuracy"),
        confusion.macro("f1").alias("f1_macro"),
        "n_uncertain",
    )
    return upsert_into_table(metrics, keys, output_dir, every)


def stream_recording_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available samples and return the statistics for each recording."""
    return summarise_feed(
        spark, table_path(data_dir, "imu_samples"), scratch_dir(spark, "stream")
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available predictions and return the daily metrics for each model."""
    return monitor_predictions(
        spark, table_path(data_dir, "predictions"), scratch_dir(spark, "stream")
    )
