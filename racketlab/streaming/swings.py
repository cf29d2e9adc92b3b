"""Streaming jobs that preprocess, profile and classify swings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racketlab.models.cohort import Cohort
from racketlab.models.forest import ForestModel
from racketlab.models.store import is_saved, load_model, save_model
from racketlab.operators.cleaning import filter_answered, convert_to_physical_units
from racketlab.operators.preprocessing import RACKET_HAND_COLUMN, Preprocessor
from racketlab.operators.profiling import unpivot_features
from racketlab.plans.scoring import CLASSIFIED_SCHEMA, classify, fit_baseline
from racketlab.runtime import scratch_dir
from racketlab.schema import SENSOR_COLUMNS
from racketlab.sources.tables import (
    read_with_schema,
    read_stream_with_schema,
    table_path,
)
from racketlab.streaming.sinks import (
    append_by_batch,
    append_to_table,
    upsert_into_table,
)


def preprocess_arrivals(
    spark: SparkSession, source: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Append arriving swings, preprocessed with ``<output_dir>/preprocessing.json``.

    If there is no such file, the parameters are fitted once on the swings that are there at the first start.
    """
    path = f"{output_dir}/preprocessing.json"
    if Preprocessor.load(spark, path) is None:
        Preprocessor.fit(
            filter_answered(read_with_schema(spark, "swings", source))
        ).save(spark, path)
    processed_df = Preprocessor.load(spark, path).transform(
        filter_answered(read_stream_with_schema(spark, "swings", source))
    )
    return append_to_table(processed_df, output_dir, every)


def profile_arrivals(
    spark: SparkSession, source: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert the counts, mean, standard deviation, min and max of each sensor column per test date, in SI units.

    Sessions can arrive weeks late, so there is no watermark; the state grows by only 38 rows a day.
    """
    swings = convert_to_physical_units(
        filter_answered(read_stream_with_schema(spark, "swings", source)).where(
            "test_date IS NOT NULL"
        )
    )
    keys = ["test_date", "feature"]
    statistics = (
        unpivot_features(swings, SENSOR_COLUMNS, ["test_date"])
        .groupBy(*keys)
        .agg(
            F.count("value").alias("n_values"),
            F.count_if(F.isnull("value")).alias("n_missing"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return upsert_into_table(statistics, keys, output_dir, every)


def score_arrivals(
    spark: SparkSession,
    model_dir: str,
    source: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Classify incoming swings with a saved model and append the predictions to the output table.

    The first run saves a snapshot of the model, so retraining cannot change what a restarted stream predicts.
    """
    snapshot_dir = f"{output_dir}/model"
    if not is_saved(spark, snapshot_dir):
        save_model(spark, load_model(spark, model_dir), snapshot_dir)
    model = load_model(spark, snapshot_dir)
    swings = read_stream_with_schema(spark, "swings", source)
    if isinstance(model, ForestModel):
        return append_by_batch(
            swings, partial(classify, model), CLASSIFIED_SCHEMA, output_dir, every
        )
    return append_to_table(classify(model, swings), output_dir, every)


def stream_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available swings and return them preprocessed, with a schema that does not depend on the data."""
    return preprocess_arrivals(
        spark, table_path(data_dir, "swings"), scratch_dir(spark, "stream")
    ).drop(RACKET_HAND_COLUMN)


def stream_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available swings and return the daily statistics for each sensor column."""
    return profile_arrivals(
        spark, table_path(data_dir, "swings"), scratch_dir(spark, "stream")
    )


def stream_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available swings and classify them with a logistic model that is fitted once, on the first run."""
    output_dir = output_dir or scratch_dir(spark, "stream")
    model_dir = f"{output_dir}/model"
    if not is_saved(spark, model_dir):
        save_model(spark, fit_baseline(Cohort.in_folder(spark, data_dir)), model_dir)
    return score_arrivals(
        spark, model_dir, table_path(data_dir, "swings"), output_dir
    ).drop("uncertainty")
