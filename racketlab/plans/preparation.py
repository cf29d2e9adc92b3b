"""Prepare swings for modelling: ingestion, cleaning, encoding and standardisation.

"Answered" swings are rows with no unanswered (``???``) demographic fields.
"""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racketlab.operators import cleaning, preprocessing
from racketlab.operators.correlation import prune_collinear
from racketlab.operators.importances import availability
from racketlab.operators.preprocessing import Preprocessor, ScalerParams
from racketlab.operators.splitting import get_listed_test_players, assign_split
from racketlab.operators.uploads import UPLOAD_TYPES, parse_uploads
from racketlab.runtime import cached, run_concurrently, scratch_dir
from racketlab.schema import (
    BINARY_COLUMNS,
    IRRELEVANT_COLUMNS,
    LABEL_COLUMN,
    SENSOR_COLUMNS,
    unit_factor,
)
from racketlab.sources import files
from racketlab.sources.sinks import case_sensitive_names, write_csv, write_parquet
from racketlab.sources.swing_files import read_lines, read_swings
from racketlab.sources.tables import read_table, create_small_dataframe, table_path

log = logging.getLogger(__name__)


def ingest_uploads(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Write valid CSV lines to a typed ``swings`` table and the rest to ``quarantine``; return each line's status.

    ``source`` is a table of uploaded lines or a directory of CSV files.
    """
    metadata_columns = ["file_id", "line_no", "status"]
    is_valid = F.col("status") == "ok"
    parsed_df = parse_uploads(read_lines(spark, source))
    with cached(
        parsed_df.withColumn("line_text", F.when(~is_valid, F.col("line_text")))
    ) as cached_df:
        accepted_df = write_parquet(
            cached_df.where(is_valid).select(*metadata_columns, *UPLOAD_TYPES),
            f"{output_dir}/swings",
        )
        rejected_df = write_parquet(
            cached_df.where(~is_valid).select(*metadata_columns, "line_text"),
            f"{output_dir}/quarantine",
        )
    return accepted_df.unionByName(
        rejected_df.select(*metadata_columns), allowMissingColumns=True
    )


def preprocess_swings(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Clean, encode and standardise a raw export, and write it as CSV beside ``preprocessing.json``.

    The JSON document holds the fitted parameters and the comparison of the table before and after.
    """
    raw_df = read_swings(spark, source)
    answered_df = cleaning.filter_answered(raw_df)
    preprocessor = Preprocessor.fit(answered_df)
    processed_df = preprocessor.transform(answered_df)
    metrics_df = preprocessing.summarise_preprocessing(
        raw_df, preprocessor.categories, preprocessor.binary_columns
    )
    with case_sensitive_names(spark):
        encoded_df = preprocessor.one_hot(processed_df)
        metrics, _ = run_concurrently(
            spark,
            [
                metrics_df.collect,
                lambda: write_csv(encoded_df, f"{output_dir}/processed"),
            ],
        )

    before, after = (
        {row.metric: row[column] for row in metrics}
        for column in ("raw_value", "processed_value")
    )
    for metric in before:
        log.info("%s: %d -> %d", metric, before[metric], after[metric])
    preprocessor.save(
        spark,
        f"{output_dir}/preprocessing.json",
        features=preprocessor.features,
        raw_shape=[before["rows"], before["columns"]],
        processed_shape=[after["rows"], after["columns"]],
        conversion_factors={
            "accelerometer": unit_factor("a"),
            "gyroscope": unit_factor("g"),
        },
        validation={"raw": before, "processed": after},
    )
    return processed_df


def swing_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded lines and return each with its status and, if valid, its typed values."""
    return ingest_uploads(
        spark, table_path(data_dir, "swing_lines"), scratch_dir(spark, "ingest")
    )


def swing_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised answered swings and their one-hot indicators in a data-independent schema."""
    processed_df = preprocess_swings(
        spark, table_path(data_dir, "swings"), scratch_dir(spark, "preprocess")
    )
    return processed_df.drop(preprocessing.RACKET_HAND_COLUMN)


def clean_physical_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answered swings in SI units without the columns excluded from modelling, and log what was dropped."""
    swings = read_table(spark, data_dir, "swings")
    n_dropped = swings.where(~cleaning.has_no_unanswered_demographics(swings)).count()
    log.info(
        "dropped %d unanswered swings and the columns %s",
        n_dropped,
        ", ".join(IRRELEVANT_COLUMNS),
    )
    return cleaning.convert_to_physical_units(
        cleaning.filter_answered(swings).drop(*IRRELEVANT_COLUMNS)
    )


def duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify columns that duplicate an earlier column in the answered swings."""
    return cleaning.find_duplicate_columns(
        _read_answered_swings(spark, data_dir), "swing_id"
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of the demographic and binary columns and the resulting one-hot indicators."""
    return preprocessing.vocabulary(_read_answered_swings(spark, data_dir))


def scaler_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit conversion factor, mean and scale of each sensor column after a JSON round trip."""
    path = f"{scratch_dir(spark, 'scaler')}/scaler.json"
    fitted_params = preprocessing.fit_scaler_params(
        _read_answered_swings(spark, data_dir), SENSOR_COLUMNS
    )
    files.write_json(spark, path, [asdict(params) for params in fitted_params])
    loaded_params = [ScalerParams(**record) for record in files.read_json(spark, path)]
    return create_small_dataframe(
        spark,
        [
            (p.feature, p.unit_factor, p.n_values, p.mean_value, p.scale_value)
            for p in loaded_params
        ],
        "feature string, unit_factor double, n_values bigint, mean_value double, scale_value double",
    )


def preprocess_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare table shape and player, class and missing value counts before and after preprocessing."""
    swings = read_table(spark, data_dir, "swings")
    answered_df = cleaning.filter_answered(swings)
    categories = preprocessing.fit_categories(answered_df)
    binary_columns = preprocessing.select_binary_columns(answered_df)
    return preprocessing.summarise_preprocessing(swings, categories, binary_columns)


def preprocess_train_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor on the saved split's training players only, then transform the train and test sets."""
    swings = read_table(spark, data_dir, "swings")
    test_players = get_listed_test_players(
        swings, read_table(spark, data_dir, "split_entries")
    )
    split_df = assign_split(cleaning.filter_answered(swings), test_players)
    preprocessor = Preprocessor.fit(
        split_df.where("side = 'train'").drop(
            *BINARY_COLUMNS, preprocessing.RACKET_HAND_COLUMN
        )
    )
    return preprocessor.transform(
        split_df, keep=["swing_id", "player_id", "side", LABEL_COLUMN]
    )


def collinear_feature_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify collinear sensor columns to drop for linear and tree models, and the column each is redundant with."""
    return prune_collinear(_read_answered_swings(spark, data_dir), SENSOR_COLUMNS)


def feature_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features referenced by earlier experiments are still present in the processed table."""
    available_features = preprocessing.list_processed_features(
        _read_answered_swings(spark, data_dir)
    )
    return availability(read_table(spark, data_dir, "importances"), available_features)


def _read_answered_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_answered(read_table(spark, data_dir, "swings"))
