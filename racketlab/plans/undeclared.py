"""Ingestion and model training for uploaded CSV files with no declared schema."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racketlab.functions.probabilities import predicted_class
from racketlab.models.cohort import Cohort
from racketlab.models.features import (
    COLLINEAR_FOR_LINEAR,
    COLLINEAR_FOR_TREES,
    Feature,
    standardised,
)
from racketlab.models.store import Classifier, load_model
from racketlab.operators import discovery, schema_inference
from racketlab.operators.discovery import UNSCALED_COLUMNS, ColumnUsage, field_of
from racketlab.operators.schema_inference import LINE_KEY, make_unique_column_names
from racketlab.operators.splitting import assign_split
from racketlab.plans.splits import split_swings
from racketlab.plans.training import FULL_TRIALS, Training
from racketlab.runtime import cached, run_concurrently, materialise, scratch_dir
from racketlab.schema import ID_COLUMNS, LABEL_COLUMN
from racketlab.sources import files
from racketlab.sources.sinks import write_csv, write_parquet
from racketlab.sources.swing_files import read_lines
from racketlab.sources.tables import create_small_dataframe, table_path

UPLOAD_MODELS = ("logistic", "forest", "boosting")
COLUMN_USAGE_SCHEMA = (
    "column_name string, n_values bigint, n_non_numbers bigint, used_by_logistic boolean, used_by_trees boolean, "
    "left_out string"
)


def load_uploads(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Infer and merge the schemas of uploaded CSV files, then load all files into one typed table.

    ``source`` is a table of lines or a directory of CSV files. Writes ``table`` and its ``schema.json``, malformed
    lines to ``quarantine`` and per-file column profiles to ``columns``. Returns the column profiles.
    """
    lines = read_lines(spark, source)
    column_profiles = materialise(schema_inference.profile_file_columns(lines))
    schema = schema_inference.infer_merged_schema(column_profiles)
    writes = [
        lambda: write_parquet(
            schema_inference.with_inferred_types(column_profiles),
            f"{output_dir}/columns",
        ),
        lambda: write_parquet(
            schema_inference.build_typed_table(lines, schema), f"{output_dir}/table"
        ),
        lambda: write_parquet(
            schema_inference.find_malformed_lines(lines), f"{output_dir}/quarantine"
        ),
    ]
    typed_columns, *_ = run_concurrently(spark, writes)
    files.write_json(
        spark, f"{output_dir}/schema.json", [asdict(column) for column in schema]
    )
    return typed_columns


def prepare_uploads(spark: SparkSession, source: str, output_dir: str) -> Cohort:
    """Build standardised features from the uploads' numeric columns and hold out 20% of the players.

    Writes a column usage report to ``columns``, along with the ``processed`` table and the ``split``.
    """
    lines = read_lines(spark, source)
    column_names = discovery.collect_header_names(lines)
    with cached(discovery.select_valid_lines(lines, column_names)) as valid_lines:
        column_usages = discovery.infer_column_usage(valid_lines, column_names)
        feature_names = [
            usage.name for usage in column_usages if usage.left_out is None
        ]
        swings = materialise(
            discovery.to_numeric_swings(valid_lines, column_names, feature_names)
        )
    write_csv(
        create_small_dataframe(
            spark, map(_column_usage_row, column_usages), COLUMN_USAGE_SCHEMA
        ).coalesce(1),
        f"{output_dir}/columns",
    )

    columns_to_scale = [name for name in feature_names if name not in UNSCALED_COLUMNS]
    features = standardised(
        [Feature(name, field=field_of(name)) for name in feature_names],
        swings,
        columns_to_scale,
    )
    keys = (*ID_COLUMNS, *LINE_KEY)
    feature_columns = (feature.column(missing=None) for feature in features)
    write_parquet(
        swings.select(*keys, *feature_columns).toDF(
            *keys, *make_unique_column_names(feature_names, keys)
        ),
        f"{output_dir}/processed",
    )
    split = split_swings(swings, f"{output_dir}/split")
    return Cohort(
        assign_split(
            swings, split.where("side = 'test'").select("player_id").distinct()
        ),
        features,
    )


def train_on_uploads(
    spark: SparkSession,
    source: str,
    output_dir: str,
    models: Sequence[str] = ("logistic",),
    n_trials: Mapping[str, int] = FULL_TRIALS,
) -> Cohort:
    """Train models on all numeric columns in the uploaded CSV files, including previously unknown ones.

    The logistic regression is the untuned baseline; the forest and the boosted trees are tuned. Each model is written
    to ``<output_dir>/models/<model>`` in the standard training output layout.
    """
    if unknown := set(models) - set(UPLOAD_MODELS):
        raise ValueError(
            f"unknown models {sorted(unknown)}; choose from {', '.join(UPLOAD_MODELS)}"
        )
    cohort = prepare_uploads(spark, source, output_dir)
    if cohort.training.isEmpty():
        raise ValueError("no line of a training player has a class to learn from")
    training = Training(cohort, f"{output_dir}/models", n_trials)
    trainers = {
        "logistic": training.baseline,
        "forest": training.forest,
        "boosting": training.boosting,
    }
    for model in models:
        trainers[model]()
    return cohort


def score_uploads(
    spark: SparkSession, model_dir: str, source: str, output_dir: str
) -> DataFrame:
    """Score new uploads with a model trained on uploads. Absent feature columns are treated as missing values."""
    model = load_model(spark, model_dir)
    feature_names = [feature.name for feature in model.features]
    swings = discovery.to_numeric_swings(
        discovery.select_valid_lines(read_lines(spark, source), feature_names),
        feature_names,
        feature_names,
    )
    return write_parquet(_score_swings(model, swings), f"{output_dir}/scored")


def csv_schema_inference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the value counts, per-file inferred type and merged type for each column of each uploaded file."""
    column_profiles = load_uploads(
        spark,
        table_path(data_dir, "swing_lines"),
        output_dir or scratch_dir(spark, "uploads"),
    )
    count_columns = "n_values", "n_missing", "n_numbers"
    return column_profiles.select(
        "file_id",
        "column_no",
        "column_name",
        *count_columns,
        "file_type",
        "merged_type",
    )


def train_from_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a logistic model on the inferred numeric columns and score every valid uploaded line."""
    output_dir = output_dir or scratch_dir(spark, "uploads")
    cohort = train_on_uploads(spark, table_path(data_dir, "swing_lines"), output_dir)
    model = load_model(spark, f"{output_dir}/models/logistic/model")
    return _score_swings(
        model,
        cohort.swings.withColumn("n_features", F.lit(len(model.features))),
        "side",
        "n_features",
    )


def _score_swings(
    model: Classifier, swings: DataFrame, *extra_columns: str
) -> DataFrame:
    return model.score(swings).select(
        *LINE_KEY,
        "player_id",
        LABEL_COLUMN,
        *extra_columns,
        predicted_class().alias("y_pred"),
        "proba",
    )


def _column_usage_row(use: ColumnUsage) -> tuple:
    usage_flags = [
        use.left_out is None and use.name not in collinear
        for collinear in (COLLINEAR_FOR_LINEAR, COLLINEAR_FOR_TREES)
    ]
    return (
        use.name,
        use.n_values,
        use.n_non_numbers,
        *usage_flags,
        use.left_out or (None if all(usage_flags) else "collinear"),
    )
