"""Batch scoring of swings and raw recordings."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racketlab.functions.probabilities import is_uncertain, predicted_class, uncertainty
from racketlab.ml.balanced_logistic import TOLERANCE
from racketlab.models import kernel
from racketlab.models.cohort import Cohort
from racketlab.models.features import (
    LINEAR_FEATURES,
    Feature,
    feature_array,
    standardised,
)
from racketlab.models.kernel import KernelModel
from racketlab.models.logistic import LogisticModel
from racketlab.models.shards import ShardedDataset
from racketlab.models.store import Classifier, load_model, save_model
from racketlab.operators.cleaning import filter_answered, filter_labelled
from racketlab.operators.evaluation import decided
from racketlab.operators.importances import FALLBACK_FEATURES
from racketlab.operators.signals import SWING_KEY, SegmentedRecordings
from racketlab.operators.splitting import get_listed_test_players, assign_split
from racketlab.runtime import materialise, scratch_dir
from racketlab.schema import AXES, AXIS_STATISTICS, ID_COLUMNS, LABEL_COLUMN
from racketlab.sources import files
from racketlab.sources.sinks import write_parquet
from racketlab.sources.swing_files import (
    read_swings_with_full_schema,
    read_preprocessed_csv,
)
from racketlab.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

KERNEL_LENGTH_SCALE = 3.0
CLASSIFIED_SCHEMA = (
    f"swing_id bigint, player_id bigint, {LABEL_COLUMN} int, y_pred int, proba array<double>, uncertainty double, "
    "is_uncertain boolean"
)


def fit_baseline(cohort: Cohort, tolerance: float = TOLERANCE) -> LogisticModel:
    """Fit an untuned logistic regression on the training swings, standardised as in the processed table."""
    return LogisticModel.fit(
        cohort.training,
        standardised(LINEAR_FEATURES, cohort.swings),
        tolerance=tolerance,
    )


def classify(model: Classifier, swings: DataFrame) -> DataFrame:
    """Return the predicted class, probabilities and uncertainty for each answered swing, labelled or not."""
    return model.score(filter_answered(swings)).select(
        *ID_COLUMNS,
        predicted_class().alias("y_pred"),
        "proba",
        uncertainty().alias("uncertainty"),
        is_uncertain().alias("is_uncertain"),
    )


def score_swings(
    spark: SparkSession,
    model_dir: str,
    source: str,
    output_dir: str,
    processed: bool = False,
) -> DataFrame:
    """Score a swing export with a saved model, writing predictions to ``scored`` and timings to ``timing.json``.

    A model trained on a ``processed`` table requires input that was preprocessed the same way.
    """
    swings = (
        read_preprocessed_csv(spark, source)[0]
        if processed
        else read_swings_with_full_schema(spark, source)
    )
    model = load_model(spark, model_dir)
    start_time = time.perf_counter()
    scored = write_parquet(classify(model, swings), f"{output_dir}/scored")
    seconds = time.perf_counter() - start_time
    n_scored = scored.count()
    timing = {
        "n_scored": n_scored,
        "seconds": seconds,
        "ms_per_row": 1000 * seconds / n_scored if n_scored else None,
    }
    files.write_json(spark, f"{output_dir}/timing.json", timing)
    log.info("scored with the %s model: %s", model.kind, timing)
    return scored


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the baseline logistic model, then score every answered swing."""
    output_dir = scratch_dir(spark, "scoring")
    save_model(
        spark, fit_baseline(Cohort.in_folder(spark, data_dir)), f"{output_dir}/model"
    )
    return score_swings(
        spark, f"{output_dir}/model", table_path(data_dir, "swings"), output_dir
    )


def kernel_classifier_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-balanced kernel classifier on the full training set and return its test predictions."""
    cohort = Cohort.in_folder(spark, data_dir)
    features = standardised(
        [Feature(name) for name in FALLBACK_FEATURES], cohort.training
    )
    landmarks = kernel.draw_landmarks(cohort.training, features)
    with ShardedDataset.pack(cohort.training, feature_array(features)) as shards:
        model = KernelModel.fit(
            shards,
            features,
            landmarks,
            [KERNEL_LENGTH_SCALE],
            [kernel.START_VARIANCE],
            balanced=True,
        )
    return decided(model.score(cohort.test)).withColumn("uncertainty", uncertainty())


def classify_raw_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test players' recordings from raw IMU samples, using a model fitted on the other players."""
    recordings = SegmentedRecordings.of(
        read_table(spark, data_dir, "imu_samples"), SWING_KEY
    )
    feature_names = [
        f"{axis}_{statistic}" for statistic in AXIS_STATISTICS for axis in AXES
    ]
    labels = (
        filter_labelled(recordings.samples)
        .groupBy(*SWING_KEY)
        .agg(F.min(LABEL_COLUMN).alias(LABEL_COLUMN))
    )
    summaries = recordings.summaries(feature_names).join(
        labels, list(SWING_KEY), "left"
    )
    swings, split_entries = (
        read_table(spark, data_dir, table) for table in ("swings", "split_entries")
    )
    summaries = materialise(
        assign_split(summaries, get_listed_test_players(swings, split_entries))
    )

    training = filter_labelled(summaries).where("side = 'train'")
    model = LogisticModel.fit(
        training, standardised([Feature(name) for name in feature_names], training)
    )
    return decided(
        model.score(summaries.where("side = 'test'")), ids=[*SWING_KEY, "n_samples"]
    )
