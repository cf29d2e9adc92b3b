"""Tests for MLlib classifier tuning with player-grouped cross-validation, and for the artifacts it writes."""

import json
import re
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array

from racketlab.ml.tuning import PreparedClassifier, build_player_cross_validator
from racketlab.models.cohort import Cohort, with_folds
from racketlab.models.logistic import mllib_label
from racketlab.plans.classifier_tuning import (
    SENSOR_FEATURES,
    CandidateModel,
    fold_results,
    tune_any_classifier,
    tune_classifiers,
)
from racketlab.plans.splits import player_kfold
from racketlab.schema import BINARY_COLUMNS, BUCKET_COLUMNS
from tests.support import (
    macro_f1,
    load_train_test_swings,
    compute_reference_probabilities,
    get_physical_plan,
)


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("tuning")


@pytest.fixture(scope="module")
def candidates(spark, small_data, output) -> pd.DataFrame:
    rows = tune_any_classifier(spark, small_data, str(output)).collect()
    return (
        pd.DataFrame([row.asDict() for row in rows])
        .set_index("candidate_no")
        .sort_index()
    )


def design(swings: pd.DataFrame, train: pd.DataFrame) -> np.ndarray:
    sensor_columns = list(SENSOR_FEATURES)
    scaled = (swings[sensor_columns] - train[sensor_columns].mean()) / train[
        sensor_columns
    ].std(ddof=0)
    one_hot = [
        swings[name] == value
        for name in BUCKET_COLUMNS
        for value in sorted(train[name].dropna().unique())[1:]
    ]
    return np.column_stack(
        [scaled.fillna(0), swings[list(BINARY_COLUMNS)].fillna(0), *one_hot]
    ).astype(float)


def confusion(y_true, y_pred) -> list[list[int]]:
    return (
        np.bincount(3 * np.asarray(y_true, int) + np.asarray(y_pred, int), minlength=9)
        .reshape(3, 3)
        .tolist()
    )


def test_fold_metrics_match_reference_model_fitted_on_other_players(
    spark, small_data, candidates
):
    swings = load_train_test_swings(small_data)[0].merge(
        player_kfold(spark, small_data).toPandas(), on="player_id"
    )
    for fold, held_out in swings.groupby("fold_no"):
        train = swings[~swings.player_id.isin(held_out.player_id)]
        x = design(train, train)
        labels = train.testmode.to_numpy(int)
        for _, candidate in candidates.loc[[1, 2]].iterrows():
            y_pred = compute_reference_probabilities(
                x, labels, design(held_out, train), candidate.setting
            ).argmax(axis=1)
            assert candidate.fold_swings[fold] == len(held_out)
            assert candidate.fold_confusions[fold] == confusion(
                held_out.testmode, y_pred
            )
            assert candidate.fold_scores[fold] == pytest.approx(
                macro_f1(held_out.testmode, y_pred)
            )


def test_best_candidate_is_saved_as_loadable_pipeline_model(
    spark, small_data, output, candidates
):
    assert list(candidates.classifier) == ["logistic"] * 5 + ["tree"] * 3
    assert list(candidates.setting) == [0.01, 0.1, 1, 10, 100, 5, 8, 12]
    np.testing.assert_allclose(
        candidates.score, np.stack(candidates.fold_scores).mean(axis=1)
    )
    best_idx = candidates.score.idxmax()
    assert (
        list(candidates.index[candidates.is_best])
        == list(candidates.test_confusion.dropna().index)
        == [best_idx]
    )

    best_candidate = json.loads((output / "winner.json").read_text())
    raw_df = spark.read.parquet(f"{small_data}/swings.parquet")
    scored_df = (
        PipelineModel.load(best_candidate["model_dir"])
        .transform(raw_df)
        .withColumn("proba", vector_to_array("probability"))
    )
    test = load_train_test_swings(small_data)[1].merge(
        scored_df.select("swing_id", "proba").toPandas()
    )
    expected = confusion(test.testmode, np.stack(test.proba).argmax(axis=1))
    assert (
        best_candidate["test_confusion"]
        == candidates.test_confusion[best_idx]
        == expected
    )


def test_rerunning_classifier_overwrites_only_its_partition(
    spark, small_data, output, candidates, tmp_path
):
    shutil.copytree(output, tmp_path, dirs_exist_ok=True)
    paths_before = sorted(tmp_path.glob("*/*logistic/**/*"))
    candidate = CandidateModel("tree", NaiveBayes(modelType="gaussian"))
    best_candidate = tune_classifiers(
        Cohort.in_folder(spark, small_data), [candidate], str(tmp_path)
    )
    assert paths_before and sorted(tmp_path.glob("*/*logistic/**/*")) == paths_before
    results = fold_results(spark, str(tmp_path))
    assert dict(results.read().groupBy("classifier").count().collect()) == {
        "logistic": 25,
        "tree": 5,
    }
    assert re.search(
        r"PartitionFilters: \[[^\]]*classifier#\d+ = tree",
        get_physical_plan(results.read("tree")),
    )
    assert best_candidate.score >= candidates.score[:5].max()


def test_rejects_empty_fold(spark, small_data):
    single_player_df = Cohort.in_folder(spark, small_data).training.selectExpr(
        "* EXCEPT (player_id)", "1L AS player_id"
    )
    validator = build_player_cross_validator(
        PreparedClassifier.of_swings(NaiveBayes(), SENSOR_FEATURES), [{}]
    )
    with pytest.raises(ValueError, match="fold 0 is empty"):
        validator.fit(with_folds(single_player_df.select("*", mllib_label())))


@pytest.mark.parametrize("names", [[], ["twice", "twice"], ["../elsewhere"]])
def test_rejects_missing_duplicate_or_unsafe_candidate_names(
    spark, small_data, tmp_path, names
):
    with pytest.raises(ValueError, match="name"):
        tune_classifiers(
            Cohort(spark.range(0)),
            [CandidateModel(name, NaiveBayes()) for name in names],
            str(tmp_path),
        )
