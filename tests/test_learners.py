"""Test the distributed learners against brute-force references and MLlib on a small synthetic dataset."""

import json
import math
import time
from typing import NamedTuple

import numpy as np
import pandas as pd
import pytest

from racketlab.models import (
    logistic,
    newton,
)
from racketlab.models import shards as sharding
from racketlab.models.features import Feature, feature_array
from racketlab.models.logistic import LogisticModel
from racketlab.models.shards import ShardedDataset
from racketlab.runtime import materialise
from tests.support import macro_f1

FEATURE_NAMES = ["ax_mean", "ay_mean", "az_mean", "gx_mean"]
FEATURES = [Feature(name) for name in FEATURE_NAMES]


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    """Generate swings with two informative features, a noise feature with missing values, and a constant feature."""
    rng = np.random.default_rng(10)
    x = np.column_stack([rng.normal(size=(2_000, 3)), np.ones(2_000)])
    noisy = x[:, :2] + rng.normal(scale=0.15, size=(2_000, 2))
    labels = np.where(noisy[:, 0] < -1, 0, np.where(noisy[:, 1] > 0.8, 2, 1))
    x[rng.random(2_000) < 0.1, 2] = np.nan
    ids = np.arange(2_000)
    return pd.DataFrame(x, columns=FEATURE_NAMES).assign(
        swing_id=ids - 7, player_id=ids % 50, testmode=labels, fold_no=ids % 5
    )


@pytest.fixture(scope="module")
def swings(spark, table):
    return materialise(spark.createDataFrame(table))


@pytest.fixture(scope="module")
def dense(swings):
    with ShardedDataset.pack(swings, feature_array(FEATURES), n_folds=5) as shards:
        yield shards


@pytest.fixture(scope="module")
def logistic_model(swings):
    return LogisticModel.fit(swings, FEATURES, c_value=0.5, tolerance=1e-12)


def collect_probabilities(scored_df) -> np.ndarray:
    return np.stack(scored_df.orderBy("swing_id").toPandas().proba)


class Node(NamedTuple):
    totals: list[float]
    gain: float
    feature: int | None
    threshold: int
    children: list[int]


def test_tree_aggregation_sums_all_shards(swings, table, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_SHARD_ROWS", 50)
    with ShardedDataset.pack(swings, feature_array(FEATURES)) as shards:
        totals = shards.total(
            lambda shard: {
                "gram": shard.x.T @ shard.x,
                f"n_{shard.number}": np.array(len(shard.ids)),
            }
        )
    x = table[FEATURE_NAMES].fillna(0).to_numpy()
    np.testing.assert_allclose(totals.pop("gram"), x.T @ x)
    assert len(totals) == shards.n_shards > sharding.FAN_IN
    assert sum(totals.values()) == len(table)


def test_shards_are_deterministic_after_unpersist_and_repartition(swings, table):
    def get_shard_row_ids(shard: sharding.Shard) -> dict[str, np.ndarray]:
        return {str(shard.ids[0]): shard.ids}

    with ShardedDataset.pack(swings, feature_array(FEATURES)) as shards:
        cached_ids = shards.total(get_shard_row_ids)
        shards.frame.unpersist(blocking=True)
        np.testing.assert_equal(shards.total(get_shard_row_ids), cached_ids)
    with ShardedDataset.pack(swings.repartition(13), feature_array(FEATURES)) as shards:
        np.testing.assert_equal(shards.total(get_shard_row_ids), cached_ids)
    assert sorted(np.concatenate(list(cached_ids.values()))) == sorted(table.swing_id)


def test_newton_and_mllib_converge_to_same_optimum(dense, table, logistic_model):
    problem = newton.LogisticProblem(
        np.asarray, len(FEATURE_NAMES), 0.5, newton.row_weights(dense.counts)
    )
    (solution,) = newton.solve(dense, [problem])
    weights = newton.CONTRASTS @ solution.weights
    x = newton.add_intercept(table[FEATURE_NAMES].fillna(0).to_numpy())
    exp_logits = np.exp(x @ weights.T)
    row_weights = (len(table) / (3 * np.bincount(table.testmode)))[table.testmode]
    residuals = (
        exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(3)[table.testmode]
    ) * row_weights[:, None]
    np.testing.assert_allclose(
        residuals.T @ x + weights * [2, 2, 2, 2, 0], 0, atol=1e-4
    )
    np.testing.assert_allclose(
        logistic_model.regression.coefficientMatrix.toArray(),
        weights[:, :-1],
        atol=1e-3,
    )


def test_probabilities_include_class_missing_from_training_data(swings):
    two_class_df = swings.where("testmode < 2")
    assert collect_probabilities(
        LogisticModel.fit(two_class_df, FEATURES).score(swings)
    ).shape == (2_000, 3)
    assert logistic.search_grid(two_class_df, FEATURES).fold_scores.min() > 0.7


def test_grid_search_scores_match_independent_fits(swings, table):
    grid = logistic.search_grid(swings, FEATURES)
    model = LogisticModel.fit(
        swings.where("fold_no != 3"), FEATURES, logistic.C_GRID[1], tolerance=1e-12
    )
    predicted = collect_probabilities(model.score(swings.where("fold_no = 3"))).argmax(
        axis=1
    )
    assert grid.fold_scores[1, 3] == pytest.approx(
        macro_f1(table.testmode[table.fold_no == 3], predicted)
    )


def test_out_of_fold_predictions_have_no_label_leakage(spark, swings, table):
    relabelled_df = spark.createDataFrame(
        table.assign(testmode=table.testmode.mask(table.fold_no == 2, 0))
    )
    before, after = (
        logistic.predict_out_of_fold(df, FEATURES).where("fold_no = 2")
        for df in (swings, relabelled_df)
    )
    np.testing.assert_allclose(
        collect_probabilities(before), collect_probabilities(after), atol=1e-9
    )
