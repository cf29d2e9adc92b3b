"""Compare approximate, randomized and fitted results with brute-force references."""

import json

import numpy as np
import pandas as pd
import pytest

from racketlab.operators import bootstrap
from racketlab.plans import experiments, experiments_sql, quality, quality_sql
from racketlab.sources.tables import read_table
from tests.support import assert_same_rows, frame, macro_f1, run_sql


@pytest.fixture(scope="module")
def scored() -> pd.DataFrame:
    """Generate predictions for 40 players with widely varying error rates."""
    rng = np.random.default_rng(6)
    player_ids = rng.integers(40, size=400)
    y_true = rng.choice(3, 400, p=(0.1, 0.7, 0.2))
    y_pred = np.where(
        rng.random(400) < (player_ids / 40) ** 4, (y_true + 1) % 3, y_true
    )
    predictions = pd.DataFrame(
        {"player_id": player_ids, "y_true": y_true, "chosen": y_pred}
    )
    return predictions.assign(
        experiment_id=1, model="forest", proba=np.eye(3)[y_pred].tolist()
    )


def assert_ci_matches_resamples(row, bootstrap_scores: list[float]) -> None:
    assert (
        np.quantile(bootstrap_scores, 0.005)
        <= row.ci_low
        <= np.quantile(bootstrap_scores, 0.06)
    )
    assert (
        np.quantile(bootstrap_scores, 0.94)
        <= row.ci_high
        <= np.quantile(bootstrap_scores, 0.995)
    )


def test_swing_intervals_match_row_level_bootstrap(spark, scored):
    predictions_df = spark.createDataFrame(scored)
    y_true = scored.y_true.to_numpy()
    y_pred = scored.chosen.to_numpy()
    accuracy, f1 = (
        bootstrap.bootstrap_swing_intervals(predictions_df).orderBy("metric").collect()
    )
    resamples = np.random.default_rng(7).integers(400, size=(4_000, 400))
    assert (accuracy.estimate, f1.estimate) == pytest.approx(
        (np.mean(y_true == y_pred), macro_f1(y_true, y_pred))
    )
    assert_ci_matches_resamples(
        accuracy, [np.mean(y_true[indices] == y_pred[indices]) for indices in resamples]
    )
    assert_ci_matches_resamples(
        f1, [macro_f1(y_true[indices], y_pred[indices]) for indices in resamples]
    )
    assert_same_rows(
        bootstrap.bootstrap_swing_intervals(predictions_df),
        bootstrap.bootstrap_swing_intervals(predictions_df.repartition(3)),
    )


@pytest.mark.parametrize("players_per_block", [7, 1_000])
def test_player_intervals_match_cluster_bootstrap(spark, scored, players_per_block):
    (row,) = bootstrap.bootstrap_player_intervals(
        spark.createDataFrame(scored), players_per_block=players_per_block
    ).collect()
    player_labels = [
        swings[["y_true", "chosen"]].to_numpy()
        for _, swings in scored.groupby("player_id")
    ]
    resamples = np.random.default_rng(8).integers(40, size=(4_000, 40))
    assert (row.n_players, row.estimate) == (
        40,
        pytest.approx(macro_f1(scored.y_true, scored.chosen)),
    )
    assert_ci_matches_resamples(
        row,
        [
            macro_f1(*np.concatenate([player_labels[p] for p in indices]).T)
            for indices in resamples
        ],
    )


def test_block_draw_counts_sum_to_player_count():
    draw_counts = np.array(
        [
            bootstrap._sample_block_draw_counts(9, 47, block_no, 10, 2_000)
            for block_no in range(5)
        ]
    )
    assert set(draw_counts.sum(axis=0)) == {47}
    np.testing.assert_allclose(draw_counts.mean(axis=1), [10, 10, 10, 10, 7], atol=0.3)


@pytest.mark.parametrize(
    ("report", "per_model"),
    [(quality.bootstrap_intervals, 2), (quality.player_bootstrap_intervals, 1)],
)
def test_returns_intervals_for_degenerate_models(
    spark, awkward_data, report, per_model
):
    rows = report(spark, awkward_data).collect()
    assert len(rows) == per_model * len(
        run_sql(quality_sql.UNCERTAINTY_SUMMARY, awkward_data)
    )
    assert all(0 <= row.ci_low <= row.ci_high <= 1 for row in rows)


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_approximate_roc_auc_is_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = run_sql(quality_sql.ROC_AUC_ONE_VS_REST, data_dir).drop_columns("macro_auc")
    assert_same_rows(quality.roc_auc_approx(spark, data_dir), exact, tolerance=0.005)


def test_evaluation_documents_are_partitioned_by_model_and_overwritten(
    spark, small_data, tmp_path
):
    for _ in range(2):
        rows = (
            quality.evaluation_documents(spark, small_data, str(tmp_path))
            .where("model = 'forest'")
            .collect()
        )
    lines = [
        line
        for path in tmp_path.glob("evaluations/*=forest/*.json")
        for line in path.read_text().splitlines()
    ]
    assert sorted(map(json.loads, lines), key=str) == sorted(
        (row.asDict() for row in rows), key=str
    )
    assert len({row.experiment_id for row in rows}) == len(rows) > 0


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_decay_fit_is_no_worse_than_grid_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    curves = (
        run_sql(experiments_sql.FOREST_ERROR_CURVES, data_dir)
        .to_pandas()
        .groupby("experiment_id")
    )
    fits = experiments.forest_error_decay_fit(spark, data_dir).collect()
    assert len(fits) == (curves.n_estimators.nunique() >= 3).sum()
    amplitudes = np.linspace(0, 10, 150)[:, None, None] ** 2
    rates = np.linspace(0, 0.1, 400)[:, None]
    for fit in fits:
        sizes, errors = (
            curves.get_group(fit.experiment_id)[["n_estimators", "error_pct"]]
            .to_numpy()
            .T
        )
        residuals = errors - amplitudes * np.exp(-rates * sizes)
        best_grid_sse = (
            ((residuals - residuals.mean(axis=2, keepdims=True).clip(0, 100)) ** 2)
            .sum(axis=2)
            .min()
        )
        fit_sse = (
            (errors - fit.amplitude * np.exp(-fit.decay_rate * sizes) - fit.floor_error)
            ** 2
        ).sum()
        assert (fit.n_points, fit.squared_error) == (len(sizes), pytest.approx(fit_sse))
        assert fit_sse <= best_grid_sse + 1e-9
        assert (
            0 <= fit.amplitude <= 100
            and 0 <= fit.decay_rate <= 0.1
            and 0 <= fit.floor_error <= 100
        )
