"""Test the training workflow end to end through the CLI, using the edge-case tables."""

import inspect
import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from racketlab import cli
from racketlab.schema import MODELS
from racketlab.sources.tables import read_table
from tests.support import (
    assert_valid_predictions,
    frame,
    macro_f1,
    load_train_test_swings,
    read_csv_folder,
)


def train(data_dir: str, output_dir: Path, *cli_args: str) -> int:
    table_paths = [f"{data_dir}/swings.parquet", f"{data_dir}/split_entries.parquet"]
    return cli.main(
        ["train", *table_paths, str(output_dir), *cli_args, "--trials", "2"]
    )


def document(path: Path) -> dict:
    return json.loads(path.read_text())


@pytest.fixture(scope="module")
def trained(spark, awkward_data, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("trained")
    assert train(awkward_data, output_dir) == 0
    return output_dir


@pytest.mark.parametrize("model", MODELS)
def test_each_model_writes_predictions_that_match_its_reported_metrics(
    awkward_data, trained, model
):
    predictions = pd.read_parquet(trained / model / "predictions.parquet")
    assert sorted(predictions.swing_id) == sorted(
        load_train_test_swings(awkward_data)[1].swing_id
    )
    assert_valid_predictions(predictions)
    result = document(trained / model / "result.json")
    evaluation = document(trained / model / "evaluation.json")
    assert result["test_f1_macro"] == pytest.approx(
        macro_f1(predictions.y_true, predictions.y_pred)
    )
    assert (
        result["n_scored"] == np.sum(evaluation["confusion_matrix"]) == len(predictions)
    )
    assert {
        "roc_auc_ovr",
        "roc_auc_ovo",
        "mean_uncertainty",
        "std_uncertainty",
        "n_high",
    } <= set(evaluation)


@pytest.mark.parametrize("model", MODELS)
def test_each_saved_model_reproduces_its_test_predictions(
    awkward_data, trained, tmp_path, model
):
    assert (
        cli.main(
            [
                "score",
                str(trained / model / "model"),
                f"{awkward_data}/swings.parquet",
                str(tmp_path),
            ]
        )
        == 0
    )
    scored = pd.read_parquet(tmp_path / "scored")
    joined = pd.read_parquet(trained / model / "predictions.parquet").merge(
        scored, on="swing_id"
    )
    np.testing.assert_allclose(np.stack(joined.proba_x), np.stack(joined.proba_y))
    assert document(tmp_path / "timing.json")["ms_per_row"] > 0


def test_run_writes_logs_summary_and_model_comparison(trained):
    summary = document(trained / "run_summary.json")
    assert [
        step["status"] for step in (*summary["models"].values(), summary["comparison"])
    ] == ["success"] * 5
    assert "gaussian succeeded" in next(trained.glob("logs/*.log")).read_text()
    for table in (
        "summary",
        "summary_display",
        "roc_curves",
        "calibration_curves",
        "tuning_histories",
    ):
        assert set(read_csv_folder(trained / "comparison" / table).model) == set(MODELS)
    assert read_csv_folder(trained / "comparison/incomplete_models").empty
    assert (
        read_csv_folder(trained / "comparison/forest_error_curve")
        .oob_error_pct.notna()
        .all()
    )
    assert pd.read_parquet(
        trained / "forest/importances.parquet"
    ).importance.is_monotonic_decreasing


def test_each_model_writes_csv_reports(trained):
    tables_by_model = {
        model: sorted(path.name for path in (trained / model / "tables").iterdir())
        for model in MODELS
    }
    assert tables_by_model == {
        "logistic": ["class_report", "coefficients", "grid_results"],
        "forest": ["class_report", "importances", "trials"],
        "boosting": ["class_report", "importances", "trials"],
        "gaussian": ["class_report", "trials"],
    }
    assert read_csv_folder(
        trained / "forest/tables/importances"
    ).importance.is_monotonic_decreasing
    report = read_csv_folder(trained / "forest/tables/class_report").set_index(
        "class_name"
    )
    assert list(report.index[-3:]) == ["accuracy", "macro avg", "weighted avg"]
    assert report.f1_score["macro avg"] == pytest.approx(
        document(trained / "forest/result.json")["test_f1_macro"]
    )
