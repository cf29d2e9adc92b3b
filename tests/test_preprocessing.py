import json

import numpy as np
import pandas as pd
import pytest

from racketlab.operators.cleaning import filter_answered
from racketlab.operators.preprocessing import Preprocessor
from racketlab.plans import preparation
from racketlab.plans.preparation import collinear_feature_pruning, preprocess_swings
from racketlab.schema import SENSOR_COLUMNS
from racketlab.sources.tables import read_table
from tests.support import (
    load_answered_swings,
    create_arrow_table,
    assert_same_rows,
    frame,
    read_csv_folder,
    write_part_file,
)


def test_preprocessing_writes_indicator_columns_and_fitted_parameters(
    spark, awkward_data, tmp_path
):
    for _ in range(2):
        preprocess_swings(spark, f"{awkward_data}/swings.parquet", str(tmp_path))
    processed = read_csv_folder(tmp_path / "processed").sort_values("swing_id")
    saved_params = json.loads((tmp_path / "preprocessing.json").read_text())
    answered_swings = load_answered_swings(awkward_data).sort_values("swing_id")

    assert list(processed.columns) == [
        "swing_id",
        "player_id",
        "testmode",
        *saved_params["features"],
    ]
    assert saved_params["processed_shape"] == [
        len(answered_swings),
        len(processed.columns),
    ]
    assert "hold_racket_handed" not in processed
    for column, value in (("weight", "70plus"), ("weight", "70Plus"), ("age", "??? ")):
        np.testing.assert_array_equal(
            processed[f"{column}_{value}"], answered_swings[column] == value
        )
    assert (processed.gz_var.mean(), processed.gz_var.std(ddof=0)) == pytest.approx(
        (0, 1)
    )
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_preprocessing_allows_missing_optional_columns(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text("swing_id,player_id,testmode,ax_mean\n1,1,0,10\n2,1,1,30\n")
    rows = (
        preprocess_swings(spark, str(export_path), str(tmp_path / "output"))
        .orderBy("swing_id")
        .collect()
    )
    assert [row.ax_mean for row in rows] == pytest.approx([-1, 1])
    assert [row.indicators for row in rows] == [[], []]


def test_preprocessor_save_load_round_trip(spark, awkward_data, tmp_path):
    fitted = Preprocessor.fit(
        filter_answered(read_table(spark, awkward_data, "swings"))
    )
    fitted.save(spark, str(tmp_path / "saved.json"))
    loaded = Preprocessor.load(spark, str(tmp_path / "saved.json"))
    assert (loaded.scalings, loaded.features) == (fitted.scalings, fitted.features)
    assert_same_rows(loaded.categories, fitted.categories)


def test_unseen_categories_are_ignored_and_constant_columns_scale_to_zero(spark):
    preprocessor = Preprocessor.fit(
        frame(spark, "swings", [{"age": age, "ax_mean": 0.1} for age in "abb"])
    )
    new_swings = frame(
        spark, "swings", [{"age": "b", "ax_mean": 5.0}, {"age": "c", "ax_mean": np.inf}]
    )
    rows = preprocessor.transform(new_swings).select("ax_mean", "indicators").collect()
    assert list(map(tuple, rows)) == [(0, ["age_b"]), (None, [])]


def test_preprocessing_supports_high_cardinality_categories(spark, tmp_path):
    tables = {
        "swings": [
            {"swing_id": n, "player_id": n % 7, "age": f"{n:05d}"}
            for n in range(12_001)
        ],
        "split_entries": [],
        "importances": [
            {"experiment_id": 1, "feature": name}
            for name in ("age_00000", "age_12000", "ax_var")
        ],
    }
    for name, rows in tables.items():
        write_part_file(tmp_path / f"{name}.parquet", create_arrow_table(name, rows))
    feature_count_row = (
        preparation.preprocess_validation(spark, str(tmp_path))
        .where("metric = 'features'")
        .first()
    )
    assert feature_count_row.processed_value == 38 + 2 + 12_000
    assert tuple(preparation.feature_availability(spark, str(tmp_path)).first()) == (
        1,
        3,
        2,
        ["age_00000"],
    )
    processed = preparation.preprocess_train_fitted(spark, str(tmp_path)).select(
        "swing_id", "indicators"
    )
    assert dict(processed.collect()) == {
        n: [f"age_{n:05d}"] if n else [] for n in range(12_001)
    }


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_pruning_drops_collinear_features_and_reports_first_retained_match(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    corr_matrix = load_answered_swings(data_dir)[list(SENSOR_COLUMNS)].corr()
    result = (
        collinear_feature_pruning(spark, data_dir)
        .toPandas()
        .set_index(["model_family", "feature"])
    )
    for family, threshold in (("linear", 0.8), ("tree", 0.95)):
        decisions = result.loc[family].loc[list(SENSOR_COLUMNS)]
        assert not decisions.is_kept.all()
        for position, (feature, decision) in enumerate(decisions.iterrows()):
            correlations = corr_matrix.loc[
                feature, decisions.index[:position][decisions.is_kept[:position]]
            ]
            correlations = correlations[correlations.abs() > threshold]
            assert decision.is_kept == correlations.empty
            if correlations.empty:
                assert pd.isna(decision.dropped_for) and pd.isna(decision.correlation)
            else:
                assert (decision.dropped_for, decision.correlation) == (
                    correlations.index[0],
                    pytest.approx(correlations.iloc[0]),
                )


def test_fit_raises_on_variance_overflow(spark):
    with pytest.raises(ValueError, match="ax_var"):
        Preprocessor.fit(
            frame(spark, "swings", [{"ax_var": 1e200}, {"ax_var": -1e200}])
        )
