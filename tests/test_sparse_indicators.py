"""Test logistic models fitted on sparse vectors of one-hot encoded features."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import SparseVector

from racketlab.models import logistic
from racketlab.models.features import Feature, with_feature_vector
from racketlab.models.logistic import LogisticModel
from racketlab.plans.preparation import preprocess_swings
from racketlab.sources.swing_files import read_preprocessed_csv
from tests.support import (
    create_arrow_table,
    macro_f1,
    compute_reference_probabilities,
    write_part_file,
)

FEATURES = [
    Feature(name)
    for name in ("weight_b", "ax_mean", "age_1", "age_2", "weight_B", "age_never")
]


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng = np.random.default_rng(4)
    ids = np.arange(300)
    ages = rng.integers(3, size=300)
    labels = np.where(rng.random(300) < 0.7, ages, rng.integers(3, size=300))
    columns = {
        "swing_id": ids,
        "fold_no": ids % 5,
        "testmode": labels,
        "ax_mean": labels + rng.normal(size=300),
    }
    return pd.DataFrame(
        columns
        | {"age": ages.astype(str), "weight": rng.choice(["a", "b", "B", None], 300)}
    )


def to_dense_matrix(table: pd.DataFrame) -> np.ndarray:
    indicators = [
        table.weight == "b",
        table.weight == "B",
        table.age == "1",
        table.age == "2",
    ]
    return np.column_stack([table.ax_mean, *indicators])


def test_sparse_vector_stores_only_active_indicators(spark):
    features = [Feature("ax_mean"), *(Feature(f"age_{n}") for n in range(1_000))]
    [row] = with_feature_vector(
        spark.sql("SELECT 0.5D AS ax_mean, '700' AS age"), features
    ).collect()
    assert repr(row.features) == repr(SparseVector(1_001, {0: 0.5, 701: 1.0}))


def test_sparse_fit_and_grid_search_match_dense_reference(spark, table):
    swings = spark.createDataFrame(table).coalesce(1)
    x = to_dense_matrix(table)
    labels = table.testmode.to_numpy()
    model = LogisticModel.fit(
        swings, FEATURES, c_value=10, tolerance=logistic.FINAL_FIT_TOLERANCE
    )
    proba = np.stack(model.score(swings).toPandas().sort_values("swing_id").proba)
    np.testing.assert_allclose(
        proba, compute_reference_probabilities(x, labels, x, c_value=10), atol=1e-4
    )
    top_coefficient = max(
        (row for row in model.coefficients() if row[0] == "stable"),
        key=lambda row: row[2],
    )
    assert top_coefficient[1] == "age_2"

    grid = logistic.search_grid(swings, FEATURES)
    assert grid.fold_sizes == [60] * 5
    for c_value, fold, score, _ in grid.folds():
        held_out = table.fold_no == fold
        predicted = compute_reference_probabilities(
            x[~held_out], labels[~held_out], x[held_out], c_value
        ).argmax(axis=1)
        assert score == pytest.approx(macro_f1(labels[held_out], predicted))


def test_categories_with_quotes_and_newlines_round_trip_through_csv(spark, tmp_path):
    ages = ["", 'a "b", c', "two\nlines", "x\r\ny", "X\r\nY", None]
    write_part_file(
        tmp_path / "swings",
        create_arrow_table(
            "swings", ({"swing_id": n, "age": age} for n, age in enumerate(ages))
        ),
    )
    preprocess_swings(spark, str(tmp_path / "swings"), str(tmp_path))
    swings, _ = read_preprocessed_csv(spark, str(tmp_path / "processed"))
    assert [row.age for row in swings.orderBy("swing_id").collect()] == [
        None,
        *ages[1:],
    ]


def test_grid_search_uses_newton_solver_for_many_rows_with_few_indicators(
    spark, table, monkeypatch
):
    monkeypatch.setattr(logistic, "MIN_NEWTON_ROWS", len(table))
    monkeypatch.delattr(logistic.BalancedLogisticRegression, "fit_counted")
    grid = logistic.search_grid(spark.createDataFrame(table), FEATURES)
    x = to_dense_matrix(table)
    labels = table.testmode.values
    assert grid.fold_sizes == [60] * 5
    for c_value, fold, score, _ in grid.folds():
        held_out = table.fold_no == fold
        predicted = compute_reference_probabilities(
            x[~held_out], labels[~held_out], x[held_out], c_value
        ).argmax(axis=1)
        assert score == pytest.approx(macro_f1(labels[held_out], predicted))
