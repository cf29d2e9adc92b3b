"""Test helpers for building small tables and comparing results."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from racketlab.schema import BUCKET_COLUMNS
from racketlab.sources.tables import SCHEMAS


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table with the schema declared for ``table_name``. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def frame(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_part_file(table_dir: Path, table: pa.Table) -> None:
    """Atomically add a Parquet file to a table directory, so a running stream never reads a partial file."""
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(table, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
        strict=True,
    ):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {row}"


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b, strict=True)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return type(a) is type(b) and a == b


def read_csv_folder(folder: Path) -> pd.DataFrame:
    parts = [path.read_text().partition("\n") for path in sorted(folder.glob("*.csv"))]
    return pd.read_csv(
        io.StringIO(parts[0][0] + "\n" + "".join(body for _, _, body in parts))
    )


def load_answered_swings(data_dir: str) -> pd.DataFrame:
    """Load swings with pandas, drop rows with ``???`` in any bucket column and add an ``is_test`` flag."""
    swings, entries = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("swings", "split_entries")
    )
    test_players = swings.player_id[
        swings.swing_id.isin(entries.swing_id[entries.side == "test"])
    ]
    valid_swings = swings[(swings[list(BUCKET_COLUMNS)] != "???").all(axis=1)]
    return valid_swings.assign(
        is_test=valid_swings.player_id.isin(test_players)
    ).replace([np.inf, -np.inf], np.nan)


def load_train_test_swings(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the labelled swings, split into training and test sets."""
    swings = load_answered_swings(data_dir).query("testmode in (0, 1, 2)")
    return swings[~swings.is_test], swings[swings.is_test]


def macro_f1(y_true: Iterable[int], y_pred: Iterable[int]) -> float:
    y_true, y_pred = np.array(y_true), np.array(y_pred)
    scores = [
        2
        * np.sum((y_true == label) & (y_pred == label))
        / (np.sum(y_true == label) + np.sum(y_pred == label))
        for label in np.union1d(y_true, y_pred)
    ]
    return float(np.mean(scores))


def assert_valid_predictions(predictions: pd.DataFrame) -> None:
    proba = np.stack(predictions.proba)
    assert proba.shape == (len(predictions), 3)
    assert proba.min() >= 0
    np.testing.assert_allclose(proba.sum(axis=1), 1)
    np.testing.assert_array_equal(proba.argmax(axis=1), predictions.y_pred)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def compute_reference_probabilities(
    x: np.ndarray, labels: np.ndarray, x_test: np.ndarray, c_value: float = 1.0
) -> np.ndarray:
    """Fit an exact class-balanced logistic regression by Newton's method and return probabilities for ``x_test``."""
    x, x_test = (
        np.column_stack([features, np.ones(len(features))]) for features in (x, x_test)
    )
    sample_weight = (len(x) / (3 * np.bincount(labels)))[labels]
    penalty, parameters = np.tile(
        [*np.full(x.shape[1] - 1, 1 / c_value), 1e-9], 3
    ), np.zeros(3 * x.shape[1])

    def predict_proba(features: np.ndarray) -> np.ndarray:
        logits = features @ parameters.reshape(3, -1).T
        return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))

    for _ in range(60):
        p = predict_proba(x)
        gradient = (
            ((p - np.eye(3)[labels]) * sample_weight[:, None]).T @ x
        ).ravel() + penalty * parameters
        hessian_blocks = [
            [
                x.T * (sample_weight * p[:, a] * ((a == b) - p[:, b])) @ x
                for b in range(3)
            ]
            for a in range(3)
        ]
        parameters -= (
            np.linalg.solve(np.block(hessian_blocks) + np.diag(penalty), gradient) / 2
        )
    return predict_proba(x_test)
