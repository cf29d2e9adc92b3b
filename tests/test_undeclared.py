"""Tests for uploads without a declared schema. All files, including the intentionally malformed lines, are synthetic."""

import csv
import json
import math
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from racketlab.models.features import COLLINEAR_FOR_LINEAR
from racketlab.operators import schema_inference
from racketlab.plans.undeclared import (
    load_uploads,
    score_uploads,
    train_from_uploads,
    train_on_uploads,
)
from racketlab.schema import BINARY_COLUMNS, BUCKET_COLUMNS, SENSOR_COLUMNS
from tests.support import (
    assert_valid_predictions,
    frame,
    compute_reference_probabilities,
)


def write_files(folder: Path, *contents: list[str]) -> str:
    folder.mkdir()
    for index, lines in enumerate(contents):
        (folder / f"{index}.csv").write_text("".join(f"{line}\n" for line in lines))
    return str(folder)


def test_types_widen_across_files_and_missing_columns_are_null(spark, tmp_path):
    uploads_dir = write_files(
        tmp_path / "uploads",
        [
            "n,spin,note,blank,Spin,line_no",
            '1,10,7,NA,"3",x',
            "2,N/A,8,,4,y",
            "3,4",
            "n,spin,note,blank,Spin,line_no",
        ],
        ["note,spin,n,a.b `c`", '"late, again",2.5e1,+3,9223372036854775808'],
    )
    for _ in range(2):
        columns_df = load_uploads(spark, uploads_dir, str(tmp_path / "out"))
    column_types = {
        (row.column_name, row.file_type, row.merged_type)
        for row in columns_df.collect()
    }
    assert {
        ("spin", "bigint", "double"),
        ("note", "bigint", "string"),
        ("blank", None, "double"),
    } < column_types

    table_df = spark.read.parquet(str(tmp_path / "out/table")).drop(
        "file_id", "line_no"
    )
    assert table_df.dtypes == [
        *(
            ("n", "bigint"),
            ("note", "string"),
            ("spin", "double"),
            ("a.b `c`", "double"),
            ("blank", "double"),
        ),
        *(("Spin_2", "bigint"), ("line_no_2", "string")),
    ]
    assert sorted(map(tuple, table_df.collect())) == [
        (1, "7", 10.0, None, None, 3, "x"),
        (2, "8", None, None, None, 4, "y"),
        (3, "late, again", 25.0, 2.0**63, None, None, None),
    ]
    schema = json.loads((tmp_path / "out/schema.json").read_text())
    assert {"name": "Spin", "kind": "bigint", "stored_as": "Spin_2"} in schema
    quarantine_pdf = pd.read_parquet(tmp_path / "out/quarantine").drop(
        columns="file_id"
    )
    assert quarantine_pdf.to_numpy().tolist() == [[4, "field_count", "3,4"]]


def test_headerless_lines_are_quarantined_and_add_no_columns(spark):
    lines_df = frame(
        spark, "swing_lines", [{"file_id": 1, "line_no": 2, "line_text": "1,2"}]
    )
    assert (
        schema_inference.infer_merged_schema(
            schema_inference.profile_file_columns(lines_df)
        )
        == []
    )
    assert schema_inference.build_typed_table(lines_df, []).isEmpty()
    assert tuple(schema_inference.find_malformed_lines(lines_df).first()) == (
        1,
        2,
        "no_header",
        "1,2",
    )


def test_schema_inference_raises_when_max_columns_is_exceeded(spark):
    lines_df = frame(
        spark, "swing_lines", [{"file_id": 1, "line_no": 1, "line_text": "0.1,0.2,0.3"}]
    )
    with pytest.raises(ValueError, match="more than 2 names"):
        schema_inference.infer_merged_schema(
            schema_inference.profile_file_columns(lines_df), max_columns=2
        )


def test_model_trained_on_sample_uploads_matches_reference_solution(spark, data):
    lines_pdf = pd.read_parquet(f"{data}/swing_lines.parquet")
    headers = lines_pdf[lines_pdf.line_no == 1].set_index("file_id").line_text
    records = []
    for file_id, line_no, text in sorted(lines_pdf.itertuples(index=False)):
        column_names, fields = csv.reader([headers[file_id], text])
        if len(column_names) == len(fields):
            records.append(
                dict(zip(column_names, fields))
                | {"file_id": file_id, "line_no": line_no}
            )
    parsed_pdf = pd.DataFrame(records)
    parsed_pdf = parsed_pdf[
        parsed_pdf.player_id.str.isdigit()
        & (parsed_pdf[list(BUCKET_COLUMNS)] != "???").all(axis=1)
    ]
    numeric_pdf = parsed_pdf.apply(pd.to_numeric, errors="coerce").replace(
        [np.inf, -np.inf], np.nan
    )
    sensor_pdf = numeric_pdf[
        [name for name in SENSOR_COLUMNS if name not in COLLINEAR_FOR_LINEAR]
    ]
    binary_pdf = numeric_pdf[[*BINARY_COLUMNS, "hold_racket_handed"]]
    x = np.nan_to_num(
        np.column_stack(
            [(sensor_pdf - sensor_pdf.mean()) / sensor_pdf.std(ddof=0), binary_pdf]
        )
    )

    preds = (
        train_from_uploads(spark, data).toPandas().sort_values(["file_id", "line_no"])
    )
    np.testing.assert_array_equal(
        *(pdf[["file_id", "line_no", "player_id"]] for pdf in (preds, numeric_pdf))
    )
    np.testing.assert_array_equal(
        preds.testmode, numeric_pdf.testmode.where(numeric_pdf.testmode.isin([0, 1, 2]))
    )
    assert (
        set(preds.n_features) == {x.shape[1]}
        and preds.groupby("player_id").side.nunique().max() == 1
    )
    assert preds[preds.side == "test"].player_id.nunique() == math.ceil(
        preds.player_id.nunique() / 5
    )
    train_mask = ((preds.side == "train") & preds.testmode.notna()).to_numpy()
    expected = compute_reference_probabilities(
        x[train_mask], preds.testmode[train_mask].to_numpy(int), x
    )
    assert_valid_predictions(preds)
    np.testing.assert_allclose(np.stack(preds.proba), expected, atol=0.005)


def test_class_missing_from_training_data_gets_zero_probability(spark, tmp_path):
    lines = [
        "player_id,testmode,spin",
        *(f"{n},{n % 2 * 2},{n % 2}" for n in range(20)),
        "1,1.0,0",
        "1,7,0",
        "x,0,0",
    ]
    uploads_dir = write_files(tmp_path / "uploads", lines)
    train_on_uploads(spark, uploads_dir, str(tmp_path))
    preds = score_uploads(
        spark, f"{tmp_path}/models/logistic/model", uploads_dir, str(tmp_path)
    ).toPandas()
    assert (len(preds), preds.testmode.isna().sum()) == (22, 2)
    assert_valid_predictions(preds)
    assert not np.stack(preds.proba)[:, 1].any()


def test_training_raises_without_labelled_rows(spark, tmp_path):
    uploads_dir = write_files(
        tmp_path / "uploads", ["player_id,spin", "1,0.5", "2,0.7"]
    )
    with pytest.raises(ValueError, match="no line of a training player has a class"):
        train_on_uploads(spark, uploads_dir, str(tmp_path))
    assert not (tmp_path / "models").exists()
