import csv
from datetime import date

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from racketlab.operators.uploads import UPLOAD_TYPES, parse_uploads
from racketlab.plans.preparation import ingest_uploads, swing_csv_ingest
from racketlab.sources.swing_files import read_swings
from tests.support import frame

HEADER = 'ax_mean,"player_id",firmware,test_date,testmode,newvar4'

# Synthetic CSV lines, many deliberately malformed, mapped to their expected parse status.
EXPECTED_STATUS_BY_LINE = {
    "1.5,7,r2,2024-03-01,1,plain": "ok",
    '-.5e3,"+7",,2024-02-29,NA,"a, ""quoted"" note"': "ok",
    'N/A,7,"x,y",null,NaN,""': "ok",
    '5.,7,,,,"' + 'long, ""note"" ' * 5_000 + '"': "ok",
    "1.5,7,r2,2024-03-01,1": "bad_shape",
    "1.5,7,r2,2024-03-01,1,a,b": "bad_shape",
    " ": "bad_shape",
    " 1.5,7,,,,": "bad_value",
    "1.5d,7,,,,": "bad_value",
    "Infinity,7,,,,": "bad_value",
    "1e999,7,,,,": "bad_value",
    "nan,7,,,,": "bad_value",
    '"12,5",7,,,,': "bad_value",
    "1,7,,2023-02-29,,": "bad_value",
    "1,7,,2024-3-1,,": "bad_value",
    "1,7,,,1.0,": "bad_value",
    "1,7,,,2147483648,": "bad_value",
    "oops,,,,,": "bad_value",
    "1,NA,,,,": "no_player",
}


def parse_in_python(header: str, line: str) -> dict:
    names, fields = csv.reader([header, line])
    if len(names) != len(fields):
        return {"status": "bad_shape"}
    parsers = {
        "int": int,
        "bigint": int,
        "double": float,
        "date": date.fromisoformat,
        "string": str,
    }
    null_markers = ("", "NA", "N/A", "NaN", "null")
    raw_values = {
        name: field
        for name, field in zip(names, fields, strict=True)
        if field not in null_markers
    }
    try:
        values = {
            name: parsers[dtype](raw_values[name])
            for name, dtype in UPLOAD_TYPES.items()
            if name in raw_values
        }
    except ValueError:
        return {"status": "bad_value"}
    return (
        values | {"status": "ok"} if "player_id" in values else {"status": "no_player"}
    )


def test_parse_uploads_assigns_expected_status_to_each_line(spark):
    texts = [HEADER, "", HEADER, *EXPECTED_STATUS_BY_LINE]
    lines = [
        {"file_id": 1, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, start=1)
    ]
    headerless_line = {"file_id": 2, "line_no": 2, "line_text": "no header"}
    rows = (
        parse_uploads(frame(spark, "swing_lines", [*lines, headerless_line]))
        .orderBy("file_id", "line_no")
        .collect()
    )
    assert {row.line_text: row.status for row in rows} == EXPECTED_STATUS_BY_LINE | {
        "no header": "bad_shape"
    }
    quoted_row = rows[1]
    assert (
        quoted_row.ax_mean,
        quoted_row.player_id,
        quoted_row.testmode,
        quoted_row.age,
    ) == (-500, 7, None, None)
    assert quoted_row.newvar4 == 'a, "quoted" note'


def test_parsed_uploads_match_python_csv_module(spark, data):
    lines = pd.read_parquet(f"{data}/swing_lines.parquet")
    headers = lines[lines.line_no == 1].set_index("file_id").line_text
    expected = [
        {"file_id": file_id, "line_no": line_no}
        | parse_in_python(headers[file_id], text)
        for file_id, line_no, text in sorted(lines.itertuples(index=False))
        if text not in ("", headers[file_id])
    ]
    rows = swing_csv_ingest(spark, data).orderBy("file_id", "line_no").collect()
    assert [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in rows
    ] == expected


def test_directory_ingestion_is_idempotent(spark, tmp_path):
    uploads_dir = tmp_path / "uploads"
    output_dir = tmp_path / "output"
    uploads_dir.mkdir()
    (uploads_dir / "a.csv").write_text(
        "player_id,ax_mean\n" + "".join(f"{line_no},0.5\n" for line_no in range(2, 500))
    )
    (uploads_dir / "b.csv").write_text("ax_mean,player_id\r\n\r\n2.5,3\r\nbroken\r\n")
    for _ in range(2):
        ingest_uploads(spark, str(uploads_dir), str(output_dir))
    accepted = pd.read_parquet(output_dir / "swings")
    assert len(accepted) == 499
    assert (accepted.player_id == accepted.line_no).all()
    rejected = pd.read_parquet(
        output_dir / "quarantine", columns=["line_no", "status", "line_text"]
    )
    assert rejected.to_numpy().tolist() == [[4, "bad_shape", "broken"]]


def test_legacy_csv_export_is_normalised_to_schema_and_assigned_ids(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "id,testmode,playYears,ax_mean,unknown\n5,1.0,???,1.5,x\n6,NA,2to5,NaN,y\n"
    )
    swings = read_swings(spark, str(export_path))
    assert swings.columns == [
        "swing_id",
        "player_id",
        "testmode",
        "ax_mean",
        "play_years",
    ]
    assert sorted(map(tuple, swings.collect())) == [
        (0, 5, 1, 1.5, "???"),
        (1, 6, None, None, "2to5"),
    ]


def test_invalid_export_value_raises_instead_of_casting_to_null(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text("swing_id,player_id,testmode\n1,5,1.5\n")
    with pytest.raises(PySparkException, match="testmode is not of type int: 1.5"):
        read_swings(spark, str(export_path)).collect()
