import time
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow.parquet as pq
import pytest

from racketlab import cli
from racketlab.streaming import figures_sql
from racketlab.streaming.monitoring import monitor_predictions
from tests.support import assert_same_rows, run_sql, write_part_file


@pytest.mark.parametrize(
    ("command", "table", "written"),
    [
        ("ingest", "swing_lines", "quarantine"),
        ("extract", "imu_samples", "swing_features"),
        ("preprocess", "swings", "preprocessing.json"),
        ("explore", "swings", "summary.md"),
        ("split", "swings", "split_entries.parquet"),
        ("merge-results", "run_results", "current"),
        ("stream-profile", "swings", "table"),
    ],
)
def test_command_writes_expected_output(
    spark, small_data, tmp_path, command, table, written
):
    assert cli.main([command, f"{small_data}/{table}.parquet", str(tmp_path)]) == 0
    assert (tmp_path / written).exists()


def test_reports_are_listed_and_written(awkward_data, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "class_distribution" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "report",
                "class_distribution",
                awkward_data,
                "--output-dir",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert len(pd.read_parquet(tmp_path / "class_distribution")) == 3


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, awkward_data, tmp_path
):
    predictions = pq.read_table(f"{awkward_data}/predictions.parquet")
    source_dir = tmp_path / "source"
    output_dir = str(tmp_path / "output")
    write_part_file(source_dir, predictions[:100])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            cli.main,
            ["stream-metrics", str(source_dir), output_dir, "--every", "1 second"],
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_part_file(source_dir, predictions[100:])
            query.processAllAvailable()
        finally:
            query.stop()
        assert future.result() == 0
    assert len(list(tmp_path.glob("output/table/*/v*"))) == 2
    assert list(
        tmp_path.glob("output/checkpoint/state/*/*/*.changelog")
    ), "the state is not kept by RocksDB"
    expected = run_sql(figures_sql.DAILY_METRICS, awkward_data)
    assert_same_rows(monitor_predictions(spark, str(source_dir), output_dir), expected)
