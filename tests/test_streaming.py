"""Test that streaming queries produce the same output when restarted between batches or mid-batch."""

from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from racketlab.operators.cleaning import filter_answered
from racketlab.operators.preprocessing import Preprocessor
from racketlab.plans import preparation_sql
from racketlab.schema import AXES
from racketlab.sources.tables import read_table
from racketlab.streaming import figures_sql, monitoring, swings
from tests.support import (
    load_answered_swings,
    create_arrow_table,
    assert_same_rows,
    assert_valid_predictions,
    run_sql,
    write_part_file,
)


def run_with_restarts(
    run_stream: Callable[[str, str], DataFrame], table_path: Path, work_dir: Path
) -> DataFrame:
    """Run the stream once per part file, forcing the last run to replay the previous micro-batch."""
    for batch_id, part_file in enumerate(sorted(table_path.iterdir())):
        write_part_file(work_dir / "source", pq.read_table(part_file))
        result = run_stream(str(work_dir / "source"), str(work_dir / "output"))
        if (
            batch_id == 1
        ):  # Simulate a crash after the batch is written but before it is committed.
            for commit_file in ("1", ".1.crc"):
                (work_dir / "output/checkpoint/commits" / commit_file).unlink()
    return result


@pytest.mark.parametrize(
    ("stream", "table", "sql"),
    [
        (swings.profile_arrivals, "swings", figures_sql.DAILY_FEATURE_PROFILE),
        (monitoring.summarise_feed, "imu_samples", figures_sql.RECORDING_SUMMARIES),
        (monitoring.monitor_predictions, "predictions", figures_sql.DAILY_METRICS),
    ],
    ids=["profile", "recordings", "metrics"],
)
def test_streaming_aggregates_handle_late_and_duplicate_rows(
    spark, awkward_data, tmp_path, stream, table, sql
):
    result = run_with_restarts(
        lambda *paths: stream(spark, *paths),
        Path(awkward_data, f"{table}.parquet"),
        tmp_path,
    )
    assert_same_rows(result, run_sql(sql, awkward_data))


def test_deduplication_state_uses_one_bitmap_per_segment(spark, tmp_path):
    timestamp = datetime(2024, 3, 1, 12, 0, 0, 123457, UTC)
    sample = {"player_id": 2**62 + 1, "recording_id": 7, **dict.fromkeys(AXES, 1)}
    for sample_numbers, sampled_at in (
        ([*range(60), 5, 2**40], None),
        ([*range(60, 64), -1], timestamp),
        ([0, 2**40], None),
    ):
        rows = [
            sample | {"sample_no": sample_no, "sampled_at": sampled_at}
            for sample_no in sample_numbers
        ]
        write_part_file(tmp_path / "source", create_arrow_table("imu_samples", rows))
        result = monitoring.summarise_feed(
            spark, f"{tmp_path}/source", f"{tmp_path}/output"
        )
    [row] = result.toArrow().to_pylist()
    assert (row["player_id"], row["n_samples"], row["first_at"], row["last_at"]) == (
        2**62 + 1,
        66,
        timestamp,
        timestamp,
    )
    state = (
        spark.read.format("statestore")
        .option("operatorId", 1)
        .load(f"{tmp_path}/output/checkpoint")
    )
    bitmap_sizes = state.selectExpr(
        "key.segment_start", "length(value.groupState.bitmap)"
    )
    assert dict(bitmap_sizes.collect()) == {-4096: 512, 0: 8, 2**40: 1}


def test_streaming_preprocessing_uses_saved_parameters(spark, awkward_data, tmp_path):
    preprocessor = Preprocessor.fit(
        filter_answered(read_table(spark, awkward_data, "swings"))
    )
    preprocessor.save(spark, f"{tmp_path}/output/preprocessing.json")
    table_path = Path(awkward_data, "swings.parquet")
    result = run_with_restarts(
        lambda *paths: swings.preprocess_arrivals(spark, *paths), table_path, tmp_path
    )
    assert_same_rows(result, run_sql(preparation_sql.PROCESSED_SWINGS, awkward_data))


def test_every_answered_swing_is_scored_exactly_once(spark, small_data, tmp_path):
    for _ in range(2):
        scored = swings.stream_scoring(spark, small_data, str(tmp_path)).toPandas()
    assert sorted(scored.swing_id) == sorted(load_answered_swings(small_data).swing_id)
    assert_valid_predictions(scored)
