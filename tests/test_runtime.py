import gc
from contextlib import ExitStack
from unittest.mock import Mock

import numpy as np
import pytest

from racketlab.functions.arrow import map_matrix
from racketlab.plans import recordings
from racketlab.runtime import settings, get_shared_root
from racketlab.workers import freeze_worker_gc


def create_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock(
        **{
            "conf.get.return_value": checkpoint_dir,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    spark.sparkContext.master = master
    return spark


def test_shared_root_uses_configured_checkpoint_dir():
    spark = create_mock_session("yarn", "hdfs:///scratch/")
    assert get_shared_root(spark) == "hdfs:///scratch"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch/")


def test_shared_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(create_mock_session("yarn", None))


def test_short_recording_spectrum_uses_one_shuffle_and_one_arrow_udf(
    spark, small_data, capsys
):
    recordings.recording_spectrum(spark, small_data).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("ArrowEvalPython") == 1


def test_config_override_is_restored_after_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(settings(spark, {conf_key: "true"}))
        second.enter_context(settings(spark, {conf_key: "true"}))
        first.close()
        assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key) == "false"


def test_workers_exclude_library_objects_from_gc(spark):
    freeze_count_col = map_matrix(
        lambda ids: np.full((len(ids), 1), gc.get_freeze_count()), "id"
    )
    for [[n_frozen]] in spark.range(2).select(freeze_count_col).collect():
        assert n_frozen > 50_000


def test_freeze_worker_gc_is_noop_on_driver():
    n_frozen = gc.get_freeze_count()
    freeze_worker_gc()
    assert gc.get_freeze_count() == n_frozen
