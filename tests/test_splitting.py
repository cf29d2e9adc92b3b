import json
import math

import numpy as np
import pytest

from racketlab.operators import splitting
from racketlab.plans import splits
from tests.support import load_answered_swings, assert_same_rows, load_train_test_swings

pytestmark = pytest.mark.usefixtures("eager_slicing")


def assign_reference_folds(
    swing_counts: dict[int, int], n_folds: int = 5
) -> list[tuple]:
    fold_sizes, folds = [0] * n_folds, {}
    for player in sorted(
        swing_counts, key=lambda player: (-swing_counts[player], player)
    ):
        folds[player] = fold_sizes.index(min(fold_sizes))
        fold_sizes[folds[player]] += swing_counts[player]
    total = sum(fold_sizes)
    return sorted(
        (player, swing_counts[player], fold, fold_sizes[fold], total - fold_sizes[fold])
        for player, fold in folds.items()
    )


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_saved_split_holds_out_20_percent_of_players(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    splits.create_split(spark, f"{data_dir}/swings.parquet", str(tmp_path))
    split = splits.load_split(spark, str(tmp_path)).toPandas()
    assert sorted(split.swing_id) == sorted(load_answered_swings(data_dir).swing_id)
    assert split.groupby("player_id").side.nunique().max() == 1
    n_test = split[split.side == "test"].player_id.nunique()
    assert n_test == math.ceil(split.player_id.nunique() / 5)
    assert (
        json.loads((tmp_path / "split_report.json").read_text())[1]["n_players"]
        == n_test
    )


@pytest.mark.parametrize(
    ("n_players", "share", "n_drawn"),
    [(1, 0.2, 1), (15, 0.2, 3), (16, 0.2, 4), (100, 0.07, 7)],
)
def test_sample_size_rounds_up_without_floating_point_error(
    spark, n_players, share, n_drawn
):
    players = spark.range(n_players).toDF("player_id")
    assert (
        splitting.sample_players(players, share, 1).where("is_drawn").count() == n_drawn
    )


def test_sampling_is_seeded_partition_independent_and_unbiased_by_id(spark):
    players = spark.range(2_000).toDF("player_id")
    sampled_players = splitting.sample_players(players, 0.2, 1).where("is_drawn")
    assert_same_rows(
        sampled_players,
        splitting.sample_players(players.repartition(5), 0.2, 1).where("is_drawn"),
    )
    assert (
        50
        < sampled_players.intersect(splitting.sample_players(players, 0.2, 2)).count()
        < 110
    )
    assert 160 < sampled_players.where("player_id < 1000").count() < 240


def test_player_in_both_train_and_test_raises_leakage_error(spark):
    split = spark.createDataFrame(
        [(1, "train"), (1, "test"), (2, "test")], "player_id bigint, side string"
    )
    with pytest.raises(splitting.LeakageError):
        splitting.assert_no_player_leakage(split)


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_validation_players_are_sampled_from_training_set(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train_swings, test_swings = load_train_test_swings(data_dir)
    split = splits.validation_split(spark, data_dir).toPandas().set_index("player_id")
    assert (
        set(split.index[split.side == "test"])
        == set(split.index[split.is_test])
        == set(test_swings.player_id)
    )
    assert (split.side == "validation").sum() == math.ceil(
        train_swings.player_id.nunique() / 5
    )
    assert (
        split[~split.is_test].n_swings.to_dict()
        == train_swings.player_id.value_counts().to_dict()
    )


@pytest.mark.parametrize(
    "sizes",
    [
        [],
        [4],
        [3, 3, 3],
        [5_000, 900, *[7] * 300, *[2] * 401, *[1] * 77],
        np.random.default_rng(3).zipf(1.6, 3_000),
    ],
    ids=["none", "one", "fewer than folds", "a giant", "long tail"],
)
def test_fold_assignment_matches_greedy_reference(spark, sizes):
    sizes = {1_000 - player: int(size) for player, size in enumerate(sizes)}
    players = spark.createDataFrame(
        list(sizes.items()), "player_id bigint, n_swings bigint"
    )
    assert sorted(
        map(tuple, splitting.assign_folds(players).collect())
    ) == assign_reference_folds(sizes)


def test_player_kfold_assigns_training_players_to_folds(spark, data):
    swing_counts = load_train_test_swings(data)[0].player_id.value_counts().to_dict()
    assert sorted(
        map(tuple, splits.player_kfold(spark, data).collect())
    ) == assign_reference_folds(swing_counts)


@pytest.mark.parametrize(("tables", "quota"), [("data", 666), ("awkward_data", 2_000)])
def test_balanced_subsample_fills_class_quotas_from_training_set(
    spark, request, tables, quota
):
    data_dir = request.getfixturevalue(tables)
    sample = splits.balanced_subsample(spark, data_dir).toPandas()
    assert sample.swing_id.is_unique
    for label, swings in load_train_test_swings(data_dir)[0].groupby("testmode"):
        class_sample = sample[sample.testmode == label]
        assert sorted(class_sample.draw_no) == list(
            range(1, min(len(swings), quota) + 1)
        )
        assert set(class_sample.swing_id) <= set(swings.swing_id)
