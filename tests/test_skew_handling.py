"""Test that the skew-safe operators, which spread hot keys across tasks, match their standard equivalents."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from racketlab.operators import quantiles
from racketlab.operators.joins import lookup_join
from racketlab.operators.ordered import SLICE_COLUMN, SkewSafeWindow, top_k_per_group
from racketlab.operators.quantiles import exact_quartiles
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("eager_slicing")


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.range(3_000).selectExpr(
        "IF(id % 2 = 0, 40, id % 97) AS key", "id", "hash(id) % 10 AS value"
    )


def test_hot_key_is_split_into_slices(skewed):
    sizes = (
        SkewSafeWindow.of(skewed, ["key"], ["id"])
        .rows.groupBy("key", SLICE_COLUMN)
        .count()
        .where("key = 40")
        .collect()
    )
    assert len(sizes) >= 3
    assert max(row["count"] for row in sizes) < 750


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_standard_window(skewed, keys):
    ordered_window = Window.partitionBy(*keys).orderBy("id")
    partition_window = Window.partitionBy(*keys)
    expected = skewed.select(
        "id",
        F.sum("value").over(ordered_window).alias("total"),
        F.sum("value").over(partition_window).alias("total_overall"),
        F.max(F.col("value") * F.col("id")).over(ordered_window).alias("top"),
        F.lead("value").over(ordered_window).alias("next_value"),
    )
    skew_safe_window = SkewSafeWindow.of(skewed, keys, ["id"]).with_next("value")
    actual = skew_safe_window.running(
        sums={"total": F.col("value")}, maxima={"top": F.col("value") * F.col("id")}
    )
    assert_same_rows(actual.rows.select(*expected.columns), expected)


def test_tied_rows_share_a_rank_across_slices(skewed):
    rank = F.rank().over(Window.partitionBy("key").orderBy("value")).cast("bigint")
    actual = SkewSafeWindow.of(skewed, ["key"], ["value"]).ranked("rank").rows
    assert_same_rows(
        actual.select("id", "rank"), skewed.select("id", rank.alias("rank"))
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed, capsys):
    top_k_per_group(skewed, ["key"], ["id"], 3, "place").explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000])
def test_broadcast_and_salted_lookup_joins_match_standard_join(
    spark, skewed, how, max_broadcast_rows
):
    lookup_df = spark.range(30, 60).selectExpr("id AS key", "id * 2 AS fact")
    actual = lookup_join(
        skewed, lookup_df, ["key"], how, max_broadcast_rows, rows_per_salt=200
    )
    assert_same_rows(actual, skewed.join(lookup_df, "key", how))


def test_quartiles_are_exact_when_the_sketch_narrows_the_search(spark):
    rng = np.random.default_rng(0)
    samples = {
        "smooth": rng.normal(size=60_002),
        "heavy tails": rng.standard_cauchy(20_000),
        "few values": rng.integers(0, 4, 30_000).astype(float),
        "gap at the median": np.concatenate(
            [rng.random(5_000), 1e9 + rng.random(5_000)]
        ),
        "just large enough": np.arange(4_000.0),
        "two": np.array([1.0, 2.0]),
        "one": np.array([7.0]),
    }
    df = spark.createDataFrame(
        pd.concat(
            pd.DataFrame({"name": name, "value": x}) for name, x in samples.items()
        )
    )
    rows = exact_quartiles(df.repartition(13), ["name"]).collect()
    assert len(rows) == len(samples)
    for row in rows:
        assert [row.q1, row.q2, row.q3] == pytest.approx(
            np.quantile(samples[row.name], [0.25, 0.5, 0.75]), rel=1e-12
        )


def test_quartiles_are_exact_when_outside_sketch_bounds(spark, monkeypatch):
    monkeypatch.setattr(
        quantiles,
        "approximate_quantiles",
        lambda probabilities: F.lit([1.0, 2.0, 3.0, 4.0, 5.0, 6.0]),
    )
    df = spark.range(5_000).selectExpr("string(id < 0) AS name", "double(id) AS value")
    assert tuple(exact_quartiles(df, ["name"]).first()) == (
        "false",
        5_000,
        1249.75,
        2499.5,
        3749.25,
    )


@pytest.mark.parametrize("other", [[1.0, 2.000001], [1.0, None], [1.0], [1, 2]])
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": [1.0, 2.0]}), pa.table({"x": other}))
