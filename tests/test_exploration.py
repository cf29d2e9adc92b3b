import numpy as np
import pandas as pd
import pytest

from racketlab.operators.correlation import compute_correlations, to_symmetric_matrix
from racketlab.operators.distributions import estimate_densities
from racketlab.plans import exploration
from tests.support import read_csv_folder


def load_raw_swings(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/swings.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def assert_matches_exact_density(curve: pd.DataFrame, values: np.ndarray) -> None:
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min() - 2 * bandwidth, values.max() + 2 * bandwidth, 100)
    exact = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    curve = curve.sort_values("point_no")
    np.testing.assert_allclose(curve.bandwidth, bandwidth)
    np.testing.assert_allclose(curve.x, x, atol=1e-9 * bandwidth)
    np.testing.assert_allclose(curve.density, exact, atol=0.002 * exact.max())


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_approximate_quartiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    swings = load_raw_swings(data_dir)
    rows = exploration.describe_features_approx(spark, data_dir).collect()
    assert len(rows) == 46
    for row in rows:
        values = swings[row.feature].dropna()
        assert row.n_values == len(values)
        if values.empty:
            assert set(row[2:]) == {None}
            continue
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        for quantile, estimate in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_top_feature_densities_match_exact_kde(spark, data):
    swings = load_raw_swings(data)
    curves = exploration.class_densities(spark, data).toPandas()
    numeric_data = swings.select_dtypes("number").drop(
        columns=["swing_id", "player_id"]
    )
    variance_ratios = (
        numeric_data.query("testmode in (0, 1, 2)").groupby("testmode").mean().var()
        / numeric_data.var()
    )
    assert set(curves.feature) == set(variance_ratios.nlargest(8).index)
    for (feature, label), curve in curves.groupby(["feature", "testmode"]):
        assert_matches_exact_density(
            curve, swings.loc[swings.testmode == label, feature].dropna().to_numpy()
        )


def test_densities_handle_outliers_and_skip_constant_groups(spark):
    values = np.append(np.random.default_rng(1).normal(size=5_000), [1e4, -3e3])
    rows = [(0, float(value)) for value in values] + [
        (0, None),
        (1, 4.0),
        (1, 4.0),
        (2, float("nan")),
    ]
    curves = estimate_densities(
        spark.createDataFrame(rows, "testmode int, ax_mean double"), ["ax_mean"]
    ).toPandas()
    assert set(curves.testmode) == {0}
    assert_matches_exact_density(curves, values)


def test_correlations_are_numerically_stable_with_large_offsets_across_batches(spark):
    rng = np.random.default_rng(2)
    features = pd.DataFrame(
        rng.normal(size=(45_000, 3)) @ rng.normal(size=(3, 3)), columns=["a", "b", "c"]
    )
    features = features.mask(rng.random(features.shape) < 0.2)
    features.loc[features.c.isna(), "b"] = 1e12
    features["a"] += 1e6
    correlations = to_symmetric_matrix(
        compute_correlations(
            spark.createDataFrame(features).repartition(2), list(features)
        )
    ).toPandas()
    matrix = correlations.pivot(
        index="feature_1", columns="feature_2", values="correlation"
    )
    np.testing.assert_allclose(matrix, features.corr(), atol=1e-9)


def test_report_writes_all_tables_and_summary(spark, small_data, tmp_path):
    summary = exploration.explore_swings(
        spark, f"{small_data}/swings.parquet", str(tmp_path), detailed=True
    ).first()
    for name in (
        *exploration.REPORT_TABLES,
        *exploration.CHART_TABLES,
        "correlations/high_correlations",
    ):
        assert len(read_csv_folder(tmp_path / name)) > 0
    assert len(read_csv_folder(tmp_path / "correlations/correlation_matrix")) == 46 * 46
    means = read_csv_folder(tmp_path / "class_analysis/class_statistics").mean_value
    np.testing.assert_allclose(means, means.round(4), rtol=1e-14)
    assert (
        f"{summary.n_swings} swings by {summary.n_players} players"
        in (tmp_path / "summary.md").read_text()
    )
