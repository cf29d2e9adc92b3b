"""Tests for embedding whitening. All vectors are synthetic unless a test reads the sample tables."""

import numpy as np
import pandas as pd
import pytest

from racketlab.llm.eigen import (
    compute_refined_eigenpairs,
    single_precision_eigenvectors,
)
from racketlab.llm.reports import whitened_embeddings
from racketlab.llm.whitening import Whitening
from racketlab.runtime import settings
from tests.llm.support import documents, add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
SPECTRA = {
    "apart": np.linspace(1, 2, 40),
    "closer than single precision": np.concatenate(
        [1 + 1e-9 * np.arange(10), 3 + 1e-11 * np.arange(10), [2, 5]]
    ),
    "clusters within clusters": (
        1 + 1e-6 * np.arange(4)[:, None] + 1e-12 * np.arange(4)
    ).ravel(),
    "equal": np.repeat([1.0, 4.0], 15),
    "graded": 10.0 ** -np.arange(0, 14, 0.5),
    "low rank": np.concatenate([np.zeros(60), [1, 2, 3]]),
    "beyond single range": np.linspace(1, 2, 9) * 1e100,
    "zero": np.zeros(5),
    "many": np.random.default_rng(0).exponential(size=400),
    "one": np.array([7.0]),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_refinement_reaches_double_precision_on_any_spectrum(name):
    spectrum = np.sort(SPECTRA[name])[::-1]
    for seed in range(5):
        basis = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(len(spectrum),) * 2)
        )[0]
        matrix = basis * spectrum @ basis.T
        eigenvalues, eigenvectors = compute_refined_eigenpairs((matrix + matrix.T) / 2)
        np.testing.assert_allclose(
            eigenvalues, spectrum, atol=1e-12 * spectrum[0], rtol=0
        )
        np.testing.assert_allclose(
            matrix @ eigenvectors,
            eigenvectors * eigenvalues,
            atol=1e-12 * spectrum[0],
            rtol=0,
        )
        np.testing.assert_allclose(
            eigenvectors.T @ eigenvectors, np.eye(len(spectrum)), atol=1e-12
        )


def test_refinement_resolves_eigenvalue_gaps_below_single_precision():
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0]
    matrix = basis * [3, 2 + 2e-9, 2 + 1e-9, 2, 1, 0.5] @ basis.T
    approx_eigenvectors = single_precision_eigenvectors(matrix)[:, ::-1]
    assert (
        approx_eigenvectors.dtype == np.float32
        and np.abs((approx_eigenvectors * basis).sum(axis=0)).min() < 0.99
    )
    np.testing.assert_allclose(
        np.abs((compute_refined_eigenpairs(matrix)[1] * basis).sum(axis=0)),
        1,
        atol=1e-9,
    )


def test_whitening_matches_numpy_with_large_offset_across_partitions(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 10)) @ rng.normal(size=(10, 10)) + 1e7
    df = documents(spark, enumerate(x.tolist()), EMBEDDINGS_SCHEMA).repartitionByRange(
        13, "embedding"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        whitening = Whitening.fit(df)
    variances, components = np.linalg.eigh(np.cov(x.T, bias=True))
    whitened = np.stack(whitening.transform(df).orderBy("vec_id").toPandas().whitened)
    expected = ((x - x.mean(axis=0)) @ components / np.sqrt(variances))[:, ::-1]
    np.testing.assert_allclose(whitening.variances, variances[::-1], rtol=1e-6)
    np.testing.assert_allclose(
        whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-5
    )
    assert (
        whitening.identity_error(df)
        < 1e-6
        < 0.01
        < whitening.identity_error(df.where("vec_id < 100"))
    )


def test_excludes_invalid_vectors_and_zero_variance_components(spark):
    valid = [[1.0, 0.0, 5.0], [-1.0, 0.0, 5.0], [0.0, 1.0, 5.0], [0.0, -1.0, 5.0]]
    invalid = [
        None,
        [],
        [1.0, None, 5.0],
        [float("nan")] * 3,
        [float("-inf"), 0.0, 5.0],
        [1.0] * 100_000,
    ]
    df = add_conflicting_columns(
        documents(
            spark, [(None, vector) for vector in valid * 2 + invalid], EMBEDDINGS_SCHEMA
        )
    )
    whitening = Whitening.fit(df)
    whitened = [row.whitened for row in whitening.transform(df).collect()]
    assert (whitening.moments.n, whitening.explained.tolist()) == (8, [0.5, 0.5])
    assert whitened[:4] == whitened[4:8] and whitened[8:] == [None] * len(invalid)
    np.testing.assert_allclose(
        np.cov(np.transpose(whitened[:8]), bias=True), np.eye(2), atol=1e-15
    )


@pytest.mark.parametrize(
    "vectors",
    [[], [None], [[0.1, 0.7]] * 3],
    ids=["no rows", "no vector", "one vector"],
)
def test_degenerate_input_returns_no_components(spark, tmp_path, vectors):
    df = documents(spark, enumerate(vectors), EMBEDDINGS_SCHEMA)
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert Whitening.fit(df.coalesce(1)).components.shape[1] == 0
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_report_fits_on_distinct_quantized_vectors_and_matches_numpy(
    spark, data, tmp_path
):
    sample = pd.read_parquet(f"{data}/embeddings.parquet").embedding.map(list).tolist()
    vectors = [
        *sample,
        *sample[:1] * 300,
        None,
        [float("nan")] * 64,
        [None, *sample[0][1:]],
    ]
    df = documents(spark, enumerate(vectors), "vec_id bigint, embedding array<float>")
    add_conflicting_columns(df).write.parquet(str(tmp_path / "embeddings.parquet"))
    result = (
        whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toPandas()
    )

    x = np.floor(256 * np.array(vectors[:-3], float)).astype(int)
    distinct = np.unique(x, axis=0)
    variances, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = ((x - distinct.mean(axis=0)) @ components / np.sqrt(variances))[
        :, :-5:-1
    ]
    whitened = result.whitened.to_numpy().reshape(len(x), 4)
    np.testing.assert_allclose(
        whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-11
    )
    np.testing.assert_allclose(
        result.explained[:4], variances[:-5:-1] / variances.sum(), rtol=1e-12
    )
    np.testing.assert_array_equal(
        result.deviation[::4],
        ((len(distinct) * x - distinct.sum(axis=0)) ** 2).sum(axis=1),
    )
    assert set(result.n) == {len(sample)} and list(result.component[:5]) == [
        1,
        2,
        3,
        4,
        1,
    ]
    assert result.identity_error.nunique() == 1 and result.identity_error[0] < 1e-12


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    documents(spark, enumerate([[1e30], [0.0]]), EMBEDDINGS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result_df = (
        whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id")
        .select("deviation", "whitened")
    )
    assert list(map(tuple, result_df.collect())) == [(None, 1.0), (None, -1.0)]
