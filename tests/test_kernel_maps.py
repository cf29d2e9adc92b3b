import numpy as np
import pytest

from racketlab.ml.fourier_features import fourier_features


def test_fourier_features_depend_only_on_input_row_and_seed(spark):
    def transform_first_row(other_rows: list, seed: int) -> list[float]:
        df = spark.createDataFrame([([0.5, -1.0],), *other_rows], "x array<double>")
        return df.select(
            fourier_features("x", 2, 1.0, n_frequencies=5, seed=seed)
        ).first()[0]

    assert (
        transform_first_row([], seed=1)
        == transform_first_row([([9.0, 9.0],)], seed=1)
        != transform_first_row([], seed=2)
    )
