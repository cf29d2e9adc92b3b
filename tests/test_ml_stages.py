"""Test that the pipeline stages and evaluator follow MLlib's API and persistence conventions."""

from math import inf, nan, sqrt

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from racketlab.ml.fourier_features import RandomFourierFeatures
from racketlab.plans.preparation import preprocess_train_fitted
from racketlab.sources.tables import read_table
from tests.support import frame


def vectors(df, column: str) -> np.ndarray:
    return np.array(
        [
            row[column].toArray()
            for row in df.select("swing_id", column).orderBy("swing_id").collect()
        ]
    )


def swings(spark, **columns: list):
    rows = (
        dict(zip(columns, values)) | {"swing_id": n}
        for n, values in enumerate(zip(*columns.values()))
    )
    return frame(spark, "swings", rows)


def test_random_fourier_features_requires_vector_size_metadata(spark):
    with pytest.raises(ValueError, match="VectorSizeHint"):
        RandomFourierFeatures().transform(
            spark.createDataFrame([(Vectors.dense(1, 2),)], ["features"])
        )
