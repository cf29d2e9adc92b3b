"""Random Fourier features (Rahimi and Recht, 2007), which let a linear model approximate a kernel model.

The feature map is determined by a seed and is independent of the data. It is a native column expression, so it needs
no scan, shuffle or Python worker.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.functions.numeric import SEED
from racketlab.functions.vectors import to_sized_vector, get_vector_size

N_FREQUENCIES = 512


def fourier_features(
    inputs: str,
    n_inputs: int,
    length_scale: float,
    n_frequencies: int = N_FREQUENCIES,
    seed: int = SEED,
) -> Column:
    """Map the array column ``inputs`` to one cosine and one sine feature per frequency.

    The inner product of two outputs is an unbiased estimate of ``exp(-distance ** 2 / (2 * length_scale ** 2))``, the
    RBF kernel, with a standard error of at most about ``1 / sqrt(2 * n_frequencies)``. Each output has unit L2 norm.
    """
    if length_scale <= 0:
        raise ValueError(f"the length scale must be positive, not {length_scale}")
    frequencies = (
        _sample_orthogonal_frequencies(n_inputs, n_frequencies, seed) / length_scale
    ).tolist()
    frequencies_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in frequency)})"
        for frequency in frequencies
    )
    angle_sql = " + ".join(
        f"frequency[{idx}] * {inputs}[{idx}]" for idx in range(n_inputs)
    )
    features_sql = ", ".join(
        f"{trig_fn}(angle) / {math.sqrt(n_frequencies)!r}D"
        for trig_fn in ("cos", "sin")
    )
    return F.expr(
        f"flatten(transform(transform(array({frequencies_sql}), frequency -> {angle_sql}), angle -> array({features_sql})))"
    )


class RandomFourierFeatures(
    Transformer,
    HasInputCol,
    HasOutputCol,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """A transformer that applies ``fourier_features`` to a vector column, producing ``2 * numFrequencies`` features."""

    lengthScale = Param(
        Params._dummy(),
        "lengthScale",
        "the kernel's length scale",
        TypeConverters.toFloat,
    )
    numFrequencies = Param(
        Params._dummy(),
        "numFrequencies",
        "more give a closer kernel",
        TypeConverters.toInt,
    )

    def __init__(self, **params) -> None:
        super().__init__()
        self._setDefault(inputCol="features", outputCol="mapped")
        self._setDefault(lengthScale=1.0, numFrequencies=N_FREQUENCIES, seed=SEED)
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        length_scale, n_frequencies = map(
            self.getOrDefault, (self.lengthScale, self.numFrequencies)
        )
        array_col = f"{self.getOutputCol()}_inputs"
        n_inputs = get_vector_size(dataset, self.getInputCol())
        features = fourier_features(
            array_col, n_inputs, length_scale, n_frequencies, self.getSeed()
        )
        df = dataset.withColumn(array_col, vector_to_array(self.getInputCol()))
        return df.select(
            "*", to_sized_vector(features, 2 * n_frequencies, self.getOutputCol())
        ).drop(array_col)

    def on_matrices(self, n_inputs: int) -> Callable[[np.ndarray], np.ndarray]:
        """Return the feature map as a NumPy function, so estimators can scan the inputs, not the far wider features."""
        length_scale, n_frequencies = map(
            self.getOrDefault, (self.lengthScale, self.numFrequencies)
        )
        return partial(
            _compute_cos_sin_features,
            _sample_orthogonal_frequencies(n_inputs, n_frequencies, self.getSeed())
            / length_scale,
        )


def _compute_cos_sin_features(
    frequencies: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Compute the cosine and sine features from a single ``tan`` call, using the tangent half-angle identities."""
    tangents = np.tan(inputs @ (frequencies.T / 2))
    amplitude = 1 / math.sqrt(len(frequencies))
    scales = 2 * amplitude / (1 + tangents * tangents)
    return np.stack([scales - amplitude, scales * tangents], axis=-1).reshape(
        len(inputs), -1
    )


def _sample_orthogonal_frequencies(
    n_inputs: int, n_frequencies: int, seed: int
) -> np.ndarray:
    """Sample standard normal vectors in orthogonal blocks, for lower error than i.i.d. sampling (Yu et al., 2016)."""
    rng = np.random.default_rng(seed)
    n_blocks = math.ceil(n_frequencies / n_inputs)
    q, r = np.linalg.qr(
        rng.normal(size=(n_blocks, n_inputs, min(n_inputs, n_frequencies)))
    )
    directions = q.swapaxes(1, 2) * np.sign(r.diagonal(axis1=1, axis2=2))[:, :, None]
    return directions.reshape(-1, n_inputs)[:n_frequencies] * np.sqrt(
        rng.chisquare(n_inputs, (n_frequencies, 1))
    )
