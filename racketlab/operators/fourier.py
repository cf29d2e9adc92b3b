"""Exact distributed Fourier transform for series that are too long for a single task.

Bluestein's identity turns a transform of any length n into a circular convolution of any length of at least 2n - 1.
That convolution is laid out as a square grid, so that its transforms split into independent transforms of the
grid's columns and rows (Bailey's four-step method). Spark shuffles between the column and row passes, and no task
holds more than one band of columns or rows, each about sqrt(2n) values long.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racketlab.runtime import ship_package

BAND_SIZE = 32
MAX_SAMPLES = 1 << 40


def distributed_fft_magnitudes(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``|X(k)|`` for k up to n/2, as chunks of ``magnitudes`` that start at ``first_no``.

    Each row of ``chunks`` holds part of a series: ``values``, their offset ``first_no``, and the series length ``n_samples``.
    """
    ship_package(chunks.sparkSession)
    series_key = F.struct(*keys).alias("series")
    samples_df = (
        chunks.select(
            series_key,
            "n_samples",
            "first_no",
            F.posexplode("values").alias("offset", "value"),
        )
        .withColumn("position", F.col("first_no") + F.col("offset"))
        .withColumn("n_bands", F.ceil(F.sqrt(2 * F.col("n_samples")) / BAND_SIZE))
        .withColumn("band", F.expr(f"position DIV {BAND_SIZE} % n_bands"))
        .select(
            F.to_json("series").alias("series"),
            "n_samples",
            "n_bands",
            "band",
            "position",
            "value",
        )
    )
    band_keys = ["series", "n_samples", "n_bands", "band"]
    tile_schema = "series string, n_samples bigint, n_bands bigint, band bigint, origin bigint, tile binary"
    return (
        samples_df.groupBy(*band_keys)
        .applyInPandas(_fft_columns, tile_schema)
        .groupBy(*band_keys)
        .applyInPandas(_convolve_rows, tile_schema)
        .groupBy(*band_keys)
        .applyInPandas(
            _inverse_fft_columns,
            "series string, n_samples bigint, first_no bigint, magnitudes array<double>",
        )
        .withColumn("series", F.from_json("series", chunks.select(*keys).schema))
        .select("series.*", "n_samples", "first_no", "magnitudes")
    )


def _fft_columns(key: tuple, samples: pd.DataFrame) -> pd.DataFrame:
    """Build a band of columns for both operands (the chirped series and the conjugate chirp) and apply the FFT."""
    _, n, n_bands, band = key
    grid_size = n_bands * BAND_SIZE
    rows = np.arange(grid_size)[:, None]
    columns = band * BAND_SIZE + np.arange(BAND_SIZE)
    position = samples["position"].to_numpy()
    chirped = np.zeros((grid_size, BAND_SIZE), complex)
    chirped[position // grid_size, position % BAND_SIZE] = samples[
        "value"
    ].to_numpy() * _chirp(position, n)
    lag = np.minimum(
        rows * grid_size + columns, (grid_size - rows) * grid_size - columns
    )
    kernel = np.where(lag < n, _chirp(lag, n).conj(), 0)
    operands = np.fft.fft([chirped, kernel], axis=1) * _twiddle_factors(
        rows, columns, grid_size
    )
    return _emit_tiles(key, np.split(operands, n_bands, axis=1))


def _convolve_rows(key: tuple, tiles: pd.DataFrame) -> pd.DataFrame:
    """Complete both forward FFTs along a band of rows, multiply them, and apply the row pass of the inverse FFT."""
    _, _, n_bands, band = key
    grid_size = n_bands * BAND_SIZE
    chirped, kernel = np.fft.fft(
        np.concatenate(_deserialize_tiles(tiles, (2, BAND_SIZE, BAND_SIZE)), axis=2)
    )
    twiddle = _twiddle_factors(
        band * BAND_SIZE + np.arange(BAND_SIZE)[:, None],
        np.arange(grid_size),
        grid_size,
    )
    return _emit_tiles(
        key, np.split(np.fft.ifft(chirped * kernel) * twiddle.conj(), n_bands, axis=1)
    )


def _inverse_fft_columns(key: tuple, tiles: pd.DataFrame) -> pd.DataFrame:
    """Complete the inverse FFT. Bluestein's final chirp has unit modulus, so the magnitudes do not need it."""
    series_key, n, n_bands, band = key
    magnitudes = np.abs(
        np.fft.ifft(
            np.concatenate(_deserialize_tiles(tiles, (BAND_SIZE, BAND_SIZE))), axis=0
        )
    )
    end = n // 2 + 1
    starts = range(band * BAND_SIZE, end, n_bands * BAND_SIZE)
    chunks = [
        (series_key, n, start, chunk[: end - start])
        for start, chunk in zip(starts, magnitudes, strict=False)
    ]
    return pd.DataFrame(
        chunks, columns=["series", "n_samples", "first_no", "magnitudes"]
    )


def _emit_tiles(key: tuple, tiles: list[np.ndarray]) -> pd.DataFrame:
    """Serialize the tiles, keying each by its target band along the other grid axis."""
    *series_fields, source_band = key
    rows = [
        (*series_fields, target_band, source_band, tile.tobytes())
        for target_band, tile in enumerate(tiles)
    ]
    return pd.DataFrame(
        rows, columns=["series", "n_samples", "n_bands", "band", "origin", "tile"]
    )


def _deserialize_tiles(tiles: pd.DataFrame, shape: tuple[int, ...]) -> list[np.ndarray]:
    return [
        np.frombuffer(tile, complex).reshape(shape)
        for tile in tiles.sort_values("origin")["tile"]
    ]


def _twiddle_factors(
    rows: np.ndarray, columns: np.ndarray, grid_size: int
) -> np.ndarray:
    return np.exp(-2j * math.pi * (rows * columns) / grid_size**2)


def _chirp(position: np.ndarray, n: int) -> np.ndarray:
    """Compute ``exp(-i pi position^2 / n)``, reducing the square modulo 2n in integers to preserve precision."""
    if n > MAX_SAMPLES:
        raise ValueError(
            f"cannot transform a series of {n} samples in 64-bit arithmetic"
        )
    high, low = np.divmod(position, 1 << 20)
    square = ((position * high % (2 * n) << 20) + position * low) % (2 * n)
    return np.exp(-1j * math.pi * square / n)
