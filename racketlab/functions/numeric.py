"""Expressions for handling non-finite values and for deterministic random ordering."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 123


def finite_or_null_sql(value: str) -> str:
    """Return SQL that replaces NaN and infinities in ``value`` with null. Spark sorts NaN above infinity."""
    return f"CASE WHEN abs(double({value})) < double('inf') THEN double({value}) END"


def is_missing_sql(name: str, data_type: str) -> str:
    """Return a SQL predicate that is true if the column is null or, for doubles, non-finite."""
    return f"({finite_or_null_sql(name) if data_type == 'double' else name}) IS NULL"


def finite_or_null(value: str) -> Column:
    return F.expr(finite_or_null_sql(value))


def is_finite(value: str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinities."""
    return finite_or_null(value).isNotNull()


def literal_at_index(values: Sequence, index: Column | str) -> Column:
    """Return the literal at the zero-based ``index``, or null if it is out of bounds."""
    return F.get(F.lit(list(values)), index)


def random_sort_key(key: str, seed: int) -> Column:
    """Hash the row key and seed into a pseudo-random sort key that is stable across retries and repartitioning."""
    return F.xxhash64(F.lit(seed), key)


def splitmix64_hash(keys: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Hash each key and salt to a deterministic pseudo-random 64-bit integer using SplitMix64."""
    state = (
        keys.astype(np.uint64)
        + np.atleast_1d(salts).astype(np.uint64) * 0x9E3779B97F4A7C15
    )
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return (state ^ (state >> 31)).view(np.int64)


def uniform(keys: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Like ``splitmix64_hash``, but return floats uniformly distributed over [0, 1)."""
    return (splitmix64_hash(keys, salts) >> 11) / 2**53 + 0.5
