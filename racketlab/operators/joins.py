"""Lookup joins for DataFrames whose join keys may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racketlab.runtime import materialise

MAX_BROADCAST_ROWS = 1_000_000
MAX_SALTED_KEYS = 100_000
ROWS_PER_SALT = 1_000_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``df`` to ``lookup``, a narrow table with few rows per key (inner, left, semi or anti join).

    The lookup table is counted and broadcast if it is small enough. Otherwise the hot keys of ``df`` are salted in
    proportion to their row counts, and only their lookup rows are replicated. Adaptive query execution is not enough
    here: it does not optimise a skewed join that precedes or follows an aggregation on the same key.
    """
    keys = list(keys)
    lookup = materialise(lookup)
    if lookup.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup), keys, how)
    df, lookup = salt_skewed_keys(df, lookup, keys, rows_per_salt)
    return df.join(lookup, [*keys, "salt"], how).drop("salt")


def salt_skewed_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    rows_per_salt: int = ROWS_PER_SALT,
    size: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both sides, splitting the hot keys of ``df`` and replicating their lookup rows per salt.

    For pre-aggregated input, ``size`` names the column holding the number of records that each row represents.
    """
    n_rows = F.sum(size) if size else F.count("*")
    salt_counts = df.groupBy(*keys).agg(
        F.ceil(n_rows / rows_per_salt).cast("int").alias("n_salts")
    )
    hot_keys = F.broadcast(
        materialise(
            salt_counts.where("n_salts > 1")
            .orderBy(F.desc("n_salts"))
            .limit(MAX_SALTED_KEYS)
        )
    )
    n_salts = F.coalesce("n_salts", F.lit(1))
    # Salting by input partition also distributes exact duplicate rows.
    salted = df.join(hot_keys, keys, "left").withColumn(
        "salt", F.spark_partition_id() % n_salts
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.drop("n_salts"), replicated.drop("n_salts")
