"""Remove unusable rows and columns from raw swings, and convert sensor counts to physical units."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.functions.numeric import finite_or_null_sql
from racketlab.schema import (
    BUCKET_COLUMNS,
    CLASSES,
    LABEL_COLUMN,
    SENSOR_COLUMNS,
    UNANSWERED_MARKER,
    unit_factor,
)
from racketlab.sources.tables import create_small_dataframe


def existing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the ``names`` present in ``df``; exports may omit optional columns."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def has_no_unanswered_demographics(swings: DataFrame) -> Column:
    """Check that no demographic question is marked as unanswered. A null bucket does not count as unanswered."""
    conditions = [
        f"{name} IS DISTINCT FROM '{UNANSWERED_MARKER}'"
        for name in existing_columns(swings, BUCKET_COLUMNS)
    ]
    return F.expr(" AND ".join(conditions) or "true")


def filter_answered(swings: DataFrame) -> DataFrame:
    return swings.where(has_no_unanswered_demographics(swings))


def filter_labelled(swings: DataFrame) -> DataFrame:
    """Keep the rows labelled with one of the three classes."""
    return swings.where(F.col(LABEL_COLUMN).isin(*CLASSES))


def convert_to_physical_units(swings: DataFrame) -> DataFrame:
    """Multiply every sensor column by its sensor's unit factor, once; non-finite values become null."""
    return swings.selectExpr(
        *(
            (
                f"{finite_or_null_sql(name)} * {unit_factor(name)!r}D AS {name}"
                if name in SENSOR_COLUMNS
                else name
            )
            for name in swings.columns
        )
    )


def find_duplicate_columns(df: DataFrame, key: str) -> DataFrame:
    """For each column, find the first earlier column with the same type and identical values.

    Comparing all pairs would take an aggregate per pair. Instead, one scan fingerprints each column together with
    the unique ``key``, and only columns with equal fingerprints are then compared value by value.
    """
    dtypes = dict(df.dtypes)
    fingerprints = df.selectExpr(
        *(f"bit_xor(xxhash64({key}, {name})) AS {name}" for name in dtypes)
    ).first()
    candidate_pairs = [
        (earlier, later)
        for earlier, later in combinations(dtypes, 2)
        if (dtypes[earlier], fingerprints[earlier])
        == (dtypes[later], fingerprints[later])
    ]
    duplicate_of = {}
    if candidate_pairs:
        mismatch_counts = df.selectExpr(
            *(f"count_if({a} IS DISTINCT FROM {b})" for a, b in candidate_pairs)
        ).first()
        for (earlier, later), n_mismatches in zip(
            candidate_pairs, mismatch_counts, strict=True
        ):
            if n_mismatches == 0:
                duplicate_of.setdefault(later, earlier)
    return create_small_dataframe(
        df.sparkSession,
        [
            (name, column_no, duplicate_of.get(name))
            for column_no, name in enumerate(dtypes, start=1)
        ],
        "column_name string, column_no int, duplicate_of string",
    )
