"""Infer swings and features from uploads without a declared schema, so new sensor columns are picked up."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.operators.cleaning import filter_answered
from racketlab.operators.ordered import SkewSafeWindow
from racketlab.operators.preprocessing import RACKET_HAND_COLUMN
from racketlab.operators.schema_inference import (
    LINE_KEY,
    MAX_COLUMNS,
    align_fields,
    collect_columns_checked,
    count_values,
    safe_cast_sql,
)
from racketlab.operators.uploads import parse_headers
from racketlab.schema import (
    BINARY_COLUMNS,
    BUCKET_COLUMNS,
    CLASSES,
    IRRELEVANT_COLUMNS,
    LABEL_COLUMN,
    SENSOR_COLUMNS,
)

METADATA_COLUMNS = ("player_id", LABEL_COLUMN, *BUCKET_COLUMNS)
UNSCALED_COLUMNS = (*BINARY_COLUMNS, RACKET_HAND_COLUMN)


@dataclass(frozen=True)
class ColumnUsage:
    """A column found in the uploads. ``left_out`` is the reason it was excluded, or None if it is a feature."""

    name: str
    n_values: int
    n_non_numbers: int
    left_out: str | None


def field_of(name: str) -> str:
    """Map a header name to its numeric column name. Unknown names may contain any character, so they are hashed."""
    is_known = name in SENSOR_COLUMNS or name in UNSCALED_COLUMNS
    return (
        name if is_known else f"found_{hashlib.sha256(name.encode()).hexdigest()[:16]}"
    )


def collect_header_names(lines: DataFrame, max_columns: int = MAX_COLUMNS) -> list[str]:
    """Return the distinct header names, ordered by their earliest position in any file."""
    headers_df = parse_headers(lines).select(
        F.posexplode("names").alias("place", "name")
    )
    ordered_df = (
        headers_df.groupBy("name")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "name")
    )
    return [name for name, _ in collect_columns_checked(ordered_df, max_columns)]


def select_valid_lines(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the lines that have an integer player id and no unanswered demographics.

    The result has the metadata columns and the raw ``texts`` of ``names``. Labels outside the three classes become null.
    """
    dtypes = (
        "string" if name in BUCKET_COLUMNS else "bigint" for name in METADATA_COLUMNS
    )
    metadata_exprs = (
        f"{safe_cast_sql(f'texts[{index}]', dtype)} AS {name}"
        for index, (name, dtype) in enumerate(
            zip(METADATA_COLUMNS, dtypes, strict=True), start=len(names)
        )
    )
    aligned_df = align_fields(lines, [*names, *METADATA_COLUMNS]).where("has_shape")
    valid_df = filter_answered(
        aligned_df.selectExpr(*LINE_KEY, *metadata_exprs, "texts")
    ).where("player_id IS NOT NULL")
    return valid_df.withColumn(
        LABEL_COLUMN,
        F.when(F.col(LABEL_COLUMN).isin(*CLASSES), F.col(LABEL_COLUMN)).cast("int"),
    )


def infer_column_usage(
    valid_lines: DataFrame, names: Sequence[str]
) -> list[ColumnUsage]:
    """Infer which of ``names`` are features. A column qualifies if more than half of its values are numeric.

    Metadata and irrelevant columns are always excluded, as is a racket hand column that duplicates handedness.
    """
    counts = {
        row.place: (row.n_values, row.n_numbers)
        for row in count_values(valid_lines, "texts").collect()
    }
    hand_columns = [
        _parse_numeric_column(names, name)
        for name in (RACKET_HAND_COLUMN, "handedness")
    ]
    duplicates_handedness = (
        RACKET_HAND_COLUMN in names
        and valid_lines.where(~hand_columns[0].eqNullSafe(hand_columns[1])).isEmpty()
    )

    def classify_column(index: int, name: str) -> ColumnUsage:
        n_values, n_numbers = counts.get(index, (0, 0))
        exclusion_reasons = {
            "descriptive": name in METADATA_COLUMNS,
            "irrelevant": name in IRRELEVANT_COLUMNS,
            "not_numeric": 2 * n_numbers <= n_values,
            "repeats_handedness": name == RACKET_HAND_COLUMN and duplicates_handedness,
        }
        return ColumnUsage(
            name,
            n_values,
            n_values - n_numbers,
            next(filter(exclusion_reasons.get, exclusion_reasons), None),
        )

    return [classify_column(index, name) for index, name in enumerate(names)]


def to_numeric_swings(
    valid_lines: DataFrame, names: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Parse lines into swings numbered in file order, naming features by ``field_of``. Non-numeric values become null."""
    feature_columns = (
        _parse_numeric_column(names, name).alias(field_of(name)) for name in features
    )
    swing_window = SkewSafeWindow.of(
        valid_lines.select(*LINE_KEY, "player_id", LABEL_COLUMN, *feature_columns),
        [],
        list(LINE_KEY),
    )
    return swing_window.numbered("swing_id").rows.select(
        "swing_id", *LINE_KEY, "player_id", LABEL_COLUMN, *map(field_of, features)
    )


def _parse_numeric_column(names: Sequence[str], name: str) -> Column:
    return F.expr(
        safe_cast_sql(f"texts[{names.index(name)}]", "double")
        if name in names
        else "double(NULL)"
    )
