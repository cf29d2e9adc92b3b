"""Schema inference for CSV files with differing sets of columns.

Spark's built-in inference uses one header for all files and matches columns by position. This module parses each line
using its own file's header and infers types from a few counts that can be summed across partitions and files.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.functions.numeric import finite_or_null_sql
from racketlab.operators.joins import lookup_join
from racketlab.operators.uploads import (
    MISSING_TOKENS,
    split_data_lines,
    parse_headers,
    parse_field_sql,
)

LINE_KEY = ("file_id", "line_no")
COUNT_COLUMNS = ("n_values", "n_missing", "n_numbers", "n_integers")

# Matches Spark's CSV column limit. Far more distinct names than this indicates files with missing headers.
MAX_COLUMNS = 20_480


@dataclass(frozen=True)
class InferredColumn:
    """A column's header name, its data type merged across files, and its name in the typed table."""

    name: str
    kind: str
    stored_as: str


def safe_cast_sql(field: str, dtype: str) -> str:
    """Return SQL that casts ``field`` to a bigint, finite double or string, giving null if missing or invalid."""
    return (
        finite_or_null_sql(parse_field_sql(field, dtype))
        if dtype == "double"
        else parse_field_sql(field, dtype)
    )


def count_values(lines: DataFrame, array_column: str, *keys: str) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` for each index (``place``) of a string array column, grouped by ``keys``."""
    exploded = lines.select(*keys, F.posexplode(array_column).alias("place", "text"))
    return exploded.groupBy(*keys, "place").agg(
        F.count_if(~F.col("text").isin(*MISSING_TOKENS)).alias("n_values"),
        F.count_if(F.col("text").isin(*MISSING_TOKENS)).alias("n_missing"),
        F.count(F.expr(safe_cast_sql("text", "double"))).alias("n_numbers"),
        F.count(F.expr(safe_cast_sql("text", "bigint"))).alias("n_integers"),
    )


def profile_file_columns(lines: DataFrame) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` per file and header field, using only lines whose field count matches the header."""
    counts = count_values(
        split_data_lines(lines).where("has_shape"), "fields", "file_id"
    )
    header_fields = parse_headers(lines).select(
        "file_id", F.posexplode("names").alias("place", "column_name")
    )
    profiles = header_fields.join(counts, ["file_id", "place"], "left").fillna(
        0, list(COUNT_COLUMNS)
    )
    return profiles.select(
        "file_id",
        (F.col("place") + 1).alias("column_no"),
        "column_name",
        *COUNT_COLUMNS,
    )


def with_inferred_types(profiles: DataFrame) -> DataFrame:
    """Add each column's narrowest compatible type, per file and across files, to ``profile_file_columns`` output."""
    merged_types = _merge_column_types(profiles).drop("first_place")
    return lookup_join(
        profiles.withColumn("file_type", _narrowest_type()),
        merged_types,
        ["column_name"],
    )


def infer_merged_schema(
    profiles: DataFrame, max_columns: int = MAX_COLUMNS
) -> list[InferredColumn]:
    """Merge ``profile_file_columns`` output into one schema, ordered by each column's earliest position in any file."""
    rows = collect_columns_checked(
        _merge_column_types(profiles).orderBy("first_place", "column_name"), max_columns
    )
    unique_names = make_unique_column_names([row.column_name for row in rows], LINE_KEY)
    return [
        InferredColumn(row.column_name, row.merged_type, name)
        for row, name in zip(rows, unique_names, strict=True)
    ]


def make_unique_column_names(
    names: Sequence[str], reserved: Sequence[str]
) -> list[str]:
    """Add a numeric suffix to empty, reserved or duplicate names. Duplicates are case-insensitive, as in Spark."""
    used_names, unique_names = {"", *reserved}, []
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_names.append(
            next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
        )
        used_names.add(unique_names[-1].lower())
    return unique_names


def collect_columns_checked(columns: DataFrame, max_columns: int) -> list:
    """Collect a DataFrame with one row per column name, raising ValueError if it exceeds ``max_columns`` rows."""
    rows = columns.take(max_columns + 1)
    if len(rows) > max_columns:
        raise ValueError(
            f"the headers hold more than {max_columns} names; do all files start with one?"
        )
    return rows


def align_fields(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the data lines with a ``texts`` array of fields in ``names`` order, null where the file lacks a column."""
    return split_data_lines(lines, names).withColumn(
        "texts", F.expr("transform(positions, place -> get(fields, place))")
    )


def build_typed_table(lines: DataFrame, schema: Sequence[InferredColumn]) -> DataFrame:
    """Parse the lines whose field count matches their header into one table, cast to ``schema``."""
    aligned = align_fields(lines, [column.name for column in schema]).where("has_shape")
    cast_exprs = (
        safe_cast_sql(f"texts[{index}]", column.kind)
        for index, column in enumerate(schema)
    )
    return aligned.selectExpr(*LINE_KEY, *cast_exprs).toDF(
        *LINE_KEY, *(column.stored_as for column in schema)
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines with their text and a ``reason``: 'no_header' or 'field_count'."""
    reason = F.when(F.isnull("n_fields"), "no_header").otherwise("field_count")
    return (
        split_data_lines(lines)
        .where("NOT has_shape")
        .select(*LINE_KEY, reason.alias("reason"), "line_text")
    )


def _merge_column_types(profiles: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    totals = profiles.groupBy("column_name").agg(
        F.min("column_no").alias("first_place"), *sums
    )
    merged_type = F.coalesce(_narrowest_type(), F.lit("double")).alias("merged_type")
    return totals.select("column_name", "first_place", merged_type)


def _narrowest_type() -> Column:
    return F.expr(
        "CASE n_values WHEN 0 THEN NULL WHEN n_integers THEN 'bigint' WHEN n_numbers THEN 'double' ELSE 'string' END"
    )
