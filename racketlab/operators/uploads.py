"""Validation of uploaded CSV lines against their file's header and the declared swing schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.functions.numeric import is_missing_sql
from racketlab.operators.joins import lookup_join
from racketlab.sources.tables import SWING_TYPES

UPLOAD_TYPES = {
    name: dtype for name, dtype in SWING_TYPES.items() if name != "swing_id"
}
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

# A file layout takes about this many bytes plus four per requested column, regardless of the header's length.
ESTIMATED_LAYOUT_BYTES = 100
MAX_BROADCAST_BYTES = 64 << 20

# Casts alone are too lenient: they trim spaces and accept "1d", "Infinity" or "2024-3".
INTEGER_PATTERN = "[+-]?[0-9]++"
TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Parse each data line into a ``status`` and typed swing columns, which are only valid if the status is 'ok'.

    The status is the first match among 'bad_shape' (missing header or field count mismatch), 'bad_value',
    'no_player' and 'ok'. Empty lines and repeated headers are skipped.
    """
    line_columns = ["file_id", "line_no", "line_text"]
    raw_df = split_data_lines(lines, list(UPLOAD_TYPES)).selectExpr(
        *line_columns,
        "has_shape",
        *(
            f"get(fields, positions[{index}]) AS {name}_text"
            for index, name in enumerate(UPLOAD_TYPES)
        ),
    )
    parse_exprs = (
        f"{parse_field_sql(f'{name}_text', dtype)} AS {name}"
        for name, dtype in UPLOAD_TYPES.items()
    )
    typed_df = raw_df.selectExpr("*", *parse_exprs)
    invalid_flags_sql = ", ".join(
        f"{is_missing_sql(name, dtype)} AND {_is_not_missing_sql(f'{name}_text')}"
        for name, dtype in UPLOAD_TYPES.items()
    )
    status = (
        F.when(~F.col("has_shape"), "bad_shape")
        .when(F.expr(f"array_contains(array({invalid_flags_sql}), true)"), "bad_value")
        .when(F.col("player_id").isNull(), "no_player")
        .otherwise("ok")
    )
    return typed_df.select(*line_columns, status.alias("status"), *UPLOAD_TYPES)


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return the first line of each file, with its fields parsed into ``names``."""
    return lines.where("line_no = 1").withColumn("names", _fields("line_text"))


def split_data_lines(lines: DataFrame, column_names: Sequence[str] = ()) -> DataFrame:
    """Split data lines into ``fields``, skipping empty lines and lines that match their file's header.

    ``has_shape`` is true if the field count equals the header's ``n_fields``, which is null without a header.
    ``positions`` holds the field index of each of ``column_names``, or -1 if the column is absent.
    """
    max_broadcast_rows = MAX_BROADCAST_BYTES // (
        ESTIMATED_LAYOUT_BYTES + 4 * len(column_names)
    )
    data_lines = lines.where("line_no != 1 AND line_text != ''")
    data_lines = lookup_join(
        data_lines,
        _build_file_layouts(lines, column_names),
        ["file_id"],
        "left",
        max_broadcast_rows,
    )
    is_header = (F.octet_length("line_text") == F.col("header_bytes")) & (
        _line_hash() == F.col("header_digest")
    )
    split_lines = data_lines.where(~is_header.eqNullSafe(True)).withColumn(
        "fields", _fields("line_text")
    )
    return split_lines.withColumn("has_shape", F.expr("size(fields) <=> n_fields"))


def parse_field_sql(field: str, dtype: str) -> str:
    """Build SQL that parses ``field`` as ``dtype``, returning null if the value is missing or malformed."""
    if dtype == "string":
        return f"CASE WHEN {_is_not_missing_sql(field)} THEN {field} END"
    return rf"CASE WHEN {field} RLIKE r'^{TYPE_PATTERNS[dtype]}\z' THEN try_cast({field} AS {dtype}) END"


def _build_file_layouts(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    requested_names = F.lit(list(column_names)).cast("array<string>")
    return parse_headers(lines).select(
        "file_id",
        F.size("names").alias("n_fields"),
        F.transform(
            requested_names,
            lambda name: F.array_position("names", name).cast("int") - 1,
        ).alias("positions"),
        F.octet_length("line_text").alias("header_bytes"),
        _line_hash().alias("header_digest"),
    )


def _line_hash() -> Column:
    return F.sha2("line_text", 256)


def _fields(column: str) -> Column:
    """Split a CSV line into unquoted fields. Most lines contain no quotes and only need a plain split."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    parsed = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), column), F.lit(CSV_FIELD_PATTERN), 1),
        unquote,
    )
    return F.when(F.col(column).contains('"'), parsed).otherwise(F.split(column, ","))


def _is_not_missing_sql(field: str) -> str:
    return f"{field} NOT IN {MISSING_TOKENS}"
