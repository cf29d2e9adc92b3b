"""Readers for swing files: bulk exports, and uploads that need line-by-line validation."""

import csv
import re
from itertools import accumulate, chain, count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racketlab.operators.joins import MAX_BROADCAST_ROWS
from racketlab.operators.ordered import SkewSafeWindow
from racketlab.operators.uploads import MISSING_TOKENS
from racketlab.schema import BUCKET_COLUMNS, ID_COLUMNS
from racketlab.sources import files
from racketlab.sources.tables import (
    SWING_TYPES,
    read_with_schema,
    create_small_dataframe,
)

# Maps column names in older exports to their current names.
LEGACY_COLUMN_NAMES = {
    "id": "player_id",
    "date": "test_date",
    "count": "swing_count",
    "playYears": "play_years",
    "holdRacketHanded": "hold_racket_handed",
}


def read_swings(spark: SparkSession, path: str) -> DataFrame:
    """Read the schema columns present in an export, cast to their declared types. Missing columns are not added.

    The export is Parquet, or CSV with a header. A CSV export without ``swing_id`` is assigned IDs in file order. A
    value that cannot be cast fails the job; use ``read_lines`` for files that may contain malformed values.
    """
    export_df = (
        _read_csv_export(spark, path)
        if _is_csv_path(spark, path)
        else spark.read.parquet(path)
    )
    dtypes = dict(export_df.dtypes)
    return export_df.selectExpr(
        *(
            name if dtypes[name] == dtype else _cast_sql(name, dtype)
            for name, dtype in SWING_TYPES.items()
            if name in dtypes
        )
    )


def read_swings_with_full_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read an export with the full swing schema, filling missing columns with nulls."""
    swings = read_swings(spark, path)
    existing_columns = set(swings.columns)
    return swings.selectExpr(
        *(
            name if name in existing_columns else f"{dtype}(NULL) AS {name}"
            for name, dtype in SWING_TYPES.items()
        )
    )


def read_preprocessed_csv(
    spark: SparkSession, path: str
) -> tuple[DataFrame, list[str]]:
    """Read the preprocessing job's CSV output and return it with its feature names.

    Each line ends with one-hot indicators, two characters each (a comma and a digit). Each bucket's indicators are
    decoded into one column by joining the position of the 1 to a category lookup table. This keeps the table narrow
    at any cardinality and distinguishes categories that differ only in case, which would collide as column names.
    """
    columns, header_lines = _read_csv_header(spark, path)
    schema_columns = list(takewhile(SWING_TYPES.__contains__, columns))
    indicators = columns[len(schema_columns) :]
    one_hot_groups = {
        bucket: [name for name in indicators if name.startswith(f"{bucket}_")]
        for bucket in BUCKET_COLUMNS
    }
    if not schema_columns or list(chain(*one_hot_groups.values())) != indicators:
        raise ValueError(
            f"{path} does not have the columns of a processed table, in their order"
        )

    lines = spark.read.text(path).where(~F.col("value").isin(header_lines))
    parsed_df = lines.withColumn(
        "fields", F.split("value", ",", len(schema_columns) + 1)
    ).selectExpr(
        *(
            f"nullif(fields[{i}], '') AS {name}"
            for i, name in enumerate(schema_columns)
        ),
        f"right(value, {2 * len(indicators)}) AS flags",
    )
    for bucket, offset in zip(
        one_hot_groups,
        accumulate(map(len, one_hot_groups.values()), initial=0),
        strict=False,
    ):
        categories = enumerate(
            (name.removeprefix(f"{bucket}_") for name in one_hot_groups[bucket]),
            start=1,
        )
        lookup_df = create_small_dataframe(
            spark, categories, f"position bigint, {bucket} string"
        )
        position = F.expr(
            f"instr(substr(flags, {2 * offset + 1}, {2 * len(one_hot_groups[bucket])}), '1') DIV 2"
        )
        lookup_df = (
            F.broadcast(lookup_df)
            if len(one_hot_groups[bucket]) <= MAX_BROADCAST_ROWS
            else lookup_df
        )
        parsed_df = parsed_df.withColumn("position", position).join(
            lookup_df, "position", "left"
        )
    typed_df = parsed_df.selectExpr(
        *(_cast_sql(name, SWING_TYPES[name]) for name in schema_columns),
        *BUCKET_COLUMNS,
    )
    return typed_df, [name for name in columns if name not in ID_COLUMNS]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read uploaded lines as ``(file_id, line_no, line_text)`` from a ``swing_lines`` table or raw CSV files.

    For CSV files, ``file_id`` is the ``xxhash64`` of the file name.
    """
    if not _is_csv_path(spark, path):
        return read_with_schema(spark, "swing_lines", path)
    lines = _add_file_order_columns(spark.read.text(path, pathGlobFilter="*.csv"))
    numbered = SkewSafeWindow.of(
        lines, ["file_name"], ["block_start", "read_order"]
    ).numbered("line_no")
    return numbered.rows.select(
        F.xxhash64("file_name").alias("file_id"),
        "line_no",
        F.col("value").alias("line_text"),
    )


def _read_csv_header(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """Return the column names and raw header lines of a CSV table."""
    first_file = (
        path if files.is_file(spark, path) else files.glob(spark, f"{path}/*.csv")[0]
    )
    header = ""
    lines = spark.read.text(first_file, lineSep="\n")
    for n_lines in count(1):
        *_, line = head_rows = lines.head(n_lines)
        header += f"{line.value}\n"
        if (
            header.count('"') % 2 == 0 or len(head_rows) < n_lines
        ):  # An unclosed quote means a multiline column name.
            return next(csv.reader([header])), re.split("\r\n|\r|\n", header)


def _is_csv_path(spark: SparkSession, path: str) -> bool:
    return path.endswith(".csv") or (
        not path.endswith(".parquet") and files.glob_has_matches(spark, f"{path}/*.csv")
    )


def _cast_sql(name: str, dtype: str) -> str:
    # Tools without nullable integers write 1 as "1.0".
    value_sql = (
        f"regexp_replace({name}, '[.]0*$', '')" if dtype in ("int", "bigint") else name
    )
    error_sql = f"IF({name} IS NULL, NULL, raise_error(concat('{name} is not of type {dtype}: ', {name})))"
    return f"coalesce(try_cast({value_sql} AS {dtype}), {error_sql}) AS {name}"


def _add_file_order_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        "_metadata.file_name",
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("read_order"),
    )


def _read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    raw_df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, pathGlobFilter="*.csv"
    )
    if "swing_id" not in raw_df.columns:
        window = SkewSafeWindow.of(
            _add_file_order_columns(raw_df),
            [],
            ["file_name", "block_start", "read_order"],
        )
        raw_df = window.numbered("position").rows.withColumn(
            "swing_id", F.col("position") - 1
        )
    return raw_df.withColumnsRenamed(LEGACY_COLUMN_NAMES).replace(
        list(MISSING_TOKENS), None
    )
