"""Helpers for reading text tables and adding result columns to documents with arbitrary extra columns."""

import os
import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racketlab.llm.staging import without_broadcast
from racketlab.sources import files
from racketlab.sources.tables import table_path

ROW_GROUP_BYTES = 128 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a text table. A single file with one row group is not splittable, so repartition it across all cores."""
    path = table_path(data_dir, table)
    df = spark.read.parquet(path)
    if files.is_file(spark, path) and files.size(spark, path) <= ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file on the submitting machine. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text as valid Unicode, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def document_key() -> Column:
    """Return a key that distinguishes documents with null or duplicate ids. It sorts by ``doc_id``, nulls first."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias(
        "document"
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column of the same name."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def with_document_attributes(
    docs_df: DataFrame, attributes_df: DataFrame, derive: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``attributes_df`` on ``document`` and add the fields of the struct returned by ``derive``.

    ``derive`` receives the matching attribute row as a struct, or null if there is no match.
    """
    temp_name = temp_column_name()
    attributes_df = without_broadcast(
        attributes_df.select(F.struct("*").alias(temp_name))
    )
    joined_df = docs_df.join(
        attributes_df, document_key() == F.col(temp_name).document, "left"
    )
    return with_struct_fields(joined_df, derive(F.col(temp_name))).drop(temp_name)


def rewrite_texts(
    docs_df: DataFrame, operator: Callable[[DataFrame], DataFrame], result_column: str
) -> DataFrame:
    """Replace ``text`` with the operator's ``result_column`` and recompute ``n_chars`` if present.

    The other columns are packed into a struct so that operator outputs with the same names cannot overwrite them.
    """
    output_cols = {
        "doc_id": F.col("doc_id"),
        "text": F.col(result_column),
        "n_chars": F.length(result_column).cast("bigint"),
    }
    passthrough_cols = [
        quoted_col(name) for name in docs_df.columns if name not in output_cols
    ]
    rewritten_df = operator(
        docs_df.select("doc_id", "text", F.struct(*passthrough_cols).alias("others"))
    )
    return rewritten_df.select(
        *(
            output_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs_df.columns
        )
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per element inside array functions."""
    return F.transform(F.array(value), lambda x: body(x))[0]
