"""Writers for result tables. Each overwrites its previous output, so reruns are idempotent."""

import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from racketlab.runtime import settings

MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so that downstream steps do not recompute it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV with a header, preserving whitespace in column names and values."""
    df.write.mode("overwrite").partitionBy(*partition_by).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_partitioned_csv(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Write CSV partitioned by ``partition_column`` and read it back, preserving string values exactly.

    Partitioning uses a copy of the column, so each file retains all columns. Row order is preserved within files
    if the input is sorted by that column first.
    """
    partition_alias = f"by_{partition_column}"
    write_csv(
        df.withColumn(partition_alias, df[partition_column]), path, [partition_alias]
    )
    # Unquoted empty fields are always read as null. A unique nullValue stops quoted empty strings becoming null too.
    options = {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": uuid.uuid4().hex,
    }
    return df.sparkSession.read.csv(
        path, df.schema, recursiveFileLookup=True, **options
    )


def write_json_lines(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Write JSON Lines partitioned by ``partition_column`` and read it back.

    Partitioning uses a copy of the column, so each document retains the original field.
    """
    partition_alias = f"by_{partition_column}"
    writer = (
        df.withColumn(partition_alias, df[partition_column])
        .write.mode("overwrite")
        .partitionBy(partition_alias)
    )
    writer.json(path, timestampFormat=MICROSECOND_TIMESTAMP_FORMAT)
    return df.sparkSession.read.json(
        path,
        df.schema,
        timestampFormat=MICROSECOND_TIMESTAMP_FORMAT,
        recursiveFileLookup=True,
    )


def case_sensitive_names(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow columns that differ only in case, such as ``weight_70plus`` and ``weight_70Plus``."""
    return settings(spark, {"spark.sql.caseSensitive": "true"})
