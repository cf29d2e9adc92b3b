"""Upserts on plain Parquet."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from racketlab.sources import files

VERSION_COLUMN = "table_version"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one current row per key.

    An upsert writes only the incoming rows to a new version directory, which is committed by Spark's ``_SUCCESS``
    marker, so an interrupted write leaves the previous version readable. Rows are deduplicated per key by the highest
    ``newest_by``, then the latest version, so replaying a batch is idempotent. Every ``compact_every`` versions, the
    table is compacted into a full snapshot that starts a new generation; earlier generations are no longer read.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    compact_every: int = 16

    def upsert(self, df: DataFrame) -> None:
        live_versions = self._live_versions()
        version = live_versions[-1] + 1 if live_versions else 0
        df = df.select(
            *self.schema.names, F.lit(version).cast("bigint").alias(VERSION_COLUMN)
        )
        if live_versions and version % self.compact_every == 0:
            df = self._current(self._scan(live_versions).unionByName(df))
        df.write.mode("overwrite").parquet(self._folder(version))

    def read(self) -> DataFrame:
        live_versions = self._live_versions()
        if not live_versions:
            return self.spark.createDataFrame([], self.schema)
        return self._current(self._scan(live_versions)).drop(VERSION_COLUMN)

    def _folder(self, version: int) -> str:
        return f"{self.path}/generation_{version // self.compact_every:08d}/v{version:010d}"

    def _live_versions(self) -> list[int]:
        for generation_dir in reversed(
            files.glob(self.spark, f"{self.path}/generation_*")
        ):
            if markers := files.glob(self.spark, f"{generation_dir}/v*/_SUCCESS"):
                return [
                    int(re.search(r"v(\d+)/_SUCCESS$", marker)[1]) for marker in markers
                ]
        return []

    def _scan(self, versions: list[int]) -> DataFrame:
        versioned_schema = StructType(
            [*self.schema.fields, StructField(VERSION_COLUMN, LongType())]
        )
        return self.spark.read.schema(versioned_schema).parquet(
            *map(self._folder, versions)
        )

    def _current(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(
            F.struct(*df.columns), F.struct(*self.newest_by, VERSION_COLUMN)
        )
        return df.groupBy(*self.keys).agg(latest_row.alias("row")).select("row.*")
