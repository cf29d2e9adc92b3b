"""Staging tables on shared storage that truncate lineage and survive executor loss."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from racketlab.runtime import scratch_dir, settings, get_shared_root
from racketlab.sources import files

type Stage = Callable[[DataFrame], DataFrame]

STAGING_WRITE_CONFS = (
    # Shuffle files are not read again once the table is written, so free their disk space immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    # Optimize skewed joins even if that adds a shuffle to the next step.
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to a new table, which is retained because a lazily evaluated result will read it.

    Unlike a checkpoint, a table supports column pruning and has size statistics. Spark therefore broadcasts it only if
    it is small, and can otherwise apply skew join optimization.
    """
    return _materialize_to_parquet(df, scratch_dir(df.sparkSession, purpose))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function like ``staged`` that writes temporary tables, which are deleted when the context exits."""
    table_ids = itertools.count()
    with files.temporary_folder(spark, get_shared_root(spark), purpose) as temp_dir:
        yield lambda df: _materialize_to_parquet(df, f"{temp_dir}/{next(table_ids)}")


def without_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so an input that grows with the corpus is never broadcast and the plan stays stable."""
    return df.hint("merge")


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with settings(spark, dict.fromkeys(STAGING_WRITE_CONFS, "true")):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
