"""Persisted tables of each model's latest result, maintained by batch upsert or per-model partition overwrite."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racketlab.operators import results
from racketlab.runtime import run_concurrently, materialise, scratch_dir
from racketlab.schema import MODELS, RUN_KEY
from racketlab.sources.keyed_table import KeyedTable
from racketlab.sources.partitioned_table import PartitionedTable
from racketlab.sources.tables import read_with_schema, table_path


@dataclass(frozen=True)
class ResultStore:
    """Store for each model's latest valid result, with a deduplicated quarantine of unparseable records.

    Merging is commutative and idempotent, so batches can arrive in any order and be replayed safely.
    """

    current: KeyedTable
    quarantine: KeyedTable

    @classmethod
    def at(cls, spark: SparkSession, store_dir: str) -> Self:
        raw_results = read_with_schema(spark, "run_results")
        result_schema = results.flat_results(results.parsed(raw_results)).schema
        return cls(
            KeyedTable(
                spark,
                f"{store_dir}/current",
                result_schema,
                RUN_KEY,
                newest_by=results.SAVE_ORDER,
            ),
            KeyedTable(
                spark, f"{store_dir}/quarantine", raw_results.schema, ["result_id"]
            ),
        )

    def merge(self, raw_results: DataFrame) -> None:
        parsed = results.parsed(raw_results)
        upserts = [
            lambda: self.current.upsert(results.flat_results(parsed)),
            lambda: self.quarantine.upsert(parsed.where("result IS NULL")),
        ]
        run_concurrently(raw_results.sparkSession, upserts)


def merge_results(
    spark: SparkSession, source: str, store_dir: str, n_batches: int = 3
) -> DataFrame:
    """Upsert unprocessed results into the store, batched in arrival order, and return the current table.

    The IDs of each completed batch are checkpointed. A restart skips only those IDs, so a late-arriving result is
    still merged even if a higher ID has already been processed.
    """
    store = ResultStore.at(spark, store_dir)
    raw_results = read_with_schema(spark, "run_results", source)
    merged_ids = KeyedTable(
        spark,
        f"{store_dir}/merged_ids",
        raw_results.select("result_id").schema,
        ["result_id"],
    )
    raw_results = materialise(
        raw_results.join(merged_ids.read(), "result_id", "left_anti")
    )

    quantiles = [batch_no / n_batches for batch_no in range(1, n_batches + 1)]
    boundaries = raw_results.select(
        F.percentile_approx("result_id", quantiles), F.max("result_id")
    ).first()
    if boundaries[1] is not None:
        for last_id in sorted({*boundaries[0][:-1], boundaries[1]}):
            batch = raw_results.where(F.col("result_id") <= last_id)
            store.merge(batch)
            merged_ids.upsert(batch)
            raw_results = raw_results.where(F.col("result_id") > last_id)
    return store.current.read()


def model_results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all run results into a new store in three batches and return each model's latest result."""
    return merge_results(
        spark, table_path(data_dir, "run_results"), scratch_dir(spark, "results")
    )


def refresh_results(
    spark: SparkSession, source: str, table_dir: str, models: Sequence[str] = MODELS
) -> PartitionedTable:
    """Overwrite the partition of each model in ``models`` with its latest result from every experiment.

    Other partitions are left unchanged. If a requested model has no valid result, its partition is cleared.
    """
    raw_results = read_with_schema(spark, "run_results", source).where(
        F.col("model").isin(*models)
    )
    latest_results = materialise(results.current_results(raw_results))
    table = PartitionedTable(
        spark, table_dir, latest_results.schema.toNullable().toDDL(), "model"
    )
    table.replace(latest_results)
    for model in set(models) - {
        row.model for row in latest_results.select("model").distinct().collect()
    }:
        table.withdraw(model)
    return table


def model_track_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[str] = MODELS,
) -> DataFrame:
    """Refresh each model's results partition and summarise its scores and timings across all experiments."""
    table_dir = f"{output_dir or scratch_dir(spark, 'results')}/model_results"
    table = refresh_results(
        spark, table_path(data_dir, "run_results"), table_dir, models
    )
    return results.track_records(table.read(*models))
