"""Streaming table sinks, with exactly-once output across restarts that use the same output directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from racketlab.runtime import settings
from racketlab.sources import files
from racketlab.sources.keyed_table import KeyedTable
from racketlab.sources.tables import create_small_dataframe

# Unbounded state must stay off the JVM heap. These defaults apply only where the session has no explicit setting.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_to_table(
    stream: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> DataFrame:
    """Append the stream to ``<output_dir>/table`` and return that table."""
    path = f"{output_dir}/table"
    _run_streaming_query(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", path),
        output_dir,
        trigger_interval,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def append_by_batch(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    schema: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Like ``append_to_table``, but apply a batch-only ``transform`` whose output matches ``schema``.

    Each micro-batch overwrites its own ``batch_no`` partition, so retries are idempotent.
    """
    path = f"{output_dir}/table"

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        transform(batch_df).write.mode("overwrite").parquet(
            f"{path}/batch_no={batch_no}"
        )

    spark = stream.sparkSession
    _run_streaming_query(
        spark,
        stream.writeStream.foreachBatch(write_batch),
        output_dir,
        trigger_interval,
    )
    if not files.exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path).drop("batch_no")


def upsert_into_table(
    stream: DataFrame,
    keys: list[str],
    output_dir: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Upsert a streaming aggregation into ``<output_dir>/table`` by ``keys`` and return that table."""
    table = KeyedTable(stream.sparkSession, f"{output_dir}/table", stream.schema, keys)
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    _run_streaming_query(stream.sparkSession, writer, output_dir, trigger_interval)
    return table.read()


def _run_streaming_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    trigger_interval: str | None,
) -> None:
    """Process all available data and stop or, given a trigger interval such as '1 minute', run until stopped."""
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with settings(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in ROCKSDB_STATE_STORE_CONFIG.items()
        },
    ):
        query = writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
