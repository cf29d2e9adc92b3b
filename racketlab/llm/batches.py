"""Helpers for running NumPy and text libraries on Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from racketlab.runtime import ship_package

PYTHON_ROWS_PER_CHUNK = 256
ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the workers and cap the Arrow batch size for long texts, unless already configured."""
    ship_package(spark)
    spark.conf.set(ARROW_BATCH_BYTES_CONF[0], spark.conf.get(*ARROW_BATCH_BYTES_CONF))


def map_batches(
    func: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF."""
    prepare_workers(SparkSession.active())

    @F.arrow_udf(result_type)
    def process_batch(*batch: pa.Array) -> pa.Array:
        result = func(*batch)
        pa.default_memory_pool().release_unused()  # Reused workers would otherwise retain their peak memory.
        return result

    # The UDF is deterministic, but marking it otherwise stops Spark re-evaluating it for each filter on its result.
    return process_batch.asNondeterministic()(*columns)


def map_rows(func: Callable, result_type: str, column: Column) -> Column:
    """Apply ``func`` to each value, materialising only a small chunk of values as Python objects at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(batch: pa.Array) -> pa.Array:
        slices = (
            batch.slice(start, PYTHON_ROWS_PER_CHUNK)
            for start in range(0, len(batch), PYTHON_ROWS_PER_CHUNK)
        )
        results = [
            pa.array([func(value) for value in values.to_pylist()], arrow_type)
            for values in slices
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return map_batches(process_batch, result_type, column)


def parts(values: pa.Array, chunk_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of texts or lists, about ``chunk_size`` bytes or elements each. No value is split."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    chunk_ids = np.cumsum(sizes.fill_null(0).to_numpy()) // chunk_size
    for start, stop in pairwise(find_run_boundaries(chunk_ids)):
        yield values[start:stop]


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    key_changed = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(keys[0])]])


def concatenate_lists(
    lists: pa.ListArray, boundaries: pa.Array | np.ndarray
) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``boundaries``."""
    return pa.ListArray.from_arrays(lists.offsets.take(boundaries), lists.values)


def map_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to key-sorted tables of many complete groups. It must yield the columns of each output batch.

    ``applyInArrow`` makes one call per group, which is slow for millions of small groups. The caller must bound the
    group size.
    """
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, keys):
            for columns in func(table):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        carryover = []
        if buffer is not None:
            last_group_start = find_run_boundaries(
                *(buffer[key].to_numpy() for key in keys)
            )[-2]
            carryover = buffer[last_group_start:].to_batches()
            if last_group_start:
                yield buffer[:last_group_start]
        buffer = pa.Table.from_batches([*carryover, batch])
    if buffer is not None:
        yield buffer
