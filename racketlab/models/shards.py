"""Sharded training data for the regression models, whose Newton iterations scan it repeatedly."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from racketlab.functions.arrow import from_vectors, coalesce_batches, to_numpy
from racketlab.runtime import ship_package
from racketlab.schema import CLASSES, LABEL_COLUMN

MAX_SHARD_ROWS = 262_144
MIN_SHARD_ROWS = 250
MIN_SHARDS = 8
SIZE_ESTIMATE_BATCH_BYTES = 2 << 20

# Maximum number of partial results merged in any step of the tree aggregation, including the final one.
FAN_IN = 32

PARTIAL_AGGREGATE_SCHEMA = StructType(
    [
        StructField("source", LongType()),
        StructField("name", StringType()),
        StructField("shape", ArrayType(LongType())),
        StructField("values", ArrayType(DoubleType())),
    ]
)


class Shard(NamedTuple):
    """A batch of rows from one partition, sorted by id."""

    number: int
    ids: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    x: np.ndarray


@dataclass(frozen=True)
class ShardedDataset:
    """Labelled swings hash-partitioned into balanced shards of bounded size, one per partition.

    Hashing on ``swing_id`` avoids skew from players with many swings, and makes the shards independent of the
    input partitioning and the cluster. A shard lost to an executor failure is therefore recomputed identically.
    The shards are cached; use the dataset as a context manager to unpersist them. ``counts`` holds the row count
    per fold and class, and ``fingerprint`` is a hash of the row contents.
    """

    frame: DataFrame
    n_shards: int
    counts: np.ndarray
    fingerprint: str

    @classmethod
    def pack(
        cls,
        swings: DataFrame,
        features: Column,
        n_folds: int = 1,
        min_rows: int = MIN_SHARD_ROWS,
    ) -> Self:
        """Partition the ``features`` arrays into shards. Multiple folds require a ``fold_no`` column."""
        ship_package(swings.sparkSession)
        fold_no = F.col("fold_no") if n_folds > 1 else F.lit(0)
        training_df = swings.select(
            "swing_id", LABEL_COLUMN, fold_no.alias("fold_no"), features.alias("x")
        )
        counts = np.zeros((n_folds, len(CLASSES)), np.int64)
        fingerprint = 0
        stats_df = training_df.groupBy("fold_no", LABEL_COLUMN).agg(
            F.count("*"), F.bit_xor(F.xxhash64(*training_df.columns))
        )
        for fold, label, count, digest in stats_df.collect():
            counts[fold, label] = count
            fingerprint ^= digest
        n_rows = int(counts.sum())
        if n_rows == 0:
            raise ValueError("there are no labelled swings to train on")
        n_shards = choose_shard_count(n_rows, min_rows)
        sharded_df = training_df.withColumn(
            "shard_no", F.pmod(F.xxhash64("swing_id"), F.lit(n_shards)).cast("int")
        )
        sharded_df = sharded_df.repartitionById(
            n_shards, "shard_no"
        ).sortWithinPartitions("swing_id")
        return cls(
            sharded_df.persist(), n_shards, counts, f"{fingerprint % 2**64:016x}"
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.frame.unpersist()

    @property
    def n_rows(self) -> int:
        return int(self.counts.sum())

    @property
    def folds(self) -> range:
        return range(len(self.counts))

    def total(
        self, aggregate_fn: Callable[[Shard], Mapping[str, np.ndarray]]
    ) -> dict[str, np.ndarray]:
        """Sum each named array over all rows. Array sizes must depend on the model, not on the row count.

        ``aggregate_fn`` receives a shard in batches of a few megabytes, so task memory does not grow with shard size.
        """

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sums = {}
            for batch in coalesce_batches(batches, SIZE_ESTIMATE_BATCH_BYTES):
                *fields, shard_no = batch.columns
                shard = Shard(shard_no[0].as_py(), *map(to_numpy, fields))
                partial_sums |= {
                    name: partial_sums.get(name, 0) + array
                    for name, array in aggregate_fn(shard).items()
                }
            if not partial_sums:
                return
            columns = [
                [shard.number] * len(partial_sums),
                list(partial_sums),
                pa.array(
                    [array.shape for array in partial_sums.values()],
                    pa.list_(pa.int64()),
                ),
                from_vectors(
                    [
                        np.ravel(array).astype(np.float64)
                        for array in partial_sums.values()
                    ]
                ),
            ]
            yield pa.record_batch(columns, names=PARTIAL_AGGREGATE_SCHEMA.names)

        partials_df = self.frame.mapInArrow(
            aggregate_partition, PARTIAL_AGGREGATE_SCHEMA
        )
        n_sources = self.n_shards
        while n_sources > FAN_IN:
            vector_sum = vector_to_array(
                Summarizer.sum(array_to_vector(F.col("values")))
            ).alias("values")
            partials_df = partials_df.groupBy(
                F.expr(f"source DIV {FAN_IN}").alias("source"), "name", "shape"
            ).agg(vector_sum)
            n_sources = math.ceil(n_sources / FAN_IN)

        totals = defaultdict(float)
        for _, name, shape, values in zip(*partials_df.toArrow().columns, strict=True):
            totals[name.as_py()] += to_numpy(values.values).reshape(shape.as_py())
        return dict(totals)


def choose_shard_count(n_rows: int, min_rows: int = MIN_SHARD_ROWS) -> int:
    """Return a shard count that bounds shard size. Small inputs are split too, unless the shards would be tiny."""
    return max(
        math.ceil(n_rows / MAX_SHARD_ROWS), min(MIN_SHARDS, n_rows // min_rows), 1
    )
