import numpy as np
from pyspark.sql import functions as F

from racketlab.models.shards import ShardedDataset


def test_large_shard_is_aggregated_in_batches(spark):
    n_rows = 50_000
    swings = spark.range(n_rows).selectExpr("id AS swing_id", "int(id % 3) AS testmode")
    with ShardedDataset.pack(
        swings, F.array_repeat(F.lit(0.5), 30), min_rows=n_rows
    ) as shards:
        totals = shards.total(
            lambda batch: {
                "sum": batch.x.sum(axis=0),
                str(batch.ids[0]): np.array(len(batch.ids)),
            }
        )
    np.testing.assert_array_equal(totals.pop("sum"), np.full(30, n_rows / 2))
    assert (
        shards.n_shards == 1
        and sum(totals.values()) == n_rows
        and max(totals.values()) <= 10_000
    )
