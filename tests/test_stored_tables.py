import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from racketlab.plans import experiments_sql
from racketlab.plans.result_store import ResultStore, merge_results
from racketlab.sources.keyed_table import KeyedTable
from racketlab.sources.tables import read_table
from tests.awkward_tables import INVALID_JSON_OBJECTS
from tests.support import assert_same_rows, run_sql, write_part_file


def create_batch(spark, start: int):
    return spark.range(start, start + 3).select("id", F.lit(start).alias("value"))


def test_upserts_preserve_unmatched_keys_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), create_batch(spark, 0).schema, ["id"], compact_every=3
    )
    assert table.read().isEmpty()
    for start in range(5):
        table.upsert(create_batch(spark, start))
        assert sorted(map(tuple, table.read().collect())) == [
            (key, min(key, start)) for key in range(start + 3)
        ]


@pytest.mark.parametrize("compact_every", [1, 16])
def test_failed_upsert_leaves_previous_version_readable(spark, tmp_path, compact_every):
    table = KeyedTable(
        spark,
        str(tmp_path),
        create_batch(spark, 0).schema,
        ["id"],
        compact_every=compact_every,
    )
    table.upsert(create_batch(spark, 0))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(
            create_batch(spark, 1).withColumn(
                "value", F.expr("IF(id = 3, raise_error('stopped'), value)")
            )
        )
    assert_same_rows(table.read(), create_batch(spark, 0))
    table.upsert(create_batch(spark, 1))
    assert dict(table.read().collect()) == {0: 0, 1: 1, 2: 1, 3: 1}


def test_result_merge_is_order_independent_and_idempotent(
    spark, awkward_data, tmp_path
):
    store = ResultStore.at(spark, str(tmp_path))
    results = read_table(spark, awkward_data, "run_results")
    for condition in ("result_id >= 50", "result_id < 60", "result_id < 60"):
        store.merge(results.where(condition))
    assert_same_rows(
        store.current.read(), run_sql(experiments_sql.CURRENT_RESULTS, awkward_data)
    )
    assert_same_rows(
        store.quarantine.read(),
        results.where(
            F.isnull("doc") | F.col("doc").isin(*INVALID_JSON_OBJECTS)
        ).distinct(),
    )


@pytest.mark.parametrize(
    "direction", [1, -1], ids=["rising ids", "lower ids delivered late"]
)
def test_restart_merges_only_new_results(spark, awkward_data, tmp_path, direction):
    results = pq.read_table(f"{awkward_data}/run_results.parquet")
    source_dir = tmp_path / "saves"
    store_dir = tmp_path / "store"
    for batch_filter in (pc.field("result_id") < 40, pc.field("result_id") >= 40)[
        ::direction
    ]:
        write_part_file(source_dir, results.filter(batch_filter))
        merge_results(spark, str(source_dir), str(store_dir))
    current = merge_results(spark, str(source_dir), str(store_dir))
    assert len(list(store_dir.glob("current/*/v*"))) == 6
    assert_same_rows(current, run_sql(experiments_sql.CURRENT_RESULTS, awkward_data))
