"""Table schemas, and the batch and streaming readers that apply them."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from racketlab.schema import AXES, BUCKET_COLUMNS, SENSOR_COLUMNS
from racketlab.sources import files

SWING_TYPES = {
    "swing_id": "bigint",
    "player_id": "bigint",
    "test_date": "date",
    "testmode": "int",
    "teststage": "int",
    "swing_count": "int",
    **dict.fromkeys(SENSOR_COLUMNS, "double"),
    "gender": "int",
    **dict.fromkeys(BUCKET_COLUMNS, "string"),
    "handedness": "int",
    "hold_racket_handed": "int",
    "newvar1": "double",
    "newvar2": "int",
    "newvar3": "double",
    "newvar4": "string",
}

SCHEMAS = {
    "swings": ", ".join(f"{name} {dtype}" for name, dtype in SWING_TYPES.items()),
    "swing_lines": "file_id bigint, line_no bigint, line_text string",
    "imu_samples": (
        "player_id bigint, recording_id bigint, sample_no bigint, sampled_at timestamp, testmode int, "
        + ", ".join(f"{axis} int" for axis in AXES)
    ),
    "split_entries": "swing_id bigint, side string",
    "predictions": (
        "experiment_id bigint, model string, swing_id bigint, y_true int, proba array<double>, scored_at timestamp"
    ),
    "run_results": "result_id bigint, experiment_id bigint, model string, saved_at timestamp, doc string",
    "trials": (
        "experiment_id bigint, model string, trial_no bigint, trial_state string, score double, params string, "
        "started_at timestamp, completed_at timestamp"
    ),
    "grid_scores": "experiment_id bigint, c_value double, fold_no bigint, score double, fit_seconds double",
    "importances": "experiment_id bigint, model string, feature string, importance double",
    "coefficients": "experiment_id bigint, class_name string, feature string, coefficient double",
    "feature_groups": "feature string, feature_group string",
}

STREAM_BYTES_PER_CORE = 128 << 20


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_with_schema(spark: SparkSession, table: str, *paths: str) -> DataFrame:
    """Read Parquet files or directories with the schema of ``table``. Return an empty DataFrame if given no paths."""
    if not paths:
        return create_small_dataframe(spark, [], SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(*paths)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_with_schema(spark, table, table_path(data_dir, table))


def read_stream_with_schema(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a Parquet file or landing directory as a stream with a bounded micro-batch size."""
    if files.is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"  # The file source accepts directories and globs, but not plain file paths.
    batch_bytes = STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from fitted parameters or scores. Using Arrow avoids a Python stage in every later action."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
