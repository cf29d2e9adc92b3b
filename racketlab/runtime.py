"""Spark session utilities: shared scratch directories, checkpointing and concurrent actions."""

import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

T = TypeVar("T")

PACKAGE_ARCHIVE = "racketlab.zip"
_ship_package_lock = threading.Lock()
_config_lock = threading.Lock()
# Maps (session, config key) to the original value, followed by the override from each active ``settings`` context.
_config_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="racketlab-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage, for jobs run without an output directory."""
    return f"{get_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialise(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to a reliable checkpoint, so that its rows and partitioning stay fixed."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


class RollingCheckpoint:
    """Keeps only the latest checkpoint of an iterative job, since Spark does not delete stale checkpoints."""

    def __init__(self) -> None:
        self._latest: DataFrame | None = None

    def store(self, frame: DataFrame) -> DataFrame:
        """Checkpoint ``frame`` with ``materialise``, invalidating the DataFrame returned by the previous call."""
        checkpointed_df = materialise(frame)
        self.close()
        self._latest = checkpointed_df
        return checkpointed_df

    def close(self) -> None:
        stale_df, self._latest = self._latest, None
        if stale_df is not None:
            spark = stale_df.sparkSession
            path = (
                stale_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
            )
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def parallelism(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, raised if necessary to use every core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_for_compute(frame: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition small but compute-heavy data into a fixed partition count, so AQE does not coalesce it."""
    return frame.repartition(parallelism(frame.sparkSession), *keys)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Keep ``frame`` cached for the duration of the block."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config for the duration of the block.

    Contexts in different threads may overlap: the most recently entered active context takes precedence, and the
    last one to exit restores the original value.
    """
    token = object()
    with _config_lock:
        for name, value in values.items():
            previous_value = spark.conf.get(name, None)
            spark.conf.set(name, value)
            _config_overrides.setdefault((spark, name), {None: previous_value})[
                token
            ] = value
    try:
        yield
    finally:
        with _config_lock:
            for name in values:
                overrides = _config_overrides[spark, name]
                del overrides[token]
                *earlier_values, value = overrides.values()
                if not earlier_values:
                    del _config_overrides[spark, name]
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 6
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(
                cancel_futures=True
            )  # Cancel pending actions after an error or interrupt.


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, whether or not it is installed on the executors."""
    with _ship_package_lock:
        if any(name.endswith(PACKAGE_ARCHIVE) for name in spark.sparkContext.listFiles):
            return
        package_dir = Path(__file__).parent
        if not package_dir.is_dir():
            return  # Loaded from an archive, which --py-files has already distributed.
        # Spark serves the archive to each new executor, so it must exist for the lifetime of the application.
        archive_path = Path(SparkFiles.getRootDirectory(), "staged", PACKAGE_ARCHIVE)
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        spark.sparkContext.addPyFile(str(archive_path))
