"""One-time Python worker initialisation, run when a worker's first task imports this package."""

import gc
import importlib

from pyspark import TaskContext

# Arrow imports pandas on its first conversion, so every worker eventually loads all of these.
LONG_LIVED_MODULES = ("numpy", "pandas", "pyarrow.compute", "pyspark.sql.functions")


def freeze_worker_gc() -> None:
    """Exclude the imported libraries from garbage collection. This is a no-op outside a Spark task.

    Spark runs a full collection after every task of a reused worker. Traversing these libraries' objects takes
    about 100 ms, which is longer than most tasks of an iterative job, and never frees anything.
    """
    if TaskContext.get() is None:
        return
    for name in LONG_LIVED_MODULES:
        importlib.import_module(name)
    gc.freeze()
