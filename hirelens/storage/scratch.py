"""Materialise intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from hirelens.storage.files import Location, join

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_WAREHOUSE_DIR_KEY = "spark.sql.warehouse.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The directory this process wrote for each materialised DataFrame. Only these are ever deleted.
_scratch_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_dir_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to its warehouse directory.

    On a cluster, a warehouse on local disk raises an error because executors can't access it.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get(_WAREHOUSE_DIR_KEY)
    if warehouse_dir.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return warehouse_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory on shared storage that is deleted when the Spark application exits."""
    return Location(spark, get_scratch_root(spark)).make_temporary_folder(prefix)


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` into a reliable checkpoint, truncating its lineage."""
    spark = df.sparkSession
    with _scratch_dir_lock:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(create_scratch_dir(spark, "scratch"))
    checkpoint_df = df.checkpoint()
    _scratch_dirs[checkpoint_df] = (
        checkpoint_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    return checkpoint_df


def materialise_as_parquet(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet. Prefer this to :func:`materialise` for large or wide tables.

    It has slightly more startup overhead, but the result is compressed, supports column pruning
    and gives the planner size statistics.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "staged")
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(join(scratch_dir, "rows"))
    staged_df = spark.read.schema(df.schema).parquet(join(scratch_dir, "rows"))
    _scratch_dirs[staged_df] = scratch_dir
    return staged_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing results of :func:`materialise` or :func:`materialise_as_parquet`.

    These DataFrames, and any derived from them, can't be read afterwards. Other DataFrames are
    ignored.
    """
    for df in dfs:
        if scratch_dir := _scratch_dirs.pop(df, None):
            Location(df.sparkSession, scratch_dir).remove()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends, rather than at garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
