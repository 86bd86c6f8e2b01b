"""Spark session setup and helpers for storing intermediate results in a shared directory."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillcards.sinks.filesystem import get_fs_and_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Split skewed join partitions even if that introduces an extra shuffle.
FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    FORCE_SKEW_JOIN_KEY: "true",
    # A daily run generates more classes than the default cache size of 100, and reuses many.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Let Spark delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site per column expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Paths written by `materialize_temp_table` in this process, keyed by the returned DataFrame.
_TEMP_TABLE_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the library defaults. The launcher or `overrides` sets the master."""
    config = {**SESSION_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("tillcards").config(map=config).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set in `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    removed when the process exits.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tillcards-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    spark.sparkContext.setCheckpointDir(temp_dir.name)
    return spark.sparkContext.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the checkpoint directory."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_checkpoint_dir(spark)}/tillcards/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_temp_table(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back, for use in iterative joins.

    A `materialize` checkpoint keeps Spark's size estimate, which every join multiplies. After a
    dozen iterations it has millions of digits and planning stalls. A table reports its actual size.
    """
    path = resolve_output_dir(rows.sparkSession)
    rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _TEMP_TABLE_PATHS[table] = path
    return table


def drop_temp_tables(*tables: DataFrame) -> None:
    """Delete the files of tables from `materialize_temp_table` that will not be read again.

    Other DataFrames are ignored, so this only deletes temporary data written by this process.
    """
    for table in tables:
        if path := _TEMP_TABLE_PATHS.pop(table, None):
            filesystem, hadoop_path = get_fs_and_path(table.sparkSession, path)
            filesystem.delete(hadoop_path, True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently to make use of idle cores.

    Errors are raised only after all actions finish, so none is still writing when a rerun starts.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
