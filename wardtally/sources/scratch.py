"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from wardtally.sources.files import join, resolve_hadoop_path

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
WORK_DIR_ENV_VAR = "WARDTALLY_WORK_DIR"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of threads writing scratch data and the original shuffle cleanup setting.
_active_writers: dict[SparkSession, tuple[int, str]] = {}
_active_writers_lock = Lock()

Materializer = Callable[[DataFrame, str], DataFrame]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path accessible to all executors.

    On a cluster, a shared checkpoint directory is required. In local mode, this falls back to the
    `WARDTALLY_WORK_DIR` environment variable and then to the warehouse directory.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        base_dir = os.environ.get(WORK_DIR_ENV_VAR) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return join(base_dir, f"wardtally-{sc.applicationId}", f"{purpose}-{uuid4().hex}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a new scratch directory and read them back. The directory is deleted when Spark exits.

    This computes the DataFrame once and truncates its lineage. Unlike a cache, it survives executor loss. Use it
    for data that a returned DataFrame depends on, and use `workspace` for intermediate results.
    """
    materialized_df, fs, scratch_path = _write_to_scratch_dir(rows, purpose)
    fs.deleteOnExit(scratch_path)
    return materialized_df


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block, then delete the scratch directory."""
    materialized_df, fs, scratch_path = _write_to_scratch_dir(rows, purpose)
    try:
        yield materialized_df
    finally:
        fs.delete(scratch_path, True)


@contextmanager
def workspace() -> Iterator[Materializer]:
    """Yield a function like `materialize` whose scratch directories are all deleted when the block exits."""
    with ExitStack() as stack:
        yield lambda rows, purpose: stack.enter_context(materialized(rows, purpose))


def _write_to_scratch_dir(
    rows: DataFrame, purpose: str
) -> tuple[DataFrame, JavaObject, JavaObject]:
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    with _shuffle_cleanup_enabled(spark):
        rows.write.mode("errorifexists").parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path), *resolve_hadoop_path(
        spark, path
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files.

    Shuffle files are never reused after the write, so they need not wait for garbage collection. The setting is
    session-wide, so the first concurrent writer enables it and the last one restores the original value.
    """
    with _active_writers_lock:
        writer_count, original_value = _active_writers.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _active_writers[spark] = writer_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _active_writers_lock:
            writer_count, original_value = _active_writers.pop(spark)
            if writer_count > 1:
                _active_writers[spark] = writer_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
