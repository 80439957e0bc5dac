"""Materialize intermediate tables in the cluster's shared directory.

A result that is read more than once, or that ends a loop iteration, is written as Parquet under
``spark.checkpoint.dir``. It then survives executor loss, its lineage is truncated, and the
optimizer has accurate size statistics when it chooses a join strategy.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from corater.sources import files
from corater.sources.sinks import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_dirs: dict[tuple[str, str], str] = {}
_scoped_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="corater-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory if unset, so iterative MLlib estimators can truncate lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` as Parquet and return the stored table.

    The table is retained until it is released, the enclosing ``short_lived_pins`` block exits, or
    the application ends.
    """
    path = new_materialization_path(rows.sparkSession)
    table = write_table(rows, path)
    _materialized_paths[table] = path
    return table


def materialize_in_batches(
    spark: SparkSession, num_batches: int, compute_batch: Callable[[int], DataFrame]
) -> DataFrame:
    """Materialize ``compute_batch(i)`` for each ``i`` in ``range(num_batches)`` as one table.

    Requires at least one batch. Each batch's intermediate tables and shuffle files are deleted
    before the next batch starts.
    """
    path = new_materialization_path(spark)
    for batch_idx in range(num_batches):
        with prompt_shuffle_cleanup(spark), short_lived_pins(spark):
            batch_df = compute_batch(batch_idx)
            batch_df.write.parquet(path, mode="append")
    return spark.read.schema(batch_df.schema).parquet(path)


def release_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by ``pin`` that are no longer needed; ignore other DataFrames."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            fs, hadoop_path = files.resolve_hadoop_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)


def new_materialization_path(spark: SparkSession) -> str:
    """Return a unique path with the same lifetime as a table materialized by ``pin``."""
    return f"{_scoped_dir.get() or _get_application_dir(spark)}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_pins(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in the block on exit, so streaming jobs do not leak them."""
    temp_dir = new_temp_path(spark, "pins")
    token = _scoped_dir.set(temp_dir)
    try:
        yield
    finally:
        _scoped_dir.reset(token)
        fs, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as it finishes."""
    # Only the caller that enabled the setting disables it, so concurrent threads can't leave it on.
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def _get_application_dir(spark: SparkSession) -> str:
    cache_key = (spark.sparkContext.applicationId, get_shared_dir(spark))
    if cache_key not in _application_dirs:
        app_dir = new_temp_path(spark, "pins")
        fs, hadoop_path = files.resolve_hadoop_path(spark, app_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_dirs[cache_key] = app_dir
    return _application_dirs[cache_key]
