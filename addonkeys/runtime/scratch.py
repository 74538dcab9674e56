"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from addonkeys.runtime.files import get_fs_and_path

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="addonkeys-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/addonkeys/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using ``spark`` or the DataFrame's own session.

    This truncates lineage in a way that survives executor loss. Unlike ``checkpoint()``, a Parquet
    table also gives the optimizer accurate size statistics and supports column pruning. The table
    is deleted by :func:`release`, or when the application or the enclosing :func:`scratch_scope` ends.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    with _eager_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    cleanup_paths = _scope_paths.get()
    if cleanup_paths is None:
        fs, hadoop_path = get_fs_and_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    else:
        cleanup_paths.append(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        fs, hadoop_path = get_fs_and_path(df.sparkSession, _materialized_paths.pop(df))
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the tables that :func:`materialize` creates inside the block and delete them on exit."""
    cleanup_paths: list[str] = []
    token = _scope_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scope_paths.reset(token)
        for path in cleanup_paths:
            fs, hadoop_path = get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each query in the block finishes, instead of waiting for garbage collection."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)
