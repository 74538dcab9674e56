"""Utilities for running this package's Python code on executors over Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_type

from addonkeys.runtime.files import get_fs_and_path, write_bytes
from addonkeys.runtime.scratch import new_scratch_path

Batches = Iterable[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, unless it was submitted as an archive via ``--py-files``."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}.zip"
    write_bytes(spark, path, buffer.getvalue())
    file_system, hadoop_path = get_fs_and_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing batches with the given ``schema``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def apply_text_udf(
    spark: SparkSession,
    factory: Callable[[], Callable[[bytes], object]],
    return_type: pa.DataType,
) -> Column:
    """Apply a function to :func:`text_bytes` as an Arrow UDF. Each task calls ``factory`` to create the function."""
    ship_package(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = factory()
        for texts in batches:
            yield pa.array([func(text.as_py()) for text in texts], return_type)

    return arrow_udf(apply, from_arrow_type(return_type))(text_bytes())


def make_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a record batch from the given columns."""
    return pa.record_batch(columns)


def values(table: pa.Table | pa.RecordBatch, column_name: str) -> np.ndarray:
    """Return a column as a NumPy array. The column must not contain nulls."""
    return table[column_name].to_numpy(zero_copy_only=False)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def rebatch_by_key(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that rows with the same key are never split across batches."""
    remainder = None
    for batch in batches:
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_group_start = run_bounds(*[values(combined, key) for key in keys])[-2]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        remainder = combined.slice(last_group_start)
    if remainder is not None:
        yield remainder
