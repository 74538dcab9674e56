"""Stored snapshots of the full catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from addonkeys.sinks.stored import StoredTable
from addonkeys.sources.catalog import CATALOG_TABLES, Catalog


def write_snapshot(catalog: Catalog, folder: str) -> Catalog:
    """Copy the four tables unchanged, publish the copy as the current snapshot, and return it.

    The snapshot pointer is updated atomically after all four are written, so readers never mix snapshots.
    """
    spark = catalog.addons.sparkSession
    name = f"tables-{uuid.uuid4().hex}"
    for table in CATALOG_TABLES:
        catalog.table(table).write.parquet(f"{folder}/{name}/{table}.parquet")
    _snapshot_pointer_table(spark, folder).replace(
        spark.range(1, numPartitions=1).select(lit(name).alias("name"))
    )
    return Catalog.from_parquet(spark, f"{folder}/{name}")


def read_snapshot(spark: SparkSession, folder: str) -> Catalog:
    """Read the latest snapshot in ``folder``."""
    pointer = _snapshot_pointer_table(spark, folder).read().first()
    if pointer is None:
        raise FileNotFoundError(f"There is no catalog snapshot in {folder}.")
    return Catalog.from_parquet(spark, f"{folder}/{pointer.name}")


def _snapshot_pointer_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/current", "name string")
