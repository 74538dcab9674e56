"""The add-on catalog: four tables from any source that Spark can read."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from addonkeys.sources.tables import COLUMNS, read_table

CATALOG_TABLES = ("addons", "addons_users", "addon_versions", "version_files")


class Catalog:
    """Add-ons with their owners, versions and files.

    ``loader`` takes the name of one of the :data:`CATALOG_TABLES` and returns it as a DataFrame.
    Tables are loaded lazily, so a job never opens a table that it does not use. Tombstones and
    other dirty rows are not filtered out, because each operator has its own rule for them.
    """

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._load = loader

    @classmethod
    def of(cls, **tables: DataFrame) -> Catalog:
        """Create a catalog from DataFrames keyed by table name."""
        return cls(tables.__getitem__)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Catalog:
        """Create a catalog from the Parquet tables in ``data_dir``."""
        return cls(partial(read_table, spark, data_dir))

    @classmethod
    def from_database(cls, spark: SparkSession, database: str) -> Catalog:
        """Create a catalog from the tables or views in a database available to the session."""
        return cls(lambda name: spark.table(f"{database}.{name}"))

    def table(self, name: str) -> DataFrame:
        """Return a table with only its declared columns, cast to their declared types."""
        columns = COLUMNS[name].items()
        return self._load(name).selectExpr(
            *[f"CAST({c} AS {data_type}) AS {c}" for c, data_type in columns]
        )

    @cached_property
    def addons(self) -> DataFrame:
        """``id, guid, slug``: one row per add-on."""
        return self.table("addons")

    @cached_property
    def ownership(self) -> DataFrame:
        """``id, user_id, position``: the owners of add-on ``id``; position 0 is the primary owner."""
        return self.table("addons_users").withColumnRenamed("addon_id", "id")

    @cached_property
    def versions(self) -> DataFrame:
        """``version_id, id``: one row per version of add-on ``id``."""
        return self.table("addon_versions").toDF("version_id", "id")

    @cached_property
    def files(self) -> DataFrame:
        """``version_id, is_webextension``: one row per file of a version."""
        return self.table("version_files")
