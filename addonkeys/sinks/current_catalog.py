"""A catalog replica for conversions to run against, kept up to date from the change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addonkeys.operators.owner_history import (
    ROLE_SCHEMA,
    changed_roles,
    initial_roles,
    latest_roles,
)
from addonkeys.sinks.addon_copy import AddonReplica
from addonkeys.sinks.stored import StoredTable
from addonkeys.sources.catalog import Catalog


class CatalogReplica:
    """Replicas of the add-on and ownership tables, stored in ``folder``.

    Merges are idempotent and order-independent, so a job interrupted at any point can be
    completed by rerunning it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._addons = AddonReplica(spark, folder)
        self._roles = StoredTable(
            spark,
            f"{folder}/addons_users",
            ROLE_SCHEMA,
            latest_roles,
            key=["id", "user_id"],
        )

    def load(self, source: Catalog) -> None:
        """Load an initial snapshot of each table that does not exist yet."""
        self._addons.load(source.addons)
        if not self._roles.exists():
            self._roles.replace(initial_roles(source.ownership))

    def merge(self, addon_changes: DataFrame, ownership_changes: DataFrame) -> None:
        """Merge both change feeds, writing only the changes."""
        self._check_loaded()
        self._addons.merge(addon_changes)
        self._roles.add(changed_roles(ownership_changes))

    def compact(self) -> None:
        """Rewrite both tables with all changes applied, so that conversions read them with plain scans."""
        self._addons.compact()
        self._roles.compact()

    def open(self, releases: Catalog | None = None) -> Catalog:
        """Return the current catalog. Versions and files have no change feed and come from ``releases`` if needed."""
        self._check_loaded()
        replicas = {
            "addons": self._addons.current(),
            "addons_users": self._roles.read()
            .filter("owns")
            .withColumnRenamed("id", "addon_id"),
        }
        return Catalog(
            lambda name: (
                releases.table(name)
                if releases and name not in replicas
                else replicas[name]
            )
        )

    def _check_loaded(self) -> None:
        if not self._roles.exists():
            raise FileNotFoundError(f"No catalog has been loaded into {self.folder}.")
