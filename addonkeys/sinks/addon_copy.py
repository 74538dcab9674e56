"""A replica of the add-on table, kept up to date from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addonkeys.operators.history import (
    STATE_SCHEMA,
    changed_states,
    initial_states,
    latest_states,
)
from addonkeys.sinks.stored import StoredTable


class AddonReplica:
    """A replica of the add-on table, stored in ``folder``.

    Each row records the change that produced it, and deleted add-ons are kept as tombstones. Merges
    are therefore idempotent and order-independent: an older change never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._table = StoredTable(
            spark, f"{folder}/addons", STATE_SCHEMA, latest_states, key=["id"]
        )

    def load(self, addons: DataFrame) -> None:
        """Initialize the replica from ``addons``, unless it already exists."""
        if not self._table.exists():
            self._table.replace(initial_states(addons))

    def merge(self, changes: DataFrame) -> None:
        """Merge inserts, updates and deletes in one commit."""
        self._table.add(changed_states(changes))

    def compact(self) -> None:
        """Rewrite the replica with all changes applied, so that reading it is a plain scan."""
        self._table.compact()

    def states(self) -> DataFrame:
        """Return ``id, guid, slug, deleted, change_id, changed_at`` for all add-ons, including deleted ones."""
        return self._table.read()

    def current(self) -> DataFrame:
        """Return ``id, guid, slug, last_change_id`` for the add-ons that are not deleted."""
        return (
            self.states()
            .filter("NOT deleted")
            .selectExpr("id", "guid", "slug", "change_id AS last_change_id")
        )
