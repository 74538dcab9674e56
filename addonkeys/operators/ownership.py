"""Lookups between add-ons and their owners.

Every lookup starts from a set of add-ons or users. None self-joins the ownership table,
which would be quadratic in the number of add-ons per owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from addonkeys.runtime.sizes import prefilter_for_join
from addonkeys.runtime.skew import salted_lookup_join
from addonkeys.sources.catalog import Catalog

PRIMARY_POSITION = 0


def deduplicate_addons(owned_addons: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``user_id``, keeping the smallest for deterministic results."""
    addon_columns = [name for name in owned_addons.columns if name != "user_id"]
    return owned_addons.groupBy(*addon_columns).agg(F.min("user_id").alias("user_id"))


def with_primary_owner(addons: DataFrame, catalog: Catalog) -> DataFrame:
    """Add each add-on's ``user_id``: its smallest primary owner, or null if it has none."""
    primary_owners = catalog.ownership.filter(col("position") == PRIMARY_POSITION).drop(
        "position"
    )
    return addons.join(
        deduplicate_addons(prefilter_for_join(primary_owners, addons, ["id"])),
        "id",
        "left",
    )


def get_ownership_by_addons(addons: DataFrame, catalog: Catalog) -> DataFrame:
    """Return all ownership rows (``id, user_id, position``) for the given add-ons, including duplicates."""
    return salted_lookup_join(
        catalog.ownership, addons.select("id"), ["id"], "left_semi"
    )


def involved_users(ownership: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values in the given ownership rows."""
    return ownership.select("user_id").distinct()


def get_ownership_by_users(users: DataFrame, catalog: Catalog) -> DataFrame:
    """Return all ownership rows (``id, user_id``) for the given users, regardless of position."""
    ownership = salted_lookup_join(
        catalog.ownership, users.select("user_id"), ["user_id"], "left_semi"
    )
    return ownership.select("id", "user_id")


def ownership_edges(catalog: Catalog, addons: DataFrame | None = None) -> DataFrame:
    """Return one row per distinct (add-on, owner) pair, with ``id, user_id`` and the columns of ``addons``.

    ``addons`` defaults to all ids in the catalog. Ownership rows for other add-ons are excluded.
    """
    addons = catalog.addons.select("id") if addons is None else addons
    # Deduplicate after the join to reuse its partitioning by add-on id.
    return salted_lookup_join(
        catalog.ownership.drop("position"), addons, ["id"], like=catalog.ownership
    ).distinct()
