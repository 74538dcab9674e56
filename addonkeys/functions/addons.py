"""Column expressions that derive an add-on's state from its guid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, substr

# When a guid is reused, the original add-on's guid becomes this prefix plus the new add-on's id.
TOMBSTONE_PREFIX = "guid-reused-by-pk-"


def is_tombstone() -> Column:
    """Return whether the row's guid was reused by another add-on, or null if the guid is null."""
    return col("guid").startswith(TOMBSTONE_PREFIX)


def is_live() -> Column:
    """Return whether the row has a guid and is not a tombstone. The result is never null."""
    return col("guid").isNotNull() & ~is_tombstone()


def tombstone_pointer() -> Column:
    """Extract the part of the guid that follows the tombstone prefix."""
    return substr("guid", lit(len(TOMBSTONE_PREFIX) + 1))
