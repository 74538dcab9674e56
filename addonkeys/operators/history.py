"""Catalog history: applying the change feed and tracking its effects over time.

``changes`` has columns ``change_id, addon_id, op, guid, slug, changed_at``. An add-on's changes apply in
order of ``changed_at``, then ``change_id``. A ``delete`` op removes the add-on; any other op upserts
its guid and slug. Each change therefore carries the complete *state* of its add-on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros

from addonkeys.functions.times import AFTER_ALL, BEFORE_ALL
from addonkeys.operators.matching import (
    JOIN_KEY,
    addon_names,
    key_by_declared_kind,
    live,
)
from addonkeys.runtime.frames import union_all
from addonkeys.runtime.ordered import with_running_columns

STATE_SCHEMA = "id bigint, guid string, slug string, deleted boolean, change_id bigint, changed_at timestamp"


def initial_states(addons: DataFrame) -> DataFrame:
    """Convert add-ons to initial state rows that sort before every change."""
    return addons.selectExpr(
        "id",
        "guid",
        "slug",
        "false AS deleted",
        "bigint(NULL) AS change_id",
        "timestamp(NULL) AS changed_at",
    )


def changed_states(changes: DataFrame) -> DataFrame:
    """Convert each change to the resulting add-on state."""
    return changes.selectExpr(
        "addon_id AS id",
        "IF(op = 'delete', NULL, guid) AS guid",
        "IF(op = 'delete', NULL, slug) AS slug",
        "op = 'delete' AS deleted",
        "change_id",
        "changed_at",
    )


def latest_states(states: DataFrame, by: Sequence[str] = ("id",)) -> DataFrame:
    """Return the latest state per ``by`` group (per add-on by default), regardless of row order or duplicates."""
    latest = F.max(struct("changed_at", "change_id", "deleted", "guid", "slug"))
    return (
        states.groupBy(*by)
        .agg(latest.alias("last"))
        .select("id", "last.*")
        .select(*states.columns)
    )


def apply_changes(addons: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all changes and return ``id, guid, slug`` for the add-ons that exist afterwards."""
    states = latest_states(initial_states(addons).union(changed_states(changes)))
    return states.filter("NOT deleted").select("id", "guid", "slug")


def name_periods(addons: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of add-on names as ``id, period_no, guid, slug, valid_from, valid_to``.

    A period lasts as long as the add-on exists with the same guid and slug. ``valid_from`` is inclusive,
    ``valid_to`` is exclusive, and null means unbounded. If an add-on has several changes at the same
    timestamp, only the last applies.
    """
    updates = changed_states(changes)
    changed_ids = updates.select("id").distinct()
    states = union_all(
        initial_states(addons.join(changed_ids, "id", "left_semi")),
        latest_states(updates, ["id", "changed_at"]),
        # Each period is emitted by the state that ends it, so append a tombstone to emit the last one.
        changed_ids.withColumn("deleted", lit(True)),
    )
    order_by = [col("deleted") & col("changed_at").isNull(), "changed_at"]
    tracked_cols = struct("deleted", "guid", "slug")
    states_with_previous = with_running_columns(
        states, ["id"], order_by, previous={"before": tracked_cols}, like=updates
    )
    period_start_flag = (~col("deleted")).cast("int")
    transitions = with_running_columns(
        states_with_previous.filter(~tracked_cols.eqNullSafe(col("before"))).drop(
            "before"
        ),
        ["id"],
        order_by,
        totals={"n_opened": period_start_flag},
        previous={"period": struct("deleted", "guid", "slug", "changed_at")},
        like=updates,
    )
    periods = transitions.filter("NOT period.deleted").select(
        "id",
        (col("n_opened") - period_start_flag).alias("period_no"),
        "period.guid",
        "period.slug",
        col("period.changed_at").alias("valid_from"),
        col("changed_at").alias("valid_to"),
    )
    unchanged_addons = addons.join(changed_ids, "id", "left_anti")
    return union_all(
        periods, unchanged_addons.selectExpr("id", "1L AS period_no", "guid", "slug")
    )


def with_interval(periods: DataFrame) -> DataFrame:
    """Add non-null ``since, until`` bounds, in epoch microseconds, to the output of :func:`name_periods`."""
    return periods.withColumns(
        {
            "since": coalesce(unix_micros("valid_from"), lit(BEFORE_ALL)),
            "until": coalesce(unix_micros("valid_to"), lit(AFTER_ALL)),
        }
    )


def resolution_drift(
    lines: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Find identifiers whose smallest live match for their declared kind differs between two add-on snapshots.

    Returns ``input_kind, identifier, id_before, id_after, drift``, where ``drift`` is ``gained``,
    ``lost`` or ``moved``.
    """
    snapshots = union_all(
        before.selectExpr("*", "id AS id_before"),
        after.selectExpr("*", "id AS id_after"),
    )
    drifted_keys = (
        addon_names(live(snapshots))
        .groupBy(*JOIN_KEY)
        .agg(F.min("id_before").alias("id_before"), F.min("id_after").alias("id_after"))
        .filter("id_before IS DISTINCT FROM id_after")
    )
    identifiers = key_by_declared_kind(lines).select("identifier", *JOIN_KEY).distinct()
    return identifiers.join(drifted_keys, list(JOIN_KEY)).selectExpr(
        "kind AS input_kind",
        "identifier",
        "id_before",
        "id_after",
        "CASE WHEN id_before IS NULL THEN 'gained' WHEN id_after IS NULL THEN 'lost' ELSE 'moved' END AS drift",
    )
