"""Apply the ownership change feed and detect ownership transfers.

``changes`` has ``change_id, addon_id, user_id, op, position, changed_at``. Changes to an (add-on, user)
pair are applied in ``changed_at, change_id`` order. A ``delete`` removes all rows for the pair; any other
op is an upsert that leaves exactly one. Each change therefore holds the pair's full state, called its *role*.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct, unix_micros

from addonkeys.functions.times import AFTER_ALL, BEFORE_ALL
from addonkeys.runtime.frames import union_all
from addonkeys.runtime.ordered import with_running_columns
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.skew import salted_lookup_join
from addonkeys.sources.catalog import Catalog

ROLE_SCHEMA = "id bigint, user_id bigint, position int, owns boolean, change_id bigint, changed_at timestamp"

_OWNERSHIP_KEY = ["id", "user_id"]


def initial_roles(ownership: DataFrame) -> DataFrame:
    """Convert the ownership snapshot to role records that precede all changes."""
    return ownership.selectExpr(
        *_OWNERSHIP_KEY,
        "position",
        "true AS owns",
        "bigint(NULL) AS change_id",
        "timestamp(NULL) AS changed_at",
    )


def changed_roles(changes: DataFrame) -> DataFrame:
    """Convert each change event to the resulting role record for its pair."""
    return changes.selectExpr(
        "addon_id AS id",
        "user_id",
        "position",
        "op != 'delete' AS owns",
        "change_id",
        "changed_at",
    )


def latest_roles(roles: DataFrame) -> DataFrame:
    """Return the latest record for each changed pair and all initial rows for unchanged pairs."""
    latest_change = F.max(struct("changed_at", "change_id", "owns", "position")).alias(
        "last"
    )
    changed = (
        roles.filter("change_id IS NOT NULL")
        .groupBy(*_OWNERSHIP_KEY)
        .agg(latest_change)
        .select(*_OWNERSHIP_KEY, "last.*")
    )
    unchanged = salted_lookup_join(
        roles.filter("change_id IS NULL"),
        changed.select(*_OWNERSHIP_KEY),
        _OWNERSHIP_KEY,
        "left_anti",
    )
    return unchanged.unionByName(changed)


def tenures(ownership: DataFrame, changes: DataFrame) -> DataFrame:
    """Return continuous ownership intervals as ``id, user_id, since, until``, in epoch microseconds."""
    changed_keys = changed_roles(changes).select(*_OWNERSHIP_KEY).distinct()
    pairs = ownership.select(*_OWNERSHIP_KEY)
    changed, unchanged = (
        salted_lookup_join(pairs, changed_keys, _OWNERSHIP_KEY, how)
        for how in ("left_semi", "left_anti")
    )
    # Each interval is emitted by its closing transition, so add a sentinel at AFTER_ALL to close open intervals.
    end_sentinels = changed_keys.withColumns({"at": lit(AFTER_ALL), "owns": lit(False)})
    transitions = _find_ownership_transitions(
        _build_ownership_states(changed, changes).unionByName(end_sentinels), changes
    )
    intervals = with_running_columns(
        transitions,
        _OWNERSHIP_KEY,
        ["at"],
        previous={"since": col("at")},
        like=changed_roles(changes),
    )
    return union_all(
        intervals.filter("NOT owns").selectExpr(
            *_OWNERSHIP_KEY, "since", "at AS until"
        ),
        unchanged.distinct().withColumns(
            {"since": lit(BEFORE_ALL), "until": lit(AFTER_ALL)}
        ),
    )


def find_ownership_transfers(catalog: Catalog, changes: DataFrame) -> DataFrame:
    """Return ``id, from_user_id, to_user_id, handed_over_at, n_acquired`` for add-ons that end up transferred.

    An add-on counts as transferred while it has owners but none of its original ones. The two users are
    its smallest original and final owner ids, and ``handed_over_at`` is when it last entered that state.
    ``n_acquired`` counts the transferred add-ons of which ``to_user_id`` is a final owner.
    """
    changed_addons = catalog.addons.select("id").join(
        changed_roles(changes).select("id").distinct(), "id", "left_semi"
    )
    original_owners = salted_lookup_join(
        catalog.ownership, changed_addons, ["id"], "left_semi"
    ).select(*_OWNERSHIP_KEY)
    transitions = materialize(
        _find_ownership_transitions(
            _build_ownership_states(original_owners, changes), changes
        ).withColumn("step", expr("IF(owns, 1, -1)"))
    )

    owner_count_deltas = transitions.groupBy("id", "at").agg(
        F.sum("step").alias("all_step"),
        expr("sum(step * is_original) AS original_step"),
        expr("min(IF(is_original = 1, user_id, NULL)) AS original"),
    )
    running_totals = {"n_owners": col("all_step"), "n_original": col("original_step")}
    is_transferred = "n_owners > 0 AND n_original = 0"
    was_transferred = "n_owners > all_step AND n_original = original_step"
    transferred_addons = (
        with_running_columns(
            owner_count_deltas, ["id"], ["at"], running_totals, like=transitions
        )
        .groupBy("id")
        .agg(
            F.min("original").alias("from_user_id"),
            expr(
                f"max(IF({is_transferred} AND NOT ({was_transferred}), at, NULL)) AS since"
            ),
            expr(f"max_by({is_transferred}, at) AS stays_new"),
        )
        .filter("stays_new AND from_user_id IS NOT NULL")
    )
    final_owners = (
        transitions.groupBy(*_OWNERSHIP_KEY)
        .agg(F.sum("step").alias("held"))
        .filter("held = 1")
    )
    acquisitions = materialize(
        salted_lookup_join(final_owners, transferred_addons, ["id"], like=transitions)
    )
    acquisition_counts = (
        acquisitions.groupBy("user_id").count().toDF("to_user_id", "n_acquired")
    )
    transfers = acquisitions.groupBy("id", "from_user_id", "since").agg(
        F.min("user_id").alias("to_user_id")
    )
    return salted_lookup_join(transfers, acquisition_counts, ["to_user_id"]).selectExpr(
        "id",
        "from_user_id",
        "to_user_id",
        "timestamp_micros(since) AS handed_over_at",
        "n_acquired",
    )


def _build_ownership_states(
    original_owners: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each pair's initial state and its final state per change timestamp as ``id, user_id, at, owns``."""
    grouped_changes = changed_roles(changes).groupBy(
        *_OWNERSHIP_KEY, unix_micros("changed_at").alias("at")
    )
    return union_all(
        grouped_changes.agg(max_by("owns", "change_id").alias("owns")),
        original_owners.distinct().withColumns(
            {"at": lit(BEFORE_ALL), "owns": lit(True)}
        ),
    )


def _find_ownership_transitions(states: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows where a user gains or loses ownership, with ``is_original`` as 1 or 0."""
    running_totals = {"is_original": (col("at") == BEFORE_ALL).cast("int")}
    with_previous_state = with_running_columns(
        states,
        _OWNERSHIP_KEY,
        ["at"],
        running_totals,
        {"owned": col("owns")},
        like=changed_roles(changes),
    )
    return with_previous_state.filter("owns != ifnull(owned, false)").drop("owned")
