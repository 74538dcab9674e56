"""Resolution of pointer chains, in which each node has at most one outgoing edge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from addonkeys.functions.addons import is_live, is_tombstone, tombstone_pointer
from addonkeys.functions.identifiers import ID_PATTERN, parse_numeric_id
from addonkeys.runtime.frames import union_all
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.skew import salted_lookup_join


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Resolve ``node, target`` pointers to each ``node``'s final ``target`` and the number of ``hops``.

    A chain ends at the first target that is not itself a node. ``target`` and ``hops`` are null for
    nodes that lead into a cycle. Pointer jumping doubles the length of the unresolved paths in each
    iteration. If an iteration resolves none, no longer chain can exist, so the rest lead into cycles.
    """
    unresolved = pointers.selectExpr(
        "node", "target", "1L AS hops", "false AS has_ended"
    )
    resolved: list[DataFrame] = []
    while True:
        successors = union_all(unresolved, *resolved).toDF(
            "target", "beyond", "more_hops", "ends"
        )
        paths = materialize(
            salted_lookup_join(unresolved, successors, ["target"], "left").selectExpr(
                "node",
                "IF(more_hops IS NULL, target, beyond) AS target",
                "hops + zeroifnull(more_hops) AS hops",
                "coalesce(ends, true) AS has_ended",
            )
        )
        resolved.append(paths.filter("has_ended"))
        unresolved = paths.filter("NOT has_ended")
        if unresolved.isEmpty() or resolved[-1].isEmpty():
            return union_all(*resolved, unresolved.select("node")).drop("has_ended")


def tombstone_successors(addons: DataFrame) -> DataFrame:
    """Resolve each tombstone's final successor, returning ``id, outcome, successor_id, successor_guid, hops``.

    ``outcome`` is ``live`` if the chain ends at a live add-on. Otherwise it is ``no_guid``, ``missing``
    (unknown id), ``malformed`` (non-numeric pointer) or ``cycle``, and the last three columns are null.
    """
    tombstones = addons.filter(is_tombstone())
    has_numeric_pointer = tombstone_pointer().rlike(ID_PATTERN)
    pointers = (
        tombstones.filter(has_numeric_pointer)
        .select("id", parse_numeric_id(tombstone_pointer()))
        .toDF("node", "target")
    )
    state = (
        when(is_live(), "live").when(is_tombstone(), "malformed").otherwise("no_guid")
    )
    target_states = addons.select(
        col("id").alias("target"), "guid", state.alias("state")
    )
    resolved = salted_lookup_join(
        resolve_chains(pointers), target_states, ["target"], "left"
    ).selectExpr(
        "node AS id",
        "IF(hops IS NULL, 'cycle', coalesce(state, 'missing')) AS outcome",
        "IF(state = 'live', target, NULL) AS successor_id",
        "IF(state = 'live', guid, NULL) AS successor_guid",
        "IF(state = 'live', hops, NULL) AS hops",
    )
    return union_all(
        resolved,
        tombstones.filter(~has_numeric_pointer).selectExpr(
            "id", "'malformed' AS outcome"
        ),
    )
