"""Transitive expansion of an add-on list through shared owners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from addonkeys.graph.distances import shortest_distances
from addonkeys.operators.matching import live, match
from addonkeys.operators.ownership import involved_users, ownership_edges
from addonkeys.runtime.frames import union_all
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.sizes import materialize_for_size_stats
from addonkeys.runtime.skew import salted_lookup_join
from addonkeys.sources.catalog import Catalog


def expand_transitively(
    ids: DataFrame, catalog: Catalog, kind: str, search_hops: int = 24
) -> DataFrame:
    """Return ``id, guid, hops`` for every live add-on reachable from the list through shared owners.

    Listed add-ons are 0 hops away. Paths may be of any length and may pass through add-ons that
    are not live. A breadth-first search, which costs one Spark job per hop, covers the first
    ``search_hops`` hops. Longer distances are computed with :func:`shortest_distances`.
    """
    edges = materialize(ownership_edges(catalog))
    levels = [
        materialize(
            match(catalog, ids, kind, formats=["id"]).selectExpr("id", "0L AS hops")
        )
    ]
    while not levels[-1].isEmpty():
        if len(levels) > search_hops:
            levels.append(_compute_remaining_hops(levels, edges))
            break
        levels.append(materialize(_expand_frontier(levels, edges)))
    return (
        live(catalog.addons).join(union_all(*levels), "id").select("id", "guid", "hops")
    )


def _get_owners(addons: DataFrame, edges: DataFrame) -> DataFrame:
    return materialize_for_size_stats(
        involved_users(
            salted_lookup_join(edges, addons.select("id"), ["id"], "left_semi")
        ),
        picked_by=addons,
    )


def _expand_frontier(levels: list[DataFrame], edges: DataFrame) -> DataFrame:
    """Return the next BFS level. Neighbours that were already visited can only be in the last two levels."""
    neighbours = (
        salted_lookup_join(
            edges, _get_owners(levels[-1], edges), ["user_id"], "left_semi"
        )
        .select("id")
        .distinct()
    )
    return neighbours.join(union_all(*levels[-2:]), "id", "left_anti").selectExpr(
        "id", f"{len(levels)}L AS hops"
    )


def _compute_remaining_hops(levels: list[DataFrame], edges: DataFrame) -> DataFrame:
    """Return ``id, hops`` for reachable, unvisited add-ons, treating the last BFS level as a single origin."""

    def make_node(node_type: str, node_id: Column) -> Column:
        return struct(
            lit(node_type).alias("sort"), node_id.cast("bigint").alias("number")
        )

    origin = make_node("origin", lit(0))
    user = make_node("user", col("user_id"))
    addon = make_node("addon", col("id"))
    unvisited = salted_lookup_join(
        edges, union_all(*levels).select("id"), ["id"], "left_anti"
    )
    remaining_edges = (
        _get_owners(levels[-1], edges)
        .select(origin, user)
        .union(unvisited.select(addon, user))
        .toDF("a", "b")
    )
    return (
        shortest_distances(remaining_edges.withColumn("length", lit(1)), origin)
        .filter("node.sort = 'addon'")
        .selectExpr("node.number AS id", f"{len(levels) - 1} + distance DIV 2 AS hops")
    )
