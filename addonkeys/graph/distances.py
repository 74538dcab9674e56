"""Exact shortest-path distances in graphs with very long chains.

A plain search needs one Spark job per edge of the longest chain. To avoid this, low-degree nodes
are eliminated first, about a third of them per pass, and their neighbours are connected by shortcut
edges. The remaining graph is searched, then distances for the eliminated nodes are computed in
reverse order. A chain of length *n* takes about log *n* passes (Miller and Reif 1985).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from addonkeys.runtime.scratch import materialize, release
from addonkeys.runtime.skew import salted_lookup_join

# Nodes above this degree stay in the graph, which bounds the shortcuts added per eliminated node.
_MAX_ELIMINATION_DEGREE = 6


def shortest_distances(edges: DataFrame, origin: Column) -> DataFrame:
    """Return ``node, distance`` for nodes reachable from ``origin`` over the undirected edges ``a, b, length``."""
    forward_arcs = edges.selectExpr(
        "a AS node", "b AS other", "bigint(length) AS length"
    )
    arcs = materialize(
        _keep_shortest_arcs(
            forward_arcs.union(forward_arcs.select("other", "node", "length"))
        )
    )
    removed_by_pass: list[DataFrame] = []
    while not (
        removed_arcs := materialize(
            _select_removable_arcs(arcs, origin, seed=len(removed_by_pass))
        )
    ).isEmpty():
        removed_by_pass.append(removed_arcs)
        previous_arcs = arcs
        arcs = materialize(_eliminate_nodes(arcs, removed_arcs))
        release(previous_arcs)

    initial_distances = edges.sparkSession.range(1).select(
        origin.alias("node"), col("id").alias("distance")
    )
    distances = _run_bellman_ford(arcs, initial_distances)
    for removed_arcs in reversed(removed_by_pass):
        distances = materialize(distances.union(_relax_arcs(removed_arcs, distances)))
    return distances


def _select_removable_arcs(arcs: DataFrame, origin: Column, seed: int) -> DataFrame:
    """Return the outgoing arcs of an independent set of low-degree nodes."""
    low_degree_nodes = (
        arcs.groupBy("node")
        .count()
        .filter((col("count") <= _MAX_ELIMINATION_DEGREE) & (col("node") != origin))
    )
    candidate_arcs = salted_lookup_join(
        arcs, low_degree_nodes.select("node"), ["node"], "left_semi"
    )
    # When two low-degree nodes are adjacent, exclude the one with the larger hash.
    has_smaller_hash = f"struct(xxhash64({seed}, node) AS hash, node) < struct(xxhash64({seed}, other) AS hash, other AS node)"
    return candidate_arcs.join(
        candidate_arcs.filter(has_smaller_hash).selectExpr("other AS node").distinct(),
        "node",
        "left_anti",
    )


def _eliminate_nodes(arcs: DataFrame, removed_arcs: DataFrame) -> DataFrame:
    """Drop the source nodes of ``removed_arcs``, adding shortcuts that preserve all other distances."""
    removed_nodes = removed_arcs.select("node").distinct()
    remaining_arcs = salted_lookup_join(arcs, removed_nodes, ["node"], "left_anti")
    remaining_arcs = salted_lookup_join(
        remaining_arcs, removed_nodes.toDF("other"), ["other"], "left_anti", like=arcs
    )
    shortcuts = (
        removed_arcs.toDF("via", "node", "first")
        .join(removed_arcs.toDF("via", "other", "second"), "via")
        .filter("node != other")
        .selectExpr("node", "other", "first + second AS length")
    )
    return _keep_shortest_arcs(remaining_arcs.unionByName(shortcuts))


def _run_bellman_ford(arcs: DataFrame, initial_distances: DataFrame) -> DataFrame:
    """Run Bellman-Ford, relaxing only the arcs of nodes whose distance improved in the previous pass."""
    distances = frontier = initial_distances
    while not frontier.isEmpty():
        merged = materialize(
            distances.toDF("node", "before")
            .join(_relax_arcs(arcs, frontier), "node", "full")
            .selectExpr("node", "least(before, distance) AS distance", "before")
        )
        distances = merged.drop("before")
        frontier = merged.filter("distance IS DISTINCT FROM before").drop("before")
    return distances


def _relax_arcs(arcs: DataFrame, distances: DataFrame) -> DataFrame:
    """Return ``node, distance`` with each node's minimum distance via a neighbour in ``distances``."""
    with_distances = salted_lookup_join(
        arcs, distances.toDF("other", "distance"), ["other"]
    )
    return with_distances.groupBy("node").agg(
        expr("min(distance + length) AS distance")
    )


def _keep_shortest_arcs(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("node", "other").agg(F.min("length").alias("length"))
