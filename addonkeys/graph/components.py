"""Connected components of add-ons linked by shared owners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from addonkeys.operators.ownership import deduplicate_addons, ownership_edges
from addonkeys.runtime.scratch import materialize, release
from addonkeys.runtime.skew import salted_lookup_join
from addonkeys.sources.catalog import Catalog


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every endpoint of the undirected edges ``a, b``, where ``a != b``.

    Each component is labelled with an arbitrary one of its nodes. Uses randomized contraction
    (Bögeholz, Brand and Todor 2020): in each iteration, every node merges into the node with the
    smallest hash among itself and its neighbours. The graph shrinks by a constant factor each time,
    so even a single long chain takes a logarithmic number of iterations.
    """
    leader_mappings: list[DataFrame] = []
    edges = materialize(edges.select("a", "b"))
    while not edges.isEmpty():
        leader_mappings.append(
            materialize(choose_leaders(edges, seed=len(leader_mappings)))
        )
        previous_edges = edges
        edges = materialize(contract_edges(edges, leader_mappings[-1]))
        release(previous_edges)
    return (resolve_final_leaders(leader_mappings) if leader_mappings else edges).toDF(
        "node", "component"
    )


def ownership_groups(catalog: Catalog) -> DataFrame:
    """Return ``id, group_id, n_addons, n_users`` per add-on, where ``group_id`` is the group's smallest id.

    Only co-ownership connects users, so components are computed on a user graph with one edge from
    each co-owner of an add-on to its first owner. That graph is far smaller than the ownership table.
    """
    edges = materialize(ownership_edges(catalog))
    first_owners = deduplicate_addons(edges).toDF("id", "node")
    co_owner_edges = (
        salted_lookup_join(edges, first_owners, ["id"])
        .selectExpr("node AS a", "user_id AS b")
        .filter("a != b")
    )
    components = materialize(connected_components(co_owner_edges.distinct()))

    assignments = salted_lookup_join(first_owners, components, ["node"], "left")
    assignments = materialize(
        assignments.selectExpr("id", "coalesce(component, node) AS component")
    )
    user_counts = components.groupBy("component").agg(count("*").alias("n_users"))
    groups = (
        assignments.groupBy("component")
        .agg(F.min("id").alias("group_id"), count("*").alias("n_addons"))
        .join(user_counts, "component", "left")
        .fillna({"n_users": 1})
    )
    return catalog.addons.join(
        salted_lookup_join(assignments, groups, ["component"]), "id", "left"
    ).selectExpr(
        "id",
        "coalesce(group_id, id) AS group_id",
        "coalesce(n_addons, 1) AS n_addons",
        "zeroifnull(n_users) AS n_users",
    )


def choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``node, leader``, where the leader has the smallest hash among the node and its neighbours."""
    min_hash_endpoint = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS candidate"
        )
        .groupBy("node")
        .agg(expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS leader"))
    )


def contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    with_leader_a = salted_lookup_join(edges, leaders.toDF("a", "leader_a"), ["a"])
    return (
        salted_lookup_join(
            with_leader_a, leaders.toDF("b", "leader_b"), ["b"], like=edges
        )
        .filter("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )


def resolve_final_leaders(leader_mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose the per-iteration mappings into a final ``node, leader`` for each node in the first mapping."""
    final_leaders = leader_mappings[-1]
    for leaders in reversed(leader_mappings[:-1]):
        final_leaders = salted_lookup_join(
            leaders, final_leaders.toDF("leader", "final"), ["leader"], "left"
        ).selectExpr("node", "coalesce(final, leader) AS leader")
    return final_leaders
