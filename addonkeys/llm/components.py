"""Connected components of the graphs that the corpus operators produce.

These graphs are mostly small, dense clusters, so each task can remove many edges before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from addonkeys.graph.components import (
    contract_edges,
    choose_leaders,
    resolve_final_leaders,
)
from addonkeys.llm.tasks import Batches, make_batch, map_batches, values
from addonkeys.runtime.scratch import materialize, release
from addonkeys.runtime.skew import salted_lookup_join

# Maximum number of edges a task buffers at once. The setting overrides the default for a session.
LINKS_PER_TASK_SETTING = "spark.addonkeys.linksPerTask"
DEFAULT_LINKS_PER_TASK = 200_000

Pairs = tuple[np.ndarray, np.ndarray]


def components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the endpoints of the undirected edges ``a, b``.

    Each component is labelled with an arbitrary member node. Self-loops and edges with a null
    endpoint are ignored. Each task first reduces its edges to a spanning forest. Each round of
    randomized contraction then shrinks the graph by a constant factor, until the remaining edges
    fit in a single task, which computes the final components.
    """
    max_edges = int(
        edges.sparkSession.conf.get(LINKS_PER_TASK_SETTING, str(DEFAULT_LINKS_PER_TASK))
    )
    node_type = dict(edges.dtypes)["a"]

    def map_nodes_to_roots(batches: Batches) -> Batches:
        for nodes, roots in build_spanning_forests(
            ((values(batch, "a"), values(batch, "b")) for batch in batches), max_edges
        ):
            yield make_batch(a=nodes, b=roots)

    def build_local_forests(df: DataFrame) -> DataFrame:
        return map_batches(df, map_nodes_to_roots, f"a {node_type}, b {node_type}")

    leader_mappings: list[DataFrame] = []
    edges = materialize(
        build_local_forests(edges.select("a", "b").filter("a != b")).filter("a != b")
    )
    while edges.count() > max_edges:
        leader_mappings.append(
            materialize(choose_leaders(edges, seed=len(leader_mappings)))
        )
        previous_edges = edges
        edges = materialize(
            build_local_forests(contract_edges(edges, leader_mappings[-1])).filter(
                "a != b"
            )
        )
        release(previous_edges)
    leader_mappings.append(
        build_local_forests(edges.coalesce(1)).toDF("node", "leader")
    )
    return materialize(resolve_final_leaders(leader_mappings).toDF("node", "component"))


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum id in each component, to the distinct ``node, id`` rows.

    Isolated nodes use their own id.
    """
    node_components = components(edges)
    min_ids = (
        node_components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("id").alias("component_id"))
    )
    component_ids = salted_lookup_join(
        node_components, materialize(min_ids), ["component"]
    ).drop("component")
    return nodes.join(component_ids, "node", "left").withColumn(
        "component_id", coalesce("component_id", "id")
    )


def build_spanning_forests(
    edge_batches: Iterable[Pairs], max_edges: int = DEFAULT_LINKS_PER_TASK
) -> Iterator[Pairs]:
    """Yield ``(nodes, roots)`` forests that preserve connectivity, buffering about ``max_edges`` edges at a time.

    An input of at most ``max_edges`` edges yields a single forest, in which each node appears once.
    """
    buffer: list[Pairs] = []
    n_buffered = 0
    for pairs in edge_batches:
        buffer.append(pairs)
        n_buffered += len(pairs[0])
        if n_buffered > max_edges:
            buffer = [_union_find(buffer)]
            n_buffered = len(buffer[0][0])
            if n_buffered > max_edges // 2:
                yield buffer.pop()
                n_buffered = 0
    if n_buffered:
        yield _union_find(buffer)


def _union_find(edge_batches: list[Pairs]) -> Pairs:
    """Return each node and its root, the smallest node in its component."""
    nodes, endpoints = np.unique(
        np.concatenate([side for sides in zip(*edge_batches) for side in sides]),
        return_inverse=True,
    )
    a, b = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return nodes, nodes[parent]
