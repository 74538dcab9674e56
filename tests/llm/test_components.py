import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from addonkeys.llm.components import (
    LINKS_PER_TASK_SETTING,
    build_spanning_forests,
    assign_component_ids,
)
from tests.llm.corpus import min_reachable_ids
from tests.support import frame, session_settings, collect_tuples


def expected_components(n_nodes, edges):
    adjacency = np.zeros((n_nodes, n_nodes), bool)
    for a, b in edges:
        adjacency[a, b] = adjacency[b, a] = True
    return min_reachable_ids(range(n_nodes), adjacency)


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))), st.integers(1, 30))
def test_spanning_forests_preserve_connectivity(edges, max_edges):
    chunks = [tuple(np.array(edges[i : i + 3]).T) for i in range(0, len(edges), 3)]
    forest_edges = [
        pair
        for nodes, roots in build_spanning_forests(chunks, max_edges)
        for pair in zip(nodes, roots)
    ]
    assert expected_components(20, forest_edges) == expected_components(20, edges)


@pytest.mark.parametrize("links_per_task", ["25", "1000"])
def test_finds_chain_and_star_components_regardless_of_task_size(spark, links_per_task):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, leaf) for leaf in range(100, 150)],
        (151, 151),
        (152, 153),
        (152, 153),
    ]
    nodes_df = frame(spark, [(i, i) for i in range(155)], node="bigint", id="bigint")
    edges_df = frame(spark, [*edges, (None, 3)], a="bigint", b="bigint").repartition(8)
    with session_settings(spark, {LINKS_PER_TASK_SETTING: links_per_task}):
        actual = sorted(
            collect_tuples(
                assign_component_ids(nodes_df, edges_df).select("node", "component_id")
            )
        )
    assert actual == list(enumerate(expected_components(155, edges)))
