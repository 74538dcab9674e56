from collections import defaultdict

import numpy as np
import pytest

from addonkeys.llm.descent import build_graph
from addonkeys.llm.graph_search import nearest_neighbours
from tests.llm.corpus import INVALID_VECTORS, as_floats, embeddings
from tests.support import collect_tuples

RNG = np.random.default_rng(0)
RANDOM_VECTORS = RNG.normal(size=(1_000, 10)) * RNG.uniform(0.8, 1.2, (1_000, 1))
VECTORS = np.array(
    as_floats(RNG.permutation([*RANDOM_VECTORS, *[RANDOM_VECTORS[0]] * 500]))
)


def exact_neighbours(query, k, exclude_id=None):
    scores = (VECTORS * query).sum(axis=1)
    return [i for i in np.argsort(-scores, kind="stable").tolist() if i != exclude_id][
        :k
    ]


def collect_ranked_neighbours(result_df):
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score, _ in sorted(collect_tuples(result_df)):
        neighbours_by_query[query_id].append((vec_id, score))
        assert rank == len(neighbours_by_query[query_id])
    return neighbours_by_query


@pytest.fixture(scope="module")
def graph(spark):
    return build_graph(
        embeddings(spark, list(enumerate(VECTORS.tolist()))), degree=12, max_steps=4
    )


def test_nn_descent_has_high_recall_and_bounded_degree(graph):
    adjacency = dict(collect_tuples(graph.links))
    assert len(adjacency) == len(VECTORS) and max(map(len, adjacency.values())) <= 24
    assert (
        np.mean(
            [
                len(set(adjacency[i]) & set(exact_neighbours(VECTORS[i], 3, i))) / 3
                for i in adjacency
            ]
        )
        > 0.9
    )


def test_narrow_beam_is_widened_until_recall_is_high(spark, graph):
    queries = {i: VECTORS[i] for i in range(0, len(VECTORS), 20)} | {
        -i: -VECTORS[i] for i in range(1, 40)
    }
    queries_df = embeddings(spark, list(queries.items()))
    actual = collect_ranked_neighbours(
        nearest_neighbours(graph, queries_df, k=10, beam=10, shard_size=200)
    )
    assert actual.keys() == queries.keys()
    for query_id, neighbours in actual.items():
        ids, scores = map(list, zip(*neighbours))
        assert len(set(ids)) == 10 and query_id not in ids
        assert scores == pytest.approx(VECTORS[ids] @ queries[query_id], rel=1e-12)
        assert neighbours == sorted(
            neighbours, key=lambda neighbour: (-neighbour[1], neighbour[0])
        )
    assert (
        np.mean(
            [
                len(dict(actual[i]).keys() & set(exact_neighbours(query, 10, i))) / 10
                for i, query in queries.items()
            ]
        )
        >= 0.9
    )


def test_returns_all_candidates_when_fewer_than_k_and_ignores_invalid_rows(spark):
    valid_records = [
        (9, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (7, [2.0, 1.0]),
        (7, [2.0, 1.0]),
        (3, [-1.0]),
    ]
    vectors_df = embeddings(
        spark, [*valid_records, (None, [9.0, 9.0]), *enumerate(INVALID_VECTORS, 20)]
    )
    actual = collect_ranked_neighbours(
        nearest_neighbours(build_graph(vectors_df), vectors_df.filter("vec_id >= 7"))
    )
    assert actual == {
        7: [(5, 5.0), (9, 2.0), (3, -2.0)],
        9: [(5, 2.0), (7, 2.0), (3, -1.0)],
    }


@pytest.mark.parametrize("records", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, records):
    assert nearest_neighbours(
        build_graph(embeddings(spark, records)), embeddings(spark, [(1, [1.0])])
    ).isEmpty()


def test_returns_no_rows_without_queries(spark, graph):
    assert nearest_neighbours(graph, embeddings(spark, [])).isEmpty()
