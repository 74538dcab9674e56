import numpy as np
import pyarrow as pa
import pytest

from addonkeys.llm.grid_join import find_nearby_block_pairs, embedding_groups
from tests.llm.corpus import INVALID_VECTORS, as_floats, embeddings, min_reachable_ids
from tests.support import as_multiset, collect_tuples


def brute_force_groups(records, min_cosine):
    ids = [vec_id for vec_id, _ in records]
    vectors = np.array([vector for _, vector in records])
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= min_cosine
    groups = min_reachable_ids(ids, adjacency)
    return [
        (i, n - 1, group, i is not None and i == group)
        for i, n, group in zip(ids, adjacency.sum(1).tolist(), groups)
    ]


@pytest.mark.parametrize(
    "n_dims, min_cosine, block_size", [(3, 0.997, 12), (12, 0.9, 700), (64, 0.9, None)]
)
def test_groups_and_link_counts_match_brute_force(
    spark, n_dims, min_cosine, block_size
):
    rng = np.random.default_rng(n_dims)
    base_vectors = rng.normal(size=(700, n_dims)) * rng.uniform(0.1, 50, (700, 1))
    vectors = as_floats(
        [
            *base_vectors,
            *(base_vectors[0] * rng.normal(1, 0.2, (300, n_dims))),
            *[base_vectors[1]] * 300,
        ]
    )
    records = [
        *zip(rng.permutation(len(vectors)).tolist(), vectors),
        (None, vectors[2]),
        *[(5_000, vectors[3])] * 2,
    ]
    invalid_records = list(enumerate(INVALID_VECTORS, 6_000))
    actual = embedding_groups(
        embeddings(spark, records + invalid_records), min_cosine, block_size=block_size
    )
    assert as_multiset(actual) == as_multiset(
        brute_force_groups(records, min_cosine)
        + [(i, 0, i, True) for i, _ in invalid_records]
    )


def test_threshold_is_inclusive_and_handles_extreme_magnitudes(spark):
    records = [
        (1, [1.0]),
        (2, [3.0, 4.0]),
        (3, [0.0, 1e300]),
        (4, [-1e-300, -1e-310]),
        (5, [-0.599999, -0.8]),
    ]
    actual = embedding_groups(embeddings(spark, records, pa.float64()), 0.6)
    assert as_multiset(actual) == as_multiset(
        [
            (1, 1, 1, True),
            (2, 2, 1, False),
            (3, 1, 1, False),
            (4, 0, 4, True),
            (5, 0, 5, True),
        ]
    )


def test_near_threshold_cosines_are_resolved_beyond_float32_precision(spark):
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(300, 300))).Q
    cosines = 0.9 + np.resize([1e-10, -1e-10], 150)[:, None]
    neighbors = cosines * basis[:150] + np.sqrt(1 - cosines**2) * basis[150:]
    records = list(enumerate(np.vstack([basis[:150], neighbors]).tolist()))
    actual = embedding_groups(
        embeddings(spark, records, pa.float64()), 0.9, block_size=16
    )
    assert as_multiset(actual.select("vec_id", "n_links")) == as_multiset(
        [(i, 1 - i % 2) for i in range(300)]
    )


def test_prunes_distant_block_pairs(spark):
    blocks = spark.range(100).selectExpr(
        "id AS block", "array(double(id)) AS low", "array(id + 0.9D) AS high"
    )
    expected = [(a, b) for a in range(100) for b in range(a, min(a + 3, 100))]
    assert (
        sorted(collect_tuples(find_nearby_block_pairs(blocks, 100, 1, reach=1.5)))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(embeddings(spark, [])).isEmpty()
