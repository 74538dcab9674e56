"""Approximate nearest neighbours by greedy beam search in a neighbour graph.

All queries run in parallel, each keeping a beam of its top-scoring nodes so far. Each iteration
joins the nodes newly added to a beam with their adjacency lists, then routes the query to the shards
holding those neighbours for scoring. Neither the graph nor the queries have to fit on one machine.
"""

from __future__ import annotations

import math
import warnings
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    lit,
    try_divide,
    xxhash64,
)

from addonkeys.llm.descent import NeighbourGraph, deduplicate_vectors
from addonkeys.llm.neighbour_lists import (
    CANDIDATE_SCHEMA,
    compute_update_rate,
    merge_candidates,
    offers,
)
from addonkeys.llm.tasks import Batches, make_batch, map_batches, run_bounds, values
from addonkeys.llm.vectors import to_matrix
from addonkeys.runtime.frames import union_all
from addonkeys.runtime.scratch import materialize, release
from addonkeys.runtime.sizes import get_shuffle_partitions
from addonkeys.runtime.skew import salted_lookup_join

_ENTRY_POINTS = 32
# The search stops when an iteration updates less than this fraction of all beam entries.
_CONVERGENCE_THRESHOLD = 0.02
_BATCH_SIZE = 1024


def nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    beam: int = 192,
    min_recall: float = 0.94,
    recall_sample_size: int = 256,
    max_beam: int = 8192,
    shard_size: int = 4096,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours by inner product as ``query_id, rank, vec_id, score, recall``.

    ``queries`` has ``vec_id, embedding`` and is cleaned by :func:`~addonkeys.llm.descent.deduplicate_vectors`.
    The node with the query's own id is excluded. Ranks start at 1, ties go to the smaller id,
    and scores are in double precision, with short vectors zero-padded. A query with fewer than
    ``k`` candidates returns all of them. The result is empty if there are no candidates or no queries.

    ``recall`` is measured against brute force on ``recall_sample_size`` queries. While it is below
    ``min_recall``, the search resumes with double the beam width, warning if it reaches ``max_beam`` first.
    A task holds ``shard_size`` of the graph's vectors at a time.
    """
    beam = max(beam, k)
    queries = materialize(
        deduplicate_vectors(queries)
        .join(graph.nodes.select("vec_id", "node"), "vec_id", "left")
        .selectExpr(
            "vec_id AS owner",
            f"slice(embedding, 1, {graph.n_dims}) AS query",
            "ifnull(node, -1) AS own",
        )
    )
    exact_neighbours = _brute_force_search(
        graph, queries.orderBy(xxhash64("owner")).limit(recall_sample_size).toArrow(), k
    )
    initial_candidates = _score_candidates(
        _seed_entry_points(graph, queries, max(_ENTRY_POINTS, k + 1)), graph, shard_size
    )
    beams = _run_beam_search(
        graph,
        queries,
        merge_candidates(None, initial_candidates, beam),
        beam,
        shard_size,
    )
    while (
        recall := _compute_recall(beams, exact_neighbours)
    ) < min_recall and beam < min(max_beam, graph.n_nodes):
        beam *= 2
        reset_beams = materialize(
            beams.withColumns({"fresh": col("nodes"), "floor": lit(-math.inf)})
        )
        release(beams)
        beams = _run_beam_search(graph, queries, reset_beams, beam, shard_size)
    if recall < min_recall:
        warnings.warn(
            f"Recall is only {recall:.3f} with a beam of {beam}; build the graph with a higher degree."
        )
    top_k = beams.selectExpr(
        "owner",
        f"posexplode(slice(arrays_zip(nodes, scores), 1, {k})) AS (place, entry)",
    )
    ranked = top_k.selectExpr(
        "owner AS query_id",
        "place + 1 AS rank",
        "entry.nodes AS node",
        "entry.scores AS score",
    )
    with_vec_ids = salted_lookup_join(
        ranked, graph.nodes.select("node", "vec_id"), ["node"]
    )
    return with_vec_ids.select(
        "query_id", "rank", "vec_id", "score", lit(recall).alias("recall")
    )


def _seed_entry_points(
    graph: NeighbourGraph, queries: DataFrame, n_entries: int
) -> DataFrame:
    """Seed each query's frontier with pseudorandom nodes, plus the neighbours of its own node if it has one."""
    n_nodes = graph.n_nodes
    stride = max(1, n_nodes // n_entries)
    entry_expr = f"pmod(shiftright(xxhash64(owner), 1) + i * {stride}, {n_nodes or 1})"
    entries_expr = f"transform(sequence(1L, {n_entries}), i -> {entry_expr})"
    return (
        queries.filter(lit(n_nodes > 0))
        .join(graph.links.withColumnRenamed("node", "own"), "own", "left")
        .selectExpr(
            "owner",
            "query",
            "array(own) AS seen",
            f"concat({entries_expr}, ifnull(links, array())) AS reached",
        )
        .withColumn("floor", lit(-math.inf))
    )


def _run_beam_search(
    graph: NeighbourGraph,
    queries: DataFrame,
    beams: DataFrame,
    beam: int,
    shard_size: int,
) -> DataFrame:
    """Expand the beams until convergence. Score thresholds only increase, so an evicted node never re-enters."""
    while compute_update_rate(beams) >= _CONVERGENCE_THRESHOLD:
        neighbours = (
            beams.selectExpr("owner", "explode(fresh) AS node")
            .join(graph.links, "node")
            .repartition("owner")
            .groupBy("owner")
            .agg(flatten(collect_list("links")).alias("reached"))
        )
        frontiers = neighbours.join(beams, "owner").join(queries, "owner")
        frontiers = frontiers.selectExpr(
            "owner", "query", "array_append(nodes, own) AS seen", "reached", "floor"
        )
        previous_beams = beams
        beams = merge_candidates(
            beams, _score_candidates(frontiers, graph, shard_size), beam
        )
        release(previous_beams)
    return beams


def _score_candidates(
    frontiers: DataFrame, graph: NeighbourGraph, shard_size: int
) -> DataFrame:
    """Score the unseen nodes in each ``owner, query, seen, reached, floor`` row, keeping scores of at least ``floor``."""
    query_type = dict(frontiers.dtypes)["query"]
    requests = map_batches(
        frontiers,
        partial(_route_to_shards, shard_size=shard_size),
        f"owner bigint, query {query_type}, floor double, shard int, wanted array<int>",
    )
    vectors = graph.nodes.selectExpr(
        f"int(node div {shard_size}) AS shard", "node", "embedding"
    )
    # Round-robin assignment balances shards across partitions better than hash partitioning.
    n_partitions = min(
        graph.n_nodes // shard_size + 1, get_shuffle_partitions(frontiers.sparkSession)
    )
    shards = union_all(vectors, requests).repartitionById(n_partitions, "shard")
    vectors_first = shards.sortWithinPartitions("shard", col("node").asc_nulls_last())
    return map_batches(
        vectors_first,
        partial(_score_shard_requests, shard_size=shard_size, n_dims=graph.n_dims),
        CANDIDATE_SCHEMA,
    )


def _route_to_shards(batches: Batches, shard_size: int) -> Batches:
    """Emit one request per query and shard, with the shard-local offsets of the nodes to score."""
    for batch in batches:
        unseen_nodes = []
        for reached, seen in zip(batch["reached"], batch["seen"]):
            sorted_nodes = np.sort(reached.values.to_numpy())
            distinct_nodes = sorted_nodes[run_bounds(sorted_nodes)[:-1]]
            unseen_nodes.append(
                distinct_nodes[
                    np.isin(
                        distinct_nodes,
                        seen.values.to_numpy(),
                        assume_unique=True,
                        invert=True,
                    )
                ]
            )
        rows = np.repeat(np.arange(batch.num_rows), list(map(len, unseen_nodes)))
        shards, offsets = np.divmod(np.concatenate(unseen_nodes), shard_size)
        bounds = run_bounds(rows, shards)
        yield make_batch(
            **{
                name: batch[name].take(rows[bounds[:-1]])
                for name in ("owner", "query", "floor")
            },
            shard=shards[bounds[:-1]].astype(np.int32),
            wanted=pa.ListArray.from_arrays(bounds, offsets.astype(np.int32)),
        )


def _score_shard_requests(batches: Batches, shard_size: int, n_dims: int) -> Batches:
    """Load one shard's vectors at a time and score its requests in batches to bound memory use."""
    vectors = np.zeros((shard_size, n_dims))
    for batch in batches:
        is_vector = batch["node"].is_valid().to_numpy(zero_copy_only=False)
        for start, end in pairwise(run_bounds(values(batch, "shard"), is_vector)):
            rows = batch[start:end]
            if is_vector[start]:
                vectors[values(rows, "node") % shard_size] = to_matrix(
                    rows["embedding"], n_dims
                )
            else:
                yield from (
                    _answer(rows[i : i + _BATCH_SIZE], vectors)
                    for i in range(0, rows.num_rows, _BATCH_SIZE)
                )


def _answer(requests: pa.RecordBatch, vectors: np.ndarray) -> pa.RecordBatch:
    queries = to_matrix(requests["query"], vectors.shape[1])
    offsets = requests["wanted"].flatten().to_numpy()
    rows = np.repeat(
        np.arange(requests.num_rows), requests["wanted"].value_lengths().to_numpy()
    )
    chunks = [slice(i, i + _BATCH_SIZE) for i in range(0, len(rows), _BATCH_SIZE)]
    scores = np.concatenate(
        [
            np.einsum("ij,ij->i", vectors[offsets[chunk]], queries[rows[chunk]])
            for chunk in chunks
        ]
    )
    is_candidate = scores >= values(requests, "floor")[rows]
    first_node = requests["shard"][0].as_py() * len(vectors)
    return offers(
        values(requests, "owner")[rows[is_candidate]],
        first_node + offsets[is_candidate].astype(np.int64),
        scores[is_candidate],
    )


def _brute_force_search(
    graph: NeighbourGraph, query_sample: pa.Table, k: int
) -> DataFrame:
    """Compute the exact top ``k`` neighbours for a small query sample in one pass over all vectors."""
    query_ids = values(query_sample, "owner")
    query_nodes = values(query_sample, "own")
    n_dims = graph.n_dims
    queries = to_matrix(query_sample["query"].combine_chunks(), n_dims)

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            scores = queries @ to_matrix(batch["embedding"], n_dims).T
            top_indices = np.argsort(-scores, axis=1)[:, : k + 1]
            rows, ranks = np.nonzero(
                values(batch, "node")[top_indices] != query_nodes[:, None]
            )
            yield offers(
                query_ids[rows],
                values(batch, "node")[top_indices[rows, ranks]],
                scores[rows, top_indices[rows, ranks]],
            )

    return merge_candidates(
        None,
        map_batches(
            graph.nodes.select("node", "embedding"), score_batches, CANDIDATE_SCHEMA
        ),
        k,
    )


def _compute_recall(beams: DataFrame, exact_neighbours: DataFrame) -> float:
    """Return the fraction of exact neighbours found in the beams. Ties with the lowest exact score count as hits."""
    ground_truth = exact_neighbours.selectExpr(
        "owner", "size(nodes) AS n_true", "array_min(scores) AS last"
    )
    n_found = expr(
        "least(n_true, zeroifnull(size(filter(scores, score -> score >= last - abs(last) * 1e-12))))"
    )
    recall = (
        ground_truth.join(beams, "owner", "left")
        .agg(try_divide(F.sum(n_found), F.sum("n_true")))
        .first()[0]
    )
    return 1.0 if recall is None else recall
