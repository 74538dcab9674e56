"""Build a nearest-neighbour graph with NN-descent (Dong, Charikar and Li 2011).

A neighbour of a neighbour is likely to be a neighbour. Each iteration runs a local join around
every node (the *hub*): its forward and reverse neighbours are grouped and scored pairwise, and each
merges its best candidates into its own neighbour list. The initial groups are random. Group size
is bounded, so the cost of an iteration is linear in the number of nodes.
Vectors are shuffled in half precision, which is sufficient for selecting neighbours.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, row_number, xxhash64

from addonkeys.llm.neighbour_lists import (
    CANDIDATE_SCHEMA,
    compute_update_rate,
    merge_candidates,
    offers,
)
from addonkeys.llm.tasks import (
    Batches,
    make_batch,
    map_batches,
    run_bounds,
    values,
    rebatch_by_key,
)
from addonkeys.llm.vectors import (
    sort_and_index,
    is_valid_embedding,
    get_max_dimension,
    to_matrix,
)
from addonkeys.runtime.scratch import materialize, release
from addonkeys.runtime.skew import salted_lookup_join

# Maximum number of candidates generated for a node in each local join.
_CANDIDATES_PER_JOIN = 4
_HUBS_PER_BATCH = 32


@dataclass(frozen=True)
class NeighbourGraph:
    """The result of :func:`build_graph`."""

    # node, vec_id, embedding: the valid vectors, indexed from 0 in id order.
    nodes: DataFrame
    # node, links: the forward and reverse neighbours of each node.
    links: DataFrame
    n_nodes: int
    n_dims: int


def build_graph(
    vectors: DataFrame,
    degree: int = 32,
    max_steps: int = 8,
    convergence_threshold: float = 0.05,
) -> NeighbourGraph:
    """Link each ``vec_id, embedding`` row to ``degree`` approximate nearest neighbours by inner product.

    Iteration stops after ``max_steps``, or once the fraction of neighbour entries updated in a step
    falls below ``convergence_threshold``. Rows are filtered and deduplicated by
    :func:`deduplicate_vectors`, and other columns are ignored.
    """
    nodes, n_nodes = sort_and_index(deduplicate_vectors(vectors), ["vec_id"])
    n_dims = get_max_dimension(nodes)
    quantize = partial(_quantize_to_float16, n_dims=n_dims)
    quantized = materialize(
        map_batches(nodes, quantize, "node bigint, code binary, scale double")
    )

    random_hubs = f"transform(sequence(1, {degree}), i -> pmod(xxhash64(node, i), {n_nodes // 2 + 1}))"
    hub_assignments = nodes.selectExpr(
        f"explode(array_distinct({random_hubs})) AS hub", "node", "true AS is_new"
    )
    neighbour_lists = merge_candidates(
        None,
        _generate_candidates(
            hub_assignments, quantized.withColumn("floor", lit(-math.inf))
        ),
        degree,
    )
    for _ in range(1, max_steps):
        if compute_update_rate(neighbour_lists) < convergence_threshold:
            break
        neighbourhoods = materialize(_sample_neighbourhoods(neighbour_lists, degree))
        hub_assignments = neighbourhoods.selectExpr(
            "hub", "explode(array_append(links, hub)) AS node", "fresh"
        ).selectExpr("hub", "node", "array_contains(fresh, node) AS is_new")
        node_vectors = quantized.join(
            neighbour_lists.selectExpr("owner AS node", "floor"), "node"
        )
        previous_lists = neighbour_lists
        neighbour_lists = merge_candidates(
            neighbour_lists, _generate_candidates(hub_assignments, node_vectors), degree
        )
        release(previous_lists, neighbourhoods)

    links = materialize(
        _sample_neighbourhoods(neighbour_lists, degree).selectExpr(
            "hub AS node", "links"
        )
    )
    release(neighbour_lists, quantized)
    return NeighbourGraph(nodes, links, n_nodes, n_dims)


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id, embedding`` with one valid vector per id.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or has a null or
    non-finite component. For duplicate ids, the lexicographically smallest vector is kept.
    """
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_valid_embedding())
    return valid_vectors.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _sample_neighbourhoods(neighbour_lists: DataFrame, degree: int) -> DataFrame:
    """Combine each node's neighbours with a sample of up to ``degree`` reverse neighbours.

    The result is ``hub, links, fresh``, where ``fresh`` holds the newly added links. Reverse
    neighbours are skewed (a node may be in a third of all lists), so sampling starts before the shuffle.
    """
    sample_rank = row_number().over(
        Window.partitionBy("hub").orderBy(xxhash64("hub", "owner"))
    )
    reverse_neighbours = (
        neighbour_lists.selectExpr("explode(nodes) AS hub", "owner", "fresh")
        .selectExpr(
            "hub", "owner", "IF(array_contains(fresh, hub), owner, NULL) AS new_owner"
        )
        .withColumn("drawn", sample_rank)
        .filter(col("drawn") <= degree)
        .groupBy("hub")
        .agg(
            collect_list("owner").alias("owners"),
            collect_list("new_owner").alias("new_owners"),
        )
    )
    return (
        neighbour_lists.withColumnRenamed("owner", "hub")
        .join(reverse_neighbours, "hub", "left")
        .selectExpr(
            "hub",
            "array_union(nodes, ifnull(owners, array())) AS links",
            "concat(fresh, ifnull(new_owners, array())) AS fresh",
        )
    )


def _generate_candidates(hub_assignments: DataFrame, guests: DataFrame) -> DataFrame:
    """Generate neighbour candidates with a local join per hub. ``guests`` holds ``node, code, scale, floor``."""

    def run_local_joins(batches: Batches) -> Batches:
        return map(_local_join, rebatch_by_key(batches, ["hub"]))

    hub_members = (
        salted_lookup_join(hub_assignments, guests, ["node"])
        .repartition("hub")
        .sortWithinPartitions("hub", "node")
    )
    return map_batches(hub_members, run_local_joins, CANDIDATE_SCHEMA)


def _quantize_to_float16(batches: Batches, n_dims: int) -> Batches:
    for batch in batches:
        vectors = to_matrix(batch["embedding"], n_dims)
        scales = np.abs(vectors).max(axis=1)
        codes = pa.array(
            map(np.ndarray.tobytes, (vectors / scales[:, None]).astype("<f2")),
            pa.binary(),
        )
        yield make_batch(node=batch["node"], code=codes, scale=scales)


def _local_join(guests: pa.RecordBatch) -> pa.RecordBatch:
    """Score each hub's members pairwise. Pairs with no new node were already compared and are skipped."""
    nodes, scales, min_scores, is_new = (
        values(guests, name) for name in ("node", "scale", "floor", "is_new")
    )
    vectors = (
        np.frombuffer(b"".join(values(guests, "code")), "<f2").reshape(len(nodes), -1)
        * scales[:, None]
    )
    # One row per hub, holding the row indices of its members, padded with -1.
    hub_sizes = np.diff(run_bounds(values(guests, "hub")))
    positions = np.arange(hub_sizes.max())
    member_indices = np.full((len(hub_sizes), len(positions)), -1)
    member_indices[positions < hub_sizes[:, None]] = np.arange(len(nodes))

    candidates = []
    for start in range(0, len(member_indices), _HUBS_PER_BATCH):
        indices = member_indices[start : start + _HUBS_PER_BATCH]
        batch_vectors = vectors[indices]
        batch_is_new = is_new[indices]
        hubs = np.arange(len(indices))[:, None]
        pair_mask = (
            (batch_is_new[:, :, None] | batch_is_new[:, None, :])
            & (indices >= 0)[:, None, :]
            & (positions != positions[:, None])
        )
        scores = np.where(pair_mask, batch_vectors @ batch_vectors.mT.copy(), -np.inf)
        for _ in range(_CANDIDATES_PER_JOIN):
            best = scores.argmax(axis=2)
            score = scores[hubs, positions, best]
            scores[hubs, positions, best] = -np.inf
            is_candidate = (
                (indices >= 0) & (score > -np.inf) & (score >= min_scores[indices])
            )
            candidates.append(
                (
                    nodes[indices[is_candidate]],
                    nodes[indices[hubs, best][is_candidate]],
                    score[is_candidate],
                )
            )
    owners, neighbours, scores = map(np.concatenate, zip(*candidates))
    order = np.argsort(owners)
    return offers(owners[order], neighbours[order], scores[order])
