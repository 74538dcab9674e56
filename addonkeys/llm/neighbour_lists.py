"""Top-k neighbour lists, refined iteratively during both graph construction and graph search.

A neighbour list is a row ``owner, nodes, scores, fresh, floor``. ``nodes`` is sorted by descending
score, ``fresh`` holds the nodes added in the last iteration, and ``floor`` is the minimum score needed
to enter the list. A *candidate list* is a row ``owner, nodes, scores`` with nodes in any order.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, try_divide

from addonkeys.llm.tasks import (
    Batches,
    make_batch,
    map_batches,
    run_bounds,
    values,
    rebatch_by_key,
)
from addonkeys.runtime.scratch import materialize

CANDIDATE_SCHEMA = "owner bigint, nodes array<bigint>, scores array<double>"


def offers(owners: np.ndarray, nodes: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    """Build one candidate list for each run of consecutive entries with the same owner."""
    bounds = run_bounds(owners)
    return make_batch(
        owner=owners[bounds[:-1]],
        nodes=pa.ListArray.from_arrays(bounds, nodes),
        scores=pa.ListArray.from_arrays(bounds, scores),
    )


def merge_candidates(
    neighbour_lists: DataFrame | None, candidates: DataFrame, k: int
) -> DataFrame:
    """Merge candidates into the neighbour lists and materialize the top ``k`` nodes per owner.

    Ties resolve to the smaller node id.
    """
    combined_df = candidates.withColumn("is_offer", lit(True))
    if neighbour_lists is not None:
        combined_df = combined_df.union(
            neighbour_lists.select("owner", "nodes", "scores", lit(False))
        )

    def merge_partition(batches: Batches) -> Batches:
        return (
            _top_k_per_owner(batch, k) for batch in rebatch_by_key(batches, ["owner"])
        )

    partitioned_df = combined_df.repartition("owner").sortWithinPartitions(
        "owner", "is_offer"
    )
    return materialize(
        map_batches(
            partitioned_df,
            merge_partition,
            f"{CANDIDATE_SCHEMA}, fresh array<bigint>, floor double",
        )
    )


def compute_update_rate(neighbour_lists: DataFrame) -> float:
    """Return the fraction of neighbour list entries added in the last iteration."""
    return (
        neighbour_lists.agg(
            try_divide(F.sum(size("fresh")), F.sum(size("nodes")))
        ).first()[0]
        or 0.0
    )


def _top_k_per_owner(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    owners = values(batch, "owner")
    lengths = batch["nodes"].value_lengths().to_numpy()
    nodes, scores = (batch[name].flatten().to_numpy() for name in ("nodes", "scores"))
    bounds = run_bounds(owners)
    indices_per_owner = []
    for start, end in pairwise(np.append(0, np.cumsum(lengths))[bounds].tolist()):
        unique_indices = start + np.unique(nodes[start:end], return_index=True)[1]
        indices_per_owner.append(
            unique_indices[np.argsort(-scores[unique_indices], kind="stable")[:k]]
        )
    offsets = np.cumsum([0, *map(len, indices_per_owner)])
    top_indices = np.concatenate(indices_per_owner)
    is_new = np.repeat(values(batch, "is_offer"), lengths)[top_indices]
    return make_batch(
        owner=owners[bounds[:-1]],
        nodes=pa.ListArray.from_arrays(offsets, nodes[top_indices]),
        scores=pa.ListArray.from_arrays(offsets, scores[top_indices]),
        fresh=pa.ListArray.from_arrays(
            np.append(0, np.cumsum(is_new))[offsets], nodes[top_indices[is_new]]
        ),
        floor=np.where(
            np.diff(offsets) == k, scores[top_indices[offsets[1:] - 1]], -np.inf
        ),
    )
