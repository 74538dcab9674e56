"""Proximity of each add-on to a seed list in the ownership graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from addonkeys.operators.owners import seeded_edges
from addonkeys.runtime.scratch import materialize, release
from addonkeys.runtime.sizes import get_rows_per_bucket, get_shuffle_partitions
from addonkeys.runtime.skew import salted_lookup_join
from addonkeys.sources.catalog import Catalog

# Checkpointing the scores limits recomputation after an executor is lost and keeps query plans short.
_CHECKPOINT_INTERVAL = 4


def seed_proximity(
    ids: DataFrame,
    catalog: Catalog,
    kind: str,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute personalized PageRank, returning ``id, is_seed, score`` for live add-ons with a positive score.

    Listed add-ons are the seeds and start at 1. In each iteration, every add-on and user distributes
    ``damping`` times its score equally among its neighbours, and each seed gains ``1 - damping``.

    The graph of add-ons and users is bipartite. After an even number of iterations, add-on scores
    therefore depend on just one side of the graph per iteration, and only that side is computed.
    The edges are partitioned once per direction; after that, only positive scores are shuffled.
    """
    if iterations < 2 or iterations % 2:
        raise ValueError("The number of iterations must be even and positive.")
    edges = materialize(seeded_edges(ids, catalog, kind))
    addons = materialize(
        edges.groupBy("id", "is_seed", "is_live").agg(count("*").alias("n_owners"))
    )
    users = edges.groupBy("user_id").agg(count("*").alias("n_owned"))
    weighted_edges = salted_lookup_join(
        edges.select("id", "user_id"),
        addons.select("id", "n_owners"),
        ["id"],
        like=edges,
    )
    weighted_edges = materialize(
        salted_lookup_join(weighted_edges, users, ["user_id"], like=edges)
    )
    seeds = addons.filter("is_seed").selectExpr("id AS node", "n_owners AS degree")

    to_users = _Arcs(weighted_edges.select("id", "n_owners", "user_id", "n_owned"))
    to_addons = _Arcs(weighted_edges.select("user_id", "n_owned", "id", "n_owners"))
    scores = seeds.withColumn("score", lit(1.0))
    pending_release = [edges]
    try:
        for remaining_steps in reversed(range(iterations // 2)):
            contributions = to_addons.hand_on(
                _add_up(to_users.hand_on(scores, damping)), damping
            )
            scores = _add_up(
                contributions.union(seeds.withColumn("score", lit(1 - damping)))
            )
            if remaining_steps % _CHECKPOINT_INTERVAL == 0:
                scores = materialize(scores)
                release(*pending_release)
                pending_release = [scores]
    finally:
        to_users.table.unpersist()
        to_addons.table.unpersist()
    positive_scores = scores.filter("score > 0").withColumnRenamed("node", "id")
    return (
        addons.filter("is_live")
        .join(positive_scores, "id")
        .select("id", "is_seed", "score")
    )


class _Arcs:
    """Cached directed edges, partitioned and sorted by source. Edges of hot nodes are salted by ``lane``."""

    def __init__(self, arcs: DataFrame):
        spark = arcs.sparkSession
        arcs = arcs.toDF("node", "degree", "target", "target_degree")
        self._n_lanes = ceil(col("degree") / get_rows_per_bucket(spark))
        # Without hot nodes, the join reuses the partitioning of the score aggregation, saving a shuffle.
        self._key = (
            ["node"] if arcs.filter(self._n_lanes > 1).isEmpty() else ["node", "lane"]
        )
        salted_arcs = arcs.withColumn(
            "lane", pmod(xxhash64("target"), self._n_lanes)
        ).drop("degree")
        self.table = (
            salted_arcs.repartition(get_shuffle_partitions(spark), *self._key)
            .sortWithinPartitions(*self._key)
            .persist()
        )

    def hand_on(self, scores: DataFrame, damping: float) -> DataFrame:
        """Propagate the damped scores, returning one ``node, degree, score`` contribution per arc."""
        if "lane" in self._key:
            scores = scores.withColumn(
                "lane", explode(sequence(lit(0), self._n_lanes - 1))
            )
        scored_arcs = scores.join(self.table.hint("merge"), self._key)
        return scored_arcs.select(
            "target", "target_degree", damping * col("score") / col("degree")
        ).toDF("node", "degree", "score")


def _add_up(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("node").agg(
        F.max("degree").alias("degree"), F.sum("score").alias("score")
    )
