"""Community detection that splits ownership groups connected only by widely shared accounts.

A *community* is a set of users who co-own a large share of their add-ons. Tie strength is
normalized by both users' portfolio sizes. An account that co-owns add-ons across several
communities therefore has weaker ties to each than the members have to one another, even if it
co-owns all of their add-ons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from addonkeys.graph.pointers import resolve_chains
from addonkeys.operators.matching import live, match
from addonkeys.operators.owners import distinct_teams, group_equivalent_users
from addonkeys.operators.ownership import ownership_edges
from addonkeys.runtime.ordered import with_running_columns
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.skew import salted_many_to_many_join, salted_lookup_join
from addonkeys.sources.catalog import Catalog

# Ties weaker than this fraction of a user's strongest tie are ignored.
_MIN_RELATIVE_STRENGTH = 0.75


def ownership_communities(catalog: Catalog, min_strength: float = 0.25) -> DataFrame:
    """Assign each add-on to a community, returning ``id, community_id, lead_user_id, n_addons``.

    Users are ranked by portfolio size. A user's parent is the higher-ranked co-owner with the
    strongest tie, provided that tie reaches ``min_strength`` and is close to the user's strongest
    overall. The root of each parent chain is the community's lead. Each user has one vote, split
    equally across their add-ons, and an add-on joins the community with the most votes. This keeps
    accounts with large portfolios from dominating.

    A community is identified by its smallest add-on id and never spans two ownership groups. An
    add-on without owners forms a singleton community with no lead.
    """
    edges = materialize(ownership_edges(catalog))
    portfolio_sizes = edges.groupBy("user_id").agg(count("*").alias("n_owned"))
    edges = materialize(salted_lookup_join(edges, portfolio_sizes, ["user_id"]))
    parents = materialize(_find_strongest_ties(edges, min_strength))
    leads = resolve_chains(parents).selectExpr("node AS user_id", "target AS lead")

    assignments = materialize(
        salted_lookup_join(edges, leads, ["user_id"], "left")
        .groupBy("id", coalesce("lead", "user_id").alias("lead_user_id"))
        .agg(expr("sum(CAST(1 / n_owned AS decimal(28, 18))) AS votes"))
        .groupBy("id")
        .agg(expr("min_by(lead_user_id, struct(-votes, lead_user_id)) AS lead_user_id"))
    )
    communities = assignments.groupBy("lead_user_id").agg(
        F.min("id").alias("community_id"), count("*").alias("n_addons")
    )
    return catalog.addons.join(
        salted_lookup_join(assignments, communities, ["lead_user_id"]), "id", "left"
    ).selectExpr(
        "id",
        "coalesce(community_id, id) AS community_id",
        "lead_user_id",
        "coalesce(n_addons, 1) AS n_addons",
    )


def expand_by_community(
    ids: DataFrame, catalog: Catalog, kind: str, communities: DataFrame
) -> DataFrame:
    """Return ``id, guid, slug, community_id, n_seeds`` for live add-ons in the listed add-ons' communities."""
    members = communities.select("id", "community_id")
    seed_counts = (
        members.join(match(catalog, ids, kind, formats=["id"]), "id", "left_semi")
        .groupBy("community_id")
        .agg(count("*").alias("n_seeds"))
    )
    return live(catalog.addons).join(
        salted_lookup_join(members, seed_counts, ["community_id"]), "id"
    )


def _find_strongest_ties(edges: DataFrame, min_strength: float) -> DataFrame:
    """Return ``node, target``, mapping each user to their parent co-owner, if they have one.

    Tie strength is the cosine similarity of the two portfolios. Among users with equal portfolio
    sizes, the smaller id ranks higher, which prevents cycles. Equivalent users have identical ties,
    so ties are computed only for their representative (``first_twin``). The representative's
    self-tie gives the strength between users in that group.
    """
    teams = materialize(distinct_teams(edges))
    users = materialize(group_equivalent_users(teams, "n_owned"))
    representatives = users.filter("user_id = first_twin").select("user_id", "n_twins")
    partner_ranks_higher = expr(
        "n_theirs > n_owned OR n_theirs = n_owned AND partner < user_id"
    )
    parent_candidate = when(partner_ranks_higher, struct("strength", "partner"))
    strongest_ties = (
        _find_candidate_ties(
            materialize(salted_lookup_join(teams, representatives, ["user_id"]))
        )
        .withColumn("strength", expr("n_shared / sqrt(double(n_owned) * n_theirs)"))
        .filter(col("strength") >= min_strength)
        .groupBy(col("user_id").alias("first_twin"))
        .agg(
            F.max(parent_candidate).alias("upward"),
            expr(
                "max(IF(partner = user_id, struct(strength, partner), NULL)) AS to_first"
            ),
            F.max("strength").alias("best"),
        )
    )
    return (
        salted_lookup_join(users, strongest_ties, ["first_twin"])
        .withColumn(
            "tie", expr("IF(user_id = first_twin, upward, greatest(upward, to_first))")
        )
        .filter(col("tie.strength") >= _MIN_RELATIVE_STRENGTH * col("best"))
        .selectExpr("user_id AS node", "tie.partner AS target")
    )


def _find_candidate_ties(teams: DataFrame) -> DataFrame:
    """Return exact ``user_id, n_owned, partner, n_theirs, n_shared`` for each tie that may be a user's strongest.

    Add-ons with the same set of owners share one *team*. Each user is paired with every member of
    all their teams except the largest. Co-owners who share only that team have equal overlap with
    the user, so two candidates suffice: the lowest-ranked by portfolio size, and the one ranked
    immediately above the user. This avoids a quadratic self-join on a very large team.
    """
    largest_teams = teams.groupBy("user_id").agg(
        max_by("id", struct("size", "id")).alias("largest")
    )
    memberships = materialize(salted_lookup_join(teams, largest_teams, ["user_id"]))
    partners = teams.selectExpr("id", "user_id AS partner", "n_owned AS n_theirs")
    user_cols = ["user_id", "n_owned", "n_twins", "largest"]
    other_team_pairs = salted_many_to_many_join(
        memberships.filter("id != largest"), partners, ["id"]
    ).select(*user_cols, "partner", "n_theirs", "n_copies")

    member = expr("struct(user_id AS partner, n_owned AS n_theirs)")
    sort_keys = [-col("n_owned"), col("user_id")]
    lowest_ranked = teams.groupBy("id").agg(
        max_by(member, struct(*sort_keys)).alias("last")
    )
    with_previous = with_running_columns(
        memberships, ["id"], sort_keys, previous={"ahead": member}
    ).filter("id = largest")
    with_last = salted_lookup_join(
        with_previous, lowest_ranked, ["id"], like=memberships
    )
    largest_team_pairs = with_last.select(
        *user_cols, inline(array("ahead", "last", member)), lit(0).alias("n_copies")
    )

    pair_counts = (
        other_team_pairs.union(largest_team_pairs)
        .filter("partner != user_id OR n_twins > 1")
        .groupBy(*user_cols, "partner", "n_theirs")
        .agg(F.sum("n_copies").alias("n_met"))
    )
    largest_team_lookup = teams.selectExpr(
        "id AS largest", "user_id AS partner", "n_copies"
    )
    return salted_lookup_join(
        materialize(pair_counts), largest_team_lookup, ["largest", "partner"], "left"
    ).withColumn("n_shared", col("n_met") + zeroifnull("n_copies"))
