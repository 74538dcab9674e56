"""User reports: add-on portfolios, co-ownership and involvement in an input list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    max_by,
    struct,
    when,
)

from addonkeys.functions.addons import is_live
from addonkeys.operators.matching import flag_seeds
from addonkeys.operators.ownership import PRIMARY_POSITION, ownership_edges
from addonkeys.operators.sets import (
    FINGERPRINT_COLUMNS,
    compute_fingerprints,
    deduplicate_by_fingerprint,
)
from addonkeys.operators.webextensions import flag_webextension
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.skew import salted_many_to_many_join, salted_lookup_join
from addonkeys.sources.catalog import Catalog


def seeded_edges(ids: DataFrame, catalog: Catalog, kind: str) -> DataFrame:
    """Return all ownership edges as ``id, user_id, is_seed, is_live``, flagging listed add-ons as seeds."""
    return ownership_edges(catalog, flag_seeds(catalog, ids, kind))


def involvement(ids: DataFrame, catalog: Catalog, kind: str) -> DataFrame:
    """Count listed and total add-ons for each owner of a listed add-on, returning ``user_id, n_seeds, n_addons``."""
    return (
        seeded_edges(ids, catalog, kind)
        .groupBy("user_id")
        .agg(count_if("is_seed").alias("n_seeds"), count("*").alias("n_addons"))
        .filter("n_seeds > 0")
    )


def explain_expansion(ids: DataFrame, catalog: Catalog, kind: str) -> DataFrame:
    """Return ``id, is_seed, n_involved, via_seed_id, via_user_id`` for each add-on in an expansion.

    ``via_seed_id`` is the smallest id of another listed add-on with a shared owner, and
    ``via_user_id`` is the smallest such owner. Each user's add-ons are compared only with that
    user's smallest seed, so the cost is linear in the number of ownership rows.
    """
    edges = materialize(seeded_edges(ids, catalog, kind))
    first_seeds = (
        edges.filter("is_seed").groupBy("user_id").agg(F.min("id").alias("first_seed"))
    )
    # Attribute a user's other add-ons to the first seed; reverse links attribute the first seed to the other seeds.
    forward_link = (
        "named_struct('id', id, 'via', nullif(first_seed, id), 'is_own_row', true)"
    )
    reverse_link = "named_struct('id', first_seed, 'via', id, 'is_own_row', false)"
    links = salted_lookup_join(edges, first_seeds, ["user_id"]).selectExpr(
        f"inline(IF(is_seed AND id != first_seed, array({forward_link}, {reverse_link}), array({forward_link})))",
        "user_id",
        "is_seed",
        "is_live",
    )
    return (
        links.groupBy("id", "is_seed")
        .agg(
            expr("count_if(is_own_row AND is_live)").alias("n_involved"),
            F.min(when(col("via").isNotNull(), struct("via", "user_id"))).alias("best"),
        )
        .filter("n_involved > 0")
        .selectExpr(
            "id",
            "is_seed",
            "n_involved",
            "best.via AS via_seed_id",
            "best.user_id AS via_user_id",
        )
    )


def portfolios(catalog: Catalog) -> DataFrame:
    """Return ``user_id, n_addons, n_primary, n_live, n_live_wx, n_co_owners`` for every user.

    Only add-ons present in the catalog are counted, so all of a user's counts may be zero.
    """
    addons = flag_webextension(
        catalog.addons.select("id", is_live().alias("is_live")), catalog
    )
    roles = catalog.ownership.groupBy("id", "user_id").agg(
        bool_or(col("position") == PRIMARY_POSITION).alias("is_primary")
    )
    owned_addons = materialize(
        salted_lookup_join(roles, addons, ["id"], "left", like=catalog.ownership)
    )
    in_catalog = col("is_live").isNotNull()
    counts = owned_addons.groupBy("user_id").agg(
        count_if(in_catalog).alias("n_addons"),
        count_if(in_catalog & col("is_primary")).alias("n_primary"),
        count_if("is_live").alias("n_live"),
        count_if(col("is_live") & col("has_webextension")).alias("n_live_wx"),
    )
    co_owner_counts = _count_co_owners(
        materialize(
            distinct_teams(owned_addons.filter(in_catalog).select("id", "user_id"))
        )
    )
    return counts.join(co_owner_counts, "user_id", "left").fillna({"n_co_owners": 0})


def co_owner_pairs(catalog: Catalog) -> DataFrame:
    """Return ``user_a, user_b, n_shared, n_either`` for every pair of users who co-own an add-on.

    The output requires every pair, so none can be pruned. Pairs are generated once per distinct
    team rather than per add-on, and salting spreads a large team's pairs across tasks.
    """
    edges = materialize(ownership_edges(catalog))
    addon_counts = edges.groupBy("user_id").agg(count("*").alias("n_owned"))
    teams = materialize(
        salted_lookup_join(distinct_teams(edges), addon_counts, ["user_id"], like=edges)
    )
    left = teams.selectExpr("id", "n_copies", "user_id AS user_a", "n_owned AS n_a")
    right = teams.selectExpr("id", "user_id AS user_b", "n_owned AS n_b")
    return (
        salted_many_to_many_join(left, right, ["id"])
        .filter("user_a < user_b")
        .groupBy("user_a", "user_b", "n_a", "n_b")
        .agg(F.sum("n_copies").alias("n_shared"))
        .selectExpr("user_a", "user_b", "n_shared", "n_a + n_b - n_shared AS n_either")
    )


def distinct_teams(edges: DataFrame) -> DataFrame:
    """Return ``id, user_id, size, n_copies`` for the members of each distinct set of two or more owners."""
    teams = deduplicate_by_fingerprint(
        compute_fingerprints(edges, "id", "user_id").filter("size > 1"), "id"
    )
    return salted_lookup_join(edges, teams.select("id", "size", "n_copies"), ["id"])


def group_equivalent_users(teams: DataFrame, *extra_keys: str) -> DataFrame:
    """Group users with identical team memberships and equal values in ``extra_keys``.

    Returns ``user_id, first_twin, n_twins``: each user, the group's smallest user id and the group's size.
    """
    fingerprints = materialize(
        compute_fingerprints(
            teams, "user_id", "id", *[F.max(name).alias(name) for name in extra_keys]
        )
    )
    group_keys = [*FINGERPRINT_COLUMNS, *extra_keys]
    representatives = fingerprints.groupBy(*group_keys).agg(
        F.min("user_id").alias("first_twin"), count("*").alias("n_twins")
    )
    return salted_lookup_join(fingerprints, representatives, group_keys).select(
        "user_id", "first_twin", "n_twins"
    )


def _count_co_owners(teams: DataFrame) -> DataFrame:
    """Return ``user_id, n_co_owners`` for users with at least one co-owner.

    Each user's largest team is counted from its size, so the largest team overall is never self-joined.
    Smaller teams use one representative per group of equivalent users, which limits fan-out when large teams overlap.
    """
    users = materialize(group_equivalent_users(teams))
    representatives = users.filter("user_id = first_twin").select("user_id", "n_twins")
    teams = materialize(salted_lookup_join(teams, representatives, ["user_id"]))
    largest_teams = teams.groupBy("user_id").agg(
        max_by("id", struct("size", "id")).alias("largest"),
        (F.max("size") - 1).alias("n_others"),
    )
    smaller_teams = (
        salted_lookup_join(teams, largest_teams, ["user_id"])
        .filter("id != largest")
        .select("id", "user_id", "largest")
    )
    members = teams.selectExpr("id", "user_id AS partner", "n_twins")
    co_owners = (
        salted_many_to_many_join(smaller_teams, members, ["id"]).drop("id").distinct()
    )
    extra_co_owners = salted_lookup_join(
        co_owners,
        members.selectExpr("id AS largest", "partner"),
        ["largest", "partner"],
        "left_anti",
    )
    counts = (
        largest_teams.select("user_id", "n_others")
        .union(extra_co_owners.select("user_id", "n_twins"))
        .groupBy(col("user_id").alias("first_twin"))
        .agg(F.sum("n_others").alias("n_co_owners"))
    )
    return salted_lookup_join(users, counts, ["first_twin"]).select(
        "user_id", "n_co_owners"
    )
