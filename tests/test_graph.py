"""Tests comparing the iterative graph jobs with pure Python implementations on adversarial graphs."""

import heapq
import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from addonkeys import Catalog, expand, identifiers_from
from addonkeys.graph.communities import expand_by_community, ownership_communities
from addonkeys.graph.components import connected_components
from addonkeys.graph.distances import shortest_distances
from addonkeys.graph.pointers import resolve_chains
from addonkeys.graph.proximity import seed_proximity
from addonkeys.graph.reach import expand_transitively
from addonkeys.operators.owners import portfolios
from addonkeys.runtime.scratch import materialize
from tests.support import as_multiset, frame, collect_tuples, write_tables


def make_catalog_from_owners(spark, data_dir, owners, not_live=()):
    """Build a catalog from a mapping of add-on ID to owner IDs."""
    addons = [(n, None if n in not_live else f"@{n}", None) for n in owners]
    rows = [
        (n, user, position)
        for n, users in owners.items()
        for position, user in enumerate(users)
    ]
    return Catalog.from_parquet(
        spark, write_tables(data_dir, addons=addons, addons_users=rows)
    )


def dijkstra(edges, source):
    adjacency = defaultdict(list)
    for a, b, length in edges:
        adjacency[a].append((b, length))
        adjacency[b].append((a, length))
    distances, queue = {}, [(0, source)]
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for neighbour, length in adjacency[node]:
                heapq.heappush(queue, (distance + length, neighbour))
    return distances


def to_member_sets(pairs):
    groups = defaultdict(set)
    for member, group in pairs:
        groups[group].add(member)
    return {frozenset(members) for members in groups.values()}


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    edges = [*pairwise(range(400)), *[(1000, n) for n in range(1001, 1200)]]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    weighted_edges = [(a, b, 1) for a, b in edges]
    expected = {frozenset(dijkstra(weighted_edges, a)) for a, _ in edges}
    assert (
        to_member_sets(
            collect_tuples(
                connected_components(frame(spark, edges, a="bigint", b="bigint"))
            )
        )
        == expected
    )


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    pointers = [
        *pairwise(range(201)),
        *pairwise(range(300, 340)),
        (339, 320),
        (500, 500),
        (600, None),
    ]
    expected = [(n, 200, 200 - n) for n in range(200)] + [
        (n, None, None) for n in [*range(300, 340), 500]
    ]
    assert as_multiset(
        resolve_chains(frame(spark, pointers, node="bigint", target="bigint"))
    ) == as_multiset([*expected, (600, None, 1)])


def test_shortest_distances_on_dense_core_with_sparse_periphery(spark):
    rng = random.Random(6)
    pairs = [(a, b) for a in range(10) for b in range(a)] + [(100, 101)]
    pairs += [
        (n, rng.randrange(n)) for n in range(10, 40) for _ in range(rng.randrange(1, 3))
    ]
    edges = [(a, b, rng.randrange(1, 30)) for a, b in pairs]
    result = shortest_distances(
        frame(spark, edges, a="bigint", b="bigint", length="bigint"),
        lit(39).cast("bigint"),
    )
    assert as_multiset(result) == as_multiset(list(dijkstra(edges, 39).items()))


def test_transitive_expansion_continues_beyond_search_hops(spark, tmp_path):
    owners = {n: [n, n + 1] for n in range(150)} | {500: [500], 501: [], 502: [100]}
    catalog = make_catalog_from_owners(spark, tmp_path, owners, not_live={70})
    result = expand_transitively(
        identifiers_from(spark, [10, 501]), catalog, "id", search_hops=2
    )
    expected = [(n, abs(n - 10)) for n in range(150) if n != 70] + [(501, 0), (502, 90)]
    assert as_multiset(result.select("id", "hops")) == as_multiset(expected)


def test_seed_proximity_matches_full_power_iteration(spark, tmp_path):
    owners = {n: [n, n + 1] for n in range(8)} | {20: [1], 21: [1, 2, 20], 22: []}
    adjacency = defaultdict(list)
    for addon, users in owners.items():
        for user in users:
            adjacency["addon", addon].append(("user", user))
            adjacency["user", user].append(("addon", addon))
    scores = seed_scores = {
        node: float(node in [("addon", 0), ("addon", 20)]) for node in adjacency
    }
    for _ in range(6):
        scores = {
            node: 0.15 * seed_scores[node]
            + 0.85 * sum(scores[other] / len(adjacency[other]) for other in neighbours)
            for node, neighbours in adjacency.items()
        }
    expected = {
        node_id: score
        for (node_type, node_id), score in scores.items()
        if node_type == "addon" and score > 0
    }
    result = seed_proximity(
        identifiers_from(spark, [0, 20, 22]),
        make_catalog_from_owners(spark, tmp_path, owners),
        "id",
        6,
    )
    assert dict(collect_tuples(result.select("id", "score"))) == pytest.approx(expected)
    assert 7 not in expected


def test_shared_account_does_not_merge_teams(spark, tmp_path, as_if_large):
    hub = 9999
    teams = [frozenset(range(100 * n, 100 * n + 4)) for n in range(1, 25)]
    owners = {}
    for team in teams:
        lead = min(team)
        members = [
            [lead, lead + 1],
            [lead, lead + 1, lead + 2],
            [lead, lead + 2],
            [lead, lead + 3],
        ]
        # The hub account co-owns every add-on of most teams, and one add-on of each remaining team.
        owners |= {
            n: users + [hub] * (lead > 400 or n == lead)
            for n, users in zip(sorted(team), members)
        }
    owners |= {1: [hub], 2: [hub], 3: [], 4: [44, 45]}
    catalog = make_catalog_from_owners(spark, tmp_path, owners)
    seed = identifiers_from(spark, [500])

    communities = materialize(ownership_communities(catalog))
    expected = {*teams, frozenset({1, 2}), frozenset({3}), frozenset({4})}
    assert as_multiset(communities.drop("lead_user_id")) == as_multiset(
        [(n, min(team), len(team)) for team in expected for n in team]
    )
    assert expand(seed, catalog, "id").count() > 80
    assert {
        row.id
        for row in expand_by_community(seed, catalog, "id", communities).collect()
    } == teams[4]


def test_low_degree_shared_account_does_not_merge_dense_teams(spark, tmp_path):
    teams = [frozenset(range(10 * n, 10 * n + 3)) for n in range(1, 8)]
    owners = {n: [min(team), min(team) + 1] for team in teams for n in team}
    for team in teams[:4]:
        owners[min(team)].append(998)
    for addon in frozenset().union(*teams[4:]):
        owners[addon].append(999)
    communities = ownership_communities(
        make_catalog_from_owners(spark, tmp_path, owners)
    )
    assert to_member_sets(
        collect_tuples(communities.select("id", "community_id"))
    ) == set(teams)


def test_shared_account_does_not_merge_solo_developers(spark, tmp_path):
    catalog = make_catalog_from_owners(
        spark, tmp_path, {n: [n, 9999] for n in range(200)}
    )
    communities = materialize(ownership_communities(catalog))
    assert as_multiset(communities) == as_multiset([(n, n, n, 1) for n in range(200)])
    expanded = expand_by_community(
        identifiers_from(spark, [7]), catalog, "id", communities
    )
    assert [row.id for row in expanded.collect()] == [7]


def test_communities_use_strongest_edge_regardless_of_guest_owner_sort_order(
    spark, tmp_path
):
    owners, teams = {}, []
    for base_id, guest_portfolio_size in [(1000, 1), (2000, 5), (3000, 8)]:
        owner_a, owner_b, guests = (
            base_id,
            base_id + 99,
            range(base_id + 1, base_id + 5),
        )
        team = {guest: [owner_a, owner_b, guest] for guest in guests}
        team |= {base_id + 5: [owner_a], base_id + 6: [owner_a], base_id + 7: [owner_b]}
        owners |= team | {
            guest + 100 * n: [guest]
            for guest in guests
            for n in range(1, guest_portfolio_size)
        }
        teams.append(frozenset(team))
    communities = ownership_communities(
        make_catalog_from_owners(spark, tmp_path, owners)
    )
    assert set(teams) <= to_member_sets(
        collect_tuples(communities.select("id", "community_id"))
    )


def test_large_overlapping_teams_avoid_all_pairs_join(spark, tmp_path):
    catalog = make_catalog_from_owners(
        spark, tmp_path, {1: range(60_000), 2: range(10, 60_005), 3: [20, 70_000]}
    )
    write_tables(tmp_path, addon_versions=[], version_files=[])
    expected_counts = {
        (59_999,): 10,
        (60_004,): 59_989,
        (60_005,): 1,
        (59_994,): 5,
        (1,): 1,
    }
    assert as_multiset(portfolios(catalog).select("n_co_owners")) == expected_counts
    assert to_member_sets(
        collect_tuples(ownership_communities(catalog).select("id", "community_id"))
    ) == {frozenset({1, 2, 3})}
