"""Tests for list similarity and slug suggestions against brute-force pairwise comparison in Python."""

import random
from itertools import combinations

import pytest

from addonkeys import Catalog, identifiers_from
from addonkeys.operators.repair import suggest_slugs
from addonkeys.operators.similarity import similar_lists
from tests.support import as_multiset, frame, rows_moved, session_settings, table


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def test_suggests_all_slugs_at_edit_distance_one(spark):
    rng = random.Random(8)

    def generate_strings(n):
        return [
            "".join(rng.choices("abA é\N{GRINNING FACE}", k=rng.randrange(6)))
            for _ in range(n)
        ]

    slugs = generate_strings(150)
    inputs = generate_strings(150)
    catalog = Catalog.of(
        addons=table(
            spark, "addons", [(n, "@a", slug) for n, slug in enumerate([*slugs, None])]
        )
    )
    expected = [
        (value, n, slug)
        for value in set(inputs) - {*slugs, ""}
        for n, slug in enumerate(slugs)
        if slug and edit_distance(value, slug) == 1
    ]
    assert len(expected) > 100
    assert as_multiset(
        suggest_slugs(identifiers_from(spark, [*inputs, None]), catalog)
    ) == as_multiset(expected)


def test_long_slugs_are_compared_without_truncation(spark):
    prefix = "ab" * 2000
    catalog = Catalog.of(addons=table(spark, "addons", [(1, "@a", prefix + "cd")]))
    ids = identifiers_from(spark, [prefix + "c", prefix + "dc", "z" * 500_000])
    assert as_multiset(suggest_slugs(ids, catalog)) == as_multiset(
        [(prefix + "c", 1, prefix + "cd")]
    )


@pytest.mark.parametrize("crowded_above", [0, 2, 1_000])
def test_suggestions_are_independent_of_block_size_threshold(spark, crowded_above):
    rng = random.Random(10)

    def generate_strings(n):
        return [
            "".join(rng.choices("aé\N{GRINNING FACE}", [6, 2, 1], k=rng.randint(1, 11)))
            for _ in range(n)
        ]

    slugs = generate_strings(200)
    inputs = generate_strings(200)
    catalog = Catalog.of(
        addons=table(spark, "addons", [(n, "@a", slug) for n, slug in enumerate(slugs)])
    )
    unmatched = set(inputs) - set(slugs)
    expected = [
        (value, n, slug)
        for value in unmatched
        for n, slug in enumerate(slugs)
        if edit_distance(value, slug) == 1
    ]
    assert len(expected) > 100
    assert as_multiset(
        suggest_slugs(identifiers_from(spark, inputs), catalog, crowded_above)
    ) == as_multiset(expected)


def test_slugs_with_common_suffix_are_not_exploded_per_character(spark):
    rng = random.Random(11)
    slugs = [
        f"{rng.getrandbits(64):016x}-password-manager-for-teams" for _ in range(2_000)
    ]
    catalog = Catalog.of(
        addons=table(spark, "addons", [(n, "@a", slug) for n, slug in enumerate(slugs)])
    )
    expected = [
        (slug[:n] + slug[n + 1 :], n, slug) for n, slug in enumerate(slugs[:43])
    ]
    ids = identifiers_from(spark, [value for value, _, _ in expected])
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), rows_moved(spark) as row_counts:
        assert as_multiset(suggest_slugs(ids, catalog)) == as_multiset(expected)
    assert len(slugs) < row_counts.total() < 10 * len(slugs)


@pytest.mark.parametrize("min_shared, min_percent", [(10, 70), (1, 30)])
def test_finds_all_similar_lists(spark, min_shared, min_percent):
    rng = random.Random(9)
    base_lists = [
        rng.sample(range(120), size) for size in (3, 9, 10, 11, 14, 20, 20, 50)
    ]
    lists = [
        {
            "popular",
            *[
                str(n if rng.random() > mutation_rate else rng.randrange(400))
                for n in base_list
            ],
        }
        for base_list in base_lists
        for mutation_rate in (0, 0, 0, 0.05, 0.1, 0.1, 0.2, 0.3)
    ]
    expected = [
        (a, b, len(left & right), len(left | right))
        for (a, left), (b, right) in combinations(enumerate(lists), 2)
        if len(left & right) >= min_shared
        and 100 * len(left & right) >= min_percent * len(left | right)
    ]
    records = [
        (n, value)
        for n, values in enumerate(lists)
        for value in [*values, "popular", "", None]
    ]
    lines = frame(spark, records, list_id="bigint", identifier="string")
    assert len(expected) > 50
    assert as_multiset(similar_lists(lines, min_shared, min_percent)) == as_multiset(
        expected
    )
