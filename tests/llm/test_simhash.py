import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64

from addonkeys.llm.components import assign_component_ids
from addonkeys.llm.simhash import (
    Ring,
    drop_near_duplicates,
    fingerprint,
    hamming_links,
    simhash_groups,
)
from tests.llm.corpus import documents, generate_text, min_reachable_ids
from tests.support import as_multiset, frame, collect_tuples

BASE_TEXT = generate_text(1, 900)
RECORDS = [
    *[(i, generate_text(i, 60)) for i in range(10, 30)],
    *[(i, f"{BASE_TEXT} {generate_text(i, 2)}") for i in range(30, 50)],
    *[
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One  Two"),
        (5, "one\ntwo"),
        (6, "É"),
        (7, "é"),
        (8, "a\xa0b"),
    ],
    *[
        (9, "same row"),
        (9, "same row"),
        (9, "same id only"),
        (None, BASE_TEXT),
        (None, "no id at all"),
    ],
    (50, generate_text(2, 60_000)),
]


def reference_fingerprint(text, width=4):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
        if words
        else []
    )
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_adjacency_matrix(fingerprints, max_distance):
    return np.array(
        [
            [((a ^ b) % 2**64).bit_count() <= max_distance for a in fingerprints]
            for b in fingerprints
        ]
    )


@given(st.text("abAB é\n\t\x1c\xa0"), st.integers(1, 5))
def test_fingerprint_matches_reference(text, width):
    assert fingerprint(text.encode(), width) % 2**64 == reference_fingerprint(
        text, width
    )


@given(st.sets(st.integers(0, 63), max_size=8), st.integers(0, 3), st.integers(0, 40))
def test_similar_fingerprints_share_a_key_with_all_chains_within_budget(
    flipped_bits, slack, log_buckets
):
    ring = Ring(len(flipped_bits) + slack)
    diff_mask = sum(1 << bit for bit in flipped_bits)
    assert any(
        any(
            not diff_mask & mask
            for mask in ring.key_masks(start, ring.key_length(2**log_buckets))
        )
        and all(
            (diff_mask & int(ring.chain_masks(length)[start])).bit_count()
            <= ring.budget(length)
            for length in range(1, ring.n_segments + 1)
        )
        for start in range(ring.n_segments)
    )


def test_key_count_and_width_grow_with_bucket_count():
    masks = [
        Ring(4).key_masks(1, Ring(4).key_length(n_buckets))
        for n_buckets in (1e3, 1e7, 1e9)
    ]
    assert [(len(keys), min(mask.bit_count() for mask in keys)) for keys in masks] == [
        (2, 19),
        (5, 25),
        (14, 31),
    ]


def test_groups_match_brute_force(spark):
    ids = [doc_id for doc_id, _ in RECORDS]
    fingerprints = [reference_fingerprint(text) for _, text in RECORDS]
    actual = [
        (doc_id, bits % 2**64, group)
        for doc_id, bits, group in collect_tuples(
            simhash_groups(documents(spark, RECORDS))
        )
    ]
    assert as_multiset(actual) == as_multiset(
        list(
            zip(
                ids,
                fingerprints,
                min_reachable_ids(ids, hamming_adjacency_matrix(fingerprints, 4)),
            )
        )
    )


@pytest.mark.parametrize("distance, lane_size", [(4, 3), (6, 256), (9, 2)])
def test_skewed_buckets_preserve_connected_components(spark, distance, lane_size):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(4)]
    while len(fingerprints) < 400:
        flipped_bits = rng.sample(range(64), distance + rng.randint(-1, 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = [bits - 2**63 for bits in set(fingerprints)]
    nodes_df = frame(spark, list(enumerate(fingerprints)), id="bigint", node="bigint")
    components_df = assign_component_ids(
        nodes_df, hamming_links(nodes_df, distance, lane_size)
    ).select("id", "component_id")
    assert sorted(collect_tuples(components_df)) == list(
        enumerate(
            min_reachable_ids(
                range(len(fingerprints)),
                hamming_adjacency_matrix(fingerprints, distance),
            )
        )
    )


def test_large_near_duplicate_group_forms_one_component(spark):
    nodes_df = (
        spark.range(60_000)
        .selectExpr("id", "id AS node")
        .union(spark.range(-1, 0).selectExpr("id", "id"))
    )
    components_df = assign_component_ids(nodes_df, hamming_links(nodes_df, 4, 64))
    assert sorted(collect_tuples(components_df.groupBy("component_id").count())) == [
        (-1, 1),
        (0, 60_000),
    ]


def test_deduplication_keeps_one_original_row_per_group(spark):
    docs_df = documents(spark, RECORDS[:-1])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    rows = collect_tuples(deduplicated_df)
    assert set(rows) <= set(collect_tuples(docs_df))
    assert as_multiset([row[0] for row in rows]) == as_multiset(
        [1, 4, 6, 7, 8, 9, 9, None, *range(10, 31)]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(documents(spark, [])).isEmpty()
