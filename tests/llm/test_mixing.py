import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, transform

from addonkeys.llm.mixing import mix_sources, permute_index
from tests.llm.corpus import documents
from tests.support import as_multiset, collect_tuples

RNG = random.Random(0)


def make_record(doc_id, n_words, source):
    return doc_id, " \n".join(f"{doc_id}:{i}" for i in range(n_words)), None, source


RECORDS = [
    *[
        make_record(
            i,
            RNG.randint(1, 90),
            RNG.choice(["hot", "hot", "hot", "b", "é", "Z", None]),
        )
        for i in range(200)
    ],
    *[
        make_record(200, 5_000, "hot"),
        make_record(201, 7, "tiny"),
        make_record(None, 30, "b"),
        *[make_record(202, 40, "b")] * 3,
    ],
    *[
        (203, None, None, "b"),
        (204, "", None, "void"),
        (205, " \t", None, None),
        (206, "a\xa0b\x0bc", None, ""),
    ],
]


def reference_targets(sizes, weights, fraction, max_repeats):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = fraction * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / (sum(uncapped.values()) or 1)
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped
            if targets[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        documents(spark, RECORDS), [1, 2, 3], block_words=16, shard_blocks=50
    )


def assert_meets_targets(usage_df, weights, fraction=1.0, max_repeats=3):
    rows = usage_df.collect()
    sizes = Counter()
    sampled_words = Counter()
    expected = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, _, source in RECORDS
    ]
    assert as_multiset(
        [(row.doc_id, row.size, row.source) for row in rows]
    ) == as_multiset(expected)
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_targets(
        sizes,
        {source: weights.get(source, 0) for source in sizes},
        fraction,
        max_repeats,
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_words[row.source] - row.target) <= 0.5
        assert 0 <= row.taken <= max_repeats * row.size


def test_sources_meet_capped_targets(mix):
    assert_meets_targets(
        mix.usage(),
        dict(zip(["", "Z", "b", "hot", "tiny", "void", "é", None], [1, 2, 3] * 3)),
    )


@pytest.mark.parametrize("share", [0.3, 5.0])
def test_named_weights_exclude_unlisted_sources(spark, share):
    weights = {"hot": 1, None: 0.5, "tiny": 4}
    mix = mix_sources(documents(spark, RECORDS), weights, share, max_repeats=2)
    assert_meets_targets(mix.usage(), weights, share, 2)


def test_shards_are_independent_of_input_partitioning_and_skew_splitting(
    spark, mix, as_if_large
):
    rerun_mix = mix_sources(
        documents(spark, RECORDS[::-1], 7), [1, 2, 3], block_words=16, shard_blocks=50
    )
    assert as_multiset(rerun_mix.shards()) == as_multiset(mix.shards())


def test_shards_are_full_and_source_counts_have_multinomial_variance(mix):
    blocks = defaultdict(list)
    for shard, slot, offset, source, _, _, n_words in collect_tuples(mix.shards()):
        blocks[shard * 50 + slot, source].extend(range(offset, offset + n_words))
    assert sorted(block_index for block_index, _ in blocks) == list(range(len(blocks)))
    assert all(
        sorted(offsets) == list(range(len(offsets))) and len(offsets) <= 16
        for offsets in blocks.values()
    )
    assert np.mean([len(offsets) == 16 for offsets in blocks.values()]) > 0.95
    counts = np.bincount(
        [block_index // 50 for block_index, source in blocks if source == "b"]
    )[: len(blocks) // 50]
    assert 0.3 < counts.var() / (counts.mean() * (1 - counts.mean() / 50)) < 3


def test_mixed_documents_and_shards_contain_same_words(mix):
    words_by_doc = {
        doc_id: (text or "").encode().split() for doc_id, text, _, _ in RECORDS
    }
    expected = [
        word
        for *_, doc_id, start, n in collect_tuples(mix.shards())
        for word in words_by_doc[doc_id][start : start + n]
    ]
    mixed_df = mix.documents()
    assert mixed_df.dtypes == mix.docs.dtypes
    rows = mixed_df.collect()
    assert as_multiset(
        [word for row in rows for word in row.text.encode().split()]
    ) == as_multiset(expected)
    assert all(row.n_chars == len(row.text) and row.key == "extra" for row in rows)


def test_permutations_are_key_dependent_bijections(spark):
    cases_df = spark.createDataFrame(
        [(size, key) for size in (1, 2, 7, 500) for key in (1, 2)],
        "size bigint, key int",
    )
    permutation_col = transform(
        expr("sequence(0, size - 1)"),
        lambda i: permute_index(i, col("size"), col("key")),
    )
    actual = [
        permutation
        for (permutation,) in collect_tuples(cases_df.select(permutation_col))
    ]
    assert all(
        sorted(permutation) == list(range(len(permutation))) for permutation in actual
    )
    assert np.abs(np.corrcoef([range(500), *actual[-2:]]) - np.eye(3)).max() < 0.2


@pytest.mark.parametrize("records", [[], [(1, None)]])
def test_input_without_words_returns_empty_mix(spark, records):
    mix = mix_sources(documents(spark, records), [1])
    assert collect_tuples(mix.usage()) == [(1, 0, 0, 0.0, 0, None)] * len(records)
    assert mix.documents().isEmpty()
