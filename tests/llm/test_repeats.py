import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from addonkeys.llm.repeats import remove_repeats
from addonkeys.llm.suffix_arrays import (
    longest_previous_factors,
    minimizers,
    suffix_array,
)
from tests.llm.corpus import documents, generate_text
from tests.support import as_multiset

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 97, 200]), min_size=8, max_size=80
).map(bytes)


def brute_force_repeats(records, length, keep_first):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in records]
    counts = Counter(
        data[i : i + length] for _, data in texts for i in range(len(data) - length + 1)
    )
    seen, rows = set(), []
    for doc_id, data in sorted(texts, key=lambda row: (row[0] is None, row[0])):
        removal_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            substring = data[i : i + length]
            removal_mask[i : i + length] |= (
                substring in seen if keep_first else counts[substring] > 1
            )
            seen.add(substring)
        n_spans = sum(is_removed for is_removed, _ in groupby(removal_mask.tolist()))
        rows.append(
            (
                doc_id,
                len(data),
                n_spans,
                np.frombuffer(data, np.uint8)[~removal_mask].tobytes(),
            )
        )
    return rows


def assert_matches_brute_force(spark, records, length, keep_first, **options):
    rows = remove_repeats(
        documents(spark, records), length, keep_first, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, len(row.spans), bytes(row.kept)) for row in rows
    ]
    assert as_multiset(actual) == as_multiset(
        brute_force_repeats(records, length, keep_first)
    )


@given(SMALL_ALPHABET_BYTES, st.integers(1, 8))
def test_minimizer_depends_only_on_its_window(data, width):
    array = np.frombuffer(data, np.uint8)
    expected = [
        minimizers(array[i : i + 8], 8, width).item() for i in range(len(data) - 7)
    ]
    assert minimizers(array, 8, width).tolist() == expected


@given(SMALL_ALPHABET_BYTES, st.integers(1, 6))
def test_longest_previous_factors_match_brute_force(data, min_length):
    starts = np.arange(len(data) - 5)
    order, lcp = suffix_array(np.frombuffer(data, np.uint8), starts, 6)
    assert order.tolist() == sorted(starts, key=lambda i: data[i : i + 6])
    factor_lengths = [
        max(
            (len(commonprefix([data[i : i + 6], data[j:]])) for j in range(i)),
            default=0,
        )
        for i in order
    ]
    assert longest_previous_factors(order, lcp, min_length).tolist() == [
        n * (n >= min_length) for n in factor_lengths
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_edge_cases_match_brute_force(spark, keep_first):
    passage = generate_text(1, 300)
    long_text = generate_text(2, 30_000)
    min_length_text = "".join(random.Random(0).choices("abcdefgh", k=400))
    records = [
        *[
            (
                i,
                f"{generate_text(i, 70)} {passage[i : 1500 - 9 * i]} {generate_text(-i - 500, 30)}",
            )
            for i in range(20, 60)
        ],
        *[
            (1, None),
            (2, ""),
            (3, "short"),
            (3, "short"),
            (4, "é" * 5_000),
            (5, "ab" * 200),
        ],
        *[(6, long_text), (None, passage)],
        *[
            (7, min_length_text),
            (8, f"<{min_length_text}>"),
            (9, f"<{min_length_text[1:]}"),
            (10, min_length_text[:200]),
            (11, min_length_text[200:]),
        ],
        *[(12, generate_text(12, 200))] * 2,
        *[
            (13, f"{generate_text(13, 100)}|{generate_text(13, 100)}"),
            (14, long_text[55_000:70_000]),
            (-1, long_text[-500:]),
        ],
    ]
    assert_matches_brute_force(spark, records, 400, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_splits_oversized_buckets_for_passage_repeated_in_many_contexts(
    spark, keep_first
):
    rng = random.Random(1)

    def generate_noise():
        return "".join(rng.choices("xy", k=rng.randint(0, 40)))

    records = [
        (
            i,
            generate_noise()
            + generate_text(0, 20)[: rng.choice([45, 55, 70])]
            + generate_noise(),
        )
        for i in range(300)
    ]
    assert_matches_brute_force(spark, records, 60, keep_first, bucket_suffixes=2)


def test_detects_self_overlapping_repeats(spark):
    rng = random.Random(2)
    patterns = [
        "".join(rng.choices("abcdefgh", k=period)) for period in range(3, 500, 7)
    ]
    records = [
        (i, (pattern * 200)[: 399 + len(pattern) + i % 3 * 9])
        for i, pattern in enumerate(patterns)
    ]
    assert_matches_brute_force(spark, records, 400, keep_first=False)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
