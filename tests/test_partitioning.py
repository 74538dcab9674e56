"""Tests for classifying identifiers as IDs, GUIDs or slugs."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from addonkeys import (
    KINDS,
    classify,
    detect_kind,
    identifiers_from,
    kind_counts,
    partition,
)
from addonkeys.operators.partitioning import preaggregate_line_counts
from tests.support import as_multiset, frame, collect_tuples

UUID = "ABCDEF00-0000-4000-8000-00000000000a"
EXAMPLES = {
    "id": ["123", "0", "007", "9" * 30],
    "guid": ["@guid", "a.b-c_d@example.org", f"{{{UUID}}}", "a" * 100_000 + "@b"],
    "slug": [
        "slug",
        "-1",
        "1.0",
        " 12",
        "12\n",
        "@a\n",
        "a@",
        "a@b@c",
        "é@a",
        "１２",
        "{not-a-uuid}",
        UUID,
        " ",
    ],
    None: ["", None],
}


def test_classifies_values_by_pattern(spark):
    expected = [(value, kind) for kind, values in EXAMPLES.items() for value in values]
    assert (
        collect_tuples(
            classify(identifiers_from(spark, [value for value, _ in expected]))
        )
        == expected
    )


def test_classify_accepts_custom_patterns(spark):
    classified_df = classify(
        identifiers_from(spark, ["#1", "1"]), id_pattern=r"\A#[0-9]+\z"
    )
    assert collect_tuples(classified_df) == [("#1", "id"), ("1", "slug")]


@pytest.mark.parametrize(
    "values, kind",
    [
        (["1", "2"], "id"),
        (["@a", ""], "guid"),
        (["a", "2048"], "slug"),
        ([], "slug"),
        (["1", "@a"], "mixed"),
        (["a", "@a"], "mixed"),
    ],
)
def test_detects_list_kind(spark, values, kind):
    assert detect_kind(identifiers_from(spark, values)).first().detected_kind == kind


@pytest.mark.parametrize(
    "kinds, expected",
    [
        (None, ["123", "123", "@guid", "slug"]),
        (["guid"], ["@guid"]),
        (["guid", "id"], ["123", "123", "@guid"]),
    ],
)
def test_partition_returns_kinds_in_fixed_order(spark, kinds, expected):
    result_df = partition(
        identifiers_from(spark, ["slug", "123", "", "@guid", "123"]), kinds
    )
    assert [value for value, _ in collect_tuples(result_df)] == expected


def test_partition_rejects_unknown_kind(spark):
    with pytest.raises(ValueError):
        partition(identifiers_from(spark, ["1"]), ["user_id"])


def test_preaggregation_counts_distinct_lines_per_bucket(spark):
    line_numbers = [*range(-64, 128), 2**63 - 1]
    lines_df = frame(
        spark, [(1, n) for n in line_numbers * 2], list_id="bigint", line_no="bigint"
    )
    assert as_multiset(preaggregate_line_counts(lines_df)) == {(1, 64): 3, (1, 1): 1}


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(values=st.lists(st.text("01a@.{} \né", max_size=4), min_size=40))
def test_kinds_are_disjoint_and_cover_all_non_empty_values(spark, values):
    identifiers_df = identifiers_from(spark, values)
    partitions = [
        collect_tuples(partition(identifiers_df, [kind]).select("identifier"))
        for kind in KINDS
    ]
    assert as_multiset(sum(partitions, [])) == as_multiset(
        [(value,) for value in values if value]
    )
    assert collect_tuples(kind_counts(classify(identifiers_df))) == [
        (*map(len, partitions), values.count(""))
    ]
