"""Tests comparing sketch-based estimates with exact values."""

import pytest

from addonkeys.operators.sketches import frequent_identifiers
from addonkeys.plans import estimates, estimates_sql, steps_sql
from tests.support import run_sql, collect_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def pair_with_exact_values(result, query, data_dir):
    """Return (estimate, exact value) pairs. Both results must have the same unique keys."""
    rows = collect_tuples(result)
    exact = {row[:-1]: row[-1] for row in collect_tuples(run_sql(query, data_dir))}
    assert sorted(row[:-1] for row in rows) == sorted(exact)
    return [(row[-1], exact[row[:-1]]) for row in rows]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    result = estimates.approx_distinct_identifiers(spark, data_dir)
    for estimate, exact in pair_with_exact_values(
        result, estimates_sql.EXACT_DISTINCT_IDENTIFIERS, data_dir
    ):
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_expansion_sizes_are_within_ten_percent(spark, data_dir):
    result = estimates.expansion_size_estimate(spark, data_dir)
    for estimate, exact in pair_with_exact_values(
        result, estimates_sql.EXACT_EXPANSION_SIZES, data_dir
    ):
        assert abs(estimate - exact) <= max(2, 0.1 * exact)
        assert (estimate == 0) == (exact == 0)


def test_guid_prefilter_is_compact_and_has_no_false_negatives(
    spark, data_dir, tmp_path
):
    result = estimates.guid_prefilter(spark, data_dir, str(tmp_path))
    pairs = pair_with_exact_values(result, estimates_sql.EXACT_LIVE_GUIDS, data_dir)
    false_positive_flags = [maybe_live for maybe_live, is_live in pairs if not is_live]
    assert all(maybe_live for maybe_live, is_live in pairs if is_live)
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags)
    n_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert n_bytes <= 3 * run_sql(steps_sql.LIVE_ADDONS, data_dir).num_rows + 4096


def assert_frequency_bounds(estimated_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {
        value for value, count in exact_counts.items() if 1000 * count >= total
    } <= set(estimated_counts)
    for value, estimate in estimated_counts.items():
        assert 2000 * exact_counts[value] >= total
        assert 0 <= 3000 * (estimate - exact_counts[value]) <= total


def test_finds_all_frequent_identifiers(spark, data_dir):
    exact = run_sql(estimates_sql.EXACT_IDENTIFIER_COUNTS, data_dir)
    assert_frequency_bounds(
        dict(collect_tuples(estimates.frequent_identifiers(spark, data_dir))),
        dict(collect_tuples(exact)),
    )


def test_finds_frequent_identifiers_when_cardinality_exceeds_sketch_capacity(spark):
    identifier_expr = """CASE WHEN id % 1000 = 1 THEN 'just' WHEN id % 2500 = 2 THEN 'rare'
        WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END"""
    ids = spark.range(300_000, numPartitions=6).selectExpr(
        f"{identifier_expr} AS identifier"
    )
    assert_frequency_bounds(
        dict(collect_tuples(frequent_identifiers(ids))),
        dict(collect_tuples(ids.groupBy("identifier").count())),
    )
