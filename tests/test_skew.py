"""Check that salted joins and bucketed windows preserve results and distribute hot keys across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from addonkeys.runtime.ordered import with_row_number, with_running_columns
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.sizes import ROWS_PER_BUCKET_SETTING, can_broadcast
from addonkeys.runtime.skew import (
    MAX_HOT_KEYS,
    find_hot_keys,
    salted_many_to_many_join,
    salted_lookup_join,
)
from tests.support import (
    as_multiset,
    frame,
    physical_plan,
    session_settings,
    collect_tuples,
)


def make_keyed_df(spark, key_counts, value_column):
    keys = [key for key, n in key_counts.items() for _ in range(n)]
    return frame(
        spark,
        [(key, n % 50) for n, key in enumerate(keys)],
        **{"key": "string", value_column: "bigint"},
    )


def max_task_share(spark, build_df):
    """Return the largest fraction of output rows produced by a single task."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows_per_partition = Counter(
            row[0]
            for row in collect_tuples(build_df().select(spark_partition_id(), "*"))
        )
    return max(rows_per_partition.values()) / rows_per_partition.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, as_if_large, how):
    df = make_keyed_df(
        spark, {"hot": 300, "hot miss": 100, None: 100, "cold": 2, "cold miss": 1}, "a"
    )
    lookup_df = make_keyed_df(spark, {"hot": 2, None: 1, "cold": 1, "unused": 1}, "b")
    assert as_multiset(salted_lookup_join(df, lookup_df, ["key"], how)) == as_multiset(
        df.join(lookup_df, "key", how)
    )


def test_salted_many_to_many_join_matches_unsalted_join(spark, as_if_large):
    left_df = make_keyed_df(
        spark,
        {"both": 60, "left": 200, "right": 1, "cold": 2, None: 20, "alone": 40},
        "a",
    )
    right_df = make_keyed_df(
        spark, {"both": 70, "left": 1, "right": 200, "cold": 2, None: 20}, "b"
    )
    assert as_multiset(
        salted_many_to_many_join(left_df, right_df, ["key"])
    ) == as_multiset(left_df.join(right_df, "key"))


def test_salted_lookup_join_distributes_identical_hot_key_rows(spark, as_if_large):
    duplicates_df = spark.range(4000, numPartitions=64).select(
        expr("IF(id < 0, 'cold', 'hot')").alias("key")
    )
    assert (
        max_task_share(
            spark,
            lambda: salted_lookup_join(
                duplicates_df, make_keyed_df(spark, {"hot": 1}, "b"), ["key"]
            ),
        )
        < 0.35
    )


def test_salted_many_to_many_join_distributes_hot_key_rows(spark, as_if_large):
    left_df = make_keyed_df(spark, {"hot": 100}, "a")
    right_df = make_keyed_df(spark, {"hot": 100}, "b")
    assert (
        max_task_share(
            spark, lambda: salted_many_to_many_join(left_df, right_df, ["key"])
        )
        < 0.35
    )


def test_row_number_distributes_hot_key_across_tasks(spark, as_if_large):
    df = spark.range(4000).withColumn("key", expr("IF(id < 0, 'cold', 'hot')"))
    assert (
        max_task_share(spark, lambda: with_row_number(df, ["key"], ["id"], "place"))
        < 0.2
    )


def test_sampling_detects_only_the_hot_key(spark, as_if_large):
    df = spark.range(300_000).select(expr("IF(id % 3 = 0, -1, id DIV 50)").alias("key"))
    with session_settings(spark, {ROWS_PER_BUCKET_SETTING: "10000"}):
        [(_, n_salt_buckets, _)] = collect_tuples(find_hot_keys(df, ["key"]))
    assert 9 <= n_salt_buckets <= 12


def test_small_tables_are_joined_without_salting(catalog):
    assert "_lane" not in physical_plan(
        salted_lookup_join(catalog.ownership, catalog.addons, ["id"])
    )


def test_salted_lookup_join_rejects_full_join_and_mismatched_key_types(
    spark, as_if_large
):
    df = spark.range(100).select(lit(1).alias("key"))
    with pytest.raises(ValueError):
        salted_lookup_join(df, df, ["key"], "full")
    with pytest.raises(TypeError):
        salted_lookup_join(df, spark.range(2).toDF("key"), ["key"])


def test_running_columns_carry_over_between_buckets(spark, as_if_large):
    rng = random.Random(3)
    expected = []
    for group, size in {"hot": 500, "warm": 40, "cold": 5, "single": 1}.items():
        total, last_mark = 0, None
        for position in range(size):
            amount = rng.randrange(-5, 6)
            mark = position if position % 170 == 3 else None
            total += amount
            expected.append((group, position, amount, mark, total, last_mark))
            last_mark = last_mark if mark is None else mark
    shuffled = rng.sample([row[:4] for row in expected], len(expected))
    df = frame(
        spark, shuffled, key="string", position="bigint", amount="bigint", mark="bigint"
    )
    result_df = with_running_columns(
        df, ["key"], ["position"], {"total": col("amount")}, {"last_mark": col("mark")}
    )
    assert as_multiset(result_df) == as_multiset(expected)


def test_hot_key_is_detected_in_highly_compressed_data(spark):
    df = materialize(spark.range(5_000_000).selectExpr("7L AS key"))
    assert find_hot_keys(df, ["key"]) is not None
    assert not can_broadcast(df)


def test_broadcast_check_counts_exploded_rows(spark):
    small_df, large_df = (
        materialize(spark.range(n, n + 1)).selectExpr("explode(sequence(1, id))")
        for n in (10, 1_000_000)
    )
    assert can_broadcast(small_df) and not can_broadcast(large_df)


def test_hot_keys_over_limit_stay_unsalted_without_losing_rows(spark, as_if_large):
    n_keys = MAX_HOT_KEYS + 500
    df = spark.range(40 * n_keys).selectExpr(f"id % {n_keys} AS key", "id")
    assert find_hot_keys(df, ["key"]).count() == MAX_HOT_KEYS
    joined_df = salted_lookup_join(df, spark.range(n_keys).toDF("key"), ["key"])
    assert (
        joined_df.selectExpr("count(*)", "sum(id)").first()
        == df.selectExpr("count(*)", "sum(id)").first()
    )
