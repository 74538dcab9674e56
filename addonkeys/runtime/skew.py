"""Salted equi-joins that stay balanced when join keys are skewed.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
excludes a side that was just aggregated on the join key. It also measures skew by input bytes, not
output rows. These joins therefore estimate the row count of each key and salt the hot keys: their
rows are spread across *salt buckets*, and the matching rows on the other side are replicated to
every bucket. All other keys use a single bucket.

The estimates affect only partitioning. The result is always the same as that of an unsalted join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from addonkeys.runtime.sizes import (
    can_broadcast,
    prefilter_for_join,
    has_small_inputs,
    get_rows_per_bucket,
    get_shuffle_partitions,
)

# Only this many of the hottest keys are salted. This bounds the broadcast table of bucket counts,
# at 16 bytes per key, and any key past the limit accounts for less than 1/20,000 of the work.
MAX_HOT_KEYS = 20_000

# Keys are counted on a sample. A key that fills exactly one bucket is sampled about this many times.
_SAMPLED_PER_LANE = 500

# Tiles (pairs of left and right salt buckets) are hash partitioned. This many per shuffle partition
# balances the load well enough.
_TILES_PER_PARTITION = 8

# A lookup table with at most this many rows per key cannot skew a broadcast join.
_FEW_ROWS = 64

_LANE_COLUMNS = ["_left_lane", "_right_lane"]

# Iterative jobs join the same table repeatedly, so cache its hot keys to avoid recounting.
_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[tuple, DataFrame | None]] = (
    WeakKeyDictionary()
)


class SkewJoinTiling:
    """A salting plan for two tables, computed at most once for all joins between them or their subsets."""

    def __init__(self, left: DataFrame, right: DataFrame, on: Sequence[str]):
        self._left = left
        self._right = right
        self._on = tuple(on)

    @cached_property
    def lanes(self) -> DataFrame | None:
        """Salt bucket counts for :func:`salted_many_to_many_join`.

        Computing them also populates the :func:`find_hot_keys` cache for both tables.
        """
        bucket_counts = _plan_lanes(self._on, self._left, self._right)
        for df, side_col in ((self._left, "_left"), (self._right, "_right")):
            _hot_keys_cache.setdefault(df, {})[self._on] = (
                None
                if bucket_counts is None
                else _salt_buckets_for_side(bucket_counts, side_col)
            )
        return bucket_counts


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` that has few rows per key.

    ``like`` is a table that has the same hot keys as ``df`` and is cheaper to count, such as
    the scan that ``df`` derives from. The salt hashes entire rows, so filter and prune columns first.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the lookup rows that are copied to lanes."
        )
    stats_source = df if like is None else like
    bucket_counts = (
        None
        if has_small_inputs(stats_source) or can_broadcast(lookup_df)
        else find_hot_keys(stats_source, on)
    )
    if bucket_counts is None:
        return df.join(prefilter_for_join(lookup_df, df, on), list(on), how)
    left, right = _salt_both_sides(df, lookup_df, on, bucket_counts)
    return left.join(right, [*on, *_LANE_COLUMNS], how).drop(*_LANE_COLUMNS)


def salted_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    like: DataFrame | None = None,
    tiling: SkewJoinTiling | None = None,
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    Each hot key's cross product is split into a grid of tiles, so that no single task reads all rows
    of a large side or produces all pairs. ``like`` replaces ``left`` when estimating key counts.
    ``tiling`` provides the estimates for both sides and shares them with other joins.
    """
    spark = left.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    if has_small_inputs(left) and has_small_inputs(right):
        if can_broadcast(right):
            # Repartition because a small table is read by a single task, which would produce all pairs.
            n_tasks = min(n_partitions, spark.sparkContext.defaultParallelism)
            left, right = left.repartition(n_tasks, *left.columns), broadcast(right)
        return left.join(right, list(on))
    is_lookup = _is_small_lookup(right, on) or _is_small_lookup(left, on)
    if tiling is None:
        bucket_counts = (
            None
            if is_lookup
            else _plan_lanes(on, left if like is None else like, right)
        )
    else:
        bucket_counts = None if is_lookup else tiling.lanes
    if bucket_counts is None:
        return left.join(right, list(on))
    salted_keys = [*on, *_LANE_COLUMNS]
    # Fix the partition count so that adaptive execution does not coalesce tiles with small inputs.
    left, right = (
        df.repartition(n_partitions, *salted_keys)
        for df in _salt_both_sides(left, right, on, bucket_counts)
    )
    return left.join(right, salted_keys).drop(*_LANE_COLUMNS)


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return salt bucket counts for the keys that exceed one bucket, or ``None`` if there are none."""
    cache = _hot_keys_cache.setdefault(df, {})
    if tuple(on) not in cache:
        cache[tuple(on)] = None if has_small_inputs(df) else _plan_lanes(on, df)
    return cache[tuple(on)]


def split_by_hot_keys(
    df: DataFrame, on: Sequence[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a key returned by :func:`find_hot_keys` and all other rows."""
    is_hot = xxhash64(*on) == col("_hash")
    hot_keys = broadcast(hot_keys)
    return df.join(hot_keys, is_hot, "left_semi"), df.join(
        hot_keys, is_hot, "left_anti"
    )


def _is_small_lookup(df: DataFrame, on: Sequence[str]) -> bool:
    """Return whether Spark will broadcast ``df`` and every join key has a low fan-out."""
    return (
        can_broadcast(df)
        and df.groupBy(*on).count().filter(col("count") > _FEW_ROWS).isEmpty()
    )


def _plan_lanes(
    on: Sequence[str], left: DataFrame, right: DataFrame | None = None
) -> DataFrame | None:
    """Compute each side's salt bucket count for the hottest keys, as ``_hash, _left, _right``."""
    spark = left.sparkSession
    rows_per_bucket = get_rows_per_bucket(spark)
    sample_weight = max(1, rows_per_bucket // _SAMPLED_PER_LANE)

    def sample_key_hashes(df: DataFrame, is_left: bool) -> DataFrame:
        keys = df.select(*on).sample(1 / sample_weight, seed=int(is_left))
        return keys.select(xxhash64(*on).alias("hash"), lit(is_left).alias("is_left"))

    sample_df = (
        sample_key_hashes(left, True)
        if right is None
        else sample_key_hashes(left, True).union(sample_key_hashes(right, False))
    )
    # A key sampled at most once is assumed to have one row on that side.
    key_counts = sample_df.groupBy("hash").agg(
        expr(f"1 + greatest(count_if(is_left) - 1, 0) * {sample_weight} AS n_left"),
        expr(
            f"1 + greatest(count_if(NOT is_left) - 1, 0) * {sample_weight} AS n_right"
        ),
    )
    n_pairs = col("n_left").cast("double") * col("n_right")
    hot_keys = (
        key_counts.filter(n_pairs > rows_per_bucket)
        .orderBy(n_pairs.desc())
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    if not hot_keys:
        return None
    max_tiles = _TILES_PER_PARTITION * get_shuffle_partitions(spark)
    sql_values = []
    for key_hash, n_left, n_right in hot_keys:
        n_tiles = min(math.ceil(n_left * n_right / rows_per_bucket), max_tiles)
        # Square tiles minimize row replication.
        n_right_buckets = max(
            1, min(round(math.sqrt(n_tiles * n_right / n_left)), n_right, n_tiles)
        )
        sql_values.append(
            f"({key_hash}L, {math.ceil(n_tiles / n_right_buckets)}, {n_right_buckets})"
        )
    return spark.sql(f"VALUES {', '.join(sql_values)}").toDF("_hash", "_left", "_right")


def _salt_buckets_for_side(bucket_counts: DataFrame, side_col: str) -> DataFrame | None:
    """Assign one salt bucket per tile to the keys split on the given side. Return ``None`` if there are none."""
    hot_keys = bucket_counts.filter(col(side_col) > 1).selectExpr(
        "_hash", "_left * _right AS _left", "1 AS _right"
    )
    return None if hot_keys.isEmpty() else hot_keys


def _salt_both_sides(
    left: DataFrame, right: DataFrame, on: Sequence[str], bucket_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each row to one salt bucket on its own side and replicate it across the other side's buckets."""
    if left.select(*on).dtypes != right.select(*on).dtypes:
        raise TypeError(
            f"The join keys {list(on)} must have the same types on both sides."
        )

    def add_salt(df: DataFrame, side_col: str, other_col: str) -> DataFrame:
        # The partition ID distinguishes duplicate rows. A retried task reads the same rows with
        # the same partition ID, so unlike a random salt, this one is stable across retries.
        row_hash = xxhash64(*df.columns, spark_partition_id())
        n_buckets, n_other_buckets = (
            coalesce(name, lit(1)) for name in (side_col, other_col)
        )
        return (
            df.join(broadcast(bucket_counts), xxhash64(*on) == col("_hash"), "left")
            .withColumn(f"{side_col}_lane", pmod(row_hash, n_buckets).cast("int"))
            .withColumn(
                f"{other_col}_lane", explode(sequence(lit(0), n_other_buckets - 1))
            )
            .drop(*bucket_counts.columns)
        )

    return add_salt(left, "_left", "_right"), add_salt(right, "_right", "_left")
