"""Size checks and helpers that avoid shuffling a large table when the other join side is small.

A table is "small" if it is within both ``spark.sql.autoBroadcastJoinThreshold`` and a row count
threshold. Byte size alone is misleading, since the rows of a hot key compress very well. Rows are
counted only if the byte size check passes.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from addonkeys.runtime.scratch import materialize

# Keys with more rows than this are salted. The setting overrides the default for a session.
ROWS_PER_BUCKET_SETTING = "spark.addonkeys.rowsPerLane"
DEFAULT_ROWS_PER_BUCKET = 50_000

# Row count threshold for a small table, as a multiple of the rows per salt bucket.
_SMALL_TABLE_BUCKETS = 10

# Matches Generate plan nodes whose output row count depends on the data.
_EXPLODE_PATTERN = re.compile(r"Generate (?!stack\(|\w+\(array\()")


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    The byte size estimate assumes that filters and joins drop no rows.
    """
    spark = df.sparkSession
    plan = df._jdf.queryExecution().optimizedPlan()
    if plan.stats().sizeInBytes() > _broadcast_threshold_bytes(spark):
        return False
    if has_small_inputs(df) and not _EXPLODE_PATTERN.search(plan.toString()):
        return True
    return df.limit(
        _small_table_row_threshold(spark) + 1
    ).count() <= _small_table_row_threshold(spark)


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether every source table of ``df`` is small, in which case tuning costs more than it saves."""
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    plans = map(leaves.apply, range(leaves.size()))
    tables = {
        _PlanInput(spark, plan.semanticHash(), plan.stats().sizeInBytes(), plan)
        for plan in plans
    }
    if max(table.n_bytes for table in tables) > _broadcast_threshold_bytes(spark):
        return False
    return max(map(_count_rows, tables)) <= _small_table_row_threshold(spark)


def materialize_for_size_stats(df: DataFrame, picked_by: DataFrame) -> DataFrame:
    """Materialize ``df`` if a small ``picked_by`` filtered it from large tables, so joins see its actual size."""
    return (
        materialize(df) if not has_small_inputs(df) and can_broadcast(picked_by) else df
    )


def prefilter_for_join(
    df: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop unmatched rows at scan time with a broadcast semi join, if the other side's join keys are small."""
    if has_small_inputs(df):
        return df
    keys = other_df.select(*on)
    return (
        df.join(broadcast(keys.distinct()), list(on), "left_semi")
        if can_broadcast(keys)
        else df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def get_rows_per_bucket(spark: SparkSession) -> int:
    """Return the session's limit on how many rows of one key a single task should process."""
    return int(spark.conf.get(ROWS_PER_BUCKET_SETTING, str(DEFAULT_ROWS_PER_BUCKET)))


@dataclass(frozen=True)
class _PlanInput:
    """A leaf of a logical plan. Separate reads of the same files compare equal."""

    spark: SparkSession
    identity: int
    n_bytes: int
    plan: JavaObject = field(compare=False)


@lru_cache(maxsize=256)
def _count_rows(table: _PlanInput) -> int:
    """Count the rows of a table. For Parquet files, this reads only the footers."""
    dataset = getattr(table.spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset.ofRows(table.spark._jsparkSession, table.plan), table.spark
    ).count()


def _broadcast_threshold_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _small_table_row_threshold(spark: SparkSession) -> int:
    return _SMALL_TABLE_BUCKETS * get_rows_per_bucket(spark)
