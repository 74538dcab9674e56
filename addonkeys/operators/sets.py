"""Fingerprint and deduplicate groups with identical members, so pairwise work runs once per distinct set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

FINGERPRINT_COLUMNS = ("size", "hash_a", "hash_b")


def compute_fingerprints(
    members: DataFrame, group_col: str, member_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute each group's ``size`` and a 128-bit hash of its members, which must be distinct.

    The hash is order-independent and supports partial aggregation, so members are never collected.
    ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    return members.groupBy(group_col).agg(
        count("*").alias("size"),
        bit_xor(xxhash64(lit("a"), member_col)).alias("hash_a"),
        bit_xor(xxhash64(lit("b"), member_col)).alias("hash_b"),
        *extra_aggs,
    )


def deduplicate_by_fingerprint(fingerprints: DataFrame, group_col: str) -> DataFrame:
    """Keep the smallest group id per fingerprint, with the number of groups sharing it as ``n_copies``."""
    return fingerprints.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min(group_col).alias(group_col), count("*").alias("n_copies")
    )
