"""Near-duplicate detection for submitted lists.

This is an exact set-similarity join with prefix filtering (Xiao, Wang, Lin and Yu 2008). Identifiers
are ordered by the number of lists that contain them. If two lists share most of their identifiers,
their rarest shared identifier must be in both prefixes. Lists are therefore joined only on rare
identifiers, and frequent ones never generate candidates. A bitmap filter (Sandes, Teodoro and Melo
2020) prunes false positives, and the remaining candidates are verified by counting their overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from addonkeys.operators.partitioning import drop_blank
from addonkeys.operators.sets import (
    FINGERPRINT_COLUMNS,
    compute_fingerprints,
    deduplicate_by_fingerprint,
)
from addonkeys.runtime.ordered import with_row_number
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.skew import salted_many_to_many_join, salted_lookup_join

# Every identifier of a list flips one bit of these 64-bit words.
_BITMAP_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


def similar_lists(
    lines: DataFrame, min_shared: int = 10, min_percent: int = 70
) -> DataFrame:
    """Return ``list_a, list_b, n_shared, n_union`` for every pair of similar lists.

    Lists are similar if they share at least ``min_shared`` distinct identifiers and their Jaccard
    similarity is at least ``min_percent`` percent. Identical lists are deduplicated for the
    comparison and restored in the result.
    """
    if min_shared < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "min_shared must be positive and min_percent between 1 and 100."
        )
    members = materialize(drop_blank(lines).select("list_id", "identifier").distinct())
    fingerprints = compute_fingerprints(
        members, "list_id", "identifier", *_bitmap_aggregates()
    ).filter(col("size") >= min_shared)
    canonical_ids = deduplicate_by_fingerprint(
        fingerprints, "list_id"
    ).withColumnRenamed("list_id", "original")
    lists = materialize(
        salted_lookup_join(fingerprints, canonical_ids, FINGERPRINT_COLUMNS)
    )
    canonical_lists = lists.filter("list_id = original")

    candidates = _find_candidate_pairs(
        members,
        canonical_lists.select("list_id", "size", *_BITMAP_COLUMNS),
        min_shared,
        min_percent,
    )
    similar_pairs = _count_shared_identifiers(candidates, members).filter(
        f"n_shared >= {min_shared} AND 100 * n_shared >= {min_percent} * n_union"
    )
    self_pairs = canonical_lists.filter("n_copies > 1").select(
        "list_id", "original", "size", "size"
    )
    return _expand_to_duplicate_lists(
        materialize(similar_pairs.union(self_pairs)), lists
    )


def _bitmap_aggregates() -> list[Column]:
    bit_index = f"int(pmod(xxhash64(identifier), {64 * len(_BITMAP_COLUMNS)}))"
    return [
        expr(
            f"bit_xor(IF({bit_index} DIV 64 = {i}, shiftleft(1L, {bit_index} & 63), 0)) AS {word}"
        )
        for i, word in enumerate(_BITMAP_COLUMNS)
    ]


def _find_candidate_pairs(
    members: DataFrame, lists: DataFrame, min_shared: int, min_percent: int
) -> DataFrame:
    """Return ``list_a, list_b, size_a, size_b`` for a superset of the similar pairs, shorter list first."""

    def meets_threshold(n_shared: str, sum_of_sizes: str) -> str:
        return f"{100 + min_percent} * ({n_shared}) >= {min_percent} * ({sum_of_sizes})"

    # Skip identifiers that occur in only one list: they sort first and cannot produce a pair.
    frequencies = (
        members.groupBy("identifier")
        .agg(count("*").alias("n_lists"))
        .filter("n_lists > 1")
    )
    enriched = salted_lookup_join(
        salted_lookup_join(members, frequencies, ["identifier"]),
        lists,
        ["list_id"],
        like=members,
    )
    # The rank by descending frequency is an upper bound on the overlap of a pair that first matches here.
    ranked = with_row_number(
        enriched, ["list_id"], [-col("n_lists"), "identifier"], "room", like=members
    )
    prefixes = materialize(
        ranked.filter(f"room >= {min_shared} AND 100 * room >= {min_percent} * size")
    )

    def alias_join_side(df: DataFrame, side: str) -> DataFrame:
        suffixed_columns = [
            col(name).alias(f"{name}_{side}")
            for name in ("size", "room", *_BITMAP_COLUMNS)
        ]
        return df.select(
            "identifier", col("list_id").alias(f"list_{side}"), *suffixed_columns
        )

    shorter = alias_join_side(prefixes.filter(meets_threshold("room", "2 * size")), "a")
    longer = alias_join_side(prefixes, "b")
    hamming_distance = " + ".join(
        f"bit_count({word}_a ^ {word}_b)" for word in _BITMAP_COLUMNS
    )
    max_overlap = (
        f"least(room_a, room_b, (size_a + size_b - ({hamming_distance})) DIV 2)"
    )
    return (
        salted_many_to_many_join(shorter, longer, ["identifier"])
        .filter("size_a < size_b OR (size_a = size_b AND list_a < list_b)")
        .filter(meets_threshold(max_overlap, "size_a + size_b"))
        .select("list_a", "list_b", "size_a", "size_b")
        .distinct()
    )


def _count_shared_identifiers(candidates: DataFrame, members: DataFrame) -> DataFrame:
    left_members = salted_many_to_many_join(
        materialize(candidates), members.toDF("list_a", "identifier"), ["list_a"]
    )
    return (
        salted_lookup_join(
            left_members, members.toDF("list_b", "identifier"), ["list_b", "identifier"]
        )
        .groupBy("list_a", "list_b", "size_a", "size_b")
        .agg(count("*").alias("n_shared"))
        .selectExpr(
            "list_a", "list_b", "n_shared", "size_a + size_b - n_shared AS n_union"
        )
    )


def _expand_to_duplicate_lists(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """Expand each pair of canonical lists to all pairs of lists with the same contents."""
    for side in "ab":
        duplicates = lists.selectExpr(
            f"original AS list_{side}", f"list_id AS copy_{side}"
        )
        pairs = salted_many_to_many_join(pairs, duplicates, [f"list_{side}"])
    return pairs.filter("list_a != list_b OR copy_a < copy_b").selectExpr(
        "least(copy_a, copy_b) AS list_a",
        "greatest(copy_a, copy_b) AS list_b",
        "n_shared",
        "n_union",
    )
