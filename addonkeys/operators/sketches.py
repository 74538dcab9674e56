"""Approximations using small, mergeable sketches, where exact results would shuffle every value."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from addonkeys.functions.times import utc_date
from addonkeys.operators.matching import (
    JOIN_KEY,
    addon_names,
    key_by_declared_kind,
    live,
)
from addonkeys.operators.ownership import ownership_edges
from addonkeys.operators.partitioning import drop_blank
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.skew import salted_lookup_join
from addonkeys.sources.catalog import Catalog

# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256

# A Bloom filter block has four 64-bit words, and a guid sets two bits in each. At 16 guids per block,
# this takes 2.5 bytes per guid, including the block index, with a false positive rate of about 0.1%.
_FILTER_WORDS = ("word_0", "word_1", "word_2", "word_3")
_GUIDS_PER_BLOCK = 16
_BLOCKS_PER_FILE = 2_000_000


def estimate_daily_distinct_identifiers(
    lines: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate distinct identifiers per UTC date and for ``all``, as ``input_kind, period, n_distinct``.

    The lines are scanned once; the total is the union of the daily HyperLogLog sketches. The
    standard error is ``1.04 / sqrt(2 ** precision)``, which is 0.8% by default.
    """
    daily_sketches = (
        drop_blank(lines)
        .groupBy("input_kind", utc_date("sent_at").alias("day"))
        .agg(hll_sketch_agg(xxhash64("identifier"), precision).alias("sketch"))
    )
    return (
        daily_sketches.withColumn(
            "period", explode(array(col("day").cast("string"), lit("all")))
        )
        .groupBy("input_kind", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"))
    )


def frequent_identifiers(ids: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return ``identifier, n_rows`` for values in at least a ``min_support`` fraction of non-blank rows.

    There are no false negatives, and no value below half that threshold is reported. Counts are
    overestimated by at most ``min_support / 3`` of the row count.
    """
    max_items_tracked = math.ceil(10 / min_support)
    partial_sketches = (
        drop_blank(ids)
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(identifier, {max_items_tracked}) AS sketch"),
            count("*").alias("n"),
        )
    )
    # Group by a constant so that empty input returns no rows; a global aggregate would return one.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("n").alias("n"),
    )
    return (
        merged.selectExpr(
            "n", f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_support)}))"
        )
        .filter(col("count") / col("n") >= min_support)
        .selectExpr("item AS identifier", "count AS n_rows")
    )


def build_guid_filter(addons: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the live guids, as a table with one row per block.

    The filter grows with the catalog, so it stays distributed and is probed with a join.
    """
    guids = live(addons).select("guid")
    n_blocks = max(1, math.ceil(guids.count() / _GUIDS_PER_BLOCK))
    return (
        guids.groupBy(_bloom_block_index("guid", n_blocks).alias("block"))
        .agg(
            *[
                bit_or(mask).alias(word)
                for word, mask in _bloom_bit_masks("guid").items()
            ]
        )
        .withColumn("n_blocks", lit(n_blocks).cast("bigint"))
        .repartition(math.ceil(n_blocks / _BLOCKS_PER_FILE), "block")
    )


def probe_guid_filter(ids: DataFrame, guid_filter: DataFrame) -> DataFrame:
    """Return ``identifier, maybe_live`` per distinct value; false means definitely not a live guid."""
    first_block = guid_filter.select("n_blocks").first()
    n_blocks = first_block.n_blocks if first_block else 1
    maybe_live = lit(True)
    for word, mask in _bloom_bit_masks("identifier").items():
        maybe_live &= col(word).bitwiseAND(mask).eqNullSafe(mask)
    return (
        drop_blank(ids)
        .select("identifier")
        .distinct()
        .withColumn("block", _bloom_block_index("identifier", n_blocks))
        .join(guid_filter, "block", "left")
        .select("identifier", maybe_live.alias("maybe_live"))
    )


def estimate_expansion_sizes(
    lines: DataFrame, catalog: Catalog, precision: int = 12
) -> DataFrame:
    """Estimate the number of add-ons in each declared list's expansion, as ``list_id, n_reached``.

    HyperLogLog sketches of each user's live add-ons are merged per listed name, then per list.
    There is no join fan-out, so the cost is linear even where the expansions themselves are not.
    The standard error is 1.6% by default.
    """
    keyed = key_by_declared_kind(lines).select("list_id", *JOIN_KEY)
    edges = materialize(ownership_edges(catalog, catalog.addons))
    user_sketches = (
        live(edges)
        .groupBy("user_id")
        .agg(hll_sketch_agg("id", precision).alias("sketch"))
    )
    matched_owners = salted_lookup_join(
        addon_names(edges).select(*JOIN_KEY, "user_id"),
        keyed.select(*JOIN_KEY).distinct(),
        JOIN_KEY,
        "left_semi",
    )
    name_sketches = (
        salted_lookup_join(matched_owners, user_sketches, ["user_id"], like=edges)
        .groupBy(*JOIN_KEY)
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    return (
        salted_lookup_join(
            keyed.distinct(), name_sketches, JOIN_KEY, "left", like=keyed
        )
        .groupBy("list_id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_reached"))
    )


def _bloom_block_index(column: str, n_blocks: int) -> Column:
    return pmod(xxhash64(lit("block"), column), lit(n_blocks))


def _bloom_bit_masks(column: str) -> dict[str, Column]:
    """Return a value's two-bit mask for each word of a block. Each position uses six bits of one hash."""

    def bit_mask_sql(index: int) -> str:
        return f"shiftleft(1L, int(shiftright(xxhash64('bits', {column}), {6 * index}) & 63))"

    return {
        word: expr(f"{bit_mask_sql(2 * i)} | {bit_mask_sql(2 * i + 1)}")
        for i, word in enumerate(_FILTER_WORDS)
    }
