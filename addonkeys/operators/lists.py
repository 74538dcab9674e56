"""Batch conversion and comparison of identifier lists.

``lines`` has one row per ingested line: ``list_id, line_no, input_kind, identifier``. Duplicate
deliveries of a line are counted once. Only live add-ons are matched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    desc,
    min_by,
    row_number,
    struct,
    zeroifnull,
)

from addonkeys.functions.identifiers import FORMATS, KINDS, kind_rank
from addonkeys.operators.matching import (
    JOIN_KEY,
    addon_names,
    key_by_declared_kind,
    key_by_inferred_kind,
    live,
    with_key,
)
from addonkeys.operators.ownership import with_primary_owner
from addonkeys.operators.partitioning import (
    classify,
    deduplicate_lines,
    drop_blank,
    preaggregate_line_counts,
)
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.skew import salted_many_to_many_join, salted_lookup_join
from addonkeys.sources.catalog import Catalog


def build_name_lookup(catalog: Catalog, stored: bool = False) -> DataFrame:
    """``kind, key, id, guid, slug, user_id``: each name of each live add-on, with all formats.

    With ``stored``, the catalog is read now, and the names come from a copy with one row for each add-on.
    """
    addons = with_primary_owner(live(catalog.addons), catalog)
    return addon_names(materialize(addons) if stored else addons)


def convert_declared_lists(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """``list_id, id, guid, slug, user_id``: each list translated as the kind that it declares."""
    keyed = key_by_declared_kind(lines)
    matches = salted_many_to_many_join(
        keyed.select("list_id", *JOIN_KEY).distinct(),
        build_name_lookup(catalog),
        JOIN_KEY,
        like=keyed,
    )
    return matches.select("list_id", *FORMATS).distinct()


def distinct_values(lines: DataFrame) -> DataFrame:
    """Deduplicate and classify each list's non-blank values, returning ``list_id, identifier, n_rows, kind``."""
    return classify(
        drop_blank(lines)
        .groupBy("list_id", "identifier")
        .agg(count("*").alias("n_rows"))
    )


def convert_detected_lists(
    values: DataFrame, detected: DataFrame, catalog: Catalog
) -> DataFrame:
    """Convert each list's :func:`distinct_values` using its ``detected_kind`` from ``detected``.

    Returns ``list_id, detected_kind, id, guid, slug, user_id``. Mixed lists produce no rows.
    """
    kinds = detected.select("list_id", col("detected_kind").alias("kind")).filter(
        "kind != 'mixed'"
    )
    keyed = with_key(
        salted_lookup_join(values.select("list_id", "identifier"), kinds, ["list_id"])
    ).drop("identifier")
    matches = salted_many_to_many_join(
        keyed.distinct(), build_name_lookup(catalog), JOIN_KEY, like=with_key(values)
    )
    return matches.select("list_id", col("kind").alias("detected_kind"), *FORMATS)


def resolve_lines(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Resolve each line to an add-on by its inferred kind, keeping blank and unmatched lines.

    Returns ``list_id, line_no, kind, n_matches, id, guid, slug, user_id``. If several add-ons match,
    the one with the smallest id is returned.
    """
    matches_by_key = (
        build_name_lookup(catalog)
        .groupBy(*JOIN_KEY)
        .agg(
            count("*").alias("n_matches"), min_by(struct(*FORMATS), "id").alias("first")
        )
    )
    keyed = key_by_inferred_kind(deduplicate_lines(lines, "identifier")).drop(
        "identifier"
    )
    return salted_lookup_join(
        keyed, matches_by_key, JOIN_KEY, "left", like=key_by_inferred_kind(lines)
    ).select(
        "list_id",
        "line_no",
        "kind",
        zeroifnull("n_matches").alias("n_matches"),
        "first.*",
    )


def dedupe_lists(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Deduplicate each mixed list by add-on, regardless of which identifier each line uses.

    Returns ``list_id, id, guid, first_line_no, n_lines, n_spellings``.
    """
    lines = drop_blank(lines)
    identifier_stats = (
        deduplicate_lines(lines, "identifier")
        .groupBy("list_id", "identifier")
        .agg(F.min("line_no").alias("first_line_no"), count("*").alias("n_lines"))
    )
    names = addon_names(live(catalog.addons)).drop("slug")
    return (
        salted_many_to_many_join(
            key_by_inferred_kind(identifier_stats).drop("identifier"),
            names,
            JOIN_KEY,
            like=key_by_inferred_kind(lines),
        )
        .groupBy("list_id", "id", "guid")
        .agg(
            F.min("first_line_no").alias("first_line_no"),
            F.sum("n_lines").alias("n_lines"),
            count("*").alias("n_spellings"),
        )
    )


def reconcile_kinds(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return ``id, guid, in_ids, in_guids, in_slugs`` for add-ons listed under some kinds but not all."""
    keys = key_by_declared_kind(lines).select(*JOIN_KEY).distinct()
    return (
        salted_lookup_join(
            addon_names(live(catalog.addons)).drop("slug"), keys, JOIN_KEY, "left_semi"
        )
        .groupBy("id", "guid")
        .agg(*[bool_or(col("kind") == kind).alias(f"in_{kind}s") for kind in KINDS])
        .filter("NOT (in_ids AND in_guids AND in_slugs)")
    )


def most_listed(lines: DataFrame, catalog: Catalog, top_n: int = 100) -> DataFrame:
    """Return ``place, id, guid, slug, n_lists, n_lines`` for the ``top_n`` add-ons by list count.

    Counts are pre-aggregated per name and then summed per add-on, which avoids join fan-out on
    names shared by many lists and many add-ons. Ties are broken by the smaller id.
    """
    keyed = key_by_declared_kind(lines)
    addons = live(catalog.addons)
    counts_by_name = (
        count_mentions(keyed)
        .groupBy(*JOIN_KEY)
        .agg(count("*").alias("n_lists"), F.sum("n_lines").alias("n_lines"))
    )
    counts = salted_lookup_join(
        addon_names(addons).select(*JOIN_KEY, "id"), counts_by_name, JOIN_KEY
    ).drop(*JOIN_KEY)
    overcount_corrections = count_repeat_matches(keyed, addons).selectExpr(
        "id", "-n_repeats AS n_lists", "0 AS n_lines"
    )
    sort_order = [desc("n_lists"), asc("id")]
    top_addons = (
        counts.unionByName(overcount_corrections)
        .groupBy("id")
        .agg(F.sum("n_lists").alias("n_lists"), F.sum("n_lines").alias("n_lines"))
        .orderBy(*sort_order)
        .limit(top_n)
    )
    # The unpartitioned window is safe because its input is limited to top_n rows.
    rank = row_number().over(Window.orderBy(*sort_order)).cast("bigint")
    return addons.join(top_addons.withColumn("place", rank), "id").select(
        "place", *KINDS, "n_lists", "n_lines"
    )


def count_mentions(keyed: DataFrame) -> DataFrame:
    """Count distinct lines per list and join key, returning ``list_id, kind, key, n_lines``."""
    return (
        preaggregate_line_counts(keyed, *JOIN_KEY)
        .groupBy("list_id", *JOIN_KEY)
        .agg(F.sum("n_lines").alias("n_lines"))
    )


def count_repeat_matches(keyed: DataFrame, addons: DataFrame) -> DataFrame:
    """Count the extra names by which a list matches the same add-on, returning ``list_id, id, n_repeats``.

    An add-on has one name per kind, so only lists that declare multiple kinds are affected.
    Subtracting ``n_repeats`` converts a count of matched names into a count of matched add-ons.
    """
    multi_kind_lists = (
        keyed.groupBy("list_id")
        .agg((F.min(kind_rank()) < F.max(kind_rank())).alias("has_several"))
        .filter("has_several")
        .select("list_id")
    )
    if multi_kind_lists.isEmpty():
        return keyed.selectExpr("list_id", "0L AS id", "0L AS n_repeats").limit(0)
    multi_kind_keys = salted_lookup_join(
        keyed.select("list_id", *JOIN_KEY), multi_kind_lists, ["list_id"], "left_semi"
    )
    names = addon_names(addons).select(*JOIN_KEY, "id")
    return (
        salted_many_to_many_join(
            multi_kind_keys.distinct(), names, JOIN_KEY, like=keyed
        )
        .groupBy("list_id", "id")
        .agg((count("*") - 1).alias("n_repeats"))
        .filter("n_repeats > 0")
    )
