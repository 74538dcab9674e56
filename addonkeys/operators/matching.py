"""Match identifiers to add-ons in the catalog.

Single-kind lists are joined on the corresponding catalog column. When the kind varies by row, both
sides are normalized to the composite join key ``kind, key`` so that one join covers all kinds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower

from addonkeys.functions.addons import is_live
from addonkeys.functions.identifiers import (
    FORMATS,
    KINDS,
    is_non_empty,
    lookup_key,
    parse_numeric_id,
)
from addonkeys.operators.ownership import get_ownership_by_users
from addonkeys.operators.partitioning import classify, drop_blank
from addonkeys.runtime.sizes import materialize_for_size_stats
from addonkeys.runtime.skew import salted_lookup_join
from addonkeys.sources.catalog import Catalog

JOIN_KEY = ("kind", "key")


def live(addons: DataFrame) -> DataFrame:
    """Filter to live add-ons, excluding tombstones and add-ons without a guid."""
    return addons.filter(is_live())


def addon_names(addons: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Explode each add-on into one row per non-blank name, with ``kind, key`` and the original columns."""
    name_structs = ", ".join(
        f"named_struct('kind', '{k}', 'key', CAST({k} AS string))" for k in kinds
    )
    return addons.selectExpr(f"inline(array({name_structs}))", "*").filter(
        is_non_empty("key")
    )


def distinct_names(addons: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Return the distinct ``kind, key`` pairs of the given add-ons."""
    return addon_names(addons, kinds).select(*JOIN_KEY).distinct()


def with_key(ids: DataFrame) -> DataFrame:
    """Add the lookup ``key`` derived from each row's ``kind`` and ``identifier``."""
    return ids.withColumn("key", lookup_key(col("kind"), col("identifier")))


def key_by_declared_kind(lines: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Return the non-blank lines whose declared kind is in ``kinds``, keyed by ``kind, key``."""
    declared = drop_blank(lines).filter(col("input_kind").isin(*kinds))
    return with_key(declared.withColumnRenamed("input_kind", "kind"))


def key_by_inferred_kind(ids: DataFrame) -> DataFrame:
    """Add ``kind, key`` inferred from each identifier's pattern; both are null for blank identifiers."""
    return with_key(classify(ids))


def match(
    catalog: Catalog,
    ids: DataFrame,
    kind: str,
    ignore_case: bool = False,
    formats: Sequence[str] = KINDS,
    only_live: bool = False,
) -> DataFrame:
    """Return one row per add-on matched by the list, with ``id`` and the other requested ``formats``.

    ``kind`` is one of the four formats, or ``mixed`` to infer the kind of each value. A user
    id matches all add-ons that the user owns.
    """
    output_columns = [name for name in KINDS if name == "id" or name in formats]
    addons = live(catalog.addons) if only_live else catalog.addons
    # Filter and prune early: a salted join blocks pushdown, and blanks, which never match, would be its hottest keys.
    if kind in ("guid", "slug"):
        addons = addons.filter(is_non_empty(kind))
    addons = addons.select(*[name for name in KINDS if name in (*output_columns, kind)])
    return materialize_for_size_stats(
        _join_list(addons, catalog, ids, kind, ignore_case, "left_semi").select(
            *output_columns
        ),
        picked_by=ids,
    )


def flag_seeds(catalog: Catalog, ids: DataFrame, kind: str) -> DataFrame:
    """Return ``id, is_seed, is_live`` for all add-ons; ``is_seed`` flags those found by :func:`match`."""
    addons = catalog.addons.select(
        "id", is_live().alias("is_live"), *{kind} & {"guid", "slug"}
    )
    return _join_list(addons, catalog, ids, kind, False, "left").selectExpr(
        "id", "is_seed IS NOT NULL AS is_seed", "is_live"
    )


def match_case_insensitive(keyed: DataFrame, addons: DataFrame) -> DataFrame:
    """Match guids and slugs case-insensitively, returning ``kind, id, guid, slug, exact_match``."""
    input_keys = keyed.select(*JOIN_KEY).distinct()
    lowercase_keys = input_keys.select("kind", lower("key").alias("folded")).distinct()
    names = addon_names(addons, ("guid", "slug")).withColumn("folded", lower("key"))
    matched = salted_lookup_join(names, lowercase_keys, ["kind", "folded"], "left_semi")
    exact_keys = input_keys.withColumn("exact_match", lit(True))
    return salted_lookup_join(matched, exact_keys, JOIN_KEY, "left", like=names).select(
        "kind",
        "id",
        "guid",
        "slug",
        col("exact_match").isNotNull().alias("exact_match"),
    )


def _join_list(
    addons: DataFrame,
    catalog: Catalog,
    ids: DataFrame,
    kind: str,
    ignore_case: bool,
    how: str,
) -> DataFrame:
    """Join add-ons to a list's distinct values; an outer join adds ``is_seed``, null where unmatched."""

    def normalize_case(col_name: str) -> Column:
        return lower(col_name) if ignore_case else col(col_name)

    ids = drop_blank(ids)
    numeric_id = parse_numeric_id(col("identifier"))
    if kind in ("guid", "slug"):
        join_col = normalize_case(kind)
        values = ids.select(normalize_case("identifier"))
    elif kind == "id":
        join_col = col("id")
        values = ids.select(numeric_id)
    elif kind == "user_id":
        users = ids.select(numeric_id.alias("user_id")).distinct()
        join_col = col("id")
        values = get_ownership_by_users(users, catalog).select("id")
    elif kind == "mixed":
        keys = (
            key_by_inferred_kind(ids)
            .select("kind", normalize_case("key").alias("key"))
            .distinct()
        )
        names = addon_names(catalog.addons).select(
            "kind", normalize_case("key").alias("key"), "id"
        )
        join_col = col("id")
        values = salted_lookup_join(names, keys, JOIN_KEY, "left_semi").select("id")
    else:
        raise ValueError(
            f"The input kind must be 'mixed' or among {FORMATS}, not {kind!r}."
        )
    seed_values = values.toDF("value").distinct().withColumn("is_seed", lit(True))
    addons = addons.withColumn("value", join_col)
    if kind in ("guid", "slug"):
        return salted_lookup_join(addons, seed_values, ["value"], how).drop("value")
    # Ids are unique, so there are no hot keys to salt.
    return addons.join(seed_values, "value", how).drop("value")
