"""Count and diagnose the identifiers that a conversion fails to match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from addonkeys.functions.addons import is_live, is_tombstone
from addonkeys.functions.identifiers import FORMATS, ID_PATTERN, KINDS
from addonkeys.operators.lists import count_mentions, count_repeat_matches
from addonkeys.operators.matching import (
    JOIN_KEY,
    addon_names,
    distinct_names,
    key_by_declared_kind,
    key_by_inferred_kind,
    live,
    with_key,
)
from addonkeys.operators.ownership import involved_users, get_ownership_by_addons
from addonkeys.operators.partitioning import drop_blank, preaggregate_line_counts
from addonkeys.operators.webextensions import flag_webextension, filter_webextensions
from addonkeys.runtime.skew import salted_lookup_join
from addonkeys.sources.catalog import Catalog


def shortfall(ids: DataFrame, result: DataFrame) -> DataFrame:
    """Estimate the unmatched count as non-blank inputs minus result rows, floored at 0.

    Returns one row: ``n_inputs, n_results, not_found``. This is a cheap heuristic: duplicate inputs
    inflate it, and a value with multiple results masks an unmatched one. Use :func:`unmatched` to
    get the actual values.
    """
    inputs = drop_blank(ids).select(lit(True).alias("is_input"))
    return (
        inputs.union(result.select(lit(False)))
        .selectExpr(
            "count_if(is_input) AS n_inputs", "count_if(NOT is_input) AS n_results"
        )
        .selectExpr("*", "greatest(n_inputs - n_results, 0) AS not_found")
    )


def unmatched(
    ids: DataFrame, catalog: Catalog, kind: str, only_webextensions: bool = False
) -> DataFrame:
    """Return the distinct non-blank ``identifier`` values for which a conversion finds no match."""
    if kind not in (*FORMATS, "mixed"):
        raise ValueError(
            f"The input kind must be 'mixed' or among {FORMATS}, not {kind!r}."
        )
    candidates = (
        filter_webextensions(live(catalog.addons), catalog)
        if only_webextensions
        else live(catalog.addons)
    )
    if kind == "user_id":
        candidates = involved_users(get_ownership_by_addons(candidates, catalog))
    values = drop_blank(ids).select("identifier").distinct()
    if kind == "mixed":
        keyed = key_by_inferred_kind(values)
        names = distinct_names(candidates)
    else:
        keyed = with_key(values.withColumn("kind", lit(kind)))
        names = distinct_names(candidates, [kind])
    return keyed.join(names, list(JOIN_KEY), "left_anti").select("identifier")


def unmatched_in_lists(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return ``input_kind, identifier, n_lines, n_lists`` for declared values that match no live add-on."""
    keyed = key_by_declared_kind(lines).select(
        "list_id", "line_no", "identifier", *JOIN_KEY
    )
    unmatched_lines = salted_lookup_join(
        keyed, distinct_names(live(catalog.addons)), JOIN_KEY, "left_anti"
    )
    return (
        preaggregate_line_counts(unmatched_lines, "kind", "identifier")
        .groupBy(col("kind").alias("input_kind"), "identifier")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count_distinct("list_id").alias("n_lists"),
        )
    )


def shortfall_of_lists(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each declared list's :func:`shortfall` estimate and its exact count of unmatched lines.

    Returns ``list_id, n_inputs, n_results, shortfall, n_missed``.
    """
    keyed = key_by_declared_kind(lines)
    addons = live(catalog.addons)
    addon_counts = (
        addon_names(addons).groupBy(*JOIN_KEY).agg(count("*").alias("n_results"))
    )
    counts = salted_lookup_join(
        count_mentions(keyed), addon_counts, JOIN_KEY, "left", like=keyed
    ).drop(*JOIN_KEY)
    overcount_corrections = count_repeat_matches(keyed, addons).selectExpr(
        "list_id", "0 AS n_lines", "-n_repeats AS n_results"
    )
    return (
        counts.unionByName(overcount_corrections)
        .groupBy("list_id")
        .agg(
            F.sum("n_lines").alias("n_inputs"),
            F.sum(zeroifnull("n_results")).alias("n_results"),
            expr("sum(IF(n_results IS NULL, n_lines, 0))").alias("n_missed"),
        )
        .withColumn("shortfall", expr("greatest(n_inputs - n_results, 0)"))
        .select("list_id", "n_inputs", "n_results", "shortfall", "n_missed")
    )


def miss_reasons(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return ``input_kind, identifier, reason`` for each value dropped by a WebExtension conversion.

    Reasons in order of precedence: ``no_webextension``, ``tombstone``, ``no_guid``,
    ``wrong_kind`` (the value matches an add-on under another kind), ``malformed_id`` and ``unknown``.
    """
    status_conditions = {
        "passes": is_live() & col("has_webextension"),
        "no_webextension": is_live(),
        "tombstone": is_tombstone(),
        "no_guid": col("guid").isNull(),
    }
    status_by_key = (
        addon_names(flag_webextension(catalog.addons, catalog))
        .groupBy(*JOIN_KEY)
        .agg(
            *[
                bool_or(condition).alias(status)
                for status, condition in status_conditions.items()
            ]
        )
    )
    values = (
        key_by_declared_kind(lines)
        .select(col("kind").alias("input_kind"), "identifier")
        .distinct()
    )
    keyed_by_all_kinds = with_key(values.withColumn("kind", explode(lit(list(KINDS)))))
    is_declared_kind = col("kind") == col("input_kind")
    is_malformed_id = (col("input_kind") == "id") & ~col("identifier").rlike(ID_PATTERN)
    reason = coalesce(
        *[
            when(bool_or(is_declared_kind & col(status)), status)
            for status in status_conditions
        ],
        when(count("passes") > 0, "wrong_kind")
        .when(is_malformed_id, "malformed_id")
        .otherwise("unknown"),
    )
    return (
        keyed_by_all_kinds.join(status_by_key, list(JOIN_KEY), "left")
        .groupBy("input_kind", "identifier")
        .agg(reason.alias("reason"))
        .filter("reason != 'passes'")
    )
