"""Data quality checks and profiling for the catalog."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from addonkeys.functions.identifiers import FORMATS, KINDS
from addonkeys.operators.matching import addon_names, live
from addonkeys.operators.ownership import PRIMARY_POSITION, with_primary_owner
from addonkeys.operators.webextensions import flag_webextension
from addonkeys.runtime.frames import union_all
from addonkeys.runtime.skew import salted_lookup_join
from addonkeys.sources.catalog import Catalog


def profile(df: DataFrame) -> DataFrame:
    """Return one row of ``n_rows, n_distinct_rows, n_keys, n_rows_with_null``, using the first column as the key."""
    has_null = reduce(or_, [F.col(name).isNull() for name in df.columns])
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("n_copies"))
        .agg(
            zeroifnull(F.sum("n_copies")).alias("n_rows"),
            count("*").alias("n_distinct_rows"),
            count_distinct(df.columns[0]).alias("n_keys"),
            zeroifnull(F.sum(when(has_null, F.col("n_copies")))).alias(
                "n_rows_with_null"
            ),
        )
    )


def crosswalk(catalog: Catalog) -> DataFrame:
    """``kind, identifier, id, guid, slug, user_id, has_webextension`` for each live name."""
    addons = flag_webextension(
        with_primary_owner(live(catalog.addons), catalog), catalog
    )
    return addon_names(addons).select(
        "kind", F.col("key").alias("identifier"), *FORMATS, "has_webextension"
    )


def ambiguous_names(catalog: Catalog) -> DataFrame:
    """Find identifiers that match multiple live add-ons, whether as an id, guid or slug.

    Returns ``identifier, n_addons, n_as_id, n_as_guid, n_as_slug, min_id, max_id``.
    """
    identifier_cols = {kind: F.col(kind).cast("string") for kind in KINDS}
    return (
        live(catalog.addons)
        .withColumn(
            "identifier", explode(array_distinct(array(*identifier_cols.values())))
        )
        .filter("identifier != ''")
        .groupBy("identifier")
        .agg(
            count("*").alias("n_addons"),
            *[
                count_if(col == F.col("identifier")).alias(f"n_as_{kind}")
                for kind, col in identifier_cols.items()
            ],
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .filter("n_addons > 1")
    )


def catalog_faults(catalog: Catalog) -> DataFrame:
    """Find integrity violations that cause conversions to drop, duplicate or arbitrarily select rows.

    Returns ``fault, subject_id``. The subject is an add-on id for ``no_guid``, ``no_owner``,
    ``no_primary_owner``, ``several_primary_owners``, ``repeated_owner``, ``no_version`` and
    ``orphan_ownership``, and a version id for ``orphan_version``, ``no_file`` and ``orphan_file``.
    """
    orphan_versions = salted_lookup_join(
        catalog.versions, catalog.addons.select("id"), ["id"], "left_anti"
    )
    return (
        _find_addon_faults(catalog)
        .union(_find_file_faults(catalog))
        .union(orphan_versions.select(lit("orphan_version"), "version_id"))
    )


def _find_addon_faults(catalog: Catalog) -> DataFrame:
    addons = catalog.addons.selectExpr("id", "1 AS addon", "guid IS NULL AS lacks_guid")
    owners = catalog.ownership.groupBy("id", "user_id").agg(
        count("*").alias("n_rows"),
        bool_or(F.col("position") == PRIMARY_POSITION).alias("is_primary"),
    )
    combined = union_all(addons, owners, catalog.versions)
    addon_exists = "count(addon) > 0"
    return _run_checks(
        combined,
        "id",
        {
            "no_guid": "bool_or(lacks_guid)",
            "no_owner": f"{addon_exists} AND count(user_id) = 0",
            "no_primary_owner": f"{addon_exists} AND count(user_id) > 0 AND count_if(is_primary) = 0",
            "several_primary_owners": f"{addon_exists} AND count_if(is_primary) > 1",
            "repeated_owner": f"{addon_exists} AND max(n_rows) > 1",
            "no_version": f"{addon_exists} AND count(version_id) = 0",
            "orphan_ownership": "count(addon) = 0 AND count(user_id) > 0",
        },
    )


def _find_file_faults(catalog: Catalog) -> DataFrame:
    versions = catalog.versions.selectExpr("version_id", "false AS is_file")
    combined = versions.union(catalog.files.selectExpr("version_id", "true AS is_file"))
    return _run_checks(
        combined,
        "version_id",
        {"no_file": "NOT bool_or(is_file)", "orphan_file": "bool_and(is_file)"},
    )


def _run_checks(df: DataFrame, key_col: str, checks: Mapping[str, str]) -> DataFrame:
    """Run all checks in a single shuffle. Each is a SQL aggregate expression over rows grouped by ``key_col``."""
    faults = array(
        *[when(expr(condition), fault) for fault, condition in checks.items()]
    )
    return (
        df.groupBy(F.col(key_col).alias("subject_id"))
        .agg(faults.alias("found"))
        .select(explode("found").alias("fault"), "subject_id")
        .filter("fault IS NOT NULL")
    )
