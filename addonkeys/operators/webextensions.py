"""Identify add-ons with WebExtension files. Each table is reduced to its keys before it is joined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, max_by, when

from addonkeys.runtime.sizes import materialize_for_size_stats, prefilter_for_join
from addonkeys.sources.catalog import Catalog


def filter_webextensions(addons: DataFrame, catalog: Catalog) -> DataFrame:
    """Filter to add-ons with at least one WebExtension file in any version."""
    return addons.join(_webextension_ids(addons, catalog), "id", "left_semi")


def flag_webextension(addons: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``has_webextension``: whether :func:`filter_webextensions` would keep the add-on."""
    flagged = _webextension_ids(addons, catalog).withColumn(
        "has_webextension", lit(True)
    )
    return addons.join(flagged, "id", "left").fillna({"has_webextension": False})


def webextension_coverage(addons: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``n_versions, n_files, n_wx_versions, first_wx_version_id, latest_is_wx``.

    A version counts as a WebExtension if any of its files is one. The latest has the largest id.
    """
    file_stats = catalog.files.groupBy("version_id").agg(
        count("*").alias("n_files"), bool_or(_is_webextension()).alias("is_wx")
    )
    versions = catalog.versions.join(file_stats, "version_id", "left").fillna(
        {"is_wx": False}
    )
    coverage = versions.groupBy("id").agg(
        count("*").alias("n_versions"),
        F.sum("n_files").alias("n_files"),
        count_if("is_wx").alias("n_wx_versions"),
        F.min(when(col("is_wx"), col("version_id"))).alias("first_wx_version_id"),
        max_by("is_wx", "version_id").alias("latest_is_wx"),
    )
    return addons.join(coverage, "id", "left").fillna(
        0, ["n_versions", "n_files", "n_wx_versions"]
    )


def _is_webextension() -> Column:
    return col("is_webextension") == 1


def _webextension_ids(addons: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the distinct ids of the WebExtensions in ``addons``, and possibly others in the catalog."""
    versions = materialize_for_size_stats(
        prefilter_for_join(catalog.versions, addons, ["id"]), picked_by=addons
    )
    wx_files = prefilter_for_join(
        catalog.files.filter(_is_webextension()), versions, ["version_id"]
    )
    return (
        versions.join(
            wx_files.select("version_id").distinct(), "version_id", "left_semi"
        )
        .select("id")
        .distinct()
    )
