"""Jobs that count, diagnose and repair unmatched identifiers with a declared input kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addonkeys.graph.pointers import tombstone_successors
from addonkeys.operators import misses, repair
from addonkeys.plans.inputs import read_lines_by_input_kind
from addonkeys.sinks.output import JobOutput
from addonkeys.sources.catalog import Catalog
from addonkeys.sources.tables import read_lines


def shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the count in each list's not-found warning with its actual unmatched line count."""
    return misses.shortfall_of_lists(
        read_lines(spark, data_dir), Catalog.from_parquet(spark, data_dir)
    )


def unmatched(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the identifiers that match no live add-on, with their submission counts."""
    unmatched_df = misses.unmatched_in_lists(
        read_lines(spark, data_dir), Catalog.from_parquet(spark, data_dir)
    )
    return JobOutput(spark, out_dir).write(unmatched_df)


def miss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifiers dropped by a WebExtension-only conversion, with the reason for each."""
    return misses.miss_reasons(
        read_lines(spark, data_dir), Catalog.from_parquet(spark, data_dir)
    )


def repair_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover unmatched identifiers by normalizing padding, quotes, case and missing braces."""
    return repair.repair_identifiers(
        read_lines(spark, data_dir), Catalog.from_parquet(spark, data_dir)
    )


def redirect_tombstoned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map unmatched identifiers of tombstoned add-ons to their live successors."""
    catalog = Catalog.from_parquet(spark, data_dir)
    return repair.redirect_tombstoned(
        read_lines(spark, data_dir), catalog, tombstone_successors(catalog.addons)
    )


def slug_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest live slugs at edit distance 1 from each unmatched slug."""
    return repair.suggest_slugs(
        read_lines_by_input_kind(spark, data_dir, "slug"),
        Catalog.from_parquet(spark, data_dir),
    )
