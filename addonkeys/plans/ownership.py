"""Jobs that analyze add-on owners and the catalog's co-ownership graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addonkeys.graph import communities, components, pointers, proximity, reach
from addonkeys.operators import owners
from addonkeys.plans.inputs import read_lines_by_input_kind
from addonkeys.runtime.scratch import materialize
from addonkeys.sources.catalog import Catalog


def involved_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owners of the seed guids, with each owner's seed and total add-on counts."""
    return owners.involvement(*_read_guids_and_catalog(spark, data_dir), "guid")


def expansion_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each add-on in the guid expansion back to the seed add-on and owner that led to it."""
    return owners.explain_expansion(*_read_guids_and_catalog(spark, data_dir), "guid")


def owner_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's add-ons, showing what an expansion through that user would include."""
    return owners.portfolios(Catalog.from_parquet(spark, data_dir))


def co_owner_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of users who co-own add-ons, to help detect linked accounts."""
    return owners.co_owner_pairs(Catalog.from_parquet(spark, data_dir))


def expand_transitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the seed guids transitively through shared owners, with each add-on's hop count."""
    return reach.expand_transitively(*_read_guids_and_catalog(spark, data_dir), "guid")


def seed_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score add-ons by ownership-graph proximity to the seed guids, to prioritize review of an expansion."""
    return proximity.seed_proximity(*_read_guids_and_catalog(spark, data_dir), "guid")


def ownership_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group add-ons into the connected components of the co-ownership graph."""
    return components.ownership_groups(Catalog.from_parquet(spark, data_dir))


def ownership_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split connected components into communities that do not rely on hub accounts for connectivity."""
    return communities.ownership_communities(Catalog.from_parquet(spark, data_dir))


def expand_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the seed guids to the add-ons in their communities, rather than those of every co-owner."""
    guids_df, catalog = _read_guids_and_catalog(spark, data_dir)
    communities_df = materialize(communities.ownership_communities(catalog))
    return communities.expand_by_community(guids_df, catalog, "guid", communities_df)


def tombstone_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each add-on whose guid was reused to the live add-on that now has that guid."""
    return pointers.tombstone_successors(Catalog.from_parquet(spark, data_dir).addons)


def _read_guids_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Catalog]:
    return read_lines_by_input_kind(spark, data_dir, "guid"), Catalog.from_parquet(
        spark, data_dir
    )
