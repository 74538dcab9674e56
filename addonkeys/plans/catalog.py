"""Jobs that load, publish and validate the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from addonkeys.operators import audit, webextensions
from addonkeys.operators.matching import live
from addonkeys.runtime.frames import union_all
from addonkeys.sinks.output import JobOutput
from addonkeys.sinks.snapshot import write_snapshot
from addonkeys.sources.catalog import CATALOG_TABLES, Catalog
from addonkeys.sources.schema_check import validate_table_schema


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas of the four catalog tables and profile them in place."""
    return _profile_tables(_load_validated_catalog(spark, data_dir))


def catalog_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the four catalog tables, write them as the current snapshot, and profile the snapshot."""
    return _profile_tables(
        write_snapshot(
            _load_validated_catalog(spark, data_dir), JobOutput(spark, out_dir).folder
        )
    )


def crosswalk_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the ``crosswalk`` table, which maps each identifier of a live add-on to all its formats."""
    return JobOutput(spark, out_dir).publish(
        audit.crosswalk(Catalog.from_parquet(spark, data_dir)), "crosswalk"
    )


def catalog_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``faults``: data quality issues that make conversions drop, duplicate or arbitrarily pick rows."""
    return JobOutput(spark, out_dir).publish(
        audit.catalog_faults(Catalog.from_parquet(spark, data_dir)), "faults"
    )


def ambiguous_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the identifiers that match more than one live add-on."""
    return audit.ambiguous_names(Catalog.from_parquet(spark, data_dir))


def webextension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the WebExtension versions of each live add-on, and flag whether the latest version is one."""
    catalog = Catalog.from_parquet(spark, data_dir)
    return webextensions.webextension_coverage(
        live(catalog.addons).select("id"), catalog
    )


def _load_validated_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    for name in CATALOG_TABLES:
        validate_table_schema(spark, data_dir, name)
    return Catalog.from_parquet(spark, data_dir)


def _profile_tables(catalog: Catalog) -> DataFrame:
    profiles = {name: audit.profile(catalog.table(name)) for name in CATALOG_TABLES}
    return union_all(
        *[
            counts.select(lit(name).alias("table_name"), "*")
            for name, counts in profiles.items()
        ]
    )
