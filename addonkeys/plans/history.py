"""Jobs that apply the change feeds to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addonkeys.operators import as_of, expansion_as_of, history, owner_history
from addonkeys.operators.lists import convert_declared_lists
from addonkeys.runtime.scratch import materialize
from addonkeys.sinks.addon_copy import AddonReplica
from addonkeys.sinks.current_catalog import CatalogReplica
from addonkeys.sinks.output import JobOutput
from addonkeys.sources.catalog import Catalog
from addonkeys.sources.tables import read_lines, read_table


def catalog_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the changes into a replica of the add-on table. Idempotent, so safe to rerun at any point."""
    addons, changes = _read_addons_and_changes(spark, data_dir)
    replica = AddonReplica(spark, JobOutput(spark, out_dir).folder)
    replica.load(addons)
    replica.merge(changes)
    return replica.current()


def convert_current_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge both change feeds into a catalog replica, and convert each declared list against it.

    The lists are published as the ``converted`` table. The replica stays in the ``catalog`` directory,
    where :class:`CatalogReplica` and the CLI open it for later conversions.
    """
    output = JobOutput(spark, out_dir)
    replica = CatalogReplica(spark, output.path("catalog"))
    replica.load(Catalog.from_parquet(spark, data_dir))
    replica.merge(
        read_table(spark, data_dir, "addon_changes"),
        read_table(spark, data_dir, "ownership_changes"),
    )
    replica.compact()
    return output.publish(
        convert_declared_lists(read_lines(spark, data_dir), replica.open()), "converted"
    )


def identifier_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the ``history`` table: each add-on's guid and slug with validity periods (SCD Type 2)."""
    periods = history.name_periods(*_read_addons_and_changes(spark, data_dir))
    return JobOutput(spark, out_dir).publish(periods, "history")


def resolve_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each declared line against the catalog as of the time the line was sent."""
    periods = materialize(
        history.name_periods(*_read_addons_and_changes(spark, data_dir))
    )
    return as_of.resolve_as_of(read_lines(spark, data_dir), periods)


def expand_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the declared lines by owner, using ownership as of the time each line was sent."""
    periods = materialize(
        history.name_periods(*_read_addons_and_changes(spark, data_dir))
    )
    ownership = Catalog.from_parquet(spark, data_dir).ownership
    ownership_periods = materialize(
        owner_history.tenures(
            ownership, read_table(spark, data_dir, "ownership_changes")
        )
    )
    return expansion_as_of.expand_as_of(
        read_lines(spark, data_dir), periods, ownership_periods
    )


def ownership_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the add-ons whose ownership was fully transferred, and count each new owner's acquisitions."""
    changes = read_table(spark, data_dir, "ownership_changes")
    return owner_history.find_ownership_transfers(
        Catalog.from_parquet(spark, data_dir), changes
    )


def resolution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifiers that resolve differently after the changes, so stored results can be refreshed."""
    addons, changes = _read_addons_and_changes(spark, data_dir)
    return history.resolution_drift(
        read_lines(spark, data_dir), addons, history.apply_changes(addons, changes)
    )


def _read_addons_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "addons"), read_table(
        spark, data_dir, "addon_changes"
    )
