"""Jobs that convert all lines of one declared kind as a single list."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from addonkeys.functions.identifiers import FORMATS
from addonkeys.operators.conversion import convert, expand
from addonkeys.operators.matching import (
    key_by_declared_kind,
    live,
    match_case_insensitive,
)
from addonkeys.operators.misses import shortfall
from addonkeys.plans.inputs import read_lines_by_input_kind
from addonkeys.sinks.exports import read_export, write_lines
from addonkeys.sinks.output import JobOutput
from addonkeys.sources.catalog import Catalog
from addonkeys.sources.lists import read_identifiers
from addonkeys.sources.tables import read_lines

log = logging.getLogger(__name__)


def translate_guid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the guids to id, guid, slug and primary owner, and export them."""
    return _convert_declared(spark, data_dir, out_dir, "guid", FORMATS)


def translate_id(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the ids to guids only, and export them."""
    return _convert_declared(spark, data_dir, out_dir, "id", ["guid"])


def translate_slug(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the slugs to ids only, and export them."""
    return _convert_declared(spark, data_dir, out_dir, "slug", ["id"])


def translate_user_id(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the user ids to the add-ons that those users own, and export them."""
    return _convert_declared(spark, data_dir, out_dir, "user_id", FORMATS)


def translate_wx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the guids of add-ons that have a WebExtension version, and export them."""
    return _convert_declared(spark, data_dir, out_dir, "guid", FORMATS, wx=True)


def list_owners(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all owners of the add-ons that match the ids."""
    return _convert_declared(spark, data_dir, out_dir, "id", ["user_id"])


def expand_by_owner(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Expand the guids to all add-ons of their owners, and export them."""
    return _convert_declared(spark, data_dir, out_dir, "guid", FORMATS, by_owner=True)


def expand_by_owner_wx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Expand the ids to all WebExtensions of their owners, and export id, slug and owner."""
    return _convert_declared(
        spark, data_dir, out_dir, "id", ["id", "slug"], by_owner=True, wx=True
    )


def expand_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the user ids to all add-ons of those users and of their co-owners."""
    return expand(
        read_lines_by_input_kind(spark, data_dir, "user_id"),
        Catalog.from_parquet(spark, data_dir),
        "user_id",
    )


def expand_mixed_to_guids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Expand the undeclared lines by owner, and export the distinct guids of the resulting WebExtensions."""
    ids = read_lines_by_input_kind(spark, data_dir, "auto")
    catalog = Catalog.from_parquet(spark, data_dir)
    output = JobOutput(spark, out_dir)
    guids = output.write(expand(ids, catalog, "mixed", ["guid"], wx=True).distinct())
    write_lines(guids, output.path("export"))
    return guids


def translate_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match guids and slugs as a case-insensitive collation would, and flag exact matches."""
    keyed = key_by_declared_kind(read_lines(spark, data_dir), ["guid", "slug"])
    addons = live(Catalog.from_parquet(spark, data_dir).addons)
    return match_case_insensitive(keyed, addons).withColumnRenamed("kind", "input_kind")


def convert_files(
    path: str,
    catalog: Catalog,
    kind: str,
    outputs: Sequence[str],
    out_dir: str | None = None,
) -> DataFrame:
    """Convert the list in the text files at ``path`` to a text export, and return its lines."""
    spark = catalog.addons.sparkSession
    ids = read_identifiers(spark, path)
    output = JobOutput(spark, out_dir)
    write_conversion(ids, convert(ids, catalog, kind, outputs), output)
    return read_export(spark, output.path("export"))


def write_conversion(
    ids: DataFrame, converted: DataFrame, output: JobOutput
) -> DataFrame:
    """Write a conversion to the ``result`` table and the text ``export``, and report the not-found count."""
    # An output format may be requested twice, but a table's column names must be unique.
    result = output.write(converted.select(*dict.fromkeys(converted.columns))).select(
        *converted.columns
    )
    write_lines(result, output.path("export"))
    counts = shortfall(ids, result).first()
    output.report(**counts.asDict())
    if counts.not_found:
        log.warning(
            "Not found: %d of %d identifiers, counting repeats.",
            counts.not_found,
            counts.n_inputs,
        )
    return result


def _convert_declared(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    kind: str,
    outputs: Sequence[str],
    **options: bool,
) -> DataFrame:
    ids = read_lines_by_input_kind(spark, data_dir, kind)
    converted = convert(
        ids, Catalog.from_parquet(spark, data_dir), kind, outputs, **options
    )
    return write_conversion(ids, converted, JobOutput(spark, out_dir))
