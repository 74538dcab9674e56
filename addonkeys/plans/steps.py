"""Jobs that run a single conversion step over full tables, for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addonkeys.functions.identifiers import kind_rank
from addonkeys.operators import conversion, matching, ownership, partitioning
from addonkeys.operators.partitioning import deduplicate_lines
from addonkeys.operators.requests import request_entries
from addonkeys.operators.webextensions import filter_webextensions
from addonkeys.plans.inputs import read_lines_by_input_kind
from addonkeys.runtime.skew import salted_lookup_join
from addonkeys.sinks.exports import (
    read_export_by_kind,
    read_export,
    write_by_kind,
    write_lines,
)
from addonkeys.sinks.output import JobOutput
from addonkeys.sources.catalog import Catalog
from addonkeys.sources.tables import read_lines, read_table


def source_inline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw identifiers passed as inline request arguments, including blanks."""
    entries_df = request_entries(read_table(spark, data_dir, "lookup_requests"))
    return entries_df.filter("source = 'arguments'").drop("source")


def drop_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank input lines."""
    return partitioning.drop_blank(read_lines(spark, data_dir)).select(
        "list_id", "line_no", "identifier"
    )


def classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct identifier with the kind inferred from its format."""
    return partitioning.classify(
        read_lines(spark, data_dir).select("identifier").distinct()
    )


def select_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct identifiers that are well-formed ids or guids."""
    return partitioning.select_kinds(classify(spark, data_dir), ["id", "guid"])


def order_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-blank identifiers, sorted by ``kind_rank`` and then by identifier."""
    ranked_df = partitioning.drop_blank(classify(spark, data_dir)).withColumn(
        "kind_rank", kind_rank()
    )
    return partitioning.order_by_kind(ranked_df)


def partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all ``auto`` lines, as one mixed list, into ids, guids and slugs, each in input order."""
    lines_df = deduplicate_lines(
        read_lines_by_input_kind(spark, data_dir, "auto"), "identifier"
    )
    positioned_df = lines_df.selectExpr(
        "identifier", "struct(list_id, line_no) AS place"
    )
    return partitioning.partition(positioned_df, within="place").drop("place")


def live_addons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live add-ons, which are the only ones eligible for translation."""
    return matching.live(Catalog.from_parquet(spark, data_dir).addons)


def match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the add-ons, live or not, that match an ``auto`` line on the key inferred from its format."""
    return matching.match(
        Catalog.from_parquet(spark, data_dir),
        read_lines_by_input_kind(spark, data_dir, "auto"),
        "mixed",
    )


def primary_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every add-on with its primary owner, or null if it has none."""
    catalog = Catalog.from_parquet(spark, data_dir)
    return ownership.with_primary_owner(catalog.addons, catalog)


def webextension_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the add-ons, live or not, that have a WebExtension file."""
    catalog = Catalog.from_parquet(spark, data_dir)
    return filter_webextensions(catalog.addons, catalog)


def owner_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ownership rows of the add-ons that match the seed guids."""
    catalog = Catalog.from_parquet(spark, data_dir)
    return ownership.get_ownership_by_addons(
        matching.match(
            catalog, read_lines_by_input_kind(spark, data_dir, "guid"), "guid"
        ),
        catalog,
    )


def owned_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all add-ons belonging to the owners of the seed guids, once per ownership row."""
    catalog = Catalog.from_parquet(spark, data_dir)
    users_df = ownership.involved_users(owner_edges(spark, data_dir))
    return salted_lookup_join(
        ownership.get_ownership_by_users(users_df, catalog),
        catalog.addons,
        ["id"],
        like=catalog.ownership,
    )


def one_per_addon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ownership table by add-on id, keeping the lowest user id regardless of position."""
    return ownership.deduplicate_addons(
        Catalog.from_parquet(spark, data_dir).ownership.drop("position")
    )


def expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the seed slugs by owner, without exporting the result."""
    return conversion.expand(
        read_lines_by_input_kind(spark, data_dir, "slug"),
        Catalog.from_parquet(spark, data_dir),
        "slug",
    )


def expand_wx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the seed slugs by owner and keep only WebExtensions, without exporting the result."""
    slugs_df = read_lines_by_input_kind(spark, data_dir, "slug")
    return conversion.expand(
        slugs_df, Catalog.from_parquet(spark, data_dir), "slug", wx=True
    )


def export_plain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the slugs of all live add-ons as plain text, and return the lines."""
    return _export_and_read_back(live_addons(spark, data_dir).select("slug"), out_dir)


def export_delimited(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all four output columns of the live add-ons with a header, and return the lines."""
    return _export_and_read_back(matching.live(primary_owner(spark, data_dir)), out_dir)


def export_by_kind(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the distinct non-blank identifiers as text partitioned by kind, and read them back."""
    path = JobOutput(spark, out_dir).path("export")
    write_by_kind(partitioning.drop_blank(classify(spark, data_dir)), path)
    return read_export_by_kind(spark, path)


def _export_and_read_back(df: DataFrame, out_dir: str | None) -> DataFrame:
    path = JobOutput(df.sparkSession, out_dir).path("export")
    write_lines(df, path)
    return read_export(df.sparkSession, path)
