"""Jobs that convert or compare the submitted lists individually."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addonkeys.operators import lists, similarity
from addonkeys.operators.partitioning import detect_from_counts, kind_counts
from addonkeys.plans.inputs import read_lines_by_input_kind
from addonkeys.runtime.scratch import materialize
from addonkeys.sinks.converted_lists import ConvertedListStore
from addonkeys.sinks.output import JobOutput
from addonkeys.sources.catalog import Catalog
from addonkeys.sources.tables import read_lines


def convert_auto(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert each undeclared list as its detected kind. Mixed lists are written to the ``refused`` table."""
    output = JobOutput(spark, out_dir)
    values = materialize(
        lists.distinct_values(read_lines_by_input_kind(spark, data_dir, "auto"))
    )
    detected = output.write(
        detect_from_counts(kind_counts(values, ["list_id"], "n_rows"), ["list_id"]),
        "detected",
    )
    rejected = output.write(detected.filter("detected_kind = 'mixed'"), "refused")
    output.report(n_refused=rejected.count())
    return output.write(
        lists.convert_detected_lists(
            values, detected, Catalog.from_parquet(spark, data_dir)
        )
    )


def convert_lists_resumable(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert all declared lists into one stored table.

    When rerun with the same ``out_dir``, after an interruption or after lists have been added,
    the job converts only the pending lists.
    """
    store = ConvertedListStore(spark, JobOutput(spark, out_dir).folder)
    store.convert(read_lines(spark, data_dir), Catalog.from_parquet(spark, data_dir))
    return store.read()


def resolve_mixed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate every line, except user id lines, with the add-on that it matches by inferred kind."""
    lines = read_lines(spark, data_dir).filter("input_kind != 'user_id'")
    return lists.resolve_lines(lines, Catalog.from_parquet(spark, data_dir))


def dedupe_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each undeclared list by add-on."""
    return lists.dedupe_lists(
        read_lines_by_input_kind(spark, data_dir, "auto"),
        Catalog.from_parquet(spark, data_dir),
    )


def reconcile_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the add-ons that appear in some but not all of the three list kinds: id, guid and slug."""
    return lists.reconcile_kinds(
        read_lines(spark, data_dir), Catalog.from_parquet(spark, data_dir)
    )


def top_listed_addons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 add-ons by the number of declared lists that contain them."""
    return lists.most_listed(
        read_lines(spark, data_dir), Catalog.from_parquet(spark, data_dir)
    )


def similar_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate lists, so that their conversions can be reused."""
    return similarity.similar_lists(read_lines(spark, data_dir))
