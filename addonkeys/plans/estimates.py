"""Jobs that produce estimates or predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addonkeys.learning.block_risk import held_out_auc, predict_block_risk
from addonkeys.learning.list_kind import held_out_accuracy, predict_list_kinds
from addonkeys.operators import sketches
from addonkeys.operators.owners import explain_expansion
from addonkeys.plans.inputs import read_lines_by_input_kind
from addonkeys.sinks.output import JobOutput
from addonkeys.sources.catalog import Catalog
from addonkeys.sources.tables import read_lines, read_table


def approx_distinct_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct identifiers submitted per declared kind, daily and overall."""
    return sketches.estimate_daily_distinct_identifiers(read_lines(spark, data_dir))


def frequent_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the identifiers that account for at least 0.1% of non-blank lines."""
    return sketches.frequent_identifiers(read_lines(spark, data_dir))


def guid_prefilter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``guid_filter``, a Bloom filter of the live guids, and probe it with all identifiers."""
    guid_filter = sketches.build_guid_filter(
        Catalog.from_parquet(spark, data_dir).addons
    )
    published_filter = JobOutput(spark, out_dir).publish(guid_filter, "guid_filter")
    return sketches.probe_guid_filter(read_lines(spark, data_dir), published_filter)


def expansion_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many add-ons an expansion of each declared list would return."""
    return sketches.estimate_expansion_sizes(
        read_lines(spark, data_dir), Catalog.from_parquet(spark, data_dir)
    )


def learn_list_kind(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each list's kind from the declared lists, and report the held-out accuracy."""
    predictions = predict_list_kinds(
        read_lines(spark, data_dir), Catalog.from_parquet(spark, data_dir)
    )
    JobOutput(spark, out_dir).report(**held_out_accuracy(predictions))
    return predictions


def learn_block_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each add-on's risk of being blocked, and report the held-out area under the ROC curve."""
    verdicts = read_table(spark, data_dir, "addon_verdicts")
    predictions = predict_block_risk(Catalog.from_parquet(spark, data_dir), verdicts)
    JobOutput(spark, out_dir).report(**held_out_auc(predictions))
    return predictions


def expansion_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a review queue from the guid expansion: add-ons without a verdict, by descending risk.

    Each row also includes the listed add-on and the owner through which the add-on was reached.
    """
    catalog = Catalog.from_parquet(spark, data_dir)
    unlabeled = predict_block_risk(
        catalog, read_table(spark, data_dir, "addon_verdicts")
    ).filter("blocked IS NULL")
    expanded = explain_expansion(
        read_lines_by_input_kind(spark, data_dir, "guid"), catalog, "guid"
    )
    return (
        unlabeled.select("id", "risk")
        .join(expanded, "id")
        .orderBy(["risk", "id"], ascending=[False, True])
    )
