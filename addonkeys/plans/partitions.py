"""Jobs that classify and partition input lines by identifier format, without a catalog lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addonkeys.operators import partitioning
from addonkeys.operators.partitioning import (
    classify,
    deduplicate_lines,
    drop_blank,
    preaggregate_line_counts,
)
from addonkeys.sinks.exports import write_lines
from addonkeys.sinks.output import JobOutput
from addonkeys.sources.tables import read_lines


def partition_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all non-blank lines partitioned by kind, and report the row count per kind."""
    lines_df = classify(
        deduplicate_lines(drop_blank(read_lines(spark, data_dir)), "identifier")
    )
    output = JobOutput(spark, out_dir)
    written_df = output.write(lines_df, partition_by=["kind"])
    output.report(
        **partitioning.kind_counts(written_df).drop("n_blank").first().asDict()
    )
    return written_df


def partition_flat(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten each list to its ids followed by its guids, and export them in list order."""
    output = JobOutput(spark, out_dir)
    flattened_df = output.write(
        partitioning.flatten_lists(read_lines(spark, data_dir), ["guid", "id"])
    )
    write_lines(
        flattened_df.orderBy("list_id", "place").select("identifier"),
        output.path("export"),
    )
    return flattened_df


def kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids, guids, candidate slugs and blanks across all lines."""
    return _count_kinds(read_lines(spark, data_dir), by=[])


def detect_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each list's identifier kind from the format of its values."""
    return partitioning.detect_from_counts(
        _count_kinds(read_lines(spark, data_dir), by=["list_id"]), by=["list_id"]
    )


def _count_kinds(lines_df: DataFrame, by: list[str]) -> DataFrame:
    return partitioning.kind_counts(
        preaggregate_line_counts(classify(lines_df), "kind"), by, weight="n_lines"
    )
