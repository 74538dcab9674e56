"""Text exports. Each is a new directory whose part files, concatenated in name order, form the text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from addonkeys.functions.formatting import (
    SEPARATOR,
    unescape_line,
    escape_line,
    format_line,
)


def write_lines(df: DataFrame, path: str) -> None:
    """Export one line per row: plain values for one column, or delimited values with a header for several.

    The header is written as a separate first part file, which avoids sorting the rows or writing
    them from a single task. An empty DataFrame produces no header.
    """
    lines = df.select(format_line(df.columns))
    if len(df.columns) > 1 and not df.isEmpty():
        single_row_df = df.sparkSession.range(1, numPartitions=1)
        lines = single_row_df.select(lit(SEPARATOR.join(df.columns))).union(lines)
    lines.write.text(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export into the column ``line``, including the header and empty lines."""
    return spark.read.text(path).toDF("line")


def write_by_kind(classified_df: DataFrame, path: str) -> None:
    """Export identifiers partitioned by kind, with one directory per non-empty kind, such as ``kind=id``.

    Backslashes and line breaks are escaped so that each identifier takes one line. Row order is
    preserved within each kind.
    """
    lines = classified_df.select(
        escape_line(col("identifier")).alias("line"), "kind"
    ).dropna()
    lines.sortWithinPartitions("kind", monotonically_increasing_id()).write.partitionBy(
        "kind"
    ).text(path)


def read_export_by_kind(spark: SparkSession, path: str) -> DataFrame:
    """Read an export partitioned by kind as ``line, kind``, unescaping the original values."""
    lines = (
        spark.read.text(path)
        .withColumn("value", unescape_line(col("value")))
        .withColumnRenamed("value", "line")
    )
    # An empty export has no partition directories to infer the column from.
    return (
        lines
        if "kind" in lines.columns
        else lines.withColumn("kind", lit(None).cast("string"))
    )
