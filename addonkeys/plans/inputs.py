"""Read job inputs from the table of submitted lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from addonkeys.sources.tables import read_lines


def read_lines_by_input_kind(
    spark: SparkSession, data_dir: str, input_kind: str
) -> DataFrame:
    """Read all lines declared as ``input_kind``; ``auto`` means that no kind was declared."""
    return read_lines(spark, data_dir).filter(col("input_kind") == input_kind)
