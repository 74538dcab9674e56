"""Readers that load a single identifier list as a DataFrame with one column, ``identifier``."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def identifiers_from(
    spark: SparkSession, values: Sequence[str | int | None]
) -> DataFrame:
    """Create an identifier DataFrame from inline values, converting numbers to decimal strings."""
    identifiers = [None if value is None else str(value) for value in values]
    return spark.createDataFrame(
        pa.table({"identifier": pa.array(identifiers, pa.string())})
    )


def read_identifiers(spark: SparkSession, path: str) -> DataFrame:
    """Read identifiers from UTF-8 text files, one per line.

    Lines end with LF, CRLF or CR. There is no header, and nothing is trimmed or deduplicated.
    """
    return spark.read.text(path).toDF("identifier")


def read_inline_or_files(
    spark: SparkSession, values: Sequence[str], path: str | None
) -> DataFrame:
    """Load identifiers from the inline ``values`` if there are any, otherwise from ``path``."""
    if values or path is None:
        return identifiers_from(spark, values)
    return read_identifiers(spark, path)
