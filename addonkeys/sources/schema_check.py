"""Validate that every file of a catalog table has the declared columns and types.

Reading with an explicit schema is not enough, since Spark fills missing columns with nulls. Nor
is checking a directory's merged schema, where one valid file masks columns missing from the others.
"""

from __future__ import annotations

from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from addonkeys.sources.tables import COLUMNS

# An extreme sentinel value for each type, returned when a file is missing the column.
_SENTINEL_LITERALS = {
    "bigint": f"{-(2**63)}L",
    "int": f"{-(2**31)}",
    "string": "'\U0010ffff'",
}


class SchemaError(ValueError):
    """Raised when a table file is missing a declared column or has the wrong type for it."""


def validate_table_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Validate a table's files, raising a :class:`SchemaError` that names an invalid file if there is one.

    The Parquet footers are read on the executors.
    """
    path = f"{data_dir}/{name}.parquet"
    columns = COLUMNS[name]
    fields = [
        StructField(
            column,
            DataType.fromDDL(data_type),
            metadata={"EXISTS_DEFAULT": _SENTINEL_LITERALS[data_type]},
        )
        for column, data_type in columns.items()
    ]
    df = spark.read.schema(StructType(fields)).parquet(path)
    if _find_schema_mismatches(spark, columns, [path]):
        _bisect_invalid_files(spark, columns, sorted(df.inputFiles()))
    # For files that have all columns, Parquet statistics rule out the sentinels before any row is read.
    has_sentinel = " OR ".join(
        f"{column} = {_SENTINEL_LITERALS[data_type]}"
        for column, data_type in columns.items()
    )
    candidate_files = (
        df.filter(has_sentinel).selectExpr("_metadata.file_path").distinct()
    )
    for (file,) in candidate_files.toLocalIterator():
        _bisect_invalid_files(spark, columns, [file])


def _bisect_invalid_files(
    spark: SparkSession, columns: dict[str, str], files: list[str]
) -> None:
    """Bisect file URIs while their merged schema is invalid, raising :class:`SchemaError` for the invalid file."""
    mismatches = _find_schema_mismatches(
        spark, columns, [unquote(file) for file in files]
    )
    if mismatches and len(files) == 1:
        raise SchemaError(f"In {files[0]}, {'; '.join(mismatches)}.")
    if mismatches:
        _bisect_invalid_files(spark, columns, files[: len(files) // 2])
        _bisect_invalid_files(spark, columns, files[len(files) // 2 :])


def _find_schema_mismatches(
    spark: SparkSession, columns: dict[str, str], paths: list[str]
) -> list[str]:
    try:
        actual_types = dict(spark.read.parquet(*paths, mergeSchema=True).dtypes)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return ["the files disagree on a type"]
    return [
        f"{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
        for column, data_type in columns.items()
        if actual_types.get(column) != data_type
    ]
