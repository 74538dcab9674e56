"""The input tables and their declared schemas.

A data directory holds each table as ``NAME.parquet``, which may be one file or a directory of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "addons": {"id": "bigint", "guid": "string", "slug": "string"},
    "addons_users": {"addon_id": "bigint", "user_id": "bigint", "position": "int"},
    "addon_versions": {"id": "bigint", "addon_id": "bigint"},
    "version_files": {"version_id": "bigint", "is_webextension": "int"},
    "identifier_lines": {
        "list_id": "bigint",
        "line_no": "bigint",
        "input_kind": "string",
        "identifier": "string",
        "sent_at": "timestamp",
    },
    "lookup_requests": {
        "request_id": "bigint",
        "submitted_at": "timestamp",
        "command": "string",
        "input_kinds": "array<string>",
        "outputs": "array<string>",
        "by_owner": "boolean",
        "wx": "boolean",
        "arguments": "array<string>",
        "stdin_text": "string",
    },
    "addon_changes": {
        "change_id": "bigint",
        "addon_id": "bigint",
        "op": "string",
        "guid": "string",
        "slug": "string",
        "changed_at": "timestamp",
    },
    "ownership_changes": {
        "change_id": "bigint",
        "addon_id": "bigint",
        "user_id": "bigint",
        "op": "string",
        "position": "int",
        "changed_at": "timestamp",
    },
    "addon_verdicts": {"addon_id": "bigint", "blocked": "boolean"},
}


def get_schema_ddl(name: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in COLUMNS[name].items()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(get_schema_ddl(name)).parquet(f"{data_dir}/{name}.parquet")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the submitted lists, one row per delivered line."""
    return read_table(spark, data_dir, "identifier_lines")
