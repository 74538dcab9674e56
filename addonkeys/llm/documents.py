"""Helpers for building document row keys and preserving input columns through an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    xxhash64,
)


def row_key(*columns: str) -> Column:
    """Build a join key from ``doc_id`` and a hash of ``doc_id`` and ``columns``.

    Unlike ``doc_id`` alone, the key is never null and distinguishes different rows that share an id.
    """
    hash_inputs = [
        part for name in ("doc_id", *columns) for part in (isnull(name), col(name))
    ]
    # The fields are nullable, as in a written table. Otherwise a join would cast the key and lose its partitioning.
    return struct("doc_id", xxhash64(*hash_inputs)).cast(
        "struct<doc_id: bigint, digest: bigint>"
    )


def duplicate_index(*key_columns: str) -> Column:
    """Return a zero-based index within each key. After a join on the same key, this needs no extra shuffle."""
    return row_number().over(Window.partitionBy(*key_columns).orderBy(lit(1))) - 1


def pack_keyed_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Return ``key, row``: the :func:`row_key` and all columns packed in a struct to avoid name collisions."""
    return docs.select(row_key(*columns).alias("key"), struct("*").alias("row"))


def unpack_with_text(packed_rows: DataFrame, text: Column) -> DataFrame:
    """Unpack :func:`pack_keyed_rows` output. Where ``text`` is not null, replace the text and update ``n_chars``."""
    row = col("row").withField("text", coalesce("new_text", "row.text"))
    row_schema = packed_rows.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("new_text").cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return packed_rows.select("row", text.alias("new_text")).select(inline(array(row)))
