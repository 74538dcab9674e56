"""Column expressions that classify identifiers and normalize them for catalog lookups."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    lit,
    translate,
    when,
)

# Add-on identifier kinds in output order, and all supported conversion formats.
KINDS = ("id", "guid", "slug")
FORMATS = (*KINDS, "user_id")

# Java regular expressions for ids and guids (name@host, @name or a UUID in braces). In Java, \w is
# ASCII only. The patterns are anchored with \z because $ also matches before a trailing line break.
ID_PATTERN = r"\A[0-9]+\z"
GUID_PATTERN = (
    r"\A(?:[\w.-]*+@[\w.-]++"
    r"|\{\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\})\z"
)

# Leading and trailing characters common in values pasted from emails, spreadsheets or source code.
TRIM_CHARS = " \t\r\n\N{NO-BREAK SPACE}'\",;"


def is_non_empty(column: str) -> Column:
    """Return whether a value is neither null nor empty. Whitespace and ``"0"`` count as non-empty."""
    return col(column) != ""


def infer_kind(
    value: Column, id_pattern: str = ID_PATTERN, guid_pattern: str = GUID_PATTERN
) -> Column:
    """Infer the identifier kind by matching the full, untrimmed value. Null or empty values yield null.

    Slugs have no fixed format, so they are the fallback for all other values, including malformed guids.
    """
    return (
        when(value.rlike(id_pattern), "id")
        .when(value.rlike(guid_pattern), "guid")
        .when(value != "", "slug")
    )


def kind_rank(kind_col: str = "kind") -> Column:
    """Return the sort rank of a kind: ids, then guids, then slugs."""
    return array_position(lit(list(KINDS)), col(kind_col))


def counts_by_kind(weight: str = "1") -> list[Column]:
    """Build the aggregates ``n_ids, n_guids, n_slugs, n_blank`` over ``kind``, weighting rows by ``weight``."""
    predicates = {
        **{f"n_{kind}s": f"kind = '{kind}'" for kind in KINDS},
        "n_blank": "kind IS NULL",
    }
    return [
        expr(f"zeroifnull(sum(IF({predicate}, {weight}, 0))) AS {name}")
        for name, predicate in predicates.items()
    ]


def infer_list_kind() -> Column:
    """Infer a list's overall kind from its ``n_ids``, ``n_guids`` and ``n_slugs`` columns.

    Ids that appear with slugs are treated as numeric slugs. Guids with any other kind yield ``mixed``.
    """
    has_ids, has_guids, has_slugs = (col(f"n_{kind}s") > 0 for kind in KINDS)
    return (
        when(has_guids & (has_ids | has_slugs), "mixed")
        .when(has_guids, "guid")
        .when(has_ids & ~has_slugs, "id")
        .otherwise("slug")
    )


def parse_numeric_id(value: Column) -> Column:
    """Parse a string of ASCII digits as a ``bigint``. Other text and overflow yield null."""
    return when(value.rlike(ID_PATTERN), value.try_cast("bigint"))


def lookup_key(kind: Column, value: Column) -> Column:
    """Build the string join key for a value of the given kind.

    Leading zeros are stripped from numeric ids. Invalid numeric ids get a key that cannot match any
    number, rather than null, to avoid skewing them all into one shuffle partition.
    """
    numeric_key = coalesce(
        parse_numeric_id(value).cast("string"), concat(lit("?"), value)
    )
    return when(kind.isin("id", "user_id"), numeric_key).otherwise(value)


def trim_identifier(value: Column) -> Column:
    """Strip leading and trailing whitespace, quotes and separators."""
    return btrim(value, lit(TRIM_CHARS))


def ascii_lower(value: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(value, string.ascii_uppercase, string.ascii_lowercase)
