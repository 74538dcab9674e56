"""Text formatting for exported results.

A single column is written as is. Multiple columns are comma-delimited, with commas inside values
escaped by a backslash. Values are never quoted, so this is not CSV. Nulls become empty strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    create_map,
    lit,
    replace,
    size,
    split,
    transform,
    when,
)

SEPARATOR = ","
ESCAPED_SEPARATOR = "\\,"

# Section titles for a list partitioned by kind.
SECTION_TITLES = {"id": "IDs:", "guid": "GUIDs:", "slug": "Slugs:"}

# Escape sequences for characters that a line-based reader would split on or drop.
_ESCAPES = {"\n": "\\n", "\r": "\\r", "\N{ZERO WIDTH NO-BREAK SPACE}": "\\ufeff"}


def format_line(columns: Sequence[str]) -> Column:
    """Format a row as an export line using a fixed list of columns."""
    if len(columns) == 1:
        return _format_cell(columns[0])
    return concat_ws(
        SEPARATOR, *[_escape_separator(_format_cell(name)) for name in columns]
    )


def format_selected_line(selected: Column, columns: Sequence[str]) -> Column:
    """Format a row as an export line using the ``columns`` named in its ``selected`` array."""
    cells = create_map(
        *[expr for name in columns for expr in (lit(name), _format_cell(name))]
    )
    delimited = array_join(
        transform(selected, lambda name: _escape_separator(cells[name])), SEPARATOR
    )
    return when(size(selected) == 1, cells[selected[0]]).otherwise(delimited)


def format_selected_header(selected: Column) -> Column:
    """Format an array of column names as a header line. Single-column exports have no header and yield null."""
    return when(size(selected) > 1, array_join(selected, SEPARATOR))


def escape_line(value: Column) -> Column:
    """Escape backslashes, line breaks and byte order marks."""
    value = replace(value, lit("\\"), lit("\\\\"))
    for character, escape in _ESCAPES.items():
        value = replace(value, lit(character), lit(escape))
    return value


def unescape_line(line: Column) -> Column:
    """Restore a value escaped by :func:`escape_line`."""

    def unescape_segment(segment: Column) -> Column:
        for character, escape in _ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return segment

    return array_join(transform(split(line, r"\\\\"), unescape_segment), "\\")


def _format_cell(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def _escape_separator(cell: Column) -> Column:
    return replace(cell, lit(SEPARATOR), lit(ESCAPED_SEPARATOR))
