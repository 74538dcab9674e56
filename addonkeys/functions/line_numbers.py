"""Bitmap encoding for sets of line numbers. Line numbers are consecutive, so each ``bigint`` packs 64."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright


def line_block() -> Column:
    """Return ``block``, the index of the 64-line block that contains ``line_no``."""
    return shiftright("line_no", 6).alias("block")


def line_bit() -> Column:
    """Return the bitmask for ``line_no`` within its block."""
    return expr("shiftleft(1L, int(line_no & 63))")
