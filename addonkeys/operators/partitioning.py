"""Classify identifiers as ids, guids or slugs by pattern, without a catalog lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, bit_or, col, expr, spark_partition_id

from addonkeys.functions.identifiers import (
    GUID_PATTERN,
    ID_PATTERN,
    KINDS,
    counts_by_kind,
    is_non_empty,
    infer_kind,
    infer_list_kind,
    kind_rank,
)
from addonkeys.functions.line_numbers import line_bit, line_block
from addonkeys.runtime.ordered import with_row_number
from addonkeys.runtime.scratch import materialize


def drop_blank(ids: DataFrame) -> DataFrame:
    """Drop rows whose ``identifier`` is null or empty."""
    return ids.filter(is_non_empty("identifier"))


def classify(
    ids: DataFrame, id_pattern: str = ID_PATTERN, guid_pattern: str = GUID_PATTERN
) -> DataFrame:
    """Add each identifier's inferred ``kind``, or null if the identifier is blank."""
    return ids.withColumn(
        "kind", infer_kind(col("identifier"), id_pattern, guid_pattern)
    )


def select_kinds(
    classified: DataFrame, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Filter to the given kinds, or return all rows if none are given."""
    if not kinds:
        return classified
    if not set(kinds) <= set(KINDS):
        raise ValueError(f"Kinds must be among {KINDS}, not {list(kinds)}.")
    return classified.filter(col("kind").isin(*kinds))


def order_by_kind(classified: DataFrame, within: str = "identifier") -> DataFrame:
    """Sort by kind (ids, guids, slugs) and then by the column ``within``."""
    # The partition id is only a tiebreaker; it lets duplicates of a hot value be sorted across many tasks.
    return classified.orderBy(kind_rank(), within, spark_partition_id())


def partition(
    ids: DataFrame, kinds: Sequence[str] | None = None, within: str | None = None
) -> DataFrame:
    """Classify a mixed list and return its non-blank rows of the given kinds, sorted by kind.

    Rows of the same kind are sorted by the column ``within`` if given. Otherwise input order is
    preserved, with input files ordered by name.
    """
    if within:
        return order_by_kind(select_kinds(classify(drop_blank(ids)), kinds), within)
    input_order = expr(
        "struct(input_file_name(), input_file_block_start(), monotonically_increasing_id())"
    )
    # Materialize the nondeterministic sort key so that a task retry cannot renumber its rows.
    return partition(
        materialize(ids.withColumn("_place", input_order)), kinds, "_place"
    ).drop("_place")


def kind_counts(
    classified: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Return ``n_ids, n_guids, n_slugs, n_blank`` per group, or a single row if ``by`` is empty.

    ``weight`` may name a column holding the number of identifiers that each row represents.
    """
    return classified.groupBy(*by).agg(*counts_by_kind(weight))


def detect_kind(ids: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``detected_kind, n_ids, n_guids, n_slugs`` for the whole list, or for each ``by`` group."""
    return detect_from_counts(kind_counts(classify(ids), by), by)


def detect_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the result of :func:`detect_kind` from precomputed :func:`kind_counts`."""
    return counts.select(
        *by, infer_list_kind().alias("detected_kind"), "n_ids", "n_guids", "n_slugs"
    )


def deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Drop duplicate deliveries of a line, returning ``list_id, line_no`` and the given columns."""
    return lines.select("list_id", "line_no", *columns).distinct()


def preaggregate_line_counts(lines: DataFrame, *columns: str) -> DataFrame:
    """Return partial counts of distinct lines as ``list_id``, the given columns and ``n_lines``.

    The counts sum to the exact row count of :func:`deduplicate_lines`. Lines are packed into bitmaps
    before the shuffle, up to 64 per row.
    """
    n_lines = bit_count(bit_or(line_bit())).cast("bigint").alias("n_lines")
    return lines.groupBy("list_id", *columns, line_block()).agg(n_lines).drop("block")


def flatten_lists(lines: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """Filter each list to the given kinds and renumber its lines, returning ``list_id, place, kind, identifier``.

    ``place`` is a consecutive 1-based row number, ordered by kind and then by line number.
    """
    selected_lines = deduplicate_lines(
        select_kinds(classify(drop_blank(lines)), kinds), "kind", "identifier"
    )
    numbered_lines = with_row_number(
        selected_lines, ["list_id"], [kind_rank(), "line_no"], "place", like=lines
    )
    return numbered_lines.select("list_id", "place", "kind", "identifier")
