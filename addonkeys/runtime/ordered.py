"""Skew-aware running totals and previous values for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from addonkeys.runtime.frames import union_all
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.sizes import get_shuffle_partitions
from addonkeys.runtime.skew import find_hot_keys, split_by_hot_keys
from addonkeys.runtime.slices import with_slice

# Approximate number of narrow rows that one task can sort in memory.
_ROWS_PER_SORT = 2_000_000


def with_running_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add running-total and previous-value columns within each group.

    Each entry of ``totals`` becomes the cumulative sum of its expression, including the current row.
    Each entry of ``previous`` becomes the last non-null value of its expression before the current row.
    ``order_cols`` sort ascending, and ``group_cols`` must not contain null values.

    Non-skewed groups use a regular window. Hot keys are detected from row counts in ``like``, or in
    ``df`` if it is omitted. Their groups are split into contiguous slices that are processed in
    parallel, with the final values of earlier slices carried into each later slice.
    """
    totals, previous = totals or {}, previous or {}
    hot_keys = find_hot_keys(df if like is None else like, group_cols)
    if hot_keys is None:
        return _scan(df, group_cols, order_cols, totals, previous)
    hot_df, regular_df = split_by_hot_keys(materialize(df), group_cols, hot_keys)
    return _scan(regular_df, group_cols, order_cols, totals, previous).unionByName(
        _scan_in_slices(hot_df, group_cols, order_cols, totals, previous)
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, handling groups of any size."""
    return with_running_columns(
        df, group_cols, order_cols, totals={output_col: lit(1)}, like=like
    )


def sort_with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Like :func:`with_row_number`, but also sort by ``group_cols`` and ``order_cols``, all in one shuffle.

    ``df`` is scanned several times and never materialized, so it should come directly from a stored table.
    """
    hot_keys = find_hot_keys(df, group_cols)
    if hot_keys is None:
        sliced_df = df.withColumns(
            {"_slice": lit(0), "_before": lit(None).cast("bigint")}
        )
    else:
        hot_df, regular_df = split_by_hot_keys(df, group_cols, hot_keys)
        hot_df = with_slice(hot_df, order_cols)
        # Prepend an offset row to each slice with the row count of the group's earlier slices.
        row_offset = F.sum("count").over(
            Window.partitionBy(*group_cols).orderBy("_slice")
        ) - col("count")
        offsets_df = (
            hot_df.groupBy(*group_cols, "_slice")
            .count()
            .select(*group_cols, "_slice", row_offset.alias("_before"))
        )
        sliced_df = union_all(
            regular_df.withColumn("_slice", lit(0)), hot_df, materialize(offsets_df)
        )

    n_tasks = max(get_shuffle_partitions(df.sparkSession), df.count() // _ROWS_PER_SORT)
    partition_cols = ["_task", *group_cols, "_slice"]
    sort_cols = ["_is_real", *order_cols]
    # Unlike range partitioning, this evaluates only the key columns to find the partition boundaries.
    sorted_df = (
        with_slice(sliced_df, [*group_cols, "_slice"], "_task", n_tasks)
        .repartitionById(n_tasks + 1, "_task")
        .withColumn("_is_real", col("_before").isNull())
        .sortWithinPartitions(*partition_cols, *sort_cols)
    )
    # The window's partition keys include _task, so it needs no extra shuffle and preserves the sort order.
    numbered_df = _scan(
        sorted_df,
        partition_cols,
        sort_cols,
        {output_col: coalesce("_before", lit(1))},
        {},
    )
    return numbered_df.filter("_is_real").select(*df.columns, output_col)


def _scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.select(
        "*",
        *[
            F.sum(expr).over(cumulative_window).alias(name)
            for name, expr in totals.items()
        ],
        *[
            last(expr, True).over(preceding_window).alias(name)
            for name, expr in previous.items()
        ],
    )


def _scan_in_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    n_slices = get_shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartitionByRange(n_slices, *group_cols, *order_cols)
    # Range boundaries are sampled, so materialize the slices to keep them consistent across both reads.
    sliced_df = materialize(partitioned_df.withColumn("_slice", spark_partition_id()))
    sliced_df = sliced_df.withColumns(
        {f"_own_{name}": expr for name, expr in {**totals, **previous}.items()}
    )
    totals, previous = (
        {name: col(f"_own_{name}") for name in names} for names in (totals, previous)
    )

    def last_non_null(expr: Column) -> Column:
        return max_by(expr, when(expr.isNotNull(), struct(*order_cols)))

    slice_aggregates_df = sliced_df.groupBy(*group_cols, "_slice").agg(
        *[F.sum(expr).alias(name) for name, expr in totals.items()],
        *[last_non_null(expr).alias(name) for name, expr in previous.items()],
    )
    # Prepend a carry-over row to each slice that aggregates the group's earlier slices.
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = slice_aggregates_df.select(
        *group_cols,
        "_slice",
        lit(True).alias("_opens"),
        *[F.sum(name).over(preceding_window).alias(f"_own_{name}") for name in totals],
        *[
            last(name, True).over(preceding_window).alias(f"_own_{name}")
            for name in previous
        ],
    )
    combined_df = sliced_df.unionByName(
        carryover_df, allowMissingColumns=True
    ).repartitionById(n_slices, "_slice")
    is_data_row = col("_opens").isNull()
    return (
        _scan(
            combined_df,
            [*group_cols, "_slice"],
            [is_data_row, *order_cols],
            totals,
            previous,
        )
        .filter(is_data_row)
        .select(*df.columns, *totals, *previous)
    )
