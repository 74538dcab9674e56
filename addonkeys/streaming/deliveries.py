"""Streaming deduplication of lines, regardless of how late a duplicate arrives.

Without a watermark, ``dropDuplicates`` would keep a state entry for every line ever seen. Line
numbers are consecutive, so a table of bitmaps does the same with one row for up to 64 lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from addonkeys.functions.line_numbers import line_bit, line_block
from addonkeys.functions.times import utc_date, collect_utc_dates
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.sizes import prefilter_for_join
from addonkeys.sinks.stored import StoredTable
from addonkeys.streaming.batches import BatchProcessor, start_batch_stream

_SEEN_SCHEMA = "list_id bigint, block bigint, bits bigint, sent_at timestamp"


def start_deduplicated_stream(
    lines: DataFrame, process_batch: BatchProcessor, folder: str, every: str | None
) -> StreamingQuery:
    """Like :func:`start_batch_stream`, but ``process_batch`` receives only the first delivery of each line."""
    seen_table = StoredTable(
        lines.sparkSession,
        f"{folder}/seen",
        _SEEN_SCHEMA,
        _merge_bitmaps,
        dated_by="sent_at",
    )

    def process_new_lines(batch_df: DataFrame, commit_id: int) -> None:
        new_lines = (
            materialize(_filter_unseen_lines(batch_df, seen_table))
            if seen_table.exists()
            else batch_df
        )
        process_batch(new_lines, commit_id)
        # Mark lines as seen last, so that on replay they are either still unseen or fully committed.
        seen_table.add(
            new_lines.select(
                "list_id", line_block(), line_bit().alias("bits"), "sent_at"
            ),
            commit_id,
        )

    return start_batch_stream(
        lines, process_new_lines, folder, every, lambda batch_df: batch_df.distinct()
    )


def _filter_unseen_lines(batch_df: DataFrame, seen_table: StoredTable) -> DataFrame:
    # A duplicate has the same timestamp as its original, so only read the bitmaps for this batch's dates.
    bitmaps = seen_table.read(collect_utc_dates(batch_df, "sent_at")).select(
        "list_id", "block", _sent_date(), "bits"
    )
    return (
        batch_df.select("*", line_block(), _sent_date())
        .join(
            prefilter_for_join(bitmaps, batch_df, ["list_id"]),
            ["list_id", "block", "day"],
            "left",
        )
        .filter(zeroifnull("bits").bitwiseAND(line_bit()) == 0)
        .select(*batch_df.columns)
    )


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    agg_exprs = [bit_or("bits").alias("bits"), F.max("sent_at").alias("sent_at")]
    return bitmaps.groupBy("list_id", "block", _sent_date()).agg(*agg_exprs).drop("day")


def _sent_date() -> Column:
    return utc_date("sent_at").alias("day")
