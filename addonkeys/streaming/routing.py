"""Streaming jobs that classify lines by format, then route or sessionize them, without the catalog."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from addonkeys.functions.identifiers import KINDS, counts_by_kind, infer_list_kind
from addonkeys.functions.times import to_micros, period_no, utc_date
from addonkeys.operators.partitioning import classify, drop_blank, select_kinds
from addonkeys.runtime.frames import union_all
from addonkeys.sinks.stored import StoredTable
from addonkeys.sources.tables import get_schema_ddl
from addonkeys.streaming.deliveries import start_deduplicated_stream


class KindRouter:
    """Writes each non-blank line exactly once, unchanged, to the table for its kind under ``lines``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = get_schema_ddl("identifier_lines")
        self.tables = {
            kind: StoredTable(spark, f"{folder}/lines/kind={kind}", schema)
            for kind in KINDS
        }

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``lines``."""

        def process_batch(batch_df: DataFrame, commit_id: int) -> None:
            for kind, table in self.tables.items():
                table.add(select_kinds(batch_df, [kind]), commit_id)

        return start_deduplicated_stream(
            classify(drop_blank(lines)), process_batch, self.folder, every
        )

    def lines(self) -> DataFrame:
        """Return the lines written so far, with their ``kind``."""
        return union_all(
            *[
                table.read().withColumn("kind", lit(kind))
                for kind, table in self.tables.items()
            ]
        )

    def daily_counts(self) -> DataFrame:
        """Return ``sent_date, kind, n_lines, n_lists`` for the lines written so far."""
        return (
            self.lines()
            .groupBy(utc_date("sent_at").alias("sent_date"), "kind")
            .agg(
                count("*").alias("n_lines"), count_distinct("list_id").alias("n_lists")
            )
        )


class ListSessionizer:
    """Splits each list into sessions at inactivity gaps longer than ``session_gap``.

    Lines are pre-aggregated into tumbling windows of length ``session_gap``, which cannot contain
    a session boundary. Only these aggregates are sorted, so the cost per list depends on its
    duration rather than its line count. A late line adds another interval, and any sessions it
    bridges are merged when the table is read or compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        session_gap: timedelta = timedelta(minutes=5),
    ):
        self.folder = folder
        self.pause = session_gap
        schema = (
            "list_id bigint, first_sent_at timestamp, last_sent_at timestamp, "
            "n_ids bigint, n_guids bigint, n_slugs bigint"
        )
        self.stretches = StoredTable(
            spark, f"{folder}/batches", schema, self._join_stretches
        )

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``lines``."""

        def process_batch(batch_df: DataFrame, commit_id: int) -> None:
            intervals = batch_df.groupBy(
                "list_id", period_no("sent_at", self.pause).alias("period")
            ).agg(
                F.min("sent_at").alias("first_sent_at"),
                F.max("sent_at").alias("last_sent_at"),
                *counts_by_kind(),
            )
            self.stretches.add(intervals, commit_id)

        classified_lines = classify(drop_blank(lines)).select(
            "list_id", "line_no", "sent_at", "kind"
        )
        return start_deduplicated_stream(
            classified_lines, process_batch, self.folder, every
        )

    def batches(self) -> DataFrame:
        """Return ``list_id, first_sent_at, last_sent_at, n_lines, detected_kind`` for each session so far."""
        return self.stretches.read().select(
            "list_id",
            "first_sent_at",
            "last_sent_at",
            expr("n_ids + n_guids + n_slugs AS n_lines"),
            infer_list_kind().alias("detected_kind"),
        )

    def _join_stretches(self, intervals: DataFrame) -> DataFrame:
        """Merge each list's intervals that overlap or are at most one session gap apart."""
        list_window = Window.partitionBy("list_id").orderBy("first_sent_at")
        return (
            intervals.withColumn(
                "starts_batch", self._follows_pause(list_window).cast("int")
            )
            .withColumn("batch_no", F.sum("starts_batch").over(list_window))
            .groupBy("list_id", "batch_no")
            .agg(
                F.min("first_sent_at").alias("first_sent_at"),
                F.max("last_sent_at").alias("last_sent_at"),
                *[
                    F.sum(col_name).alias(col_name)
                    for col_name in ("n_ids", "n_guids", "n_slugs")
                ],
            )
            .drop("batch_no")
        )

    def _follows_pause(self, list_window: WindowSpec) -> Column:
        prev_max_end = F.max("last_sent_at").over(
            list_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return prev_max_end.isNull() | (
            unix_micros("first_sent_at") - unix_micros(prev_max_end)
            > to_micros(self.pause)
        )
