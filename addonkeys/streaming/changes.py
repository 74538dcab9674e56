"""Streaming jobs that consume the catalog's change data capture (CDC) feed."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from addonkeys.functions.times import to_micros, period_no, collect_utc_dates
from addonkeys.operators.matching import (
    JOIN_KEY,
    addon_names,
    distinct_names,
    key_by_declared_kind,
    live,
)
from addonkeys.runtime.frames import union_all
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.sizes import prefilter_for_join
from addonkeys.runtime.skew import salted_many_to_many_join, salted_lookup_join
from addonkeys.sinks.addon_copy import AddonReplica
from addonkeys.sinks.stored import StoredTable
from addonkeys.streaming.batches import start_batch_stream

_TEXT_KINDS = ("guid", "slug")


def start_merging_changes(
    changes: DataFrame, replica: AddonReplica, every: str | None = None
) -> StreamingQuery:
    """Start merging a CDC stream into a replica of the add-on table.

    The merge is idempotent, so replayed micro-batches need no commit IDs, and batch jobs may
    merge into the same replica while the stream is stopped.
    """
    return start_batch_stream(
        changes, lambda batch_df, _: replica.merge(batch_df), replica.folder, every
    )


class LateMatcher:
    """Records a late match in ``answers`` when a change supplies a recently unmatched guid or slug.

    Either side may arrive arbitrarily late, so a stream-stream join would need unbounded state
    for both, with all lines of a hot unmatched key in one partition. Instead, both sides are stored
    in the ``events`` table, and each micro-batch is joined to the events close to it in event time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_delay: timedelta = timedelta(days=1)
    ):
        self.folder = folder
        self.patience = max_delay
        id_schema = "list_id bigint, line_no bigint, change_id bigint, addon_id bigint"
        self.answers = StoredTable(
            spark, f"{folder}/answers", f"{id_schema}, changed_at timestamp"
        )
        event_schema = (
            f"{id_schema}, kind string, key string, at timestamp, commit bigint"
        )
        self.events = StoredTable(
            spark, f"{folder}/events", event_schema, dated_by="at"
        )

    def start(
        self,
        lines: DataFrame,
        changes: DataFrame,
        addons: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the query on the line and change streams. Lines with no match in ``addons`` stay pending."""
        known_keys = materialize(distinct_names(live(addons), _TEXT_KINDS))

        def process_batch(batch_df: DataFrame, commit_id: int) -> None:
            pending_lines = salted_lookup_join(
                batch_df.filter("change_id IS NULL"), known_keys, JOIN_KEY, "left_anti"
            )
            incoming_events = union_all(
                pending_lines, batch_df.filter("change_id IS NOT NULL")
            )
            # Filter by commit ID so that a replayed batch does not treat its own events as prior ones.
            prior_events = (
                self._near(batch_df).filter(col("commit") < commit_id).drop("commit")
            )
            new_events = materialize(
                incoming_events.select(*prior_events.columns).subtract(prior_events)
            )
            self.events.add(
                new_events.withColumn("commit", lit(commit_id).cast("bigint")),
                commit_id,
            )
            self.answers.add(
                self._answer(new_events, prior_events.union(new_events)).union(
                    self._answer(prior_events, new_events)
                ),
                commit_id,
            )

        line_events = key_by_declared_kind(lines, _TEXT_KINDS).selectExpr(
            "list_id", "line_no", *JOIN_KEY, "sent_at AS at"
        )
        change_events = addon_names(
            live(changes.filter("op != 'delete'")), _TEXT_KINDS
        ).selectExpr("change_id", "addon_id", *JOIN_KEY, "changed_at AS at")
        return start_batch_stream(
            union_all(line_events, change_events), process_batch, self.folder, every
        )

    def _near(self, batch_df: DataFrame) -> DataFrame:
        """Read the stored events that could duplicate or match one in the batch, pruning by date and join key."""
        window_days = math.ceil(self.patience / timedelta(days=1))
        days = {
            day + timedelta(days=offset)
            for day in collect_utc_dates(batch_df, "at")
            for offset in range(-window_days, window_days + 1)
        }
        return prefilter_for_join(self.events.read(days), batch_df, JOIN_KEY)

    def _answer(self, line_events: DataFrame, change_events: DataFrame) -> DataFrame:
        """Join pending lines to changes. A change can only match lines in its own or the previous time bucket."""
        period = period_no("at", self.patience)
        pending_lines = line_events.filter("change_id IS NULL").select(
            *JOIN_KEY, period.alias("period"), "list_id", "line_no", "at"
        )
        changes = change_events.filter("change_id IS NOT NULL").select(
            *JOIN_KEY,
            explode(array(period - 1, period)).alias("period"),
            "change_id",
            "addon_id",
            col("at").alias("changed_at"),
        )
        delay_micros = unix_micros("changed_at") - unix_micros("at")
        return salted_many_to_many_join(
            pending_lines, changes, [*JOIN_KEY, "period"]
        ).filter(delay_micros.between(1, to_micros(self.patience)))
