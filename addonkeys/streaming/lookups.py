"""Streaming lookups of incoming lines against a catalog snapshot that is read once at startup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from addonkeys.functions.times import utc_hour
from addonkeys.operators.lists import build_name_lookup
from addonkeys.operators.matching import (
    JOIN_KEY,
    distinct_names,
    key_by_declared_kind,
    live,
)
from addonkeys.operators.ownership import ownership_edges
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.sizes import materialize_for_size_stats, prefilter_for_join
from addonkeys.runtime.skew import (
    SkewJoinTiling,
    find_hot_keys,
    salted_many_to_many_join,
    split_by_hot_keys,
    salted_lookup_join,
)
from addonkeys.sinks.stored import StoredTable
from addonkeys.sources.catalog import Catalog
from addonkeys.sources.tables import get_schema_ddl
from addonkeys.streaming.batches import start_batch_stream
from addonkeys.streaming.deliveries import start_deduplicated_stream


class Translator:
    """Translates lines with a declared kind, writing each match to ``matches`` and unmatched lines to ``misses``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = "list_id bigint, line_no bigint, id bigint, guid string, slug string, user_id bigint"
        self.matches = StoredTable(spark, f"{folder}/matches", schema)
        self.misses = StoredTable(
            spark, f"{folder}/misses", get_schema_ddl("identifier_lines")
        )

    def start(
        self, lines: DataFrame, catalog: Catalog, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query on ``lines``."""
        lookup_df = build_name_lookup(catalog, stored=True)

        def process_batch(batch_df: DataFrame, commit_id: int) -> None:
            line_keys = batch_df.select("list_id", "line_no", *JOIN_KEY)
            self.matches.add(
                salted_many_to_many_join(
                    line_keys,
                    lookup_df,
                    JOIN_KEY,
                    tiling=SkewJoinTiling(batch_df, lookup_df, JOIN_KEY),
                ),
                commit_id,
            )
            unmatched_lines = salted_lookup_join(
                batch_df, self._known_keys(lookup_df), JOIN_KEY, "left_anti"
            )
            self.misses.add(
                unmatched_lines.withColumnRenamed("kind", "input_kind"), commit_id
            )

        return start_deduplicated_stream(
            key_by_declared_kind(lines), process_batch, self.folder, every
        )

    @staticmethod
    def _known_keys(lookup_df: DataFrame) -> DataFrame:
        # Duplicates do not affect an anti join, so only shuffle to deduplicate hot keys, which would cause skew.
        keys = lookup_df.select(*JOIN_KEY)
        hot_keys = find_hot_keys(lookup_df, JOIN_KEY)
        if hot_keys is None:
            return keys
        hot_df, cold_df = split_by_hot_keys(keys, JOIN_KEY, hot_keys)
        return cold_df.union(hot_df.distinct())


class MissRateMonitor:
    """Counts total and unmatched lines with a declared kind, grouped by the hour they were sent."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = (
            "hour_start timestamp, input_kind string, n_lines bigint, n_missed bigint"
        )
        self.hours = StoredTable(spark, f"{folder}/hours", schema, self._add_up)

    def start(
        self, lines: DataFrame, catalog: Catalog, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query on ``lines``."""
        known_keys = materialize(distinct_names(live(catalog.addons))).withColumn(
            "is_known", lit(True)
        )

        def process_batch(batch_df: DataFrame, commit_id: int) -> None:
            line_counts = batch_df.groupBy(
                utc_hour("sent_at").alias("hour_start"), *JOIN_KEY
            ).agg(count("*").alias("n_lines"))
            miss_counts = line_counts.join(
                prefilter_for_join(known_keys, batch_df, JOIN_KEY),
                list(JOIN_KEY),
                "left",
            ).selectExpr(
                "hour_start",
                "kind AS input_kind",
                "n_lines",
                "IF(is_known, 0, n_lines) AS n_missed",
            )
            self.hours.add(miss_counts, commit_id)

        return start_deduplicated_stream(
            key_by_declared_kind(lines).drop("identifier"),
            process_batch,
            self.folder,
            every,
        )

    def rates(self) -> DataFrame:
        """Return ``hour_start, input_kind, n_lines, n_missed, miss_rate`` for the lines processed so far."""
        return self.hours.read().withColumn(
            "miss_rate", col("n_missed") / col("n_lines")
        )

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour_start", "input_kind").agg(
            F.sum("n_lines").alias("n_lines"), F.sum("n_missed").alias("n_missed")
        )


class WatchList:
    """Maintains the owner expansion of all guids reported so far in the ``addons`` table.

    An add-on's ``user_id`` and ``first_reached_at`` are min aggregates, unaffected by duplicates or
    arrival order. Each micro-batch is therefore expanded independently, without deduplication.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = "id bigint, guid string, user_id bigint, first_reached_at timestamp"
        self.addons = StoredTable(spark, f"{folder}/watched", schema, self._earliest)

    def start(
        self, lines: DataFrame, catalog: Catalog, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query on ``lines``, using only those declared as guids."""
        edges = materialize(
            ownership_edges(catalog, catalog.addons.select("id", "guid"))
        )
        live_edges = live(edges)
        min_reached_at = F.min("first_reached_at").alias("first_reached_at")

        def process_batch(guids: DataFrame, commit_id: int) -> None:
            owners = materialize_for_size_stats(
                salted_lookup_join(edges, guids, ["guid"])
                .groupBy("user_id")
                .agg(min_reached_at),
                picked_by=guids,
            )
            self.addons.add(
                salted_lookup_join(live_edges, owners, ["user_id"]), commit_id
            )

        reports = key_by_declared_kind(lines, ["guid"]).selectExpr(
            "key AS guid", "sent_at AS first_reached_at"
        )
        return start_batch_stream(
            reports,
            process_batch,
            self.folder,
            every,
            lambda batch_df: batch_df.groupBy("guid").agg(min_reached_at),
        )

    @staticmethod
    def _earliest(addons: DataFrame) -> DataFrame:
        return addons.groupBy("id").agg(
            *[
                F.min(col_name).alias(col_name)
                for col_name in ("guid", "user_id", "first_reached_at")
            ]
        )
