"""Streaming jobs that process all available data in a directory and return the result table.

Reruns with the same ``out_dir`` are incremental: they read only files added since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addonkeys.sinks.addon_copy import AddonReplica
from addonkeys.sinks.output import JobOutput
from addonkeys.sources.catalog import Catalog
from addonkeys.sources.tables import read_table
from addonkeys.streaming.batches import stream_table
from addonkeys.streaming.changes import LateMatcher, start_merging_changes
from addonkeys.streaming.lookups import MissRateMonitor, Translator, WatchList
from addonkeys.streaming.routing import KindRouter, ListSessionizer


def stream_translate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Translate incoming lines, writing matches to a table and unmatched lines to a directory."""
    translator = Translator(spark, JobOutput(spark, out_dir).folder)
    translator.start(
        _read_lines_stream(spark, data_dir), Catalog.from_parquet(spark, data_dir)
    ).awaitTermination()
    return translator.matches.read()


def stream_partition(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write incoming lines partitioned by kind, and return daily counts of the output."""
    router = KindRouter(spark, JobOutput(spark, out_dir).folder)
    router.start(_read_lines_stream(spark, data_dir)).awaitTermination()
    return router.daily_counts()


def stream_miss_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of hourly lookup miss rates for incoming identifiers."""
    monitor = MissRateMonitor(spark, JobOutput(spark, out_dir).folder)
    monitor.start(
        _read_lines_stream(spark, data_dir), Catalog.from_parquet(spark, data_dir)
    ).awaitTermination()
    return monitor.rates()


def stream_list_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize unbounded lists on gaps of over five minutes, and detect each session's kind."""
    sessionizer = ListSessionizer(spark, JobOutput(spark, out_dir).folder)
    sessionizer.start(_read_lines_stream(spark, data_dir)).awaitTermination()
    return sessionizer.batches()


def stream_expand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a watch list of all add-ons belonging to the owners of the guids reported so far."""
    watch_list = WatchList(spark, JobOutput(spark, out_dir).folder)
    watch_list.start(
        _read_lines_stream(spark, data_dir), Catalog.from_parquet(spark, data_dir)
    ).awaitTermination()
    return watch_list.addons.read()


def stream_catalog_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert change events into a replica of the add-on table, handling late and duplicate events."""
    replica = AddonReplica(spark, JobOutput(spark, out_dir).folder)
    replica.load(read_table(spark, data_dir, "addons"))
    start_merging_changes(
        _read_changes_stream(spark, data_dir), replica
    ).awaitTermination()
    return replica.states()


def stream_late_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record each change that adds an unmatched guid or slug to the catalog within a day of its lookup."""
    matcher = LateMatcher(spark, JobOutput(spark, out_dir).folder)
    addons_df = read_table(spark, data_dir, "addons")
    matcher.start(
        _read_lines_stream(spark, data_dir),
        _read_changes_stream(spark, data_dir),
        addons_df,
    ).awaitTermination()
    return matcher.answers.read()


def _read_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "identifier_lines")


def _read_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "addon_changes")
