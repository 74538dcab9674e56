"""Point-in-time (as-of) expansion of lines, using add-on ownership at the time each line was sent.

Timestamps are in microseconds, and intervals are half-open: ``[since, until)``. Only the first and
last timestamps at which an add-on is reached matter, so lines are never joined to all of an owner's
add-ons. Instead, intervals and events are sorted together to find each interval's nearest events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    struct,
    unix_micros,
    xxhash64,
)

from addonkeys.operators.history import with_interval
from addonkeys.operators.matching import (
    JOIN_KEY,
    addon_names,
    key_by_declared_kind,
    live,
)
from addonkeys.runtime.frames import union_all
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.sizes import get_shuffle_partitions
from addonkeys.runtime.skew import (
    find_hot_keys,
    salted_many_to_many_join,
    split_by_hot_keys,
    salted_lookup_join,
)
from addonkeys.runtime.slices import with_slice

# Target rows per window task. Each task buffers its rows in two sorts at once, about 100 MB at this size.
_ROWS_PER_SEARCH = 500_000


def expand_as_of(
    lines: DataFrame,
    periods: DataFrame,
    tenures: DataFrame,
    hot_key_threshold: int = 16,
) -> DataFrame:
    """``id, guid, slug, user_id, first_reached_at, last_reached_at`` for each add-on that a declared line reaches.

    A line involves the owners of the add-ons, live or not, that it names at that time, and reaches
    the live add-ons that they own at that time. The names and the smallest involved owner are those
    of the first instant. ``periods`` and ``tenures`` come from :func:`history.name_periods` and
    :func:`owner_history.tenures`. A name counts as busy if it has more than ``busy_above`` *ways*,
    intervals in which it leads to a user; this changes the plan and not the result.
    """
    events = (
        key_by_declared_kind(lines)
        .select(*JOIN_KEY, unix_micros("sent_at").alias("at"))
        .dropna()
    )
    name_intervals = with_interval(periods).select(
        "id", "guid", "slug", "since", "until"
    )
    ownership = materialize(_intersect_intervals(name_intervals, tenures, "id"))
    live_ownership = live(ownership).drop("guid", "slug")
    matched_intervals = _with_first_and_last_instants(
        live_ownership,
        materialize(_find_involvements(ownership, events, hot_key_threshold)),
        ["user_id"],
    )
    reachable_addons = _earliest(matched_intervals, "user_id")
    # Join guid and slug back afterwards, because the interval search sorts every ownership row twice.
    enriched = salted_lookup_join(
        live(name_intervals), reachable_addons, ["id"]
    ).filter("since <= first AND first < until")
    # Deduplicate again: an id that appears twice in the catalog has two overlapping periods.
    return _earliest(enriched, "user_id", "guid", "slug").selectExpr(
        "id",
        "guid",
        "slug",
        "user_id",
        "timestamp_micros(first) AS first_reached_at",
        "timestamp_micros(last) AS last_reached_at",
    )


def _earliest(df: DataFrame, *columns: str) -> DataFrame:
    """Return min ``first`` and max ``last`` per ``id``, with the smallest ``columns`` among its earliest rows."""
    earliest = F.min(struct("first", *columns)).alias("earliest")
    return (
        df.groupBy("id")
        .agg(earliest, F.max("last").alias("last"))
        .select("id", "earliest.*", "last")
    )


def _find_involvements(
    ownership: DataFrame, events: DataFrame, hot_key_threshold: int
) -> DataFrame:
    """Return ``user_id, at`` for events that match an add-on the user owned at that time.

    The result includes at least the first and last such event in each of the user's live ownership
    intervals. Regular keys have few mappings, so their events are joined to them directly.
    """
    mappings = (
        addon_names(ownership).select(*JOIN_KEY, "user_id", "since", "until").dropna()
    )
    # The hash only selects a key's join strategy, so collisions are harmless.
    key_hash = xxhash64(*JOIN_KEY).alias("name")
    hot_keys = materialize(
        mappings.groupBy(key_hash)
        .count()
        .filter(col("count") > hot_key_threshold)
        .select("name")
    )

    def filter_keys(df: DataFrame, is_hot: bool) -> DataFrame:
        how = "left_semi" if is_hot else "left_anti"
        return salted_lookup_join(
            df.select("*", key_hash), hot_keys, ["name"], how
        ).drop("name")

    user_events = _filter_within_interval(
        salted_lookup_join(
            filter_keys(events, False),
            filter_keys(mappings, False),
            JOIN_KEY,
            like=events,
        )
    )
    if not hot_keys.isEmpty():
        hot_mappings, hot_events = (
            materialize(filter_keys(df, True).distinct()) for df in (mappings, events)
        )
        user_events = user_events.union(
            _find_hot_key_involvements(ownership, hot_mappings, hot_events)
        )
    return user_events.distinct()


def _find_hot_key_involvements(
    ownership: DataFrame, mappings: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute :func:`_find_involvements` for hot keys, which have too many mappings to join to every event.

    Each mapping uses the cheaper strategy. If its key has no more events than its user has ownership
    intervals, it is joined to all of those events. Otherwise, only the first and last event in each
    of the user's intervals are looked up.
    """
    mappings_with_counts = materialize(
        salted_lookup_join(
            mappings,
            events.groupBy(*JOIN_KEY).agg(count("*").alias("n_sent")),
            JOIN_KEY,
        )
    )
    live_ownership = live(ownership).select("user_id", "since", "until")
    users = mappings_with_counts.select("user_id").distinct()
    intervals = materialize(
        salted_lookup_join(live_ownership, users, ["user_id"], "left_semi").distinct()
    )
    interval_counts = intervals.groupBy("user_id").agg(count("*").alias("n_intervals"))
    mappings = materialize(
        salted_lookup_join(mappings_with_counts, interval_counts, ["user_id"])
    )
    direct_matches = _filter_within_interval(
        salted_many_to_many_join(
            mappings.filter("n_sent <= n_intervals"), events, JOIN_KEY
        )
    )
    high_volume_mappings = mappings.filter("n_sent > n_intervals").drop(
        "n_sent", "n_intervals"
    )
    # All intervals that fully contain a mapping have the same intersection, so deduplicate to search it only once.
    matched_intervals = _with_first_and_last_instants(
        materialize(
            _intersect_intervals(high_volume_mappings, intervals, "user_id").distinct()
        ),
        events,
        JOIN_KEY,
    )
    return direct_matches.union(
        matched_intervals.select("user_id", explode(array("first", "last")))
    )


def _filter_within_interval(df: DataFrame) -> DataFrame:
    return df.filter("since <= at AND at < until").select("user_id", "at")


def _intersect_intervals(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Join overlapping intervals on ``join_key`` and clip each pair to its intersection."""
    pairs = salted_many_to_many_join(
        left,
        right.withColumnsRenamed({"since": "other_since", "until": "other_until"}),
        [join_key],
    )
    overlap_bounds = {
        "since": greatest("since", "other_since"),
        "until": least("until", "other_until"),
    }
    return (
        pairs.withColumns(overlap_bounds)
        .filter("since < until")
        .drop("other_since", "other_until")
    )


def _with_first_and_last_instants(
    intervals: DataFrame, events: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return intervals containing an event time ``at`` from their group, with the ``first`` and ``last`` such times.

    An interval with a hot key may appear twice; callers should take the min ``first`` and max ``last``.
    Both inputs are read several times and shuffled once, so they should be materialized.
    """
    event_time = col("at")
    combined = union_all(intervals, events)
    n_partitions = max(
        get_shuffle_partitions(combined.sparkSession),
        combined.count() // _ROWS_PER_SEARCH,
    )
    hot_keys = find_hot_keys(combined, by)
    partition_cols = list(by)
    if hot_keys is not None:
        hot_rows, regular_rows = split_by_hot_keys(combined, by, hot_keys)
        combined = union_all(regular_rows, _assign_time_slices(hot_rows, by))
        partition_cols.append("_slice")
    running_window = Window.partitionBy(*partition_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    first = F.min(event_time).over(
        running_window.orderBy(
            coalesce(event_time, "since").desc(), event_time.desc_nulls_last()
        )
    )
    last = F.max(event_time).over(
        running_window.orderBy(
            coalesce(event_time, "until"), event_time.asc_nulls_first()
        )
    )
    # These rows compress so well that coalescing partitions by shuffle size would give a task too many to sort.
    return (
        combined.repartition(n_partitions, *partition_cols)
        .withColumn("first", first)
        .filter("at IS NOT NULL OR first < until")
        .withColumn("last", last)
        .filter("at IS NULL")
        .select(*intervals.columns, "first", "last")
    )


def _assign_time_slices(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign a ``_slice`` to intervals and events so that each time slice can be searched independently.

    An interval is assigned to the slices of both endpoints, and each slice also gets the nearest event on either side.
    """
    timestamps = expr(
        "explode(IF(at IS NULL, array(since, until - 1), array(at))) AS time"
    )
    # Salt with a row hash to spread the many open-ended intervals that share an endpoint.
    salted = df.select("*", timestamps, xxhash64(*df.columns).alias("lot"))
    sliced = with_slice(salted, ["time", "lot"]).drop("time", "lot")
    preceding_window = Window.partitionBy(*by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    nearest_events = (
        sliced.groupBy(*by, "_slice")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .withColumn("before", F.max("last").over(preceding_window.orderBy("_slice")))
        .withColumn(
            "after", F.min("first").over(preceding_window.orderBy(desc("_slice")))
        )
        .select(*by, "_slice", explode(array("before", "after")).alias("at"))
    )
    return union_all(sliced, nearest_events.filter("at IS NOT NULL"))
