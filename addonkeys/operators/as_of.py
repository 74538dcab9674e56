"""Point-in-time (as-of) lookup of each line against the catalog at the time it was sent.

A *span* is a validity interval during which a live add-on has a given name. A range join would produce
every line-span pair for each name. Instead, the few spans of a regular key are collected into a
single row, which its lines are joined to. For a *hot* key, the matches are precomputed as a timeline,
which is unioned with its lines and sorted by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    explode,
    expr,
    least,
    lit,
    size,
    struct,
    unix_micros,
    zeroifnull,
)

from addonkeys.functions.times import AFTER_ALL
from addonkeys.operators.history import with_interval
from addonkeys.operators.matching import (
    JOIN_KEY,
    addon_names,
    key_by_declared_kind,
    live,
)
from addonkeys.operators.partitioning import deduplicate_lines
from addonkeys.runtime.frames import union_all
from addonkeys.runtime.ordered import with_running_columns
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.skew import salted_lookup_join

_RESULT_COLUMNS = ("list_id", "line_no", "n_matches", "id")


def resolve_as_of(
    lines: DataFrame, periods: DataFrame, hot_key_threshold: int = 32
) -> DataFrame:
    """Resolve each line by its declared kind as of ``sent_at``, returning ``list_id, line_no, n_matches, id``.

    ``id`` is the smallest matching id. ``periods`` comes from :func:`history.name_periods` and is read
    repeatedly, so it should be materialized. A key is hot if more than ``hot_key_threshold`` of its
    spans have a start or an end; the threshold affects the query plan but not the result.
    """
    spans = addon_names(with_interval(live(periods))).selectExpr(
        *JOIN_KEY,
        "id",
        "since",
        "until",
        "valid_from IS NULL AND valid_to IS NULL AS is_endless",
    )
    keyed_lines = key_by_declared_kind(lines).withColumn("at", unix_micros("sent_at"))
    bounded_spans = spans.filter("NOT is_endless")
    hot_keys = materialize(
        bounded_spans.groupBy(*JOIN_KEY)
        .count()
        .filter(col("count") > hot_key_threshold)
        .select(*JOIN_KEY)
    )
    if hot_keys.isEmpty():
        return _match_collected_spans(keyed_lines, spans).select(*_RESULT_COLUMNS)

    def filter_keys(df: DataFrame, is_hot: bool) -> DataFrame:
        return salted_lookup_join(
            df, hot_keys, JOIN_KEY, "left_semi" if is_hot else "left_anti"
        )

    keyed_lines = keyed_lines.select("list_id", "line_no", *JOIN_KEY, "at")
    regular_matches = _match_collected_spans(
        filter_keys(keyed_lines, False), filter_keys(spans, False)
    )
    partial_matches = _match_collected_spans(
        materialize(filter_keys(keyed_lines, True)),
        filter_keys(spans.filter("is_endless"), True),
    )
    return union_all(
        regular_matches.select(*_RESULT_COLUMNS),
        _add_timeline_matches(
            partial_matches,
            materialize(_build_timeline(filter_keys(bounded_spans, True))),
        ),
    )


def _match_collected_spans(keyed_lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``n_matches, id`` to each line. Unbounded spans are counted, not collected, so a key may have many."""
    spans_by_key = spans.groupBy(*JOIN_KEY).agg(
        expr("count_if(is_endless) AS n_endless"),
        expr("min(IF(is_endless, id, NULL)) AS first_endless"),
        expr("collect_list(IF(is_endless, NULL, struct(since, until, id))) AS passing"),
    )
    matching_ids = expr(
        "filter(coalesce(passing, array()), span -> span.since <= at AND at < span.until).id"
    )
    return (
        salted_lookup_join(
            deduplicate_lines(keyed_lines, *JOIN_KEY, "at"),
            spans_by_key,
            JOIN_KEY,
            "left",
            like=keyed_lines,
        )
        .withColumn("holders", matching_ids)
        .withColumn("n_matches", zeroifnull("n_endless") + size("holders"))
        .withColumn("id", least("first_endless", array_min("holders")))
        .select(*JOIN_KEY, "at", *_RESULT_COLUMNS)
    )


def _add_timeline_matches(partial_matches: DataFrame, timeline: DataFrame) -> DataFrame:
    """Merge each line's matches with those of the latest timeline step at or before its timestamp."""
    steps = timeline.select(
        *JOIN_KEY, "at", "step", struct("n_matches", "id").alias("from_here")
    )
    forward_filled = with_running_columns(
        union_all(partial_matches.withColumn("step", lit(AFTER_ALL)), steps),
        JOIN_KEY,
        ["at", "step", "list_id", "line_no"],
        previous={"more": col("from_here")},
    )
    return forward_filled.filter("list_id IS NOT NULL").selectExpr(
        "list_id",
        "line_no",
        "n_matches + zeroifnull(more.n_matches) AS n_matches",
        "least(id, more.id) AS id",
    )


def _build_timeline(spans: DataFrame) -> DataFrame:
    """Return each key's matches after every span start or end, as ``kind, key, at, step, n_matches, id``.

    The match count is a running sum over the key's steps. The minimum id cannot be computed that way,
    so it uses a segment tree: each span writes its id to the few aligned blocks of 1, 2, 4, ...
    steps that cover it, and each step takes the minimum id over the blocks that contain it.
    """
    endpoints = spans.selectExpr(
        *JOIN_KEY, "id", "since", "stack(2, since, 1, until, -1) AS (at, sign)"
    )
    steps = materialize(
        with_running_columns(
            endpoints,
            JOIN_KEY,
            ["at", "id", "sign"],
            {"step": lit(1), "n_matches": col("sign")},
        )
    )

    block_key = [*JOIN_KEY, "level", "block"]
    block_min_ids = (
        steps.groupBy(*JOIN_KEY, "id", "since")
        .agg(F.min("step").alias("start"), F.max("step").alias("stop"))
        .withColumn("level", _explode_levels("stop - start"))
        .selectExpr(
            "*",
            "shiftright(start - 1, level) + 1 AS low",
            "shiftright(stop, level) - 1 AS high",
        )
        .filter("low <= high")
        .withColumn("block", explode(array("low", "high")))
        .groupBy(*block_key)
        .agg(F.min("id").alias("id"))
    )
    step_levels = steps.select(
        *JOIN_KEY, "at", "step", "n_matches", _explode_levels("step").alias("level")
    )
    return (
        salted_lookup_join(
            step_levels.withColumn("block", expr("shiftright(step, level)")),
            materialize(block_min_ids),
            block_key,
            "left",
        )
        .groupBy(*JOIN_KEY, "at", "step", "n_matches")
        .agg(F.min("id").alias("id"))
    )


def _explode_levels(max_size_expr: str) -> Column:
    """Generate one row per segment tree level whose block size is at most ``max_size_expr``, which must be positive."""
    return expr(f"explode(sequence(0, length(bin({max_size_expr})) - 1))")
