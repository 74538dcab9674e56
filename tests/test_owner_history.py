"""Tests for ownership and identifier history, using small catalogs with hand-computed results."""

import random
import re

import pytest

from addonkeys.cli import main
from addonkeys.functions.times import AFTER_ALL, BEFORE_ALL
from addonkeys.operators import expansion_as_of
from addonkeys.plans.history import (
    convert_current_catalog,
    expand_as_of,
    ownership_handovers,
)
from addonkeys.plans.history_sql import EXPAND_AS_OF
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.sizes import ROWS_PER_BUCKET_SETTING
from addonkeys.sinks.current_catalog import CatalogReplica
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    at,
    as_multiset,
    read_exported_text,
    physical_plan,
    rows_moved,
    session_settings,
    table,
    write_tables,
)


def owner_insert(addon_id, user_id, hour, position=0):
    return addon_id, user_id, "insert", position, at(hours=hour)


def owner_delete(addon_id, user_id, hour):
    return addon_id, user_id, "delete", None, at(hours=hour)


def with_change_ids(*changes):
    return [(change_id, *change) for change_id, change in enumerate(changes)]


def test_converts_lists_after_rename_delete_and_guid_reuse(spark, tmp_path):
    lookups = [
        ("slug", "old"),
        ("slug", "new"),
        ("id", "2"),
        ("guid", "@c"),
        ("id", "3"),
        ("id", "05"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        addons=[(1, "@a", "old"), (2, "@b", "b"), (3, "@c", "c"), (5, "@e", "e")],
        addons_users=[
            (1, 10, 0),
            (1, 10, 2),
            (1, 11, 1),
            (2, 20, 0),
            (5, 50, 0),
            (5, 50, 0),
            (5, 40, 0),
        ],
        addon_changes=with_change_ids(
            (1, "update", "@a", "new", at()),
            (2, "delete", None, None, at()),
            (3, "update", "guid-reused-by-pk-4", None, at()),
            (4, "insert", "@c", "heir", at()),
        ),
        ownership_changes=with_change_ids(
            owner_insert(1, 10, 2, position=1),
            owner_insert(1, 11, 2),
            owner_delete(1, 11, 1),
            owner_delete(5, 40, 1),
        ),
        identifier_lines=[
            (list_id, 1, *line, at()) for list_id, line in enumerate(lookups)
        ],
    )
    expected = [
        (1, 1, "@a", "new", 11),
        (3, 4, "@c", "heir", None),
        (5, 5, "@e", "e", 50),
    ]
    for _ in range(2):
        assert as_multiset(
            convert_current_catalog(spark, data_dir, f"{tmp_path}/out")
        ) == as_multiset(expected)

    replica = CatalogReplica(spark, f"{tmp_path}/out/catalog")
    late_changes = [(90, *owner_insert(5, 40, 0)), (91, *owner_insert(4, 30, 0))]
    replica.merge(
        table(spark, "addon_changes", []),
        table(spark, "ownership_changes", late_changes),
    )
    expected_owners = [
        (1, 10, 1),
        (1, 11, 0),
        (2, 20, 0),
        (4, 30, 0),
        (5, 50, 0),
        (5, 50, 0),
    ]
    assert as_multiset(replica.open().ownership) == as_multiset(expected_owners)
    assert (
        main(
            ["convert", "@c", "--current", replica.folder, "--out", f"{tmp_path}/later"]
        )
        == 0
    )
    assert (
        read_exported_text(tmp_path / "later/export")
        == "id,guid,slug,user_id\n4,@c,heir,30\n"
    )


@pytest.mark.parametrize(
    "hours, expected",
    [
        (
            range(9),
            [
                (1, "@a", 10, 0, 6),
                (2, "@b", 10, 0, 3),
                (3, "@renamed", 20, 4, 6),
                (4, "@d", 10, 2, 2),
            ],
        ),
        ([4], [(1, "@a", 20, 4, 4), (3, "@renamed", 20, 4, 4)]),
    ],
)
def test_expansion_uses_ownership_as_of_sent_at(spark, tmp_path, hours, expected):
    data_dir = write_tables(
        tmp_path,
        addons=[
            (1, "@a", None),
            (2, "@b", None),
            (3, "@c", None),
            (4, "@d", None),
            (5, None, None),
        ],
        addons_users=[(1, 10, 0), (2, 10, 1), (3, 20, 0), (5, 10, 0)],
        addon_changes=with_change_ids(
            (3, "update", "@renamed", None, at(hours=4)),
            (1, "delete", None, None, at(hours=7)),
        ),
        ownership_changes=with_change_ids(
            owner_delete(1, 10, 4),
            owner_insert(1, 20, 4),
            owner_insert(4, 10, 2),
            owner_delete(4, 10, 3),
        ),
        identifier_lines=[(1, hour, "guid", "@a", at(hours=hour)) for hour in hours],
    )
    expected_rows = [
        (*row, at(hours=first_hour), at(hours=last_hour))
        for *row, first_hour, last_hour in expected
    ]
    assert as_multiset(expand_as_of(spark, data_dir).drop("slug")) == as_multiset(
        expected_rows
    )


def test_shuffle_volume_is_bounded_for_hot_identifier(spark):
    n_lines = 50_000
    lines_df = spark.range(n_lines).selectExpr(
        "'guid' input_kind", "'@0' identifier", "timestamp_micros(id) sent_at"
    )
    unbounded_validity = [
        "timestamp(NULL) AS valid_from",
        "timestamp(NULL) AS valid_to",
    ]
    periods_df = spark.range(3).selectExpr(
        "id", "'@' || id AS guid", "string(NULL) AS slug", *unbounded_validity
    )
    ownership_df = spark.range(3).selectExpr(
        "id", "7L AS user_id", f"{BEFORE_ALL}L AS since", f"{AFTER_ALL}L AS until"
    )
    tables = [materialize(df) for df in (lines_df, periods_df, ownership_df)]
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "16k",
        ROWS_PER_BUCKET_SETTING: "1000",
    }
    with session_settings(spark, settings), rows_moved(spark) as shuffle_counts:
        expanded_df = expansion_as_of.expand_as_of(*tables)
        actual = as_multiset(
            expanded_df.selectExpr(
                "id", "unix_micros(first_reached_at)", "unix_micros(last_reached_at)"
            )
        )
    assert actual == as_multiset([(n, 0, n_lines - 1) for n in range(3)])
    assert n_lines < shuffle_counts.total() < 4.5 * n_lines


def expand_with_static_identifiers(spark, n_lines, ownership_intervals):
    """Run the as-of expansion for add-on 0's GUID, sent once per microsecond starting at the epoch."""
    lines_df = spark.range(n_lines).selectExpr(
        "'guid' input_kind", "'@0' identifier", "timestamp_micros(id) sent_at"
    )
    ownership_intervals = spark.createDataFrame(
        ownership_intervals, "id bigint, user_id bigint, since bigint, until bigint"
    )
    unbounded_validity = [
        "timestamp(NULL) AS valid_from",
        "timestamp(NULL) AS valid_to",
    ]
    periods_df = ownership_intervals.selectExpr(
        "id", "'@' || id AS guid", "string(NULL) AS slug", *unbounded_validity
    ).distinct()
    return expansion_as_of.expand_as_of(
        *map(materialize, (lines_df, periods_df, ownership_intervals))
    )


def test_enclosing_ownership_intervals_share_one_search_for_hot_identifier(spark):
    short_intervals = [(0, 7, 10 * n, 10 * n + 5) for n in range(100)]
    enclosing_intervals = [(n, 7, -n, 1_000 + n) for n in range(1, 501)]
    with rows_moved(spark) as shuffle_counts:
        expanded_df = expand_with_static_identifiers(
            spark, 1_000, short_intervals + enclosing_intervals
        )
        actual = as_multiset(
            expanded_df.selectExpr(
                "id", "unix_micros(first_reached_at)", "unix_micros(last_reached_at)"
            )
        )
    assert actual == as_multiset([(n, 0, 994) for n in range(501)])
    assert shuffle_counts.total() < len(short_intervals) * len(enclosing_intervals) / 2


def test_search_scales_partitions_with_row_count_and_prunes_slug_column(
    spark, monkeypatch
):
    monkeypatch.setattr(expansion_as_of, "_ROWS_PER_SEARCH", 50)
    plan = physical_plan(
        expand_with_static_identifiers(spark, 999, [(0, 7, BEFORE_ALL, AFTER_ALL)])
    )
    assert re.search(r"hashpartitioning\(user_id#\w+, 20\), REPARTITION_BY_NUM", plan)
    [ownership_scan] = [
        node for node in plan.splitlines() if "FileScan" in node and "until#" in node
    ]
    assert "slug#" not in ownership_scan


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_SETTINGS], ids=["small", "large"])
def test_expansion_deduplicates_ids_and_ignores_null_keys(spark, tmp_path, settings):
    lookups = [
        ("@a", at()),
        ("@a", at()),
        ("@a", at(hours=1)),
        ("@a", None),
        (None, at(hours=2)),
        ("", at(hours=2)),
    ]
    data_dir = write_tables(
        tmp_path,
        addons=[
            (1, "@a", None),
            (2, "@c", "a"),
            (2, "@b", "z"),
            (2, None, "a"),
            (3, "@d", "d"),
            (None, "@a", "n"),
        ],
        addons_users=[
            (1, 10, 0),
            (2, 10, 0),
            (2, 10, 1),
            (1, None, 1),
            (3, None, 0),
            (None, 10, 0),
        ],
        addon_changes=[],
        ownership_changes=[],
        identifier_lines=[(1, n, "guid", *line) for n, line in enumerate(lookups)],
    )
    with session_settings(spark, settings):
        actual = as_multiset(expand_as_of(spark, data_dir))
    assert actual == as_multiset(
        [(1, "@a", None, 10, at(), at(hours=1)), (2, "@b", "z", 10, at(), at(hours=1))]
    )


def test_expansion_with_frequent_owner_changes_matches_sql_across_time_buckets(
    spark, tmp_path
):
    rng = random.Random(12)
    changes = []
    for addon_id in [*range(1, 150), *[0] * 40]:
        user_id, hour = rng.randrange(6), rng.randrange(1_000)
        changes += [
            owner_insert(addon_id, user_id, hour),
            owner_delete(
                addon_id,
                user_id,
                hour + rng.choice([1, 5, 40, 300 if addon_id else 60]),
            ),
        ]
    lookups = [
        *[("@0", rng.randrange(1_000)) for _ in range(600)],
        *[(f"@{n}", rng.randrange(1_000)) for n in range(150)],
    ]
    data_dir = write_tables(
        tmp_path,
        addons=[(n, f"@{n}", None) for n in range(150)],
        addons_users=[(n, n % 6, 0) for n in range(140, 150)],
        addon_changes=[],
        ownership_changes=with_change_ids(*changes),
        identifier_lines=[
            (1, n, "guid", guid, at(hours=hour))
            for n, (guid, hour) in enumerate(lookups)
        ],
    )
    with session_settings(spark, {ROWS_PER_BUCKET_SETTING: "8"}):
        assert_matches_sql(expand_as_of(spark, data_dir), EXPAND_AS_OF, data_dir)


def test_handovers_require_all_original_owners_removed_and_start_after_last_gap(
    spark, tmp_path
):
    changes = with_change_ids(
        *[
            owner_delete(1, 1, 1),
            owner_insert(1, 90, 1),
            owner_insert(1, 1, 2),
            owner_delete(1, 1, 2),
        ],
        *[owner_insert(2, 90, 1), owner_delete(2, 2, 2), owner_insert(2, 80, 3)],
        *[
            owner_delete(3, 3, 1),
            owner_insert(3, 70, 1),
            owner_delete(3, 70, 2),
            owner_insert(3, 90, 3),
        ],
        *[owner_delete(4, 4, 1), owner_insert(4, 90, 1), owner_insert(4, 4, 2)],
        *[
            owner_delete(5, 5, 1),
            owner_insert(6, 90, 1),
            owner_delete(7, 7, 1),
            owner_insert(7, 90, 1),
        ],
    )
    data_dir = write_tables(
        tmp_path,
        addons=[(n, None, None) for n in range(1, 7)],
        addons_users=[(n, n, 0) for n in (1, 2, 3, 4, 5, 7)],
        ownership_changes=changes * 2,
    )
    expected = [
        (1, 1, 90, at(hours=1), 3),
        (2, 2, 80, at(hours=2), 1),
        (3, 3, 90, at(hours=3), 3),
    ]
    assert as_multiset(ownership_handovers(spark, data_dir)) == as_multiset(expected)
