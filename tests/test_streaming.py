"""Check that streaming jobs converge to the batch result regardless of arrival order or restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from addonkeys import Catalog
from addonkeys.plans import streams, streams_sql
from addonkeys.plans.inputs_sql import WITH_VIEWS
from addonkeys.sinks.stored import StoredTable
from addonkeys.streaming.batches import stream_table
from addonkeys.streaming.changes import LateMatcher
from addonkeys.streaming.lookups import MissRateMonitor, Translator
from addonkeys.streaming.routing import ListSessionizer
from tests import awkward
from tests.support import assert_matches_sql, at, as_multiset, write_tables

JOBS = [
    streams.stream_translate,
    streams.stream_partition,
    streams.stream_miss_rate,
    streams.stream_list_batches,
    streams.stream_expand,
    streams.stream_catalog_upsert,
    streams.stream_late_matches,
]


def stop_after_one_commit(original_add):
    def add_then_raise(*args):
        original_add(*args)
        raise InterruptedError("stopped by the test")

    return add_then_raise


@pytest.mark.parametrize("job", JOBS)
def test_stream_handles_late_data_duplicates_and_mid_batch_failure(
    spark, tmp_path, monkeypatch, job
):
    tables = awkward.tables(seed=2)
    out_dir = f"{tmp_path}/out"
    stream_inputs = {
        name: tables.pop(name) for name in ("identifier_lines", "addon_changes")
    }
    data_dir = write_tables(
        tmp_path / "data",
        **tables,
        **{name: rows[::2] for name, rows in stream_inputs.items()},
    )
    job(spark, data_dir, out_dir)

    rng = random.Random(2)
    write_tables(
        data_dir,
        **{
            name: rows[1::2] + rng.sample(rows, 60)
            for name, rows in stream_inputs.items()
        },
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(StoredTable, "add", stop_after_one_commit(StoredTable.add))
        job(spark, data_dir, out_dir)

    result_df = job(spark, data_dir, out_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, getattr(streams_sql, job.__name__.upper()), data_dir)


def test_micro_batch_replay_is_idempotent(spark, awkward_dir, tmp_path):
    streams.stream_translate(spark, awkward_dir, str(tmp_path))
    for commit_file in (tmp_path / "checkpoint/commits").iterdir():
        commit_file.unlink()
    result_df = streams.stream_translate(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(result_df, streams_sql.STREAM_TRANSLATE, awkward_dir)
    misses_sql = f"{WITH_VIEWS} SELECT list_id, line_no, input_kind, identifier, sent_at FROM missed"
    assert_matches_sql(
        Translator(spark, str(tmp_path)).misses.read(), misses_sql, awkward_dir
    )


def test_matches_and_misses_share_one_key_count_pass_and_one_lookup_row_per_addon(
    spark, tmp_path, as_if_large, counting_passes
):
    lookups = [
        ("guid", "@a"),
        ("slug", "shared"),
        ("guid", None),
        ("slug", ""),
        *[("guid", "@unknown")] * 20,
    ]
    lines = [(1, n, *line, at()) for n, line in enumerate(lookups)]
    same_slug_addons = [(n, f"@{n}", "shared") for n in range(10, 30)]
    same_guid_addons = [(1, "@a", None), (1, "@a", None), (None, "@a", "no-id")]
    data_dir = write_tables(
        tmp_path / "data",
        addons=[*same_slug_addons, *same_guid_addons, (2, None, "shared")],
        addons_users=[(1, 7, 0), (None, 8, 0)],
        identifier_lines=lines * 2,
    )
    matches_df = streams.stream_translate(spark, data_dir, f"{tmp_path}/out")
    guid_matches = [
        (1, 0, 1, "@a", None, 7),
        (1, 0, 1, "@a", None, 7),
        (1, 0, None, "@a", "no-id", None),
    ]
    assert as_multiset(matches_df) == as_multiset(
        [*guid_matches, *[(1, 1, *addon, None) for addon in same_slug_addons]]
    )
    assert as_multiset(
        Translator(spark, f"{tmp_path}/out").misses.read()
    ) == as_multiset(lines[4:])

    [(_, (_, lookup_df))] = counting_passes
    assert spark.read.parquet(*lookup_df.inputFiles()).count() == len(
        same_slug_addons
    ) + len(same_guid_addons)


def test_processes_multi_batch_backlog_and_files_with_old_mtime(
    spark, tmp_path, as_if_large
):
    tables = awkward.tables(seed=3)
    lines = tables.pop("identifier_lines")
    data_dir = write_tables(tmp_path / "data", **tables)
    monitor = MissRateMonitor(spark, f"{tmp_path}/out")

    def process_backlog():
        stream = stream_table(spark, data_dir, "identifier_lines", batch_bytes=1)
        monitor.start(stream, Catalog.from_parquet(spark, data_dir)).awaitTermination()

    write_tables(data_dir, identifier_lines=lines[:300])
    write_tables(data_dir, identifier_lines=lines[200:500])
    process_backlog()
    write_tables(data_dir, identifier_lines=lines[400:])
    for path in (tmp_path / "data/identifier_lines.parquet").iterdir():
        os.utime(path, (1, 1))
    process_backlog()
    assert monitor.hours.next_commit() == 4
    assert_matches_sql(monitor.rates(), streams_sql.STREAM_MISS_RATE, data_dir)


def test_matches_changes_within_one_day_regardless_of_arrival_order(spark, tmp_path):
    def make_line(line_no, **offset):
        return (1, line_no, "guid", "@new", at(**offset))

    def make_change(change_id, **offset):
        return (change_id, 7, "insert", "@new", None, at(**offset))

    out_dir = f"{tmp_path}/out"
    data_dir = write_tables(
        tmp_path / "data",
        addons=[],
        identifier_lines=[make_line(1)],
        addon_changes=[make_change(1)],
    )
    assert streams.stream_late_matches(spark, data_dir, out_dir).isEmpty()

    write_tables(
        data_dir,
        addon_changes=[make_change(2, days=1), make_change(3, days=1, microseconds=1)],
    )
    streams.stream_late_matches(spark, data_dir, out_dir)
    LateMatcher(spark, out_dir).events.compact()

    write_tables(
        data_dir, identifier_lines=[make_line(1), make_line(2, microseconds=-1)]
    )
    matches_df = streams.stream_late_matches(spark, data_dir, out_dir)
    assert as_multiset(matches_df) == as_multiset(
        [(1, 1, 2, 7, at(days=1)), (1, 2, 1, 7, at())]
    )


def test_late_line_merges_adjacent_sessions_in_running_stream(spark, tmp_path):
    on_time_lines = [(1, 1, "auto", "1", at()), (1, 3, "auto", "@a", at(minutes=10))]
    data_dir = write_tables(tmp_path / "data", identifier_lines=on_time_lines)
    sessionizer = ListSessionizer(spark, f"{tmp_path}/out")
    query = sessionizer.start(
        stream_table(spark, data_dir, "identifier_lines"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert as_multiset(sessionizer.batches()) == as_multiset(
            [(1, at(), at(), 1, "id"), (1, at(minutes=10), at(minutes=10), 1, "guid")]
        )
        write_tables(data_dir, identifier_lines=[(1, 2, "auto", "2", at(minutes=5))])
        query.processAllAvailable()
        assert as_multiset(sessionizer.batches()) == as_multiset(
            [(1, at(), at(minutes=10), 3, "mixed")]
        )
    finally:
        query.stop()
