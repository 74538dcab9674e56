"""Tests for stored tables, snapshots, resumable conversions and the scratch directory."""

import re
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from addonkeys import Catalog
from addonkeys.plans.catalog import catalog_load
from addonkeys.plans.history import catalog_merge
from addonkeys.runtime.scratch import (
    materialize,
    release,
    scratch_scope,
    get_scratch_root,
)
from addonkeys.sinks.addon_copy import AddonReplica
from addonkeys.sinks.converted_lists import ConvertedListStore
from addonkeys.sinks.snapshot import read_snapshot
from addonkeys.sinks.stored import StoredTable
from addonkeys.sources.schema_check import SchemaError, validate_table_schema
from tests.support import (
    at,
    as_multiset,
    frame,
    max_shuffle_rows,
    table,
    collect_tuples,
    write_tables,
)


def make_counts_df(spark, *records):
    return frame(spark, records, name="string", n="bigint")


def make_totals_table(spark, table_dir, **options):
    def sum_by_name(df):
        return df.groupBy("name").agg(F.sum("n").alias("n"))

    return StoredTable(
        spark, str(table_dir), "name string, n bigint", sum_by_name, **options
    )


def test_replace_does_not_affect_existing_readers(spark, tmp_path):
    stored_table = make_totals_table(spark, tmp_path)
    assert (
        not stored_table.exists()
        and collect_tuples(stored_table.read()) == []
        and stored_table.superseded() == []
    )
    stored_table.replace(make_counts_df(spark, ("a", 1)))
    previous_df = stored_table.read()
    stored_table.replace(make_counts_df(spark, ("b", 2)))
    assert (collect_tuples(previous_df), collect_tuples(stored_table.read())) == (
        [("a", 1)],
        [("b", 2)],
    )


def test_commits_are_idempotent_and_compaction_preserves_results(spark, tmp_path):
    stored_table = make_totals_table(spark, tmp_path, most_commits=2)
    for commit_id in (1, 1, 2, 3, 3, 4):
        stored_table.add(make_counts_df(spark, ("a", commit_id)), commit_id)
    assert collect_tuples(stored_table.read()) == [("a", 10)]
    assert len(stored_table.superseded()) == 3
    assert not any(
        superseded_dir in path
        for superseded_dir in stored_table.superseded()
        for path in stored_table.read().inputFiles()
    )


def test_compaction_bounds_directory_count_and_rewrites_only_recent_partitions(
    spark, tmp_path
):
    def open_table():
        return StoredTable(
            spark,
            str(tmp_path),
            "n bigint, at timestamp",
            most_commits=2,
            dated_by="at",
        )

    def append_row(stored_table, n):
        stored_table.add(
            frame(spark, [(n, at(days=n // 9))], n="bigint", at="timestamp")
        )

    append_row(open_table(), 0)
    [previous_run_dir] = tmp_path.iterdir()
    stored_table = open_table()
    for n in range(1, 12):
        append_row(stored_table, n)
    first_day_files = set(tmp_path.glob("*/day=2024-03-01/*.parquet"))
    for n in range(12, 25):
        append_row(stored_table, n)
        assert len(list(tmp_path.iterdir())) <= 11
    assert set(tmp_path.glob("*/day=2024-03-01/*.parquet")) == first_day_files
    assert previous_run_dir.exists()
    assert sorted(n for n, _ in collect_tuples(open_table().read())) == list(range(25))
    last_day_df = stored_table.read([date(2024, 3, 3), date(2024, 3, 9)])
    assert sorted(n for n, _ in collect_tuples(last_day_df)) == list(range(18, 25))
    assert set(re.findall("day=([0-9-]+)", str(last_day_df.inputFiles()))) == {
        "2024-03-03"
    }


def test_incomplete_write_is_ignored(spark, tmp_path):
    stored_table = make_totals_table(spark, tmp_path)
    stored_table.add(make_counts_df(spark, ("a", 100)), 1)
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    stored_table.add(make_counts_df(spark, ("a", 1)), 1)
    assert collect_tuples(stored_table.read()) == [("a", 1)]


def test_catalog_load_replaces_snapshot(
    spark, awkward_dir, small_dir, catalog, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, str(tmp_path))
    catalog_load(spark, awkward_dir, str(tmp_path))
    catalog_load(spark, small_dir, str(tmp_path))
    snapshot = read_snapshot(spark, str(tmp_path))
    assert (as_multiset(snapshot.addons), as_multiset(snapshot.files)) == (
        as_multiset(catalog.addons),
        as_multiset(catalog.files),
    )


@pytest.mark.parametrize(
    "columns, fault",
    [
        ({"id": [1], "guid": ["@a"]}, "slug should be string but is missing"),
        ({"id": ["1"]}, "id should be bigint but is string"),
    ],
)
def test_catalog_load_rejects_invalid_schema(spark, tmp_path, columns, fault):
    pq.write_table(pa.table(columns), tmp_path / "addons.parquet")
    with pytest.raises(SchemaError, match=fault):
        catalog_load(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "columns, fault",
    [
        ({"id": [50], "slug": ["a"]}, "guid should be string but is missing"),
        ({"guid": ["@a"], "slug": ["a"]}, "id should be bigint but is missing"),
        (
            {"id": pa.array([50], pa.int32()), "guid": ["@a"], "slug": ["a"]},
            "id should be bigint but is int",
        ),
    ],
)
def test_schema_error_in_one_file_preserves_previous_snapshot(
    spark, small_dir, catalog, tmp_path, columns, fault
):
    data_dir = shutil.copytree(small_dir, f"{tmp_path}/new data")
    out_dir = f"{tmp_path}/out"
    catalog_load(spark, data_dir, out_dir)
    pq.write_table(pa.table(columns), f"{data_dir}/addons.parquet/bad.parquet")
    with pytest.raises(SchemaError, match=f"bad.parquet, {fault}"):
        catalog_load(spark, data_dir, out_dir)
    assert as_multiset(read_snapshot(spark, out_dir).addons) == as_multiset(
        catalog.addons
    )


def test_schema_validation_allows_extreme_values_and_extra_columns(spark, tmp_path):
    write_tables(tmp_path, addons=[(-(2**63), None, "\U0010ffff")])
    for note in (1, "one"):
        columns = {"id": [1], "guid": ["@a"], "slug": ["a"], "note": [note]}
        pq.write_table(pa.table(columns), tmp_path / f"addons.parquet/{note}.parquet")
    validate_table_schema(spark, str(tmp_path), "addons")


def test_small_merge_does_not_shuffle_stored_catalog(spark, tmp_path):
    replica = AddonReplica(spark, str(tmp_path))
    replica.load(
        spark.range(20_000).selectExpr("id", "'@' || id AS guid", "string(id) AS slug")
    )
    changes = [(1, 5, "update", "@new", None, at()), (2, 6, "delete", None, None, at())]
    replica.merge(table(spark, "addon_changes", changes))
    current_df = replica.current()
    rows = collect_tuples(current_df)
    assert len(rows) == 19_999 and (5, "@new", None, 1) in rows
    assert max_shuffle_rows(current_df) <= 4


def test_catalog_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first, second = (
        as_multiset(catalog_merge(spark, awkward_dir, str(tmp_path))) for _ in range(2)
    )
    assert first == second


@pytest.fixture
def four_lists(spark):
    values = ["404", "1", "2", "3"]
    return table(
        spark,
        "identifier_lines",
        [(n, 1, "id", value, at()) for n, value in enumerate(values)],
    )


def renamed(catalog):
    addons_df = catalog.addons.withColumn("slug", lit("renamed"))
    return Catalog.of(addons=addons_df, addons_users=catalog.table("addons_users"))


def test_restart_converts_only_unfinished_lists(spark, catalog, four_lists, tmp_path):
    store = ConvertedListStore(spark, str(tmp_path))
    store.convert(four_lists, catalog, n_waves=2, max_waves=1)
    assert as_multiset(store.finished.read()) == as_multiset([(0,), (1,)])

    ConvertedListStore(spark, str(tmp_path)).convert(
        four_lists, renamed(catalog), n_waves=5
    )
    assert as_multiset(store.read().select("list_id", "slug")) == as_multiset(
        [(1, "alpha"), (2, "renamed"), (3, "renamed")]
    )

    n_commits = store.results.next_commit()
    store.convert(four_lists, catalog)
    assert store.results.next_commit() == n_commits


def test_converts_new_lists_with_ids_below_and_above_finished_list(
    spark, catalog, four_lists, tmp_path
):
    store = ConvertedListStore(spark, str(tmp_path))
    store.convert(four_lists.filter("list_id = 2"), catalog)
    store.convert(four_lists, renamed(catalog))
    assert as_multiset(store.read().select("list_id", "slug")) == as_multiset(
        [(1, "renamed"), (2, "beta"), (3, "renamed")]
    )


def test_failure_before_marking_lists_finished_does_not_duplicate_rows(
    spark, catalog, four_lists, tmp_path
):
    def raise_interrupted(_):
        raise InterruptedError

    failing_store = ConvertedListStore(spark, str(tmp_path))
    failing_store.finished.add = raise_interrupted
    with pytest.raises(InterruptedError):
        failing_store.convert(four_lists, catalog)
    store = ConvertedListStore(spark, str(tmp_path))
    store.convert(four_lists, renamed(catalog))
    assert as_multiset(store.read().select("id", "slug")) == as_multiset(
        [(n, "renamed") for n in (1, 2, 3)]
    )


def test_scratch_tables_use_scratch_root_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        inner_file = get_first_input_file(materialize(spark.range(3)))
        assert inner_file.exists() and inner_file.is_relative_to(
            urlparse(get_scratch_root(spark)).path
        )
    assert outer_file.exists() and not inner_file.exists()


def test_only_scratch_tables_can_be_released(spark, catalog):
    scratch_df = materialize(spark.range(3))
    scratch_file = Path(urlparse(scratch_df.inputFiles()[0]).path)
    release(scratch_df)
    assert not scratch_file.exists()
    with pytest.raises(KeyError):
        release(catalog.addons)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_scratch_root(cluster_session) == "hdfs:///shared"
