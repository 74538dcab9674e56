"""Tests for the files that jobs write in addition to the rows they return, using the sample tables."""

from addonkeys.plans import (
    conversions,
    conversions_sql,
    lists,
    lists_sql,
    partitions,
    partitions_sql,
)
from tests.support import (
    assert_matches_sql,
    as_multiset,
    read_exported_text,
    report,
    run_sql,
    collect_tuples,
)


def test_conversion_exports_rows_and_reports_not_found_count(
    spark, sample_dir, tmp_path
):
    result = conversions.translate_guid(spark, sample_dir, str(tmp_path))
    assert_matches_sql(result, conversions_sql.TRANSLATE_GUID, sample_dir)
    header, *lines = read_exported_text(tmp_path / "export").splitlines()
    escaped_rows = [
        ["" if value is None else str(value).replace(",", "\\,") for value in row]
        for row in collect_tuples(result)
    ]
    assert header == "id,guid,slug,user_id"
    assert as_multiset(lines) == as_multiset([",".join(row) for row in escaped_rows])
    n_inputs = run_sql(
        "FROM identifier_lines WHERE input_kind = 'guid' AND identifier <> ''",
        sample_dir,
    ).num_rows
    assert report(tmp_path) == {
        "n_inputs": n_inputs,
        "n_results": len(lines),
        "not_found": n_inputs - len(lines),
    }


def test_rejects_mixed_lists_without_blocking_valid_lists(spark, sample_dir, tmp_path):
    result = lists.convert_auto(spark, sample_dir, str(tmp_path))
    assert_matches_sql(result, lists_sql.CONVERT_AUTO, sample_dir)
    rejected_lists = spark.read.parquet(f"{tmp_path}/refused")
    assert report(tmp_path)["n_refused"] == rejected_lists.count() > 0
    assert result.join(rejected_lists, "list_id").isEmpty()


def test_output_lines_are_partitioned_by_kind(spark, sample_dir, tmp_path):
    result = partitions.partition_lists(spark, sample_dir, str(tmp_path))
    assert_matches_sql(result, partitions_sql.PARTITION_LISTS, sample_dir)
    partition_dirs = (tmp_path / "result").glob("kind=*")
    assert report(tmp_path) == {
        f"n_{path.name[5:]}s": spark.read.parquet(str(path)).count()
        for path in partition_dirs
    }


def test_flat_lists_are_exported_in_order(spark, sample_dir, tmp_path):
    partitions.partition_flat(spark, sample_dir, str(tmp_path))
    expected = sorted(
        collect_tuples(run_sql(partitions_sql.PARTITION_FLAT, sample_dir))
    )
    assert read_exported_text(tmp_path / "export").splitlines() == [
        row[-1] for row in expected
    ]
