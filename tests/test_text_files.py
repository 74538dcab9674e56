"""Tests for reading identifier lists from text files and exporting results as text."""

import pytest
from pyspark.errors import AnalysisException

from addonkeys import (
    classify,
    identifiers_from,
    read_identifiers,
    write_by_kind,
    write_lines,
)
from addonkeys.plans.conversions import convert_files
from addonkeys.sinks.exports import read_export_by_kind
from addonkeys.sources.lists import read_inline_or_files
from tests.support import as_multiset, read_exported_text, frame, report, collect_tuples


def test_reads_lines_verbatim(spark, tmp_path):
    (tmp_path / "list.txt").write_bytes(' a \r\nb\r\rb\né,"'.encode())
    assert collect_tuples(read_identifiers(spark, str(tmp_path))) == [
        (" a ",),
        ("b",),
        ("",),
        ("b",),
        ('é,"',),
    ]


def test_inline_values_take_precedence_over_files(spark, tmp_path):
    (tmp_path / "list.txt").write_text("from-file")
    assert collect_tuples(read_inline_or_files(spark, [""], str(tmp_path))) == [("",)]
    assert collect_tuples(read_inline_or_files(spark, [], str(tmp_path))) == [
        ("from-file",)
    ]


def test_multi_column_export_is_delimited_with_header(spark, tmp_path):
    records = [(3, "gam,ma", "x"), (6, None, "x"), (0, 'a"b\\c', None)]
    write_lines(
        frame(spark, records, id="bigint", slug="string", guid="string"),
        f"{tmp_path}/out",
    )
    assert (
        read_exported_text(tmp_path / "out")
        == 'id,slug,guid\n3,gam\\,ma,x\n6,,x\n0,a"b\\c,\n'
    )


def test_single_column_export_has_no_header_or_delimiter_escaping(spark, tmp_path):
    write_lines(
        frame(spark, [("gam,ma",), (None,), ("x",)], slug="string"), f"{tmp_path}/out"
    )
    assert read_exported_text(tmp_path / "out") == "gam,ma\n\nx\n"


def test_empty_export_has_no_header(spark, tmp_path):
    write_lines(frame(spark, [], id="bigint", slug="string"), f"{tmp_path}/out")
    assert read_exported_text(tmp_path / "out") == ""


def test_multi_partition_export_starts_with_single_header(spark, tmp_path):
    write_lines(
        spark.range(100, numPartitions=12).selectExpr("id", "id AS user_id"),
        f"{tmp_path}/out",
    )
    assert len(list((tmp_path / "out").glob("part-*"))) == 13
    assert read_exported_text(tmp_path / "out").splitlines() == [
        "id,user_id",
        *[f"{n},{n}" for n in range(100)],
    ]


def test_write_by_kind_skips_empty_partitions(spark, tmp_path):
    write_by_kind(
        classify(identifiers_from(spark, ["1", "a", "", "2"])), f"{tmp_path}/out"
    )
    text_by_partition = {
        path.name: read_exported_text(path)
        for path in (tmp_path / "out").glob("kind=*")
    }
    assert text_by_partition == {"kind=id": "1\n2\n", "kind=slug": "a\n"}


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException):
        write_lines(identifiers_from(spark, ["1"]), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize(
    "values",
    [["12\n", "\r\n", "a\r@b", "12", "\\n", "\\\n", "a\\\\", "@b"], ["\ufeff12"]],
)
def test_export_by_kind_round_trips_line_breaks_and_special_characters(
    spark, tmp_path, values
):
    classified_df = classify(identifiers_from(spark, values))
    write_by_kind(classified_df, f"{tmp_path}/out")
    assert as_multiset(read_export_by_kind(spark, f"{tmp_path}/out")) == as_multiset(
        classified_df
    )
    assert "" not in read_exported_text(tmp_path / "out/kind=slug").splitlines()


def test_convert_files_writes_export_and_report(catalog, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"@gamma\r\n\r\n@gamma\r\n")
    (tmp_path / "b.txt").write_bytes(b"guid-reused-by-pk-1\norphan@example.org")
    lines_df = convert_files(
        f"{tmp_path}/*.txt", catalog, "guid", ["id", "slug"], f"{tmp_path}/out"
    )
    assert as_multiset(lines_df) == as_multiset(
        [("id,slug",), ("3,gam\\,ma",), ("6,",)]
    )
    assert read_exported_text(tmp_path / "out/export").startswith("id,slug\n")
    assert report(tmp_path / "out") == {"n_inputs": 4, "n_results": 2, "not_found": 2}
