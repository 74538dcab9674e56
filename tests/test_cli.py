"""Tests for the command-line interface."""

import pytest

from addonkeys.cli import main
from addonkeys.sinks.stored import StoredTable
from tests.support import read_exported_text, report

pytestmark = pytest.mark.usefixtures("spark")


def test_convert_inline(small_dir, tmp_path):
    options = ["alpha", "nothing", "--to", "id", "--to", "guid"]
    assert main(["convert", *options, "--data", small_dir, "--out", str(tmp_path)]) == 0
    assert read_exported_text(tmp_path / "export") == "id,guid\n1,alpha@example.org\n"
    assert report(tmp_path)["not_found"] == 1


def test_expand_from_files(small_dir, tmp_path):
    (tmp_path / "ids.txt").write_text("2\n")
    options = ["--files", f"{tmp_path}/ids.txt", "--by-owner", "--wx", "--to", "slug"]
    assert main(["convert", *options, "--data", small_dir, "--out", str(tmp_path)]) == 0
    assert read_exported_text(tmp_path / "export") == "alpha\n"


def test_convert_fails_on_mixed_list(small_dir, tmp_path):
    assert (
        main(["convert", "1", "@gamma", "--data", small_dir, "--out", str(tmp_path)])
        == 1
    )


def test_partition(tmp_path):
    command = ["partition", "slug", "@guid", "123"]
    assert main([*command, "--out", f"{tmp_path}/sections"]) == 0
    assert read_exported_text(tmp_path / "sections/export/kind=guid") == "@guid\n"
    assert (
        main([*command, "--only", "guid", "--only", "id", "--out", f"{tmp_path}/flat"])
        == 0
    )
    assert read_exported_text(tmp_path / "flat/export") == "123\n@guid\n"
    assert report(tmp_path / "flat") == {
        "n_ids": 1,
        "n_guids": 1,
        "n_slugs": 1,
        "n_blank": 0,
    }


def test_run_stores_job_result(spark, small_dir, tmp_path):
    for _ in range(2):
        assert (
            main(["run", "live_addons", "--data", small_dir, "--out", str(tmp_path)])
            == 0
        )
    assert (
        StoredTable(spark, f"{tmp_path}/live_addons", "id bigint").read().count() == 8
    )


def test_partition_preserves_order_of_inline_values_and_files(tmp_path):
    assert (
        main(["partition", "9", "z\n", "10", "a", "9", "--out", f"{tmp_path}/inline"])
        == 0
    )
    assert read_exported_text(tmp_path / "inline/export/kind=id") == "9\n10\n9\n"
    assert read_exported_text(tmp_path / "inline/export/kind=slug") == "z\\n\na\n"
    (tmp_path / "a.txt").write_text("9\n")
    (tmp_path / "b.txt").write_text("slug\n30\n100\n")
    assert (
        main(
            [
                "partition",
                "--files",
                f"{tmp_path}/*.txt",
                "--only",
                "id",
                "--out",
                f"{tmp_path}/files",
            ]
        )
        == 0
    )
    assert read_exported_text(tmp_path / "files/export") == "9\n30\n100\n"


def test_convert_against_snapshot_with_duplicate_output_format(small_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "catalog_load",
                "--data",
                small_dir,
                "--out",
                f"{tmp_path}/snapshot",
            ]
        )
        == 0
    )
    options = ["alpha", "--to", "id", "--to", "slug", "--to", "id", "--wx"]
    assert (
        main(
            [
                "convert",
                *options,
                "--snapshot",
                f"{tmp_path}/snapshot",
                "--out",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert read_exported_text(tmp_path / "out/export") == "id,slug,id\n1,alpha,1\n"


def test_convert_requires_catalog(tmp_path):
    assert (
        main(["convert", "1", "--current", f"{tmp_path}/none", "--out", str(tmp_path)])
        == 1
    )
    with pytest.raises(SystemExit):
        main(["convert", "1", "--out", str(tmp_path)])
