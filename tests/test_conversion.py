"""Tests for the three conversion modes, using a small catalog and hand-computed expected results."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from addonkeys import (
    Catalog,
    MixedListError,
    convert,
    expand,
    identifiers_from,
    shortfall,
    translate,
    unmatched,
)
from tests.support import (
    as_multiset,
    frame,
    max_shuffle_rows,
    physical_plan,
    session_settings,
    collect_tuples,
    write_tables,
)

EXPAND, WX = {"by_owner": True}, {"wx": True}

# Each case: input kind, input values, output formats, options, expected rows, expected not-found count.
CASES = {
    "shows the primary owner": (
        "id",
        ["1"],
        "id guid slug user_id",
        {},
        [(1, "alpha@example.org", "alpha", 10)],
        0,
    ),
    "matches slugs": ("slug", ["alpha", "beta"], "id", {}, [(1,), (2,)], 0),
    "keeps the order of the outputs": (
        "guid",
        ["@gamma"],
        "slug id",
        {},
        [("gam,ma", 3)],
        0,
    ),
    "a repeat counts as not found, a blank does not": (
        "id",
        ["1", "1", "", "404"],
        "id",
        {},
        [(1,)],
        2,
    ),
    "drops tombstones and missing guids": ("id", ["4", "5"], "id", {}, [], 2),
    "keeps add-ons without a primary owner": (
        "id",
        ["6", "7"],
        "id user_id",
        {},
        [(6, None), (7, None)],
        0,
    ),
    "takes the smallest primary owner": ("id", ["8"], "id user_id", {}, [(8, 50)], 0),
    "the WebExtension filter repeats no row": (
        "id",
        ["1", "2", "3", "6", "8"],
        "id",
        WX,
        [(1,)],
        4,
    ),
    "lists all owners with repeats": (
        "id",
        ["1", "2"],
        "user_id",
        {},
        [(10,), (15,), (20,), (20,)],
        0,
    ),
    "lists owners whatever the add-on": (
        "id",
        ["2", "4", "5"],
        "user_id",
        WX,
        [(10,), (15,), (20,), (40,)],
        0,
    ),
    "several owners hide a miss": (
        "id",
        ["1", "404"],
        "user_id",
        {},
        [(10,), (20,)],
        0,
    ),
    "expands by one hop": (
        "id",
        ["1"],
        "id slug",
        EXPAND,
        [(1, "alpha", 10), (2, "beta", 20), (9, "iota", 10)],
        0,
    ),
    "a tombstone seeds an expansion": ("id", ["4"], "id", EXPAND, [(7,)], 0),
    "filters results and not seeds": (
        "id",
        ["2"],
        "id slug",
        EXPAND | WX,
        [(1, "alpha", 20)],
        0,
    ),
    "a seed without owners vanishes": ("id", ["6"], "id", EXPAND, [], 1),
    "expanding goes before listing owners": (
        "id",
        ["1"],
        "user_id",
        EXPAND,
        [(10,), (10,), (20,)],
        0,
    ),
    "an expansion shows the owner once": (
        "id",
        ["0"],
        "id user_id",
        EXPAND,
        [(0, 60)],
        0,
    ),
    "shows a format as often as it is chosen": (
        "id",
        ["1"],
        "user_id user_id",
        {},
        [(10, 10)],
        0,
    ),
    "a user id matches at any position": (
        "user_id",
        ["20"],
        "id user_id",
        {},
        [(1, 10), (2, 20)],
        0,
    ),
    "ids are digits only": (
        "id",
        ["001", "3abc", " 2", "99999999999999999999"],
        "id",
        {},
        [(1,)],
        3,
    ),
    "case counts": ("slug", ["ALPHA", "2048"], "id", {}, [(7,)], 1),
    "case can be ignored": (
        "slug",
        ["ALPHA", "Alpha"],
        "slug",
        {"ignore_case": True},
        [("alpha",)],
        1,
    ),
    "an empty list gives nothing": ("auto", [], "id", {}, [], 0),
    "detects guids": ("auto", ["@gamma", None], "id", {}, [(3,)], 0),
    "takes digits among slugs for slugs": (
        "auto",
        ["alpha", "2048", "3"],
        "id",
        {},
        [(1,), (7,)],
        1,
    ),
    "matches a mixed list by shape": (
        "mixed",
        ["3", "@gamma", "beta", "2048"],
        "id",
        {},
        [(2,), (3,)],
        2,
    ),
}


@pytest.mark.parametrize(
    "kind, values, outputs, options, rows, not_found", CASES.values(), ids=CASES
)
def test_convert(spark, catalog, kind, values, outputs, options, rows, not_found):
    ids = identifiers_from(spark, values)
    result = convert(ids, catalog, kind, outputs.split(), **options)
    assert as_multiset(result) == as_multiset(rows)
    assert shortfall(ids, result).first().not_found == not_found


def test_rejects_undeclared_mixed_list(spark, catalog):
    with pytest.raises(MixedListError):
        convert(identifiers_from(spark, ["1", "@gamma"]), catalog)


@pytest.mark.parametrize(
    "kind, outputs", [("name", ["id"]), ("id", []), ("id", ["name"]), ("id", "id")]
)
def test_rejects_invalid_options(spark, catalog, kind, outputs):
    with pytest.raises(ValueError):
        convert(identifiers_from(spark, ["1"]), catalog, kind, outputs)


@pytest.mark.parametrize(
    "kind, wx, values, missed",
    [
        (
            "id",
            False,
            ["1", "01", "", "404", "404", "4", "5", "x"],
            ["404", "4", "5", "x"],
        ),
        ("id", True, ["1", "2"], ["2"]),
        ("user_id", False, ["010", "40", "11"], ["11"]),
        ("user_id", True, ["20", "40"], ["40"]),
        (
            "mixed",
            False,
            ["1", "@gamma", "beta", "2048", "retired"],
            ["2048", "retired"],
        ),
    ],
)
def test_unmatched(spark, catalog, kind, wx, values, missed):
    assert as_multiset(
        unmatched(identifiers_from(spark, values), catalog, kind, wx)
    ) == as_multiset([(value,) for value in missed])


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(numbers=st.lists(st.integers(0, 11), min_size=3))
def test_conversions_are_mutually_consistent(spark, catalog, numbers):
    def collect_ids(df):
        return {row[0] for row in collect_tuples(df)}

    ids = identifiers_from(spark, numbers)
    translated_ids = collect_ids(translate(ids, catalog, "id", ["id"]))
    guids = translate(ids.union(ids), catalog, "id", ["guid"]).toDF("identifier")
    assert translated_ids == set(numbers) - {4, 5, 10, 11}
    assert collect_ids(translate(guids, catalog, "guid", ["id"])) == translated_ids
    assert collect_ids(translate(ids, catalog, "id", ["id"], wx=True)) <= translated_ids
    assert collect_ids(expand(ids, catalog, "id", ["id"])) >= translated_ids - {6}


def test_conversion_reads_only_required_tables_and_columns(spark, catalog):
    addons_only_catalog = Catalog.of(addons=catalog.addons)
    plan = physical_plan(
        translate(identifiers_from(spark, ["1"]), addons_only_catalog, "id", ["guid"])
    )
    assert "ReadSchema: struct<id:bigint,guid:string>" in plan


def test_filters_are_pushed_down(spark, catalog):
    plan = physical_plan(
        translate(identifiers_from(spark, ["1"]), catalog, "id", wx=True)
    )
    for pushed_filter in (
        "Not(StringStartsWith(guid",
        "EqualTo(position,0)",
        "EqualTo(is_webextension,1)",
    ):
        assert pushed_filter in plan


@pytest.mark.parametrize(
    "kind, read",
    [("guid", "id:bigint,guid:string"), ("slug", "id:bigint,guid:string,slug:string")],
)
@pytest.mark.parametrize("common_name", [None, "@hot"])
def test_filter_pushdown_and_column_pruning_on_large_catalog(
    spark, tmp_path, as_if_large, kind, read, common_name
):
    addons = [(n, *[common_name if n % 2 else f"@{n}"] * 2) for n in range(200)]
    catalog = Catalog.from_parquet(spark, write_tables(tmp_path, addons=addons))
    result = translate(identifiers_from(spark, ["@4", "@hot"]), catalog, kind, ["id"])
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(result)
    assert f"ReadSchema: struct<{read}>" in plan and "Not(StringStartsWith(guid" in plan
    assert ("_lane" in plan, result.count()) == (
        (True, 101) if common_name else (False, 1)
    )


@pytest.mark.parametrize("options", [WX, EXPAND | WX])
def test_small_input_does_not_shuffle_large_catalog(spark, sample_dir, options):
    catalog = Catalog.from_parquet(spark, sample_dir)
    ids = identifiers_from(spark, [row.guid for row in catalog.addons.tail(20)])
    expected = as_multiset(convert(ids, catalog, "guid", **options))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        result = convert(ids, catalog, "guid", **options)
        assert as_multiset(result) == expected != as_multiset([])
    assert max_shuffle_rows(result) < catalog.addons.count() / 4


def test_catalog_from_database_casts_column_types(spark):
    addons = frame(
        spark,
        [("x", "@a", "a", 1)],
        note="string",
        guid="string",
        slug="string",
        id="int",
    )
    addons.createGlobalTempView("addons")
    catalog = Catalog.from_database(spark, "global_temp")
    try:
        result = translate(
            identifiers_from(spark, ["1"]), catalog, "id", ["id", "guid"]
        )
        assert result.dtypes == [("id", "bigint"), ("guid", "string")]
        assert collect_tuples(result) == [(1, "@a")]
    finally:
        spark.catalog.dropGlobalTempView("addons")
