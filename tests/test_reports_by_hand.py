"""Check job output against hand-computed rows, so the reference SQL is not the only test oracle."""

import pytest

from addonkeys.cli import discover_jobs
from tests.support import at, as_multiset, write_tables

LISTS = {
    (1, "guid"): ["@a", "@a", ' "@B",', "guid-reused-by-pk-1", "one"],
    (2, "id"): ["01", "2", "5", "x", "404"],
    (3, "slug"): ["one", "retired"],
    (4, "auto"): ["", "@a", "1", "one", "@a"],
}

EXPECTED = {
    "miss_reasons": [
        ("guid", ' "@B",', "unknown"),
        ("guid", "guid-reused-by-pk-1", "tombstone"),
        ("guid", "one", "wrong_kind"),
        ("id", "2", "no_webextension"),
        ("id", "5", "no_guid"),
        ("id", "x", "malformed_id"),
        ("id", "404", "unknown"),
        ("slug", "retired", "tombstone"),
    ],
    "repair_identifiers": [("guid", ' "@B",', 2, "@B")],
    "redirect_tombstoned": [
        ("guid", "guid-reused-by-pk-1", 4, 1, "@a"),
        ("slug", "retired", 4, 1, "@a"),
    ],
    "catalog_audit": [
        *[
            ("no_guid", 5),
            ("no_owner", 5),
            ("no_primary_owner", 3),
            ("several_primary_owners", 2),
        ],
        *[
            ("repeated_owner", 1),
            ("no_version", 3),
            ("no_version", 4),
            ("no_version", 5),
        ],
        *[
            ("orphan_version", 91),
            ("no_file", 91),
            ("orphan_ownership", 9),
            ("orphan_file", 77),
        ],
    ],
    "owner_portfolios": [
        (10, 2, 2, 2, 1, 1),
        (20, 2, 1, 2, 1, 1),
        (30, 2, 1, 1, 0, 0),
        (90, 0, 0, 0, 0, 0),
    ],
    "co_owner_pairs": [(10, 20, 2, 2)],
    "expansion_provenance": [
        (1, True, 2, None, None),
        (2, False, 2, 1, 10),
        (3, False, 1, 4, 30),
    ],
    "resolution_drift": [
        ("guid", "@a", 1, 404, "moved"),
        ("id", "01", 1, None, "lost"),
        ("id", "404", None, 404, "gained"),
        ("slug", "one", 1, 2, "moved"),
    ],
    "top_listed_addons": [(1, 1, "@a", "one", 3, 4), (2, 2, "@b", "one", 2, 2)],
    "dedupe_lists": [(4, 1, "@a", 2, 4, 3), (4, 2, "@b", 4, 1, 1)],
    "reconcile_lists": [(2, "@b", True, False, True)],
    "ambiguous_identifiers": [("one", 2, 0, 0, 2, 1, 2), ("1", 2, 1, 0, 1, 1, 3)],
    "webextension_coverage": [
        (1, 2, 3, 1, 11, False),
        (2, 1, 1, 0, None, False),
        (3, 0, 0, 0, None, None),
    ],
    "crosswalk_table": [
        *[
            (*name, 1, "@a", "one", 10, True)
            for name in [("id", "1"), ("guid", "@a"), ("slug", "one")]
        ],
        *[
            (*name, 2, "@b", "one", 10, False)
            for name in [("id", "2"), ("guid", "@b"), ("slug", "one")]
        ],
        *[
            (*name, 3, "@c", "1", None, False)
            for name in [("id", "3"), ("guid", "@c"), ("slug", "1")]
        ],
    ],
    "resolve_mixed_lines": [
        *[
            (*line, "guid", 1, 1, "@a", "one", 10)
            for line in [(1, 1), (1, 2), (4, 2), (4, 5)]
        ],
        *[(*line, "id", 1, 1, "@a", "one", 10) for line in [(2, 1), (4, 3)]],
        *[(*line, "slug", 2, 1, "@a", "one", 10) for line in [(1, 5), (3, 1), (4, 4)]],
        (2, 2, "id", 1, 2, "@b", "one", 10),
        *[
            (*line, "slug", 0, None, None, None, None)
            for line in [(1, 3), (1, 4), (2, 4), (3, 2)]
        ],
        *[(*line, "id", 0, None, None, None, None) for line in [(2, 3), (2, 5)]],
        (4, 1, None, 0, None, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    lines = [
        (list_id, line_no, kind, value, at())
        for (list_id, kind), values in LISTS.items()
        for line_no, value in enumerate(values, 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        addons=[
            *[(1, "@a", "one"), (2, "@b", "one"), (3, "@c", "1")],
            *[(4, "guid-reused-by-pk-1", "retired"), (5, None, None)],
        ],
        addons_users=[
            (1, 10, 0),
            (1, 20, 1),
            (1, 20, 2),
            (2, 10, 0),
            (2, 20, 0),
            (3, 30, 1),
            (4, 30, 0),
            (9, 90, 0),
        ],
        addon_versions=[(11, 1), (12, 1), (21, 2), (91, 9)],
        version_files=[(11, 1), (11, 1), (12, 0), (21, None), (77, 1)],
        addon_changes=[
            (1, 1, "delete", None, None, at()),
            (2, 404, "insert", "@a", None, at()),
        ],
        identifier_lines=lines + lines[:2],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, data_dir, name):
    assert as_multiset(discover_jobs()[name](spark, data_dir)) == as_multiset(
        EXPECTED[name]
    )
