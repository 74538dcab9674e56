"""Tests comparing catalog history with hand-computed results and a Python replay of the change log."""

import random

import pytest

from addonkeys.operators.as_of import resolve_as_of
from addonkeys.operators.history import name_periods
from addonkeys.runtime.scratch import materialize
from tests.support import at, as_multiset, table


def test_validity_periods_end_only_on_state_change(spark):
    addons = table(spark, "addons", [(1, "@a", None), (2, "@b", "b")])
    changes = [
        (1, 1, "update", "@a", None, at(hours=1)),
        (3, 1, "update", "@a", "named", at(hours=2)),
        (2, 1, "delete", None, None, at(hours=2)),
        (4, 1, "delete", None, None, at(hours=3)),
        (5, 1, "update", "@a", "named", at(hours=4)),
        (6, 3, "delete", None, None, at(hours=1)),
        (7, 4, "update", None, None, at(hours=1)),
    ]
    assert as_multiset(
        name_periods(addons, table(spark, "addon_changes", changes * 2))
    ) == as_multiset(
        [
            (1, 1, "@a", None, None, at(hours=2)),
            (1, 2, "@a", "named", at(hours=2), at(hours=3)),
            (1, 3, "@a", "named", at(hours=4), None),
            (2, 1, "@b", "b", None, None),
            (4, 1, None, None, at(hours=1), None),
        ]
    )


@pytest.mark.parametrize("busy_above", [0, 1000])
def test_resolve_as_of_includes_changes_at_or_before_line_timestamp(spark, busy_above):
    rng = random.Random(4)
    addons = [(n, "@a", "busy") for n in (20, 25, 99)]
    changes = [
        (
            n,
            rng.randrange(30),
            rng.choice(["update", "delete"]),
            "@a",
            rng.choice(["busy", "other"]),
            at(hours=n // 3),
        )
        for n in range(300)
    ]
    lines = [(1, hour, "slug", "busy", at(hours=hour)) for hour in range(-1, 102)]

    def find_ids_as_of(timestamp):
        slugs = {n: slug for n, _, slug in addons}
        slugs |= {
            n: op != "delete" and slug
            for _, n, op, _, slug, changed_at in changes
            if changed_at <= timestamp
        }
        return [n for n, slug in slugs.items() if slug == "busy"]

    periods = materialize(
        name_periods(
            table(spark, "addons", addons), table(spark, "addon_changes", changes)
        )
    )
    result = resolve_as_of(table(spark, "identifier_lines", lines), periods, busy_above)
    assert as_multiset(result) == as_multiset(
        [
            (1, n, len(find_ids_as_of(sent_at)), min(find_ids_as_of(sent_at)))
            for _, n, _, _, sent_at in lines
        ]
    )
