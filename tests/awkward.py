"""Small test tables with edge cases and hot keys. All identifiers and their malformed variants are synthetic."""

import random

from tests.support import at

LARGEST_ID = 2**63 - 1
HOT_GUID = "hot@example.org"
HOT_SLUG = "hot"
HOT_USER = 7
HOT_ADDON = 1
HOT_LIST = 1

_EDGE_CASE_ADDONS = [
    (-5, "minus@example.org", "-5"),
    (0, "zero@example.org", "0"),
    (LARGEST_ID, "{ABCDEF00-0000-4000-8000-00000000000A}", ""),
    (101, None, "no-guid"),
    (102, "", "empty-guid"),
    (103, "Case@Example.org", "Ärger"),
    (104, "case@example.org", "ärger"),
    (105, "a,b@example.org", 'com,ma "and" back\\slash'),
    (106, "@same", "@same"),
    (107, "@numeric", "3"),
    (108, "@padded", "007"),
    (109, "@wide", "\N{GRINNING FACE}タブ"),
    (110, "@long", "long-" * 60),
    (111, "@short", "x"),
    (112, "not a guid", None),
    (113, "@broken", "line\nbreak"),
    (114, "GUID-REUSED-BY-PK-1", "114"),
    (120, "guid-reused-by-pk-121", "first-of-chain"),
    (121, "guid-reused-by-pk-0122", None),
    (122, "guid-reused-by-pk-2", None),
    (123, "guid-reused-by-pk-123", None),
    (124, "guid-reused-by-pk-125", None),
    (125, "guid-reused-by-pk-124", None),
    (126, "guid-reused-by-pk-125", None),
    (127, "guid-reused-by-pk-", None),
    (128, "guid-reused-by-pk-127", None),
    (129, "guid-reused-by-pk-101", None),
    (130, "guid-reused-by-pk-99999999999999999999", None),
    (131, "guid-reused-by-pk-130", None),
    (132, "guid-reused-by-pk-2\n", None),
]

_EDGE_CASE_VALUES = [
    *[
        None,
        "",
        " ",
        "\n",
        "0",
        "007",
        "+3",
        "3 ",
        "3\n",
        "3.0",
        "3abc",
        "\N{FULLWIDTH DIGIT THREE}",
        "?3",
    ],
    *[
        str(LARGEST_ID),
        str(LARGEST_ID + 1),
        "0" * 40 + "4",
        "404",
        "0404",
        "a@",
        "a@b@c",
        "é@example.org",
    ],
    *[
        ' "hot@example.org",',
        "HOT;",
        "\N{NO-BREAK SPACE}2\t",
        "',;",
        "abcdef00-0000-4000-8000-00000000000a",
    ],
    *[
        "hoot",
        "ho",
        "oht",
        "y",
        "xx",
        "タブ",
        "\N{GRINNING FACE}タ",
        "ÄRGER",
        "long-" * 59 + "long",
        "z" * 900,
    ],
    *["new@example.org", "new-slug", "2\r\n3\r4"],
]


def tables(seed=1):
    """Return all input tables as lists of tuples, keyed by table name."""
    rng = random.Random(seed)
    addons = _EDGE_CASE_ADDONS + [
        (
            n,
            HOT_GUID if n % 7 == 1 else f"addon{n}@example.org",
            HOT_SLUG if n % 3 == 0 else f"slug-{n}",
        )
        for n in range(1, 61)
    ]
    ids = [addon[0] for addon in addons]
    values = {
        "id": [str(n) for n in ids],
        "guid": [addon[1] for addon in addons] + [HOT_GUID] * 40,
        "slug": [addon[2] for addon in addons],
        "user_id": [str(n) for n in range(1, 140)],
    }
    values["auto"] = values["id"] + values["guid"] + values["slug"]
    versions = [
        (1000 + n, HOT_ADDON if n % 3 == 0 else rng.choice([*ids, 999]))
        for n in range(180)
    ]
    ownership = _generate_ownership(rng, ids)
    return {
        "addons": addons,
        "addons_users": ownership,
        "addon_versions": versions,
        "version_files": [
            (
                rng.choice([1000, rng.randrange(995, 1180)]),
                rng.choice([0, 1, 1, 2, None]),
            )
            for _ in range(400)
        ],
        "identifier_lines": _generate_lines(rng, values),
        "lookup_requests": [_generate_request(rng, n, values) for n in range(160)],
        "addon_changes": _generate_addon_changes(rng, ids),
        "addon_verdicts": [
            (n, rng.choice([True, False, False, None])) for n in [*ids[::2], 999]
        ],
        "ownership_changes": _generate_ownership_changes(rng, ownership),
    }


def _with_duplicates(rng, records):
    records = records + rng.choices(records, k=len(records) // 10) + [records[0]] * 30
    rng.shuffle(records)
    return records


def _random_value(rng, values, kind, edge_case_rate=0.3):
    return rng.choice(
        _EDGE_CASE_VALUES if rng.random() < edge_case_rate else values[kind]
    )


def _generate_ownership(rng, ids):
    rows = [(HOT_ADDON, user, rng.randrange(3)) for user in range(200, 230)]
    rows += [(n, HOT_USER, rng.randrange(2)) for n in range(2, 20)]
    rows += [(n, user, 1) for n in (58, 59, 60) for user in (200, 201, 300)]
    rows += [
        (rng.choice([*ids, 998, 999]), rng.randrange(1, 140), rng.randrange(2))
        for _ in range(120)
    ]
    return _with_duplicates(rng, rows)


def _generate_lines(rng, values):
    def build_list_rows(list_id, entries):
        # Whole-minute timestamps produce ties, and gaps of exactly five minutes and exactly one day.
        start = rng.choice([0, 1410, 1440])
        return [
            (
                list_id,
                3 * n + 1,
                kind,
                value,
                at(minutes=start + rng.randrange(60), microseconds=n % 9 == 0),
            )
            for n, (kind, value) in enumerate(entries)
        ]

    kinds = list(values)
    rows = build_list_rows(
        HOT_LIST,
        [(kind, _random_value(rng, values, kind)) for kind in rng.choices(kinds, k=90)],
    )
    rows += build_list_rows(
        2, [(kind, value) for kind in kinds for value in _EDGE_CASE_VALUES]
    )
    rows += build_list_rows(3, [("auto", None), ("auto", "")])
    rows += build_list_rows(
        LARGEST_ID, [("auto", "3"), ("auto", "007"), ("auto", "slug-1")]
    )
    for list_id in range(10, 40):
        kind = kinds[list_id % 4]
        declared_kind, edge_case_rate = ("auto", 0) if list_id % 3 == 0 else (kind, 0.3)
        rows += build_list_rows(
            list_id,
            [
                (declared_kind, _random_value(rng, values, kind, edge_case_rate))
                for _ in range(rng.randrange(1, 7))
            ],
        )
    for list_id in range(50, 62):
        slugs = [f"slug-{n}" for n in range(rng.randrange(3), rng.randrange(11, 16))]
        rows += build_list_rows(list_id, [("slug", slug) for slug in slugs])
    return _with_duplicates(rng, rows)


def _generate_request(rng, request_id, values):
    kind = rng.choice(list(values))
    entries = [_random_value(rng, values, kind, 0.15) for _ in range(rng.randrange(5))]
    text = "".join(
        (entry or "") + rng.choice(["\n", "\r\n", "\r"]) for entry in entries
    )
    arguments, stdin_text = rng.choice(
        [(entries, None), (entries, "1"), ([], text), (None, text.rstrip())]
    )
    if request_id % 4 == 0:
        command = rng.choice(["partition"] * 9 + ["Partition"])
        kinds, by_owner, wx = rng.choice(
            [(None, None, None)] * 7
            + [([], None, None), (["id"], None, None), ([], None, False)]
        )
    else:
        command = "convert"
        kinds = rng.choice(
            [[kind]] * 12 + [None, None, [], [None], ["GUID"], [kind, kind]]
        )
        by_owner = rng.choice([None, False, True])
        wx = rng.choice([None, False, True])
    outputs = rng.choice(
        [None, None, [], ["user_id"], ["user_id"], ["slug"], ["slug", "id"]]
        + [["guid", "guid"], ["user_id", "user_id"], ["id", None]]
    )
    return (
        request_id,
        at(minutes=request_id),
        command,
        kinds,
        outputs,
        by_owner,
        wx,
        arguments,
        stdin_text,
    )


def _generate_addon_changes(rng, ids):
    guids = [
        HOT_GUID,
        HOT_GUID,
        "new@example.org",
        "addon2@example.org",
        "guid-reused-by-pk-2",
        None,
    ]
    slugs = [HOT_SLUG, "new-slug", "slug-1", "", None]
    rows = [
        (
            change_id,
            rng.choice([HOT_ADDON, rng.choice(ids[:45]), rng.choice([2, 3, 404, 405])]),
            rng.choice(["insert", "update", "update", "delete"]),
            rng.choice(guids),
            rng.choice(slugs),
            at(minutes=rng.choice([0, 1440]) + rng.randrange(60)),
        )
        for change_id in range(150)
    ]
    return _with_duplicates(rng, rows)


def _generate_ownership_changes(rng, ownership):
    pairs = [row[:2] for row in ownership]
    pairs += [
        (rng.choice([addon, addon, 404]), rng.choice([HOT_USER, 400, 401, 402]))
        for addon, _ in pairs
    ]
    rows = []
    for change_id in range(500):
        op = rng.choice(["insert", "update", "delete", "delete"])
        changed_at = at(minutes=rng.choice([0, 1440]) + rng.randrange(0, 60, 10))
        rows.append(
            (
                change_id,
                *rng.choice(pairs),
                op,
                None if op == "delete" else rng.randrange(2),
                changed_at,
            )
        )
    return _with_duplicates(rng, rows)
