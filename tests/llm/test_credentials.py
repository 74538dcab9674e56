"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import random
import re

from addonkeys.llm.credentials import STRONG_KINDS, redact_secrets, scan_secrets
from tests.llm.corpus import documents, generate_text
from tests.support import as_multiset, physical_plan

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_KEY_BLOB = "MadeUp0Key" * 4
ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def high_confidence_spans(text):
    spans = [
        *[
            ("assign", *match.span())
            for match in ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= 12
        ],
        *[
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 18
        ],
        *[
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 16
        ],
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def collect_findings(spark, texts, **options):
    rows = sorted(
        scan_secrets(documents(spark, list(enumerate(texts))), **options).collect()
    )
    return [
        [(kind, texts[doc_id][start:end]) for kind, start, end in spans]
        for doc_id, spans in rows
    ]


def test_high_confidence_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"token PassWord api_key toKen = = 😀 é AKIA 0123ABCD deadbeef".split(),
        " : ",
        '"',
        "'",
        " ",
        "\n\n",
    ]
    records = [(i, "".join(rng.choices(fragments, k=120))) for i in range(300)]
    records += [
        (None, FAKE_ACCESS_KEY),
        (None, None),
        (1, ""),
        (2, FAKE_ACCESS_KEY),
        (2, FAKE_ACCESS_KEY),
    ]
    records += [(3, FAKE_ACCESS_KEY[:17]), (4, "to\u212aen=0123456789AB")]
    records.append(
        (
            500,
            f"{generate_text(1, 50_000)} secret=madeupmadeup 😀 " * 3
            + f"{FAKE_ACCESS_KEY} " * 3_000,
        )
    )
    actual = [
        (doc_id, tuple(tuple(span) for span in spans if span.kind in STRONG_KINDS))
        for doc_id, spans in scan_secrets(documents(spark, records)).collect()
    ]
    assert as_multiset(actual) == as_multiset(
        [(doc_id, high_confidence_spans(text or "")) for doc_id, text in records]
    )
    assert {span[0] for _, spans in actual for span in spans} == set(STRONG_KINDS)


def test_low_confidence_spans_require_complementary_span(spark):
    cases = {
        f"{FAKE_KEY_BLOB} passwd=made": [],
        "user=ann at https://db.example.org": [],
        f"{FAKE_ACCESS_KEY} {FAKE_KEY_BLOB}": [
            ("access", FAKE_ACCESS_KEY),
            ("blob", FAKE_KEY_BLOB),
        ],
        "user=ann\npasswd=made": [
            ("account", "user=ann"),
            ("short_assign", "passwd=made"),
        ],
        "token=madeupmadeup https://a.example": [
            ("assign", "token=madeupmadeup"),
            ("endpoint", "https://a.example"),
        ],
        "user=ann passwd=no": [],
        f"https://a.example/?{FAKE_KEY_BLOB}": [],
    }
    assert collect_findings(spark, list(cases)) == list(cases.values())


def test_complementary_spans_must_be_nearby_and_in_same_paragraph(spark):
    gaps = [" " * 20, " " * 21, "\n \r\n"]
    texts = [
        f"{'é' * shift} user=ann{gap}passwd=made" for gap in gaps for shift in range(21)
    ]
    assert (
        list(map(len, collect_findings(spark, texts, reach=20))) == [2] * 21 + [0] * 42
    )


def test_redaction_replaces_merged_spans_and_preserves_other_data(spark):
    cases = [
        (1, "😀 token=0123456789abcdef00, é " + FAKE_ACCESS_KEY, "😀 #, é #"),
        (1, f"{FAKE_ACCESS_KEY} {FAKE_KEY_BLOB}.", "# #."),
        *[(None, f"{FAKE_ACCESS_KEY}deadbeefdeadbeef", "#")] * 2,
        *[(2, text, text) for text in ("clean https://a.example", "", None)],
    ]
    redacted = redact_secrets(
        documents(spark, [case[:2] for case in cases]), marker="#"
    )
    assert as_multiset(redacted) == as_multiset(
        documents(spark, [case[::2] for case in cases])
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(redacted))


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()
