"""Detect and redact secrets in text, including multi-part credentials.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
specific enough to be reported alone. Weak ones, such as a short password, a user name or a URL,
are common, so they are reported only near a complementary part.

Everything here is DataFrame expressions, windows and joins; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    exists,
    explode,
    expr,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from addonkeys.llm.documents import pack_keyed_rows, row_key, unpack_with_text
from addonkeys.runtime.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialKind:
    """A detection rule for matches of ``pattern`` that also contain a match of the ``test`` regex.

    Kinds that share a pattern are tried in order.
    """

    name: str
    role: str
    strong: bool
    pattern: str
    test: str = ""


# Regexes for credential parts. Spans with the same start offset follow the order of KINDS.
_ASSIGNMENT_OPERATOR = r"""["']? *+[:=] *+["']?"""
_ASSIGNMENT = rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}[a-z0-9+/_.=-]+"
_ACCOUNT = rf"(?i)(?:user(?:_?name)?|login|(?:client|account|access_?key)_?id|account_?name){_ASSIGNMENT_OPERATOR}[\w.@-]{{3,}}"
_URL = r"""(?<![a-z])[a-z][a-z0-9+]{1,15}+://[^\s"'<>]+"""
_ADDRESS = (
    rf"(?i){_URL}|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}[\w.:/-]{{3,}}"
)
KINDS = (
    CredentialKind(
        "assign", SECRET, True, _ASSIGNMENT, rf"\A\w+{_ASSIGNMENT_OPERATOR}+.{{12}}"
    ),
    CredentialKind("access", IDENTIFIER, True, r"AKIA[A-Z0-9]{14,}"),
    CredentialKind("hex", SECRET, True, r"[0-9a-f]{16,}"),
    CredentialKind(
        "short_assign",
        SECRET,
        False,
        _ASSIGNMENT,
        rf"\A\w+{_ASSIGNMENT_OPERATOR}+.{{4}}",
    ),
    CredentialKind(
        "blob",
        SECRET,
        False,
        r"(?<![\w+/-])[\w+/-]{32,}={0,2}",
        r"\A(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    CredentialKind("account", IDENTIFIER, False, _ACCOUNT),
    CredentialKind("endpoint", ENDPOINT, False, _ADDRESS),
)
STRONG_KINDS = tuple(kind.name for kind in KINDS if kind.strong)

# A blank line ends a scope (paragraph).
_SCOPE_BREAK = r"\n[ \t\r]*+\n"
_PATTERNS = (_SCOPE_BREAK, *dict.fromkeys(kind.pattern for kind in KINDS))
# These patterns can only match text that contains a colon or an equals sign.
_KEYED_PATTERNS = (_ASSIGNMENT, _ACCOUNT, _ADDRESS)
_EMPTY_SPANS = (
    "CAST(array() AS array<struct<kind: string, start: bigint, end: bigint>>)"
)


def scan_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Scan each ``doc_id, text`` row and return ``doc_id, spans``, where a span is ``kind, start, end``.

    Offsets count code points from 0, ``end`` is exclusive, and spans are ordered by start and then
    as in :data:`KINDS`. Each pattern's matches are leftmost and non-overlapping. Strong matches are
    always reported. A weak match requires a non-overlapping complementary match in the same
    paragraph, at most ``reach`` characters away: a secret requires an identifier or an endpoint,
    and vice versa.

    Null and empty texts have no spans. Rows with null or duplicate ids each get the spans of their
    own text. Other columns are ignored, and empty input produces empty output.
    """
    doc_keys = docs.select("doc_id", row_key("text").alias("key"))
    return doc_keys.join(_find_secret_spans(docs, reach), "key", "left").selectExpr(
        "doc_id", f"coalesce(spans, {_EMPTY_SPANS}) AS spans"
    )


def redact_secrets(
    docs: DataFrame, reach: int = 200, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace the spans found by :func:`scan_secrets` with ``marker``, keeping all rows and columns.

    Overlapping or adjacent spans are merged. ``n_chars``, if present, is updated to the new length.
    Rows without spans, including those with null text, are unchanged.
    """
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = (
        _filter_candidates(docs, reach)
        .withColumn("covered", F.max("end").over(preceding_window))
        .withColumn(
            "gap",
            expr(
                "IF(start > ifnull(covered, -1), struct(zeroifnull(covered), start), NULL)"
            ),
        )
        .groupBy("key")
        .agg(collect_list("gap").alias("gaps"), F.max("end").alias("tail"))
        .selectExpr(
            "key",
            "sort_array(CAST(gaps AS array<struct<start: int, end: int>>)) AS gaps",
            "int(tail) AS tail",
        )
    )

    def build_redacted_text(characters: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            return array_join(
                F.slice(characters, gap.start + 1, gap.end - gap.start), ""
            )

        return concat_ws(
            marker,
            transform("gaps", extract_gap_text),
            substr("row.text", col("tail") + 1),
        )

    # Bind the characters to a lambda argument so the text is split once rather than once per gap.
    redacted = transform(array(split("row.text", "")), build_redacted_text)[0]
    return unpack_with_text(
        pack_keyed_rows(docs, "text").join(gaps, "key", "left"),
        when(col("tail").isNotNull(), redacted),
    )


def _find_secret_spans(docs: DataFrame, reach: int) -> DataFrame:
    """Return ``key, spans`` for rows with at least one span."""
    sorted_spans = sort_array(collect_list(struct("start", "place", "kind", "end")))
    spans = transform(
        sorted_spans,
        lambda span: struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    return _filter_candidates(docs, reach).groupBy("key").agg(spans.alias("spans"))


def _filter_candidates(docs: DataFrame, reach: int) -> DataFrame:
    """Keep strong candidates, and weak candidates with a complementary match within ``reach``.

    The interval join is binned by text offset, so each candidate is compared only with nearby ones.
    """
    candidates = materialize(_find_candidates(docs))

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bins = f"sequence((start - {margin}) div {reach + 1}, (end + {margin}) div {reach + 1})"
        return df.withColumn("bin", explode(expr(bins)))

    join_condition = expr(f"""
        weak.key = other.key AND weak.scope = other.scope AND weak.bin = other.bin
        AND (weak.role = '{SECRET}') != (other.role = '{SECRET}')
        AND greatest(other.start - weak.end, weak.start - other.end) BETWEEN 0 AND {reach}
    """)
    weak_candidates = explode_bins(candidates.filter("NOT strong"), reach).alias("weak")
    matched_weak = (
        weak_candidates.join(
            explode_bins(candidates, 0).alias("other"), join_condition, "left_semi"
        )
        .drop("bin")
        .distinct()
    )
    return candidates.filter("strong").unionByName(matched_weak)


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return ``key, scope, start, end, kind, place, role, strong`` for each match of any kind.

    Spark returns matches without their offsets. Splitting the text on the same pattern gives
    the gaps between them, and a running sum of gap and match lengths gives the offsets.
    """
    matches_by_pattern = array(*[_extract_matches(pattern) for pattern in _PATTERNS])
    matches = (
        docs.select(
            row_key("text").alias("key"),
            explode(array(matches_by_pattern)).alias("scans"),
        )
        .filter(
            exists(F.slice("scans", 2, len(_PATTERNS)), lambda scan: size(scan) > 0)
        )
        .select("key", posexplode("scans").alias("pattern", "scan"))
        .select("key", "pattern", posexplode("scan").alias("ordinal", "match"))
        .select("key", "pattern", "ordinal", "match.*")
        .repartition("key")
        .distinct()
    )
    pattern_window = Window.partitionBy("key", "pattern").orderBy("ordinal")
    doc_window = Window.partitionBy("key").orderBy("end")
    kind_structs = ", ".join(
        f"named_struct('kind', '{k.name}', 'role', '{k.role}', 'strong', {k.strong})"
        for k in KINDS
    )
    return (
        matches.withColumn(
            "end", F.sum(col("gap") + col("length")).over(pattern_window)
        )
        .withColumn(
            "scope",
            count_if(col("pattern") == _PATTERNS.index(_SCOPE_BREAK)).over(doc_window),
        )
        .filter("place IS NOT NULL")
        .selectExpr(
            "key",
            "scope",
            "end - length AS start",
            "end",
            "place",
            f"inline(array(array({kind_structs})[place]))",
        )
    )


def _extract_matches(pattern: str) -> Column:
    """Return ``gap, length, place`` for each match of ``pattern``.

    ``gap`` is the number of characters since the previous match. ``place`` is the index of the
    match's kind in :data:`KINDS`, or null if no kind applies.
    """
    text = col("text").cast("string")

    def build_match_struct(match: Column, gap: Column) -> Column:
        kind_cases = [
            when(match.rlike(kind.test), kind_index)
            for kind_index, kind in enumerate(KINDS)
            if kind.pattern == pattern
        ]
        kind_index = coalesce(*kind_cases, lit(None).cast("int"))
        return struct(
            length(gap).alias("gap"),
            length(match).alias("length"),
            kind_index.alias("place"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            zip_with(
                matches,
                F.slice(split(text, pattern), 1, size(matches)),
                build_match_struct,
            ),
        )

    match_structs = transform(
        array(regexp_extract_all(text, lit(pattern), 0)), zip_with_gaps
    )[0]
    return (
        when(text.contains(":") | text.contains("="), match_structs)
        if pattern in _KEYED_PATTERNS
        else match_structs
    )
