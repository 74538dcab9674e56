"""URL rule matching against a small in-memory rule list or a blocklist table of any size."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    length,
    lit,
    min_by,
    size,
    split,
    struct,
    translate,
    when,
)

from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.skew import salted_lookup_join

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """Allows or blocks URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


# A short sequence of rules, or a DataFrame with one column per Rule field.
Rules = Sequence[Rule] | DataFrame


def with_matching_rule(urls: DataFrame, rules: Rules) -> DataFrame:
    """Add a ``fit`` column with the ``rule, verdict`` of the longest rule matching ``host, path``, or null if none.

    Ties are broken by preferring allow rules, then by rule text. A sequence of rules is compiled
    into a single expression, which needs no shuffle; a DataFrame is joined. Raises ``ValueError``
    if a rule lacks a host, a path or a valid verdict.
    """
    if isinstance(rules, DataFrame):
        matches = _join_rules(urls.select("host", "path").distinct(), rules)
        return salted_lookup_join(urls, materialize(matches), ["host", "path"], "left")
    return urls.withColumn("fit", _compile_rules(rules))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _compile_rules(rules: Sequence[Rule]) -> Column:
    for rule in rules:
        if rule.verdict not in (ALLOW, BLOCK) or not rule.host or rule.path is None:
            raise _malformed_rule_error(rule)
    match_exprs = []
    for verdict, host, path in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict, r.host + r.path)
    ):
        host_matches = concat(lit("."), "host").endswith(ascii_lower(lit(f".{host}")))
        rule_struct = struct(
            lit(host + path).alias("rule"), lit(verdict).alias("verdict")
        )
        match_exprs.append(
            when(host_matches & col("path").startswith(path), rule_struct)
        )
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _join_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``host, path, fit`` for each distinct ``host, path`` that matches a rule.

    A single host may have many URLs and many rules, so this avoids a many-to-many join on host. Each
    URL looks up the rule path lengths for its host and parent domains, then joins on its own path
    prefixes of those lengths. Each lookup matches at most one row.
    """
    rule_index = materialize(_build_rule_index(rules))
    prefix_lengths = materialize(
        rule_index.groupBy("domain").agg(collect_set(length("prefix")).alias("lengths"))
    )
    max_labels = prefix_lengths.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = expr(
        f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    )
    prefixes = (
        salted_lookup_join(
            urls.withColumn("domain", explode(domains)), prefix_lengths, ["domain"]
        )
        .selectExpr(
            "host",
            "path",
            "domain",
            "explode(filter(lengths, n -> n <= length(path))) AS length",
        )
        .selectExpr("host", "path", "domain", "left(path, length) AS prefix")
    )
    precedence = struct(-length("rule"), "verdict", "rule")
    matches = salted_lookup_join(prefixes, rule_index, ["domain", "prefix"])
    return matches.groupBy("host", "path").agg(
        min_by(struct("rule", "verdict"), precedence).alias("fit")
    )


def _build_rule_index(rules: DataFrame) -> DataFrame:
    """Validate the rules and return ``domain, prefix, verdict, rule``, deduplicated by host and path."""
    rules = rules.select(*Rule._fields)
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & (col("host") != "")
        & col("path").isNotNull()
    )
    if invalid_row := rules.filter(~is_valid.eqNullSafe(True)).first():
        raise _malformed_rule_error(Rule(*invalid_row))
    return (
        rules.groupBy(
            ascii_lower(col("host")).alias("domain"), col("path").alias("prefix")
        )
        .agg(
            F.min(struct("verdict", concat("host", "path").alias("rule"))).alias(
                "first"
            )
        )
        .select("domain", "prefix", "first.*")
    )


def _malformed_rule_error(rule: Rule) -> ValueError:
    return ValueError(
        f"A rule needs a host, a path and the verdict {ALLOW} or {BLOCK}: {rule}"
    )
