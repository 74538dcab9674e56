"""Rule-based URL filtering that also blocks the aliases of blocked pages.

Redirects and canonical links are edges between URLs of the same page. Each connected component
of this graph is a set of aliases. A block on one alias propagates to its whole component, except
for URLs that a rule explicitly allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    nullif,
    regexp_extract,
    when,
)

from addonkeys.llm.components import components
from addonkeys.llm.page_links import extract_alias_links
from addonkeys.llm.url_rules import ALLOW, BLOCK, Rules, ascii_lower, with_matching_rule
from addonkeys.runtime.frames import union_all
from addonkeys.runtime.scratch import materialize
from addonkeys.runtime.skew import salted_lookup_join

# Capture groups: host, path and query.
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"


def filter_urls(
    pages: DataFrame, rules: Rules, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, blocked_alias`` for each ``page_id, url, html`` row.

    ``rules`` is a short sequence of :class:`~addonkeys.llm.url_rules.Rule` or a DataFrame of any size.
    The longest matching rule determines the verdict, and allow rules win ties. A URL with no matching
    rule is allowed unless a rule blocks one of its aliases; ``blocked_alias`` is then the smallest such
    alias. Aliases come from the pages' canonical links and refresh tags and from ``redirects``, a
    crawler log of ``url, target``. They need not appear in ``pages``. URLs that differ only in
    scheme, fragment or host case are also aliases.

    A URL that is null or has no ``://`` has an empty host and path, has no alias and is allowed.
    Null HTML yields no links. Ids may be null or duplicated, extra columns are ignored, and empty
    input produces empty output.
    """
    edges = extract_alias_links(pages)
    edges = materialize(
        (
            edges
            if redirects is None
            else edges.union(redirects.select("url", "target"))
        ).distinct()
    )
    alias_components = components(
        edges.select(_page_key("url").alias("a"), _page_key("target").alias("b"))
    )
    urls = union_all(
        pages.select("page_id", "url", lit(True).alias("is_page")),
        edges.select(
            explode(array("url", "target")).alias("url"), lit(False).alias("is_page")
        ).distinct(),
    ).withColumns(
        {
            "host": _extract_host("url"),
            "path": _extract_url_part("url", 2),
            "node": _page_key("url"),
        }
    )
    joined = salted_lookup_join(
        with_matching_rule(urls, rules), alias_components, ["node"], "left"
    )
    labeled = materialize(
        joined.withColumn("component", coalesce("component", "node")).drop("node")
    )
    blocked = (
        labeled.filter(col("fit.verdict") == BLOCK)
        .groupBy("component")
        .agg(F.min("url").alias("blocked_alias"))
    )
    inherited_verdict = when(col("blocked_alias").isNull(), ALLOW).otherwise(BLOCK)
    return salted_lookup_join(
        labeled.filter("is_page"), materialize(blocked), ["component"], "left"
    ).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", inherited_verdict).alias("verdict"),
        when(col("fit").isNull(), col("blocked_alias")).alias("blocked_alias"),
    )


def _page_key(url_col: str) -> Column:
    """Build a normalized page key from the URL's host, path and query, or null if it has no host."""
    path = coalesce(nullif(_extract_url_part(url_col, 2), lit("")), lit("/"))
    return concat(
        nullif(_extract_host(url_col), lit("")), path, _extract_url_part(url_col, 3)
    )


def _extract_host(url_col: str) -> Column:
    return ascii_lower(_extract_url_part(url_col, 1))


def _extract_url_part(url_col: str, group: int) -> Column:
    return regexp_extract(coalesce(url_col, lit("")), _URL_PARTS, group)
