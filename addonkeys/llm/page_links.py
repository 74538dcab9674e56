"""Extract URL aliases (canonical links and meta refresh redirects) from web pages."""

from __future__ import annotations

import re
from contextlib import suppress
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, explode, lit, regexp_extract_all

from addonkeys.llm.tasks import Batches, make_batch, map_batches

# Comments and scripts are matched too, so that tags inside them are skipped.
_MARKUP = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|(?:link|meta|base)\s[^>]*+>?)"
_ALIAS_TAG_PATTERN = r"(?is)\A<(?:link.*canonical|meta.*refresh|base)"
_REFRESH_TARGET = re.compile(
    r"\s*[\d.]+\s*[;,]\s*(?:url\s*=)?(.*)", re.IGNORECASE | re.DOTALL
)


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return ``url`` and the absolute ``target`` of each canonical link and meta refresh redirect in ``url, html``.

    Tags are prefiltered in Spark, so only the relevant ones are sent to Python. Malformed links are skipped.
    """
    tags = F.filter(
        regexp_extract_all("html", lit(_MARKUP), 0),
        lambda tag: tag.rlike(_ALIAS_TAG_PATTERN),
    )
    # The explode blocks predicate pushdown, which would scan each page twice.
    page_tags = pages.select(
        "url", explode(array(array_join(tags, ""))).alias("tags")
    ).dropna()
    targets = map_batches(
        page_tags.filter("tags != ''"),
        _resolve_alias_targets,
        "url string, targets array<string>",
    )
    return targets.select("url", explode("targets").alias("target"))


class _AliasTagParser(HTMLParser):
    def __init__(self, url: str, tags: str) -> None:
        super().__init__()
        self.base = url
        self.targets: list[str] = []
        self.feed(tags)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attr_values = {name: value.strip() for name, value in reversed(attrs) if value}
        with suppress(KeyError, ValueError):
            if tag == "base":
                self.base = urljoin(self.base, attr_values["href"])
            elif tag == "link" and "canonical" in attr_values["rel"].lower().split():
                self.targets.append(urljoin(self.base, attr_values["href"]))
            elif tag == "meta" and attr_values["http-equiv"].lower() == "refresh":
                if refresh_match := _REFRESH_TARGET.match(attr_values["content"]):
                    self.targets.append(
                        urljoin(self.base, refresh_match[1].strip("\"' "))
                    )


def _resolve_alias_targets(batches: Batches) -> Batches:
    for batch in batches:
        targets = [_AliasTagParser(**page).targets for page in batch.to_pylist()]
        yield make_batch(
            url=batch["url"], targets=pa.array(targets, pa.list_(pa.string()))
        )
