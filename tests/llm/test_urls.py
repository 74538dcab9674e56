import random

import pytest

from addonkeys.llm.jobs import URL_RULES
from addonkeys.llm.page_links import extract_alias_links
from addonkeys.llm.url_rules import Rule, with_matching_rule
from addonkeys.llm.urls import filter_urls
from tests.llm.corpus import with_conflicting_columns
from tests.support import as_multiset, frame, collect_tuples


def pages(spark, records):
    return with_conflicting_columns(
        frame(spark, records, page_id="bigint", url="string", html="string")
    )


def canonical(url):
    return f'<html><head><link rel="canonical" href="{url}"></head></html>'


@pytest.fixture(params=["sequence", "table"])
def given_as(request, spark):
    def create_rules_df(rules):
        return with_conflicting_columns(
            frame(spark, rules, verdict="string", host="string", path="string")
        )

    return create_rules_df if request.param == "table" else list


def test_longest_matching_rule_takes_precedence(spark, given_as):
    cases = [
        (
            1,
            "HTTP://WWW.Example.ORG/es/x?a#b",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            2,
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        (3, "http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (4, "http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        (5, "http://É.com/de/\n", "É.com", "/de/\n", "com/de/", "block"),
        (6, "x://com/fr/", "com", "/fr/", "com/fr/", "allow"),
        (7, "http://a.org?to=http://a.com/de/", "a.org", "", None, "allow"),
        (8, "http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        *[(None, url, "", "", None, "allow") for url in (None, None, "", "a.com/de/")],
    ]
    result_df = filter_urls(
        pages(spark, [(*case[:2], None) for case in cases]), given_as(URL_RULES)
    )
    assert as_multiset(result_df) == as_multiset(
        [(case[0], *case[2:], None) for case in cases]
    )


def test_many_rules_with_host_skew_match_brute_force(spark, given_as, as_if_large):
    rng = random.Random(0)

    def generate_host_and_path(labels, max_depth):
        host = ".".join(rng.choices(labels, k=rng.randint(1, max_depth)))
        return host, "".join(rng.choices("/xé😀", k=rng.randint(0, max_depth)))

    def brute_force_match(host, path):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r.host.lower()}") and path.startswith(r.path)
        ]
        best_match = min(
            (
                (-len(r.host + r.path), r.verdict, r.host + r.path)
                for r in matching_rules
            ),
            default=(None,) * 3,
        )
        return host, path, best_match[2], best_match[1]

    rules = [
        Rule(
            rng.choice(["allow", "block"]),
            *generate_host_and_path(["a", "A", "b", "ab"], 3),
        )
        for _ in range(80)
    ]
    urls = [generate_host_and_path(["a", "b", "ab", "c", ""], 4) for _ in range(300)]
    urls += [("a.b", path) for _, path in urls[:150]] + [
        ("a." * 50_000 + "b", "/x" * 50_000)
    ]
    result_df = with_matching_rule(
        frame(spark, urls, host="string", path="string"), given_as(rules + rules[:9])
    )
    assert as_multiset(result_df.select("host", "path", "fit.*")) == as_multiset(
        [brute_force_match(*url) for url in urls]
    )


def test_block_verdict_propagates_to_aliases_unless_explicitly_allowed(
    spark, as_if_large
):
    rules = [
        Rule("block", "bad.example"),
        Rule("block", "good.example"),
        Rule("allow", "good.example"),
    ]
    records = [
        (1, "http://a.example/", canonical("https://BAD.example/page#top")),
        (
            2,
            "http://b.example/",
            '<meta http-equiv="refresh" content="0; url=//a.example">',
        ),
        (3, "http://good.example/", canonical("http://b.example/")),
        (4, "https://short.example/0", None),
        (5, "http://a.example/?other", canonical("/clean")),
        (6, "http://c.example/", None),
        (7, "http://bad.example/old", canonical("http://c.example/")),
        *[
            (i, f"http://mirror.example/{i}", canonical("http://a.example/"))
            for i in range(10, 40)
        ],
    ]
    redirect_chain = [
        *[f"http://short.example/{i}" for i in range(30)],
        "http://good.example/",
    ]
    redirects_df = frame(
        spark,
        list(zip(redirect_chain, redirect_chain[1:])),
        url="string",
        target="string",
    )
    result_df = filter_urls(pages(spark, records), rules, redirects_df)
    assert {row[0]: row[4:] for row in collect_tuples(result_df)} == {
        **dict.fromkeys(
            [1, 2, 4, *range(10, 40)], ("block", "https://BAD.example/page#top")
        ),
        **dict.fromkeys([3, 5], ("allow", None)),
        6: ("block", "http://bad.example/old"),
        7: ("block", None),
    }


def test_link_extraction_follows_browser_parsing_rules(spark):
    cases = {
        "<LINK HREF=../x?a=1&amp;b REL='alternate Canonical'>": "http://a.example/x?a=1&b",
        f"<base href='//b.example/'>{'<p>text</p>' * 100_000}{canonical('y')}": "http://b.example/y",
        """<meta content="5;URL='z'" http-equiv=Refresh>""": "http://a.example/dir/z",
        f"<!-- {canonical('x')} --><script>'{canonical('x')}'</script>": None,
        f"<link rel=icon href=canonical.png><link rel=canonical>{canonical('http://[')}<link rel=canonical": None,
        "<meta http-equiv=refresh content=30>": None,
    }
    links_df = extract_alias_links(
        pages(spark, [(1, "http://a.example/dir/page", html) for html in cases])
    )
    assert sorted(target for _, target in collect_tuples(links_df)) == sorted(
        filter(None, cases.values())
    )


def test_empty_input_returns_no_rows(spark, given_as):
    assert filter_urls(pages(spark, []), given_as([])).isEmpty()


@pytest.mark.parametrize(
    "rule",
    [Rule("maybe", "a"), Rule(None, "a"), Rule("block", ""), Rule("block", "a", None)],
)
def test_rejects_malformed_rules(spark, given_as, rule):
    with pytest.raises(ValueError, match="verdict"):
        with_matching_rule(
            frame(spark, [], host="string", path="string"),
            given_as([Rule("allow", "b"), rule]),
        )
