"""URL verdicts against plain Python."""

from __future__ import annotations

import pytest

from cirrus.llm.urls import Rule, judge_urls, junk_page_urls

RULES = [Rule("allow", "org"), Rule("block", "example.org", "/a/"), Rule("allow", "www.example.org", "/a/")]


def parts(url: str | None) -> tuple[str, str]:
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    path_end = min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])
    return "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:path_end]


def rule_of(url: str | None) -> str | None:
    host, path = parts(url)
    fits = [r.host + r.path for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=len, default=None)


def test_rules_and_list(spark):
    urls = [None, "", "no scheme", "http://", "http://x.org", "http://x.org/", "HTTP://WWW.Example.ORG/a/1", "http://example.org/a/",
            "http://my.example.org/a/b?c", "http://badexample.org/a/", "http://a.net/b?utm_source=x", "https://A.net:443/b/#top",
            "http://a.net/c", "ftp://É.net/é?b=2&a=1", "http://é.net/é", "a://b://c.org/d", "http://two.net/\nline"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    blocked = spark.createDataFrame([("http://a.net/b",), ("http://a.net/b/",), (None,), ("http://É.net/é?a=1&b=2",)], "url string")
    rows = judge_urls(pages, blocked, RULES).collect()
    assert len(rows) == 2 * len(urls)
    verdict = {}
    for r in rows:
        url = urls[r.page["page_id"]]
        assert (r.host, r.path) == parts(url)
        assert r.rule == rule_of(url)
        verdict[url] = r.verdict
    assert {u for u, v in verdict.items() if v == "block"} == {
        "http://example.org/a/", "http://my.example.org/a/b?c", urls[10], urls[11], urls[13]}


@pytest.mark.parametrize("limit", [0, 1000])
def test_large_list_is_exact_with_and_without_broadcast(spark, limit):
    pages = spark.range(3000).selectExpr("id page_id", "concat('http://h', id % 50, '.net/', id) url")
    blocked = pages.filter("page_id % 3 = 0").select("url")
    rows = judge_urls(pages, blocked, [], broadcast_words=limit).select("page.page_id", "verdict").collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == set(range(0, 3000, 3)) and len(rows) == 3000


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(none, none.select("url"), RULES).count() == 0


def test_urls_of_garbled_pages(spark):
    # Made-up page sources, some of them deliberately garbled.
    sources = [None, "", "plain text", "##", "a" * 95 + "*$%#*", "a" * 96 + "*$%#"]
    pages = spark.createDataFrame([(f"http://a.net/{i}", s) for i, s in enumerate(sources)], "url string, html string")
    assert [r.url for r in junk_page_urls(pages).collect()] == ["http://a.net/3", "http://a.net/4"]
