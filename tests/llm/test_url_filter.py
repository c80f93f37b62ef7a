"""Url rules on made-up pages, against a plain loop over all rules."""

import pytest

from hubrisk.llm import url_filter
from hubrisk.llm.url_filter import judge_urls

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
    ("Org", "/fr/ar", "block"), ("a.org", "", "block"), ("b.net", "/x/y/z", "allow"), ("b.net", "/x/y/z", "block"),
    (None, "/", "block"), ("com", None, None), ("b.a.org", "/f", "allow"), ("a.org", "/fr/", "block"),
]
URLS = [
    "http://www.example.net/en/1?q=/de/", "https://EXAMPLE.net/en", "http://example.net", "http://anet/en/", "http://x.net/", None, "",
    "no url", "http://shop.example.com/de/#a", "http://example.com/den/", "http://x.org/fr/article", "http://x.org/fr/ar", "http://x.org/fr/b",
    "http://a.org?x", "http://b.a.org/fr/1", "ftp://b.net/x/y/zebra/", "http://b.net:80/x/", "http://é.net/é", "http://" + "a." * 3000 + "net/" + "d/" * 3000,
    "x://y://z.net/", "http://x.net/", "http:///fr/", "http://a..org/", "http://x.net\n/en/",
]


def judged_by_loop(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:].split("?")[0].split("#")[0]
    fits = [
        (len(h + (p or "")), len(h), v == "block", h.lower() + (p or ""), v)
        for h, p, v in RULES
        if h and v and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p or "")
    ]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


@pytest.mark.parametrize("broadcast", [url_filter.BROADCAST_RULES, 0])
def test_same_as_a_loop_over_all_rules(spark, monkeypatch, broadcast):
    monkeypatch.setattr(url_filter, "BROADCAST_RULES", broadcast)
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(URLS)], "host int, url string, best string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judge_urls(pages, rules)
    assert found.columns == ["host", "url", "best", "judged"]
    assert {row["host"]: tuple(row["judged"]) for row in found.collect()} == {i: judged_by_loop(url) for i, url in enumerate(URLS)}


def test_without_rules_or_pages(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://a.net/",), (None,)], "url string")
    assert [row["judged"]["verdict"] for row in judge_urls(pages, none, default="block").collect()] == ["block", "block"]
    assert judge_urls(pages.limit(0), none).count() == 0
