"""Addresses are judged by the longest rule, else by their words. All addresses here are made up."""

from __future__ import annotations

import pytest

from comanda.llm.url_filter import filter_addresses

SCHEMA = "page_id long, url string, host string, verdict string"
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    ("https://EXAMPLE.net/en/a?b#c", "example.net", "/en/a", "example.net/en/", "allow"),
    ("https://www.example.net/de/", "www.example.net", "/de/", "net/", "block"),
    ("https://example.net", "example.net", "", None, "allow"),
    ("https://badexample.com/de/x", "badexample.com", "/de/x", None, "allow"),
    ("https://a.b.example.com/de/x", "a.b.example.com", "/de/x", "example.com/de/", "block"),
    ("http://wiki.org/fr/casino", "wiki.org", "/fr/casino", "org/fr/", "allow"),
    ("http://wiki.org?x=/fr/", "wiki.org", "", None, "allow"),
    ("http://a.edu/x?to=http://b.net/", "a.edu", "/x", None, "allow"),
    ("http://a.edu/casino/", "a.edu", "/casino/", None, "block"),
    ("http://a.edu/casinos", "a.edu", "/casinos", None, "allow"),
    ("http://a.edu/sussex", "a.edu", "/sussex", None, "allow"),
    ("http://a.edu/free-poker", "a.edu", "/free-poker", None, "block"),
    ("http://a.edu/free-free-free", "a.edu", "/free-free-free", None, "allow"),
    ("http://a.edu/line\nbreak", "a.edu", "/line\nbreak", None, "allow"),
]


@pytest.fixture(scope="module")
def judged(spark):
    pages = spark.createDataFrame([(i, case[0], "clash", "clash") for i, case in enumerate(CASES)], SCHEMA)
    return {r.page_id: r for r in filter_addresses(pages).collect()}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_verdict(judged, number):
    row = judged[number]
    assert (row.host, row.path, row.rule, row.verdict) == CASES[number][1:]


def test_own_words_and_limit(spark):
    pages = spark.createDataFrame([(1, "http://a.edu/red-green", "", ""), (2, "http://a.edu/red-green-blue", "", "")], SCHEMA)
    got = filter_addresses(pages, rules=(), strict=(), soft=("red", "green", "Blue"), soft_limit=3)
    assert {r.page_id: (r.soft_words, r.verdict) for r in got.collect()} == {1: (2, "allow"), 2: (3, "block")}


def test_empty_table(spark):
    assert filter_addresses(spark.createDataFrame([], SCHEMA)).count() == 0
