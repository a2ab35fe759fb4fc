"""Licence phrases are counted word for word; notices allow a few changed words."""

from __future__ import annotations

import re

from comanda.llm.license_scan import PHRASES, scan_licenses

SCHEMA = "doc_id long, text string, label string, votes int"


def scan(spark, texts):
    return {r.doc_id: r for r in scan_licenses(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)).collect()}


def phrases_in(text: str | None) -> tuple:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_equal_a_plain_search(spark):
    texts = [None, "", "...", "MIT License", "mit-license, MIT\nLICENSE", "mit licenses", "the mit", "GNU General Public",
             "gnu general public license license", "CC-BY 4.0 and CC BY-SA", "cc cc by by", "é MIT License é", "word " * 30_000 + "mit license",
             "apache license apache license apache", "mit license", "mit license", "İ MIT License K MIT License"]
    got = scan(spark, texts)
    assert {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for i, r in got.items()} == {
        i: phrases_in(t) for i, t in enumerate(texts)}


def test_whole_corpus_equals_a_plain_search(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    got = sorted(((r.doc_id or -1, r.n_words, r.n_base, r.first_word or 0, r.last_word or 0, r.base_labels) for r in scan_licenses(docs).collect()))
    want = sorted((r.doc_id or -1, n, k, a or 0, b or 0, labels) for r in docs.collect() for n, k, a, b, labels in [phrases_in(r.text)])
    assert got == want


def test_notices_with_changed_words(spark):
    got = scan(spark, ["Permission is hereby granted, free of charge, to any person obtaining a copy",
                       "Permission is hereby granted totally free of charge to any person obtaining a copy",
                       "Permission is granted to any person", "Nothing alike"])
    assert [got[i].labels for i in range(4)] == ["mit-grant", "mit-grant", "", ""]
    assert got[0].score == 1.0 and 0.75 <= got[1].score < 1.0 and got[3].score == 0.0


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([(1, "mit license", "", 0)], SCHEMA)
    plan = scan_licenses(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(spark):
    assert scan(spark, []) == {}


def test_repeated_phrases_are_no_notice(spark):
    got = scan(spark, ["MIT license, MIT license, MIT license", "cc by " * 5, "the license the mit " * 9,
                       "Released under the MIT license. " * 3, "x " * 50 + "released under the great mit license"])  # one word more than the notice
    assert [got[i].labels for i in range(5)] == ["mit", "cc-by", "", "mit,mit-notice", "mit,mit-notice"]
    assert got[0].n_base == 3 and got[1].n_base == 5
