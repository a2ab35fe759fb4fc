"""Line rules and document verdicts on texts written for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from comanda.llm.quality_rules import clean_lines, document_quality, failed_rule

PROSE = "The morning train left the old station late. Nobody on the platform seemed to mind the wait."
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    again = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))


@pytest.mark.parametrize("line, rule", [
    (PROSE, None), ("“Is it late?”", None), ("Of.", None),
    ("Home | Products | News | Contact", "navigation"),
    ("A line that breaks off before its", "punctuation"),
    ("BUY!! IT!! NOW!! BUY!! IT!! NOW!! TODAY!!", "punctuation"),
    ("Copyright 2020. All rights reserved.", "boilerplate"),
])
def test_rules_of_a_line(line, rule):
    assert failed_rule(line, len(line.split())) == rule


def test_counts_and_verdicts(spark):
    texts = {
        1: PROSE, 2: None, 3: "", 4: "Too short.", 5: PROSE + "\nHome | News | About | Contact",
        6: PROSE + "\n" + "Home | News | About | Contact | Help | Terms\n" * 4, 7: "\n".join([PROSE] * 3), 8: "a\x85b\xa0c\x1cd \x0b\x0c\r\n \n" + PROSE,
        9: "one two three four five six one two three four five six seven.", 10: "word " * 60_000, 11: "\U0001f600 " + PROSE + " #$%",
    }
    rows = [(i, t, "x", i) for i, t in texts.items()] + [(1, PROSE, None, None), (None, PROSE, "x", 0)]
    found = clean_lines(spark.createDataFrame(rows, "doc_id long, text string, n_words string, kept long")).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id not in (None, 10):
            assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain_counts(texts[row.doc_id])
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
    known = {r.doc_id: r for r in found}
    assert {i for i, r in known.items() if r.kept} == {None, 1, 5, 8}
    assert known[5].clean_text == PROSE and known[5].lost_lines == 1
    assert known[10].n_repeat_words == 60_000


def test_no_rows(spark):
    assert clean_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_labelled_documents(spark, sf001):
    """Documents labelled as good mostly stay, those labelled as bad mostly go."""
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = document_quality(spark, sf001).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    shares = dict(map(tuple, judged))
    assert shares[1] > 0.9 and shares[0] < 0.1
