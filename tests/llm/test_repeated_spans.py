"""Repeated passages go, first occurrences and everything else stay."""

from __future__ import annotations

from comanda.llm.repeated_spans import remove_repeated_spans

SCHEMA = "doc_id long, text string, hash string, first int, removed_sentences string"


def sentences(name: str, count: int, size: int = 10) -> str:
    return "".join(" ".join(f"{name}{i}x{k}" for k in range(size)) + ". " for i in range(count))


def cut(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, "h", 1, "old") for i, t in rows], SCHEMA)
    out = remove_repeated_spans(docs, **options)
    assert out.columns == ["doc_id", "text", "hash", "first", "n_sentences", "removed_sentences"]
    return {r.doc_id: (r.text, r.removed_sentences) for r in out.collect()}


def test_later_copies_of_a_passage_go(spark):
    passage = sentences("p", 6)
    rows = [(1, sentences("a", 3) + passage + sentences("b", 2)), (2, passage + sentences("c", 1)),
            (3, sentences("d", 1) + passage), (4, sentences("e", 7))]
    assert cut(spark, rows) == {1: (rows[0][1], 0), 2: (sentences("c", 1), 6), 3: (sentences("d", 1), 6), 4: (rows[3][1], 0)}


def test_a_passage_repeated_within_one_text(spark):
    passage = sentences("p", 5)
    assert cut(spark, [(1, passage + "Between them. " + passage)]) == {1: (passage + "Between them. ", 5)}


def test_short_repeats_stay(spark):
    passage = sentences("p", 3)
    rows = [(1, passage + sentences("a", 2)), (2, passage + sentences("b", 2))]
    assert cut(spark, rows) == {i: (t, 0) for i, t in rows}
    assert cut(spark, rows, min_words=30)[2] == (sentences("b", 2), 3)


def test_uneven_sentences_are_covered_to_the_ends(spark):
    passage = sentences("p", 1, 35) + sentences("q", 1, 3) + sentences("r", 1, 38) + sentences("s", 1, 4)
    assert cut(spark, [(1, passage), (2, "Own words. " + passage)])[2] == ("Own words. ", 4)


def test_odd_rows(spark):
    passage = sentences("é😀", 5)
    rows = [(1, None), (2, ""), (3, " \n "), (4, passage), (5, passage), (None, passage)]
    got = cut(spark, rows)
    assert got[1][0] is None and got[2][0] == "" and got[3][0] == " \n "
    assert got[4] == (passage, 0) and got[5] == ("", 5) and got[None] == (passage, 0)
    assert cut(spark, []) == {}


def test_one_long_line_without_stops(spark):
    line = " ".join(f"w{i}" for i in range(20_000))
    assert cut(spark, [(1, line), (2, line + "\nown line")])[2] == ("own line", 1)


def test_passages_that_begin_and_end_inside_sentences(spark):
    passage = " ".join(f"p{i}{'.' if i in (14, 40) else ''}" for i in range(52))
    within = " ".join(f"q{i}" for i in range(45))
    rows = [(1, f"{passage} ends here. Then {within} too."), (2, f"As they say, {passage} and so on. Last one."),
            (3, f"One long sentence has {within} in its middle."), (4, f"Too short: {' '.join(within.split()[:39])} it is.")]
    assert cut(spark, rows) == {1: (rows[0][1], 0), 2: ("As they say, and so on. Last one.", 3),
                                3: ("One long sentence has in its middle.", 1), 4: (rows[3][1], 0)}


def test_a_loop_keeps_its_first_passage(spark):
    assert cut(spark, [(1, "same " * 100), (2, "other " * 60)]) == {1: ("same " * 40, 1), 2: ("other " * 60, 0)}


def test_rows_that_repeat_an_id_or_a_text(spark):
    passage, own = sentences("p", 5), sentences("o", 1)
    docs = spark.createDataFrame([(1, passage), (2, passage), (2, passage + own), (3, passage), (3, passage), (4, sentences("s", 2)), (5, sentences("s", 2))],
                                 "doc_id long, text string")
    got = sorted((r.doc_id, r.text) for r in remove_repeated_spans(docs).collect())
    assert got == [(1, passage), (2, ""), (2, own), (3, ""), (3, ""), (4, sentences("s", 2)), (5, sentences("s", 2))]
