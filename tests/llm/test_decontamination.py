"""Benchmark items are found inside documents, whatever their surroundings."""

from __future__ import annotations

import random

from comanda.llm.decontamination import benchmark_matches

DOCS = "doc_id long, text string, item_id string"
ITEMS = "item_id long, text string, doc_id string"


def words(draw: random.Random, count: int) -> list[str]:
    return [f"w{draw.randrange(5000)}" for _ in range(count)]


def matches(spark, docs, items):
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in docs], DOCS)
    items = spark.createDataFrame([(i, t, "kept out") for i, t in items], ITEMS)
    return {(r.doc_id, r.item_id): r for r in benchmark_matches(docs, items).collect()}


def test_items_inside_long_documents(spark):
    draw = random.Random(3)
    items = {i: words(draw, size) for i, size in enumerate([5, 6, 9, 20, 21, 60, 150, 400])}
    docs, want = [], set()
    for i, item in items.items():
        for place in (0, 17, 3000):
            text = words(draw, place) + item + words(draw, draw.choice([0, 40, 2000]))
            want.add((len(docs), i))
            docs.append((len(docs), " ".join(text).upper()))
    docs += [(900 + k, " ".join(words(draw, 3000))) for k in range(5)]
    got = matches(spark, docs, [(i, " ".join(w)) for i, w in items.items()])
    assert set(got) == want
    assert all(r.containment == 1.0 for r in got.values())


def test_containment_bound(spark):
    draw = random.Random(4)
    item = words(draw, 104)
    close, far = item[:], item[:]
    close[50] = "other"
    for place in range(0, 100, 12):
        far[place] = "other"
    got = matches(spark, [(1, " ".join(close)), (2, " ".join(far))], [(5, " ".join(item))])
    assert set(got) == {(1, 5)}
    assert got[1, 5].containment == 0.95


def test_odd_rows(spark):
    text = "five words or more here"
    docs = [(1, None), (2, ""), (3, text), (3, text), (None, text)]
    items = [(1, None), (2, ""), (3, "too short"), (4, text), (4, text), (5, text)]
    docs = spark.createDataFrame([(i, t, "") for i, t in docs], DOCS)
    items = spark.createDataFrame([(i, t, "") for i, t in items], ITEMS)
    got = sorted((r.doc_id or 0, r.item_id) for r in benchmark_matches(docs, items).collect())
    assert got == [(0, 4), (0, 5), (3, 4), (3, 4), (3, 5), (3, 5)]
    assert benchmark_matches(docs.limit(0), items).count() == 0
    assert benchmark_matches(docs, items.limit(0)).count() == 0


def test_finds_far_apart_in_one_partition(spark):
    draw = random.Random(6)
    item = " ".join(words(draw, 30))
    docs = [(i, item if i in (10, 1900) else " ".join(words(draw, 20))) for i in range(2000)]
    table = spark.createDataFrame([(i, t, "") for i, t in docs], DOCS).coalesce(1)
    found = benchmark_matches(table, spark.createDataFrame([(1, item, "")], ITEMS))
    assert sorted(r.doc_id for r in found.collect()) == [10, 1900]


def test_short_items_equal_a_plain_search(spark):
    draw = random.Random(8)
    few = [f"v{i}" for i in range(12)]
    docs = [(i, " ".join(draw.choice(few) for _ in range(draw.choice([0, 1, 3, 9, 200])))) for i in range(60)]
    items = [(n, " ".join(draw.choice(few) for _ in range(1 + n % 6))) for n in range(60)]
    got = {key for key, r in matches(spark, docs, items).items() if r.containment == 1.0}
    want = {(i, n) for i, text in docs for n, item in items if f" {item} " in f" {text} "}
    assert want <= got and all(len(items[n][1].split()) > 4 for _, n in got - want)


def test_every_occurrence_of_items_of_five_words_is_found(spark):
    draw = random.Random(9)
    items = [(i, " ".join(words(draw, 5))) for i in range(1_500)]
    docs = [(i, " ".join(words(draw, 40)) + f" {item} " + " ".join(words(draw, 40))) for i, item in items]
    assert set(matches(spark, docs, items)) == {(i, i) for i, _ in items}
