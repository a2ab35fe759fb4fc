"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from comanda.llm.near_duplicates import block_links, linked_documents

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def all_pairs(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    moved = True
    while moved:
        moved = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and component[b] < component[a]:
                    component[a], moved = component[b], True
    return {i: (len(s), component[i]) for i, s in sets.items()}


def found(spark, rows):
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in rows], SCHEMA)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in linked_documents(docs).collect()}


def test_equals_all_pairs(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows: list[tuple[int, str | None]] = []
    for _ in range(12):
        words = draw.choices(vocabulary, k=draw.randint(6, 160))
        for _ in range(draw.randint(1, 9)):
            rows.append((len(rows), " ".join(words)))
            for _ in range(draw.randint(0, 2)):
                words = words[:]
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
    rows += [(900, None), (901, ""), (902, " \n\t"), (903, "two words"), (904, "Two  WORDS"), (905, "words two"),
             (906, "é É"), (907, "É é"), (908, "same " * 400), (909, "same " * 9)]
    draw.shuffle(rows)
    assert found(spark, rows) == all_pairs(rows)


@pytest.mark.parametrize("blocks", [1, 2])
def test_product_joins_what_all_pairs_join(blocks):
    draw = random.Random(blocks)
    sets = []
    for _ in range(60):
        own = set(draw.sample(range(4_000), draw.randint(1, 60)))
        for _ in range(draw.randint(1, 6)):
            sets.append(np.array(sorted(own), np.uint64))
            own = (own - set(draw.sample(sorted(own), len(own) // 12))) | set(draw.sample(range(4_000), len(own) // 12))
    side = [draw.randrange(blocks) for _ in sets]

    def joined(pairs):
        label = list(range(len(sets)))
        for a, b in pairs:
            label = [label[a] if x == label[b] else x for x in label]
        return {tuple(i for i, x in enumerate(label) if x == y) for y in set(label)}

    def link(a, b):
        shared = len(np.intersect1d(sets[a], sets[b]))
        return 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared) and (blocks == 1 or side[a] != side[b])

    wanted = [(a, b) for b in range(len(sets)) for a in range(b) if link(a, b)]
    found = block_links(list(range(len(sets))), sets, side, 80)
    assert all(link(a, b) for a, b in found)
    assert joined(found) == joined(wanted) and len(joined(wanted)) < len(sets)


def test_links_exactly_at_the_bound(spark):
    base = [f"a{i}" for i in range(13)]
    # 9 shingles against 8 of them and 1 or 2 others: 8 of 10 links, 8 of 11 does not.
    at_bound = base[:12] + ["x"]
    under = base[:12] + ["x", "y"]
    rows = [(1, " ".join(base)), (2, " ".join(at_bound))]
    assert found(spark, rows) == {1: (9, 1), 2: (9, 1)}
    rows = [(1, " ".join(base)), (2, " ".join(under))]
    assert found(spark, rows) == {1: (9, 1), 2: (10, 2)}


def test_repeated_and_missing_ids(spark):
    text = "one two three four five six"
    rows = [(7, text), (7, text), (3, text), (None, text), (None, "nothing like the others here at all")]
    docs = spark.createDataFrame([(i, t, "") for i, t in rows], SCHEMA)
    out = sorted(((r.doc_id or 0), (r.component_id or 0)) for r in linked_documents(docs).collect())
    assert out == [(0, 0), (0, 3), (3, 3), (7, 3), (7, 3)]


def test_empty_table(spark):
    assert linked_documents(spark.createDataFrame([], SCHEMA)).count() == 0
