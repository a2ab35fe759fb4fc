"""Shards are balanced, gapless and keep equal texts together."""

from __future__ import annotations

import zlib
from collections import defaultdict

from comanda.llm.sharding import assign_shards, schedule

SCHEMA = "doc_id long, text string, shard string, unit int"


def test_schedule_places_the_largest_first():
    assert schedule({1: 5, 2: 4, 3: 3, 4: 3, 5: 1}, 2) == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1}
    assert schedule({}, 3) == {}


def placed(spark, rows, shards):
    return assign_shards(spark.createDataFrame([(i, t, "", 0) for i, t in rows], SCHEMA), shards).collect()


def test_balance_and_groups(spark):
    rows = [(i, f"text {i % 900} " * (i % 7 + 1)) for i in range(3000)]
    rows += [(i, "hot copy") for i in range(3000, 4000)] + [(5000, None), (5001, ""), (None, "no id"), (7, rows[7][1])]
    out = placed(spark, rows, 8)
    texts = {i: t or "" for i, t in rows}
    slots, loads, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in out:
        text = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
        homes[text].add(r.shard)
    assert len(out) == len(rows) and sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(home) == 1 for home in homes.values())
    assert max(loads.values()) - min(loads.values()) < 0.02 * sum(loads.values()) / 8


def test_few_rows(spark):
    assert placed(spark, [], 4) == []
    assert [(r.shard, r.slot) for r in placed(spark, [(1, None)], 4)] == [(0, 0)]
