"""Components of graphs whose edges come from a job that may answer differently each time."""

from __future__ import annotations

import random

from comanda.llm.components import components


def test_edges_that_turn_between_evaluations(spark):
    def turned(frames):
        draw = random.SystemRandom()
        for frame in frames:
            turn = [draw.random() < 0.5 for _ in range(len(frame))]
            yield frame.assign(a=frame["a"].where(turn, frame["b"]), b=frame["b"].where(turn, frame["a"]))

    pairs = spark.range(200).selectExpr("id * 2 as a", "id * 2 + 1 as b")
    found = components(pairs.mapInPandas(turned, "a long, b long"))
    assert {(r.node, r.component) for r in found.collect()} == {(i, i - i % 2) for i in range(400)}


def test_chains_loops_and_repeats(spark):
    edges = [(i + 1, i) for i in range(10, 40)] + [(50, 51), (51, 50), (50, 51), (60, 60)]
    found = components(spark.createDataFrame(edges, "a long, b long"))
    expected = {(i, 10) for i in range(10, 41)} | {(50, 50), (51, 50)}
    assert {(r.node, r.component) for r in found.collect()} == expected
