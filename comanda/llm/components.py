"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it reaches.

    Returns (node, component). Each pass takes the smallest label among the
    neighbours and then the label's own label, so long chains shorten fast.
    Labels only fall; the passes end when their sum stands still. Minima are
    combined before each shuffle, so a node with very many edges is no burden.

    The edges are written before they are mirrored. ``edges`` may hold other rows
    each time it is evaluated, and every edge needs its own mirror.
    """
    once = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .distinct(), "edges")
    both = once.union(once.select("b", "a"))
    labels = stored(both.groupBy(F.col("a").alias("node"))
                    .agg(F.least("node", F.min("b")).alias("component")), "labels")
    before = None
    while True:
        total = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total is None or total == before:
            return labels
        before = total
        near = (both.join(labels, F.col("b") == F.col("node"))
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("component")))
        lower = labels.union(near).groupBy("node").agg(F.min("component").alias("component"))
        ends = labels.select(F.col("node").alias("component"), F.col("component").alias("end"))
        labels = stored(lower.join(ends, "component", "left")
                        .select("node", F.least("component", "end").alias("component")), "labels")
