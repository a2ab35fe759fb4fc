"""The classifier chain on documents that it was not fitted on."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from comanda.llm.toxicity import LABELS, fit_chain, score_documents, train

DOCS = "doc_id long, text string, p_toxic string, row string"


def test_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    models = train(docs, labels.where(~held_out), LABELS)
    scores = score_documents(docs, models, LABELS).join(labels.where(held_out).withColumnRenamed("toxic", "label"), "doc_id")
    rows = scores.select("label", (F.col("p_toxic") > 0.5).alias("toxic")).collect()
    found = sum(r.toxic and r.label == 1 for r in rows)
    assert found >= 0.9 * sum(r.label == 1 for r in rows)
    assert sum(r.toxic and r.label == 0 for r in rows) <= 0.02 * sum(r.label == 0 for r in rows)


def test_later_labels_learn_from_earlier_ones():
    draw = np.random.default_rng(1)
    count = 400
    first = draw.integers(0, 2, count).astype(float)
    # Word 1 tells the first label; the second label equals it and has no words of its own.
    text = np.flatnonzero(first)
    models = fit_chain(count, text, np.ones(len(text), int), np.column_stack([first, first]))
    assert models[1].weights.shape[0] == len(models[1].words) + 2
    own = np.array([0]), np.array([1])
    p_first = models[0].predict(2, *own, np.zeros((2, 0)))
    p_second = models[1].predict(2, *own, p_first[:, None])
    assert p_second[0] > 0.9 and p_second[1] < 0.1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "old", "r"), (2, "", "old", "r"), (None, "text", "old", "r"), (2, "", "old", "r")], DOCS)
    labels = spark.createDataFrame([(1, 0, 1), (2, 0, None), (None, 1, 1), (9, 1, 1)], "doc_id long, quality int, toxic int")
    models = train(docs, labels, LABELS)
    out = score_documents(docs, models, LABELS)
    assert out.columns == ["doc_id", "text", "row", "p_quality", "p_toxic"]
    assert {(r.p_quality, r.p_toxic) for r in out.collect()} == {(0.5, 0.5)}
    assert score_documents(docs.limit(0), models, LABELS).count() == 0
