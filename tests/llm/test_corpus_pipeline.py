"""The stages keep clean documents and take out what they are meant to find."""

from __future__ import annotations

import pytest

import corpus_pipeline
from comanda.llm.near_duplicates import linked_documents


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stages_narrow_the_corpus(spark, request, folder):
    source = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = corpus_pipeline.stored(stage(spark, docs, source), f"test-{name}")
        assert docs.columns == columns
        assert 0.8 * before <= docs.count() <= before
        assert {r.doc_id for r in docs.select("doc_id").collect()} <= ids
    groups = linked_documents(docs.where("doc_id is not null")).where("n_shingles > 50")
    assert groups.count() >= 0.9 * groups.select("component_id").distinct().count()


def test_run(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001)
    assert out.columns == ["doc_id", "n_pieces", "pieces", "decoded_crc32"]
    assert 100 < out.count() < 200


def test_similar_documents(spark, scratch):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(3, text), (2, text + " more"), (2, text + " more"), (5, None), (6, ""), (None, text), (8, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, scratch)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 5, 6, 8]
