"""Prepares documents for language-model training, stage by stage.

Every stage takes (spark, docs, sf_dir) and returns the documents that go on;
``sf_dir`` holds the tables ``labels`` and ``benchmark`` that some stages need.
Stages before the last keep the columns of ``documents``. ``run`` writes each
stage's result to the shared work folder and reads it back for the next one, so a
lost executor costs at most the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.decontamination import benchmark_matches
from comanda.llm.near_duplicates import linked_documents
from comanda.llm.repeated_spans import remove_repeated_spans
from comanda.llm.sentencepiece_codec import read_model, round_trip
from comanda.llm.storage import stored
from comanda.llm.toxicity import LABELS, score_documents, train


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose probability of toxicity is at most one half.

    Without labelled documents the probability is one half, and every document stays.
    """
    models = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), LABELS)
    return score_documents(docs, models, LABELS).where("p_toxic <= 0.5").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by shared five-word shingles: that with the smallest doc_id.

    Rows that repeat both doc_id and text become one. Rows without doc_id can't
    be told apart and stay, as do documents without words.
    """
    kept = linked_documents(docs).where("component_id = doc_id").select("doc_id").distinct()
    known = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return known.union(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier document holds; ``n_chars`` follows the text."""
    cut = remove_repeated_spans(docs)
    length = F.when(F.col("removed_sentences") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item. Rows without doc_id stay."""
    leaks = benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's SentencePiece identifiers, with a checksum of the text decoded from them."""
    return round_trip(docs, read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
