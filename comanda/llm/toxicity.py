"""Toxicity scores by a classifier chain over labelled documents.

Each label of the chain has a logistic model on the words of a text. Later
models also see the probabilities that the earlier ones give. While training,
those come from models that were fitted without the row (out of fold), so a
later model learns from errors like those it will meet.

Models are fitted on at most ``TRAINING_ROWS`` labelled rows, taken by the hash
of their id; every document is scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from comanda.llm.words import LOWER, NOT_ALPHANUMERIC, located_words, mix, small_batches, text_buffers

#: The order of the chain: toxicity is predicted with the quality known so far.
LABELS = ("quality", "toxic")
TRAINING_ROWS = 20_000
FOLDS = 5
STEM_BYTES = 5
#: Words whose share among positive and negative rows differs by so many standard errors enter a model.
LEAST_SCORE = 4.0
LEAST_ROWS = 3
MOST_WORDS = 500


def distinct_pairs(text: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((signs, text))
    text, signs = text[order], signs[order]
    fresh = np.r_[True, (text[1:] != text[:-1]) | (signs[1:] != signs[:-1])][:len(text)]
    return text[fresh], signs[fresh]


def text_signs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of each text's distinct words and of the stems that it repeats.

    A stem is the first ``STEM_BYTES`` bytes of a word. Insults inflect, and one
    mention is often a quotation, so stems count from the second and third time.
    """
    data, offsets = text_buffers(texts)
    words, places = located_words(data, offsets, NOT_ALPHANUMERIC)
    text = np.searchsorted(offsets, places, side="right") - 1
    stems, inside = np.zeros(len(words), np.uint64), np.ones(len(words), bool)
    for k in range(STEM_BYTES):
        at = np.minimum(places + k, offsets[-1] - 1)
        inside &= (places + k < offsets[text + 1]) & ~NOT_ALPHANUMERIC[data[at]]
        stems = mix(stems + np.where(inside, LOWER[data[at]], 0).astype(np.uint64) + np.uint64(1))
    order = np.lexsort((stems, text))
    own, stems = text[order], stems[order]
    signs = [(text, words)]
    for times in (2, 3):
        again = (own[times - 1:] == own[:1 - times]) & (stems[times - 1:] == stems[:1 - times])
        signs.append((own[times - 1:][again], mix(stems[times - 1:][again] + np.uint64(times))))
    return distinct_pairs(*map(np.concatenate, zip(*signs)))


def repeated_values(values: np.ndarray, times: int) -> np.ndarray:
    """The values that occur at least so many times, in ascending order."""
    ordered = np.sort(values)
    return np.unique(ordered[times - 1:][ordered[times - 1:] == ordered[:len(ordered) - times + 1]])


def numbered(words: np.ndarray, text: np.ndarray, known: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, place in ``known``) of the known words, part by part."""
    for begin in range(0, len(words) + 1, 1 << 18):
        part = words[begin:begin + (1 << 18)]
        at = np.searchsorted(known, part).astype(np.int32)
        there = at < len(known)
        there[there] = known[at[there]] == part[there]
        yield text[begin:begin + (1 << 18)][there], at[there]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class WordModel:
    """A logistic model: sorted word hashes, one weight each, then earlier labels' weights and a bias."""

    words: np.ndarray
    weights: np.ndarray

    def predict(self, count: int, text: np.ndarray, words: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Probabilities of ``count`` texts; ``text`` and ``words`` list each text's distinct words."""
        size = len(self.words)
        total = earlier @ self.weights[size:-1] + self.weights[-1]
        if size:
            at = np.minimum(np.searchsorted(self.words, words), size - 1)
            there = self.words[at] == words
            total += np.bincount(text[there], weights=self.weights[at[there]], minlength=count)
        return sigmoid(total)


def telling_words(count: int, text: np.ndarray, words: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The words (small numbers here) whose shares among positive and negative rows differ most."""
    rows = np.bincount(words)
    hits = np.bincount(words, weights=label[text])
    positive = max(label.sum(), 1)
    negative = max(count - label.sum(), 1)
    pooled = rows / max(count, 1)
    error = np.sqrt(np.maximum(pooled * (1 - pooled), 1e-9) * (1 / positive + 1 / negative))
    score = np.abs(hits / positive - (rows - hits) / negative) / error
    chosen = np.flatnonzero((score >= LEAST_SCORE) & (rows >= LEAST_ROWS))
    return np.sort(chosen[np.argsort(-score[chosen], kind="stable")[:MOST_WORDS]])


def fit(count: int, text: np.ndarray, words: np.ndarray, earlier: np.ndarray, label: np.ndarray) -> WordModel:
    """Choose the telling words and fit their weights by Newton steps with an L2 penalty."""
    chosen = telling_words(count, text, words, label)
    size = len(chosen) + earlier.shape[1] + 1
    x = np.zeros((count, size), np.float32)
    column = np.full(int(words.max(initial=0)) + 1, -1)
    column[chosen] = np.arange(len(chosen))
    there = column[words] >= 0
    x[text[there], column[words[there]]] = 1
    x[:, len(chosen):-1] = earlier
    x[:, -1] = 1
    weights, penalty = np.zeros(size), np.r_[np.full(size - 1, 0.5), 1e-6]
    for _ in range(15):
        slope, curve = penalty * weights, np.diag(penalty)
        for begin in range(0, count, 2_000):
            part = x[begin:begin + 2_000].astype(float)
            p = sigmoid(part @ weights)
            slope += part.T @ (p - label[begin:begin + 2_000])
            curve += (part * (p * (1 - p))[:, None]).T @ part
        step = np.linalg.solve(curve, slope)
        weights -= np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-5:
            break
    return WordModel(chosen, weights)


def fit_chain(count: int, text: np.ndarray, words: np.ndarray, labels: np.ndarray) -> list[WordModel]:
    """One model for each column of ``labels``, in order. Words are numbered from 0."""
    fold = np.arange(count) % FOLDS
    earlier, models = np.zeros((count, 0)), []
    for label in labels.T:
        models.append(fit(count, text, words, earlier, label))
        unseen = np.zeros(count)
        for k in range(FOLDS):
            place = np.cumsum(fold != k) - 1
            own = fold[text] != k
            part = fit(int((fold != k).sum()), place[text[own]], words[own], earlier[fold != k], label[fold != k])
            unseen[fold == k] = part.predict(count, text, words, earlier)[fold == k]
        earlier = np.column_stack([earlier, unseen])
    return models


def training_rows(docs: DataFrame, labels: DataFrame, chain: Sequence[str],
                  rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Labels of the sampled rows, (row, place in ``known``) of their words, and the sorted ``known`` words."""
    usable = labels.dropna(subset=["doc_id", *chain]).select("doc_id", *[F.col(c).cast("double").alias(c) for c in chain])
    sample = usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            text, found = text_signs(batch["text"])
            ends = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in chain], lists], [*chain, "words"])

    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(*chain, "text")
    schema = ", ".join(f"`{c}` double" for c in chain) + ", words array<long>"
    table = texts.mapInArrow(words, schema).toArrow().combine_chunks()
    given = np.column_stack([table[c].to_numpy() for c in chain])
    if not len(given):
        return given, np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint64)
    lists = table["words"].combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    found = lists.flatten().to_numpy().view(np.uint64)
    known = repeated_values(found, LEAST_ROWS)
    text, number = (np.concatenate(x) for x in zip(*numbered(found, np.repeat(np.arange(len(lengths), dtype=np.int32), lengths), known)))
    return given, text, number, known


def train(docs: DataFrame, labels: DataFrame, chain: Sequence[str], rows: int = TRAINING_ROWS) -> list[WordModel]:
    """Fit the chain on at most ``rows`` labelled documents.

    ``labels`` has doc_id and a 0/1 column for each label. Rows with a null
    label, id or text are left out. Without rows, every probability is 0.5.
    """
    given, text, number, known = training_rows(docs, labels, chain, rows)
    if not len(given):
        return [WordModel(np.zeros(0, np.uint64), np.zeros(k + 1)) for k in range(len(chain))]
    return [WordModel(known[m.words], m.weights) for m in fit_chain(len(given), text, number, given)]


def score_documents(docs: DataFrame, models: list[WordModel], chain: Sequence[str]) -> DataFrame:
    """``docs`` with a column ``p_<label>`` for each label of the chain.

    Existing columns of these names are replaced. Null and empty texts get the
    probabilities of a text without words.
    """
    names = [f"p_{c}" for c in chain]
    plain = docs.drop(*names)
    columns = [F.col(f"`{c.replace('`', '``')}`") for c in plain.columns]
    place = plain.columns.index("text")
    packed = plain.select(F.struct(*columns).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            text, words = text_signs(batch["row"].field(place))
            earlier = np.zeros((len(batch), 0))
            for model in models:
                earlier = np.column_stack([earlier, model.predict(len(batch), text, words, earlier)])
            yield pa.RecordBatch.from_arrays([batch["row"], *map(pa.array, earlier.T)], ["row", *names])

    schema = StructType([*packed.schema.fields, *[StructField(name, DoubleType()) for name in names]])
    return packed.mapInArrow(run, schema).select("row.*", *names)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probabilities of good quality and of toxicity, and the verdict: toxic above one half."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    models = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), LABELS)
    scores = score_documents(docs, models, LABELS)
    return scores.select("doc_id", "p_quality", "p_toxic", (F.col("p_toxic") > 0.5).alias("toxic"))
