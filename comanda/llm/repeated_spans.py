"""Removal of passages that repeat across a corpus, to the word.

A passage is any run of ``min_words`` words, wherever it begins. Few of them
repeat, so they are found in two steps. Each passage is named by the least hash of
the shorter runs inside it; neighbours mostly share that name, and equal passages
always do. Only passages whose name occurs again are then hashed in full and grouped
over the whole corpus. The first occurrence, by doc_id and place, stays; words
covered by any later occurrence go. A longer repeat is covered by its passages from
its first word to its last.

A text that an earlier document holds as a whole needs no search: all its passages are
later occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.storage import stored
from comanda.llm.words import SPACE, located_words, mix, small_batches, text_buffers

MIN_WORDS = 40
_STOP = np.isin(np.arange(256), [ord(c) for c in ".!?"])
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(count, base)])


class Passages:
    """All runs of ``min_words`` words in a text column.

    ``text`` and ``first`` have each passage's text and first word (counted from 0
    in the text), ``name`` and ``hash`` its short and its full hash. ``places`` has
    the byte where each word of the column begins, ``begins`` each text's first word.
    """

    def __init__(self, texts: pa.Array, min_words: int):
        self.data, self.offsets = text_buffers(texts)
        words, self.places = located_words(self.data, self.offsets)
        self.begins = np.searchsorted(self.places, self.offsets)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.begins))
        count = max(len(words) - min_words + 1, 0)
        at = np.flatnonzero(self.text_of[:count] == self.text_of[len(words) - count:])
        sums = np.r_[np.uint64(0), np.cumsum(words * _powers(_BASE, len(words))[:-1], dtype=np.uint64)]
        inverse = _powers(_INVERSE, len(words))

        def runs(width: int) -> np.ndarray:
            return mix((sums[width:] - sums[:-width]) * inverse[:len(sums) - width]) if len(at) else sums[:0]

        short = max(1, min_words // 2)
        #: How many neighbouring passages hold the same short run.
        self.reach = min_words - short + 1
        least, span = runs(short), 1
        while 2 * span <= self.reach:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        self.text, self.first = self.text_of[at], at - self.begins[self.text_of[at]]
        self.name = np.minimum(least[at], least[at + self.reach - span]).view(np.int64)
        self.hash = runs(min_words)[at].view(np.int64)

    def names(self) -> np.ndarray:
        """One passage for each place of a name; a name that lasts longer than its reach has several places."""
        here = np.arange(len(self.name))
        fresh = np.r_[True, (self.name[1:] != self.name[:-1]) | (self.text[1:] != self.text[:-1])][:len(here)]
        since = here - np.maximum.accumulate(np.where(fresh, here, 0))
        return np.flatnonzero(since % self.reach == 0)

    def sentences(self) -> np.ndarray:
        """The number of each word's sentence in the column.

        A sentence ends after ``.``, ``!`` or ``?`` with white space behind it, or
        after a line break; it holds a word at least.
        """
        begin, end = int(self.offsets[0]), int(self.offsets[-1])
        block = self.data[begin:end]
        ends = np.flatnonzero(_STOP[block[:-1]] & SPACE[block[1:]]) + 2
        lines = np.flatnonzero(block == 10) + 1
        cuts = np.unique(np.concatenate([self.offsets, ends + begin, lines + begin]))
        return np.unique(np.searchsorted(cuts, self.places, side="right"), return_inverse=True)[1]


def _listed(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row of every item of a column of lists, and the items."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def copied_texts(docs: DataFrame) -> DataFrame:
    """The doc_id of every document whose only text an earlier one has too."""
    rows = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.md5(F.col("text").cast("string")).alias("digest"))
    texts = stored(rows.groupBy("doc_id").agg(F.min("digest").alias("digest"), F.max("digest").alias("other")), "text-digests")
    first = texts.select("doc_id", F.explode(F.array_distinct(F.array("digest", "other"))).alias("digest")).groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    return texts.where("digest = other").join(first, "digest").where("doc_id > first").select("doc_id")


def repeated_spans(docs: DataFrame, copies: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every occurrence but the first of each passage of ``min_words`` words that the corpus repeats.

    ``copies`` (see ``copied_texts``) are left out. Returns doc_id and the passage's first word and hash. An occurrence that overlaps
    the first one belongs to it. Rows without doc_id or text have no passages here.
    """
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 500):
            found = Passages(batch["text"], min_words)
            at = found.names()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(found.text[at])), pa.array(found.name[at])], ["doc_id", "name"])

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 500):
            found = Passages(batch["text"], min_words)
            row, wanted = _listed(batch["names"])
            wanted, ends = wanted.to_numpy(), np.searchsorted(row, np.arange(len(batch) + 1))
            own = np.searchsorted(found.text, np.arange(len(batch) + 1))
            at = np.concatenate([np.zeros(0, np.int64), *(
                own[i] + np.flatnonzero(np.isin(found.name[own[i]:own[i + 1]], wanted[ends[i]:ends[i + 1]]))
                for i in range(len(batch)))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(found.text[at])), pa.array(found.first[at].astype(np.int32)),
                 pa.array(found.hash[at])], ["doc_id", "first", "hash"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.where("doc_id is not null")
    named = stored(texts.mapInArrow(names, "doc_id long, name long"), "passage-names").join(copies, "doc_id", "left_anti")
    again = named.groupBy("name").agg(F.count("*").alias("times")).where("times > 1").select("name")
    wanted = named.join(again, "name").groupBy("doc_id").agg(F.collect_set("name").alias("names"))
    spans = stored(texts.join(wanted, "doc_id").select("doc_id", "text", "names")
                   .mapInArrow(passages, "doc_id long, first int, hash long"), "passages")
    repeated = (spans.groupBy("hash").agg(F.min(F.struct("doc_id", "first")).alias("kept"), F.count("*").alias("times"))
                .where("times > 1").select("hash", "kept"))
    apart = (F.col("doc_id") != F.col("kept.doc_id")) | (F.col("first") >= F.col("kept.first") + min_words)
    return spans.join(repeated, "hash").where(apart).select("doc_id", "first", "hash")


def remove_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with repeated passages cut out of ``text``.

    All columns and rows stay; ``n_sentences`` and ``removed_sentences``, the number
    of sentences that lost words, are added (replacing columns of these names). A
    text may end up empty. Null and empty texts, and rows without doc_id, stay as
    they are. Rows that repeat both doc_id and text are one document and keep the
    same words.
    """
    copies = stored(copied_texts(docs), "copied-texts")
    places = repeated_spans(docs, copies, min_words).groupBy("doc_id").agg(
        F.collect_set(F.struct("first", "hash")).alias("spans"), F.lit(False).alias("copied"))
    places = places.unionByName(copies.withColumn("copied", F.lit(True)), allowMissingColumns=True)
    plain = docs.drop("n_sentences", "removed_sentences")
    # The text travels once, beside the other columns.
    kept = [F.col(f"`{c.replace('`', '``')}`") for c in plain.columns if c != "text"]
    joined = plain.select(F.struct(*kept).alias("row"), F.col("doc_id").cast("long").alias("key"),
                          F.col("text").cast("string").alias("text"))
    joined = joined.join(places.withColumnRenamed("doc_id", "key"), "key", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 500):
            found = Passages(batch["text"], min_words)
            row, spans = _listed(batch["spans"])
            at = found.begins[row] + spans.field("first").to_numpy()
            # Texts that share a doc_id also share its spans; each keeps to its own passages.
            hashes = np.zeros(len(found.places) + 1, np.int64)
            known = np.zeros(len(hashes), bool)
            starts = found.begins[found.text] + found.first
            hashes[starts], known[starts] = found.hash, True
            fits = at < found.begins[row + 1]
            at, wanted = at[fits], spans.field("hash").to_numpy()[fits]
            at = at[known[at] & (hashes[at] == wanted)]
            covers = np.zeros(len(found.places) + 1, np.int64)
            np.add.at(covers, at, 1)
            np.add.at(covers, at + min_words, -1)
            gone = np.cumsum(covers)[:-1] > 0
            whole = pc.fill_null(batch["copied"], False).to_numpy(zero_copy_only=False) & (np.diff(found.begins) >= min_words)
            gone |= whole[found.text_of]

            sentence = found.sentences()
            owner = found.text_of[np.flatnonzero(np.diff(sentence, prepend=-1))]
            counts = np.bincount(owner, minlength=len(batch))
            removed = np.bincount(owner[np.unique(sentence[gone])], minlength=len(batch))
            texts = batch["text"].to_pylist()
            for i in np.flatnonzero(removed).tolist():
                low, high, begin = found.begins[i], found.begins[i + 1], int(found.offsets[i])
                turns = np.flatnonzero(np.diff(gone[low:high], prepend=False))
                edges = [0, *(found.places[low + turns] - begin).tolist(), int(found.offsets[i + 1]) - begin]
                raw = texts[i].encode()
                # Kept and cut stretches take turns, a kept one first.
                texts[i] = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(texts, pa.string()), pa.array(counts.astype(np.int32)), pa.array(removed.astype(np.int32))],
                ["row", "clean", "n_sentences", "removed_sentences"])

    schema = joined.select("row").schema.add("clean", "string").add("n_sentences", "integer").add("removed_sentences", "integer")
    out = joined.select("row", "text", "spans", "copied").mapInArrow(cut, schema)
    return out.select(*[F.col("clean").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in plain.columns],
                      "n_sentences", "removed_sentences")


def span_deduplication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the passages of 40 words or more that earlier documents hold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_spans(docs)
