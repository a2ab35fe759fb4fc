"""Line-first cleaning: lines are judged before their document.

Every line with a word passes three rules in turn: punctuation (it reads like
sentences), navigation (it isn't a menu) and boilerplate (no stock phrase, no
repeat of an earlier line). Lines that fail go. A document that loses too much of
its text with them is rejected, as is one that is very short or repeats itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.words import SHINGLE_WORDS, rolling, small_batches

MIN_WORDS = 10
#: Percent of the words that repeated runs of words may cover.
MAX_REPEATED = 20
#: Percent of the words that must be in lines that pass.
MIN_KEPT = 50
SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\f\r"
#: A sentence's end, with the quotes or brackets that may close behind it.
_END = re.compile(r"[.!?:;…。！？][\"'”’»)\]]*\s*$")
_MARKS = re.compile(r"[^\w\s]|_")
_SEPARATOR = re.compile(r"(?<!\S)[^\w\s]+(?!\S)")
#: Phrases of site furniture, in lower case.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service", "terms and conditions",
    "enable javascript", "lorem ipsum", "skip to content", "back to top", "click here", "read more", "sign up for",
    "subscribe to our", "follow us on", "share this", "powered by", "use cookies", "copyright ©", "page not found",
)
_BOILERPLATE = re.compile("|".join(map(re.escape, BOILERPLATE)))


def failed_rule(line: str, words: int) -> str | None:
    """The first rule that a line of ``words`` words breaks, by its name."""
    marks = len(_MARKS.findall(line))
    if 5 * len(_SEPARATOR.findall(line)) > words:
        return "navigation"
    if not _END.search(line[-200:]) or 2 * marks > words + 6:
        return "punctuation"
    if _BOILERPLATE.search(line.lower()):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes], width: int = SHINGLE_WORDS) -> int:
    """How many words lie in a run of ``width`` words that occurs twice or more."""
    runs = rolling(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), width)
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[which] > 1)
    covers = np.zeros(len(words) + 1, np.int64)
    np.add.at(covers, again, 1)
    np.add.at(covers, again + width, -1)
    return int((np.cumsum(covers) > 0).sum())


def judge(text: str) -> tuple:
    """The text's counts, what is left of it, and how many words and lines that has lost."""
    words = text.encode().split()
    seen, kept, lost_words, lost_lines, repeats = set(), [], 0, 0, 0
    for line in text.split("\n"):
        count = len(line.encode().split())
        if count:
            again = line in seen
            seen.add(line)
            repeats += again
            if again or failed_rule(line, count):
                lost_words += count
                lost_lines += 1
                continue
        kept.append(line)
    return (len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, SYMBOLS)), repeats,
            repeated_words(words), lost_lines, lost_words, "\n".join(kept))


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_lines", "lost_words")


def clean_lines(docs: DataFrame, min_words: int = MIN_WORDS, max_repeated: int = MAX_REPEATED,
                min_kept: int = MIN_KEPT) -> DataFrame:
    """Every row's cleaned text and verdict.

    Returns doc_id, clean_text, counts of the whole text (n_words; word_chars, the
    characters in words; n_symbols; n_dup_lines; n_repeat_words), lost_lines and lost_words,
    base_failed (fewer than ``min_words`` words, or more than ``max_repeated`` percent of them
    in repeated runs) and kept (not so, and at least ``min_kept`` percent of the words left).
    A null text counts as empty, and an empty one is rejected. Rows are judged
    each on its own, so repeated rows get equal results and nothing is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 500):
            *counts, texts = zip(*(judge(x.as_py()) for x in batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string()), *[pa.array(c, pa.int64()) for c in counts]],
                ["doc_id", "clean_text", *_COUNTS])

    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    schema = texts.select("doc_id").schema.add("clean_text", "string")
    for name in _COUNTS:
        schema = schema.add(name, "long")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    enough = 100 * (F.col("n_words") - F.col("lost_words")) >= min_kept * F.col("n_words")
    return texts.mapInArrow(run, schema).withColumn("base_failed", failed).withColumn("kept", ~failed & enough)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The counts and verdict of every document."""
    judged = clean_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "lost_lines", "lost_words")
