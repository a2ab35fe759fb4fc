"""Search for benchmark items inside documents.

An item is found in a document that holds at least ``min_containment`` of the
item's distinct five-word shingles close together. Items are partitioned by
size. For a partition with sets of up to U shingles, a document is cut into
windows of 2U shingles, each overlapping the next by U, so one window holds
every passage of U shingles. Window and item then have similar sizes, and their
MinHash values agree in some of 64 places but for about one case in a million
at the worst sizes. Agreeing pairs are verified on their exact shingles.
Items of a few words have too few shingles for that; wherever their words stand
one after the other, they are found by the hash of the whole sequence.

The items are the query set. They are read in blocks of bounded size, and each
block is compared with all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.words import SHINGLE_WORDS, mix, rolling, shingle_sets, small_batches, word_hashes

HASHES = 64
SMALLEST = 16
#: Items of up to so many words are also looked up as whole sequences.
SHORT_WORDS = 12
BLOCK_CHARS = 4_000_000
_LOW = (1 << 14) - 1
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


class ItemIndex:
    """MinHash values and exact shingles of one block of benchmark items."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        words, begins = word_hashes(texts)
        kept = [(i, s) for i, s in enumerate(shingle_sets(texts)) if len(s)]
        self.ids, self.sets = ids.take(pa.array([i for i, _ in kept], pa.int64())), [s for _, s in kept]
        #: Short items by number of words: hash of the sequence -> items.
        self.sequences: dict[int, dict[int, list[int]]] = {}
        #: By size of the partition's largest set and by hash function: value -> items.
        self.places: dict[int, list[dict[int, list[int]]]] = {}
        for item, (i, own) in enumerate(kept):
            count = int(begins[i + 1] - begins[i])
            if count <= SHORT_WORDS:
                sequence = int(rolling(words[begins[i]:begins[i + 1]], count)[0])
                self.sequences.setdefault(count, {}).setdefault(sequence, []).append(item)
            if count < SHINGLE_WORDS:
                continue
            size = max(SMALLEST, 1 << (len(own) - 1).bit_length())
            tables = self.places.setdefault(size, [defaultdict(list) for _ in range(HASHES)])
            for k in range(HASHES):
                tables[k][int((own * _FACTORS[k]).min())].append(item)
        #: Marks of the low bits that occur, to pass over most windows quickly.
        self.marks = {size: np.zeros((HASHES, _LOW + 1), bool) for size in self.places}
        for size, tables in self.places.items():
            for k, table in enumerate(tables):
                self.marks[size][k][np.fromiter(table, np.uint64, len(table)) & np.uint64(_LOW)] = True

    def find_sequences(self, words: np.ndarray, begins: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """(text number, item number) of each short item found, with its containment and minus its first word."""
        found: dict[tuple[int, int], tuple[float, int]] = {}
        for count, items in self.sequences.items():
            runs = rolling(words, count)
            for at in np.flatnonzero(np.isin(runs, np.fromiter(items, np.uint64, len(items)))).tolist():
                text = int(np.searchsorted(begins, at, side="right")) - 1
                if at + count <= begins[text + 1]:
                    for item in items[int(runs[at])]:
                        found.setdefault((text, item), (1.0, int(begins[text]) - at))
        return found

    def search(self, texts: pa.Array, min_containment: float) -> list[tuple[int, int, float, int]]:
        """(text number, item number, containment, first word of the window) of each find."""
        words, begins = word_hashes(texts)
        best = self.find_sequences(words, begins)
        runs = rolling(words)
        counts = np.maximum(np.diff(begins) - SHINGLE_WORDS + 1, 0)
        parts = -(-counts // SMALLEST)
        text = np.repeat(np.arange(len(counts)), parts)
        if not len(text) or not self.places:
            return [(t, item, share, -back) for (t, item), (share, back) in sorted(best.items())]
        number = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = begins[text] + number * SMALLEST
        # Each text's last part ends where its shingles end, not at the next text's start.
        stops = np.minimum(starts + SMALLEST, begins[text] + counts[text])
        edges = np.column_stack([starts, stops]).ravel()
        edges = edges[:-1] if edges[-1] >= len(runs) else edges
        pairs: dict[tuple[int, int, int], None] = {}
        grids = {}
        for size in self.places:
            step = size // SMALLEST
            first = np.flatnonzero(number % step == 0)
            grids[size] = first, np.r_[text[first][1:] == text[first][:-1], False]
        for k in range(HASHES):
            least = np.minimum.reduceat(runs * _FACTORS[k], edges)[::2]
            for size, tables in self.places.items():
                first, goes_on = grids[size]
                window = np.minimum.reduceat(least, first)
                window[:-1] = np.where(goes_on[:-1], np.minimum(window[:-1], window[1:]), window[:-1])
                for at in np.flatnonzero(self.marks[size][k][window & np.uint64(_LOW)]).tolist():
                    for item in tables[k].get(int(window[at]), ()):
                        pairs[int(first[at]), item, size] = None
        for part, item, size in pairs:
            t, begin = int(text[part]), int(starts[part])
            window = runs[begin:min(begin + 2 * size, int(begins[t] + counts[t]))]
            share = float(np.isin(self.sets[item], window).mean())
            if share >= min_containment:
                old = best.get((t, item), (0.0, 0))
                best[t, item] = max(old, (share, int(begins[t]) - begin))
        return [(t, item, share, -back) for (t, item), (share, back) in sorted(best.items())]


def benchmark_matches(docs: DataFrame, items: DataFrame, min_containment: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns doc_id, item_id, containment (share of the item's shingles) and
    first_word (where the best window begins). Items under five words are found
    where their words stand one after the other, so very common ones are found
    often; leave them out of ``items`` if that is not wanted. Null and empty texts
    match nothing on either side.
    Repeated items are found once per item_id; repeated documents each time.
    """
    items = items.where("text is not null").select("item_id", F.col("text").cast("string").alias("text"))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = items.schema["item_id"].dataType
    schema = texts.select("doc_id").schema.add("item_id", id_type).add("containment", "double").add("first_word", "long")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    place = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = []
    for number in range(blocks):
        rows = items.where(place == number).distinct().toArrow()
        index = ItemIndex(*(pa.concat_arrays([*rows[c].chunks, pa.nulls(0, rows[c].type)]) for c in ("item_id", "text")))
        known = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            index = known.value
            for batch in small_batches(batches, 500):
                hits = index.search(batch["text"], min_containment)
                at, item, share, word = zip(*hits) if hits else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(at, pa.int64())), index.ids.take(pa.array(item, pa.int64())),
                     pa.array(share, pa.float64()), pa.array(word, pa.int64())],
                    ["doc_id", "item_id", "containment", "first_word"])

        found.append(texts.mapInArrow(search, schema))
    return reduce(DataFrame.union, found)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share found."""
    return benchmark_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                             spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
