"""Document fingerprints that stay close under edits.

Every text is walked by shared random steps: the walk writes the character it
stands on and then moves on or stays, as a shared random function of the step and
the character decides. After an insertion or deletion two walks soon meet again,
so few edits mean few differing places. A text is walked in stretches, all at once
and each to its end. The characters before a stretch decide where it begins, so an
edit moves the later stretches but leaves their walks as they are.

The written places are sampled into bits: each place votes for one bit, and a bit
is the sign of its votes. Likeness is the share of equal bits. For searches, some
of the bits form bands; documents that agree in a band are compared on all bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.storage import stored
from comanda.llm.words import mix

BITS = 256
#: Characters of a stretch on average, and how many before it decide where it begins.
STRETCH = 64
BORDER = 16
BANDS = 16
#: Fingerprints of a group that are compared in one go, and rows of a task.
BLOCK = 4096
PACK = 50_000
_END = 0
_BASE = 0x9E3779B97F4A7C13


def _step_keys() -> Iterator[np.uint64]:
    for begin in count(1, 4096):
        yield from mix(np.arange(begin, begin + 4096, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


def _borders(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches may begin, and a hash of the characters before each."""
    width = 1
    while width < BORDER:
        codes = codes[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + codes[width:]
        width *= 2
    hashes = mix(codes)
    at = np.flatnonzero(hashes % np.uint64(STRETCH) == 0)
    return at + BORDER, hashes[at]


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``BITS`` booleans per text. Equal texts have equal rows."""
    votes = np.zeros((len(texts), BITS), np.int32)
    if not len(texts):
        return votes > 0
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths)
    begins = ends - lengths
    characters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.r_[mix(characters.astype(np.uint64) + np.uint64(1)), np.uint64(_END)]
    borders, hashes = _borders(codes[:-1])
    owner = np.searchsorted(begins, borders, side="right") - 1
    inside = (borders - BORDER >= begins[owner]) & (borders < ends[owner])
    borders, hashes, owner = borders[inside], hashes[inside], owner[inside]
    text, at = np.r_[np.arange(len(texts)), owner], np.r_[begins, borders]
    stop = np.minimum(np.r_[borders, ends[-1]][np.searchsorted(borders, at, side="right")], ends[text])
    seed = mix(np.r_[np.full(len(texts), 77, np.uint64), hashes])
    rows = text * BITS
    flat = votes.ravel()
    for key in _step_keys():
        live = at < stop
        if not live.any():
            break
        if not live.all():
            at, stop, seed, rows = at[live], stop[live], seed[live], rows[live]
        drawn = (codes[at] ^ key) * np.uint64(0x9E3779B97F4A7C15)
        place = (seed ^ key) * np.uint64(0xD6E8FEB86659FD93)
        np.add.at(flat, rows + (place >> np.uint64(56)).astype(np.int64), ((drawn >> np.uint64(62)) & np.uint64(1)).astype(np.int32) * 2 - 1)
        at = at + (drawn >> np.uint64(63)).astype(np.int64)
    return votes > 0


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Agreement of bits beyond chance: 1 for equal fingerprints, 0 for unrelated or opposite ones."""
    return np.maximum(0.0, 2 * (a == b).mean(axis=-1) - 1)


def as_hex(bits: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in np.packbits(bits, axis=1)]


def followed_by_next(docs: DataFrame, ranges: int) -> DataFrame:
    """The documents so placed that each is followed by the next one by doc_id.

    Ids are cut into ranges, and each range is sorted in one partition. The first
    row of a range is also lent to the range before, behind its last row (and the
    very first row to the last range). Returns doc_id, text and lent. Rows without
    doc_id come first; rows that repeat a doc_id are ordered by a hash of the text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("tie"))
    shares = [k / ranges for k in range(1, ranges)]
    cuts = sorted({int(x) for x in texts.approxQuantile("doc_id", shares, 0.2 / ranges)}) if shares else []
    passed = F.size(F.filter(F.lit(cuts).cast("array<long>"), lambda cut: cut <= F.col("doc_id"))) if cuts else F.lit(0)
    texts = texts.withColumn("range", F.when(F.col("doc_id").isNull(), 0).otherwise(passed))
    firsts = sorted(texts.groupBy("range").agg(F.min(F.struct("doc_id", "tie")).alias("first")).collect())
    lent = [(row.first.doc_id, row.first.tie, firsts[i - 1].range) for i, row in enumerate(firsts)]
    lent = docs.sparkSession.createDataFrame(lent, "first_id long, tie long, before int")
    both = texts.join(F.broadcast(lent), F.col("doc_id").eqNullSafe(F.col("first_id")) & (texts["tie"] == lent["tie"]), "left")
    own = F.struct(F.col("range"), F.lit(False).alias("lent"))
    places = F.when(F.col("before").isNull(), F.array(own)).otherwise(
        F.array(own, F.struct(F.col("before").alias("range"), F.lit(True).alias("lent"))))
    return (both.select("doc_id", "text", texts["tie"].alias("tie"), F.explode(places).alias("place"))
            .repartition(ranges, "place.range").sortWithinPartitions("place.range", "place.lent", "doc_id", "tie")
            .select("doc_id", "text", F.col("place.lent").alias("lent")))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, texts, lent, bits = [], [], [], np.zeros((0, BITS), bool)
    for batch in batches:
        for begin in range(0, len(batch), 1000):
            part = batch.slice(begin, 1000)
            new = part["text"].to_pylist()
            ids, texts, lent = ids + part["doc_id"].to_pylist(), texts + new, lent + part["lent"].to_pylist()
            bits = np.vstack([bits, fingerprints(new)])
            own = np.array([i for i in range(len(ids) - 1) if not lent[i]], np.int64)
            edited = [texts[i][:len(texts[i]) - len(texts[i]) // 4] + texts[i + 1][:len(texts[i]) // 4] for i in own]
            after = fingerprints(edited)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([ids[i] for i in own], pa.int64()),
                "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                "fingerprint": pa.array(as_hex(bits[own]), pa.string()),
                "edited_fingerprint": pa.array(as_hex(after), pa.string()),
                "near_edited": pa.array(likeness(bits[own], after), pa.float64()),
                "near_next": pa.array(likeness(bits[own], bits[own + 1]), pa.float64())})
            ids, texts, lent, bits = ids[-1:], texts[-1:], lent[-1:], bits[-1:]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited text and of the next document.

    The edited text has its last quarter of characters replaced by the opening of
    the next document by doc_id (the first one after the last). Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. Null texts are empty; empty texts share one fingerprint.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return followed_by_next(docs, ranges).mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                  "edited_fingerprint string, near_edited double, near_next double")


def _near_in_groups(min_likeness: float):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("key")
        key, side, ids, copies, band = (frame[c].to_numpy() for c in ("key", "side", "id", "copies", "band"))
        bits = np.frombuffer(b"".join(frame["bits"]), np.uint64).reshape(len(frame), -1)
        first, differing, near = np.full(len(frame), np.iinfo(np.int64).max), np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)
        here = np.arange(len(frame))
        # Each row with the next of its group, then with the one after, up to the group's end.
        for apart in count(1):
            here = here[:np.searchsorted(here, len(frame) - apart)]
            here = here[key[here] == key[here + apart]]
            if not len(here):
                break
            unlike = bits[here] ^ bits[here + apart]
            bits_apart = np.bitwise_count(unlike).sum(axis=1, dtype=np.int64)
            fits = np.flatnonzero((1 - 2 * bits_apart / BITS >= min_likeness)
                                  & ((side[here] < 0) | (side[here] != side[here + apart])))
            # A pair counts in the first band that it shares.
            fits = fits[(unlike[fits].view(np.uint16) == 0).argmax(axis=1) == band[here[fits]]]
            for a, b in ((here[fits], here[fits] + apart), (here[fits] + apart, here[fits])):
                near[a] += copies[b]
                lower = ids[b] < first[a]
                first[a[lower]], differing[a[lower]] = ids[b[lower]], bits_apart[fits[lower]]
        found = pd.DataFrame({"bits": frame["bits"].to_numpy(), "first": first, "differing": differing, "near": near})
        return found[near > 0]
    return run


def near_prints(prints: DataFrame, min_likeness: float = 0.8) -> DataFrame:
    """What a search by bands finds for each distinct fingerprint.

    ``prints`` has doc_id and fingerprint. Each of ``BANDS`` bands groups the
    fingerprints that agree in its bits, and all pairs of a group are compared on all
    bits. A large group is cut into blocks, and each pair of blocks is compared apart.
    Returns fingerprint, first_near (the smallest doc_id at or above ``min_likeness``,
    its own included), first_likeness and n_near, the number of other documents there.
    """
    width = BITS // 4 // BANDS
    known = stored(prints.where("doc_id is not null and fingerprint is not null").groupBy("fingerprint")
                   .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")), "fingerprints")
    bands = known.select(F.unhex("fingerprint").alias("bits"), "id", "copies", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.struct(
            k.alias("band"), F.substring("fingerprint", k * width + 1, F.lit(width)).alias("value")))).alias("at"))
    sizes = bands.groupBy("at").agg(F.count("*").alias("size")).where("size > 1")
    placed = bands.join(sizes, "at").withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    key = F.xxhash64("at", F.least("block", "other"), F.greatest("block", "other"))
    side = F.when(F.col("block") == F.col("other"), -1).otherwise((F.col("block") > F.col("other")).cast("int"))
    packs = known.count() * BANDS // PACK + 1
    dealt = placed.select("bits", "id", "copies", "at.band", key.alias("key"), side.alias("side"))
    found = (dealt.groupBy(F.pmod("key", F.lit(packs)).alias("pack"))
             .applyInPandas(_near_in_groups(min_likeness), "bits binary, first long, differing long, near long")
             .groupBy(F.lower(F.hex("bits")).alias("fingerprint"))
             .agg(F.min(F.struct("first", "differing")).alias("least"), F.sum("near").alias("near")))
    earlier = F.col("least.first") < F.col("id")
    return known.join(found, "fingerprint", "left").select(
        "fingerprint", F.when(earlier, F.col("least.first")).otherwise(F.col("id")).alias("first_near"),
        F.when(earlier, 1 - 2 * F.col("least.differing") / BITS).otherwise(1.0).alias("first_likeness"),
        (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_near"))


def banded_matches(prints: DataFrame, min_likeness: float = 0.8) -> DataFrame:
    """Documents that a search by bands leads to an earlier one: doc_id, match_id (the earliest) and likeness."""
    return (prints.select("doc_id", "fingerprint").join(near_prints(prints, min_likeness), "fingerprint")
            .where("first_near < doc_id")
            .select("doc_id", F.col("first_near").alias("match_id"), F.col("first_likeness").alias("likeness")).distinct())


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, how near they lie, and which other documents are near."""
    prints = stored(compare_with_edits(spark.read.parquet(f"{sf_dir}/documents.parquet")), "document-fingerprints")
    near = near_prints(prints).select("fingerprint", "first_near", "n_near")
    return prints.join(near, "fingerprint", "left").select(*prints.columns, "first_near", "n_near")
