"""Hard negatives for training embeddings: rows of another label that score almost like a positive.

Scores are exact integer inner products, computed in a residue number system: the
vectors are reduced modulo several small primes, multiplied as float32 matrices,
which is exact for such small numbers, and each score follows from its remainders
by Chinese remaindering. Anchors and rows meet in pairs of groups of bounded
size, so each task multiplies two small matrices and passes on the few best of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.llm.storage import stored

PRIMES = (251, 241, 239, 233, 229, 227, 223)
#: Components multiplied at once: products of halved primes still add up exactly in float32.
_WIDTH = 1_024
#: Vector bytes in a group of rows or anchors, and scores held at once.
GROUP_BYTES = 1 << 21
_CELLS = 1 << 21
_NONE = np.iinfo(np.int64).min


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """The remainders nearest to zero."""
    return values - prime * np.rint(values / np.float32(prime))


def _residues(vectors: np.ndarray, prime: int) -> np.ndarray:
    half = prime // 2
    return ((vectors + half) % prime - half).astype(np.float32)


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The inner product of each row of ``left`` with each row of ``right``, all of int64.

    Scores of more than 53 bits raise an error.
    """
    width = max(left.shape[1], right.shape[1])
    left, right = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))
    largest = [np.sqrt((m.astype(np.float64) ** 2).sum(1).max(initial=0)) for m in (left, right)]
    primes, product = [], 1
    # A product of four times the largest score leaves room for remainders just off centre.
    while product <= 4 * (largest[0] * largest[1] + 1):
        if len(primes) == len(PRIMES):
            raise ValueError("the vectors' components are too large for exact scores")
        primes.append(PRIMES[len(primes)])
        product *= primes[-1]
    digits: list[np.ndarray] = []
    for prime in primes:
        a, b = _residues(left, prime), _residues(right, prime)
        rest = np.zeros((len(a), len(b)), np.float32)
        for at in range(0, width, _WIDTH):
            rest = _centred(rest + _centred(a[:, at:at + _WIDTH] @ b[:, at:at + _WIDTH].T, prime), prime)
        for before, digit in zip(primes, digits):
            inverse = (pow(before, -1, prime) + prime // 2) % prime - prime // 2
            rest = _centred((rest - digit) * np.float32(inverse), prime)
        digits.append(rest)
    total = digits[-1].astype(np.int64)
    for prime, digit in zip(primes[-2::-1], digits[-2::-1]):
        total = total * prime + digit.astype(np.int64)
    return total


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, column and score of each row's greatest allowed scores; the first column wins ties."""
    left, rows = np.where(allowed, scores, _NONE), np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        at = left.argmax(1)
        found = left[rows, at]
        known = np.flatnonzero(found > _NONE)
        yield known, at[known], found[known]
        left[rows, at] = _NONE


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """A column of vectors as rows of int64; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _group_pairs(rows: DataFrame, anchors: DataFrame, search, schema: str) -> DataFrame:
    """``search`` applied to every group of anchors with every group of rows."""
    size = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    many = max(1, GROUP_BYTES // (4 * max(1, size[1])))
    row_groups, anchor_groups = (-(-max(1, n) // many) for n in (size[0], anchors.count()))
    mine = F.xxhash64("vec_id")
    left = rows.withColumn("row_group", F.pmod(mine, F.lit(row_groups))).withColumn(
        "anchor_group", F.explode(F.sequence(F.lit(0), F.lit(anchor_groups - 1))))
    right = anchors.withColumn("anchor_group", F.pmod(mine, F.lit(anchor_groups))).withColumn(
        "row_group", F.explode(F.sequence(F.lit(0), F.lit(row_groups - 1))))
    keys = [F.col("anchor_group").cast("long"), F.col("row_group").cast("long")]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, schema)


def _compared(rows: pa.Table, anchors: pa.Table):
    """The rows' ids in order, then for parts of the anchors: their places, all scores, and equal labels."""
    rows = rows.sort_by("vec_id")
    ids, labels = (rows[c].to_numpy() for c in ("vec_id", "label"))
    vectors, wanted, own = _matrix(rows["vector"]), _matrix(anchors["vector"]), anchors["label"].to_numpy()
    step = max(1, _CELLS // max(1, len(ids)))
    for at in range(0, len(own) if len(ids) else 0, step):
        yield ids, at, exact_scores(wanted[at:at + step], vectors), own[at:at + step, None] == labels


def _table(columns: list[list], names: list[str]) -> pa.Table:
    return pa.table([pa.array(np.concatenate([np.zeros(0, np.int64), *c]), pa.int64()) for c in columns], names)


def hard_negatives(rows: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   scale: int = 256) -> DataFrame:
    """The best negatives near each positive of each anchor.

    ``rows`` has vec_id, embedding, label (of any integer type) and anchor (boolean).
    A component x counts as ``floor(scale * x)``. An anchor's positives are the
    ``positives`` best-scoring other rows of its label; a positive's negatives are
    the ``negatives`` best rows of other labels between ``low`` and ``high`` percent of
    its score. Ties go to the smaller vec_id. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Rows with a null vec_id, label or vector, or with a null or non-finite component,
    take no part. Rows that repeat a vec_id count as one, that with the smallest
    label and vector. Shorter vectors are compared as if they ended in zeros.
    Scaled components beyond 32 bits, and scores beyond 53, fail the job.
    """
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    usable = rows.where("vec_id is not null and label is not null and embedding is not null").where(~unusable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"),
                 F.coalesce("anchor", F.lit(False)).alias("anchor")).alias("row"))
    known = stored(usable.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "negatives-rows")
    rows, anchors = known.drop("anchor"), known.where("anchor").drop("anchor")

    def search_positives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        names, found = anchors["vec_id"].to_numpy(), ([], [], [])
        for ids, at, scores, same in _compared(rows, anchors):
            same &= names[at:at + len(scores), None] != ids
            for anchor, row, score in _best(scores, same, positives):
                for column, values in zip(found, (names[at + anchor], ids[row], score)):
                    column.append(values)
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    def search_negatives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        names, wanted, targets = anchors["vec_id"].to_numpy(), _matrix(anchors["scores"]), _matrix(anchors["positives"])
        counts, found = anchors["known"].to_numpy(), ([], [], [], [], [])
        for ids, at, scores, same in _compared(rows, anchors):
            for k in range(wanted.shape[1]):
                bound = wanted[at:at + len(scores), k, None]
                near = (low * bound <= 100 * scores) & (100 * scores <= high * bound)
                near &= ~same & (k < counts[at:at + len(scores), None])
                for anchor, row, score in _best(scores, near, negatives):
                    mine = at + anchor
                    for column, values in zip(found, (names[mine], targets[mine, k], ids[row], wanted[mine, k], score)):
                        column.append(values)
        return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = _group_pairs(rows, anchors, search_positives, "anchor_id long, positive_id long, positive_score long")
    best = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    lists = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("all"))
    targets = stored(anchors.join(lists.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select(
        "vec_id", "label", "vector", F.col("all.positive_id").alias("positives"),
        F.col("all.positive_score").alias("scores"), F.size("all").alias("known")), "negatives-anchors")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    near = _group_pairs(rows, targets, search_negatives, "anchor_id long, positive_id long, negative_id long, "
                                                         "positive_score long, negative_score long")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
