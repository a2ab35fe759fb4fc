"""Exact similarity join of documents on their word shingles.

Documents are the rows and shingles the columns of a sparse incidence matrix.
Two documents link when ``100 * overlap >= min_percent * union``. Only pairs of
rows that can reach this bound are compared:

1. Equal shingle sets form one row, whatever their number.
2. Linked sets of sizes a and b share at least ``min_percent`` of each. In any
   common order of the columns they then share several of their first columns.
   Rows whose first columns are mostly their own drop out.
3. The remaining rows fall into groups that share leading columns, rare ones
   first. A group is cut into blocks of bounded size by ascending set size, and
   each pair of blocks is one task's sparse matrix product. It adds up overlap
   counts and discards pairs that stay below the bound of their sizes.

Nothing is sampled or capped; a group of any size is spread over more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.llm.components import components
from comanda.llm.storage import stored
from comanda.llm.words import mix, shingle_sets, small_batches

BLOCK_SHINGLES = 1_000_000


def least_overlap(size: int, min_percent: int) -> int:
    """The smallest overlap a set of this size has with any set it links to."""
    return -(-size * min_percent // 100)


def shared_leading(size: int, min_percent: int) -> int:
    """How many leading columns a set shares with any set it links to."""
    return max(1, least_overlap(size, min_percent) // 10)


def leading(size: int, min_percent: int) -> int:
    """How many of a set's columns, in the common order, are its leading ones."""
    return size - least_overlap(size, min_percent) + max(1, size // 10)


def _signatures(min_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, sums, mixed, firsts = [], [], [], []
            for own in shingle_sets(batch["text"]):
                sizes.append(len(own))
                sums.append(int(own.sum(dtype=np.uint64).view(np.int64)))
                mixed.append(int(mix(own).sum(dtype=np.uint64).view(np.int64)))
                firsts.append(own[:leading(len(own), min_percent)].view(np.int64))
            ends = np.cumsum([0, *map(len, firsts)], dtype=np.int32)
            values = np.concatenate([np.zeros(0, np.int64), *firsts])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
                 pa.array(mixed, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                ["doc_id", "n_shingles", "sum", "mixed", "first"])
    return run


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = pa.array([own.tobytes() for own in shingle_sets(batch["text"])], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], sets], ["doc_id", "shingles"])


class Incidence:
    """The sparse matrix of a block: rows by ascending set size, each with its rarest columns first."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        self.begins = np.r_[0, np.cumsum(self.sizes)]
        _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rows = np.repeat(np.arange(len(sets)), self.sizes)
        #: How many columns of each row occur in other rows too; they stand first.
        self.reach = np.bincount(rows[counts[columns] > 1], minlength=len(sets))
        # Columns are numbered from rare to frequent; those of a single row come last.
        order = np.lexsort((counts, counts == 1))
        number = np.empty(len(counts), np.int64)
        number[order] = np.arange(len(counts))
        columns = number[columns]
        self.columns = np.sort(rows * len(counts) + columns) % len(counts)
        # The transposed matrix: the rows of each column, ascending.
        self.holders = np.sort(columns * len(sets) + rows) % len(sets)
        self.starts = np.r_[0, np.cumsum(counts[order])]

    def row(self, i: int) -> np.ndarray:
        """The columns that a row shares with others."""
        return self.columns[self.begins[i]:self.begins[i] + self.reach[i]]

    def overlaps(self, i: int, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows before ``i`` with any of these columns, and how many of them each has."""
        begins, ends = self.starts[columns].tolist(), self.starts[columns + 1].tolist()
        held = np.concatenate([self.holders[a:b] for a, b in zip(begins, ends)])
        held = held[held < i]
        if len(held) < i // 8:
            return np.unique(held, return_counts=True)
        counts = np.bincount(held)
        rows = np.flatnonzero(counts)
        return rows, counts[rows]


def block_links(ids: list, sets: list[np.ndarray], side: list[int], min_percent: int) -> list[tuple]:
    """Links within one block (all sides 0) or between two blocks (sides 0 and 1).

    The product of the incidence matrix with its transpose is taken row by row. A row's
    rarest columns come first: as many as leave too few others for a link. Their overlap counts
    are added up over all earlier rows, and pairs whose count, with all that could still
    come, stays below the bound of their sizes are discarded. For the others the count is
    completed. Rows already joined to this one through other links are masked.
    """
    order = sorted(range(len(ids)), key=lambda i: len(sets[i]))
    ids, sides = [ids[i] for i in order], np.array(side)[order]
    matrix, two_blocks = Incidence([sets[i] for i in order]), 1 in side
    root, links, mine = np.arange(len(ids)), [], np.zeros(len(matrix.starts) - 1, bool)

    def roots(rows: np.ndarray) -> np.ndarray:
        found = root[rows]
        while (higher := root[found]).tolist() != found.tolist():
            found = higher
        root[rows] = found
        return found

    for i, size in enumerate(matrix.sizes.tolist()):
        own, need = matrix.row(i), least_overlap(size, min_percent)
        first = own[:size - need + 1]
        if len(own) < need or not len(first):
            continue
        rows, counts = matrix.overlaps(i, first)
        if not len(rows):
            continue
        bounds = -(-min_percent * (size + matrix.sizes[rows]) // (100 + min_percent))
        open_pairs = (np.minimum(counts + len(own) - len(first), matrix.reach[rows]) >= bounds)
        if two_blocks:
            open_pairs &= sides[rows] != sides[i]
        rows, counts, bounds = rows[open_pairs], counts[open_pairs], bounds[open_pairs]
        if not len(rows):
            continue
        likely = np.argsort(-counts, kind="stable")
        rows, counts, bounds = rows[likely], counts[likely], bounds[likely]
        groups, at = roots(rows), 0
        rest = own[len(first):]
        mine[rest] = True
        while at < len(rows):
            if counts[at] + np.count_nonzero(mine[matrix.row(rows[at])]) < bounds[at]:
                at += 1
                continue
            links.append((ids[rows[at]], ids[i]))
            root[roots(np.array([i]))] = groups[at]
            left = groups != groups[at]
            left[:at] = False
            rows, counts, bounds, groups, at = rows[left], counts[left], bounds[left], groups[left], 0
        mine[rest] = False
    return links


def _blocks(members: DataFrame, min_percent: int) -> DataFrame:
    """Deal the rows of each group to products of blocks of bounded size.

    ``members`` has doc_id, n_shingles and component. A group's rows are cut
    into blocks by ascending size; rows of equal size are split by their id. A
    product joins a block with itself or with a later block of near sizes.
    Groups of a single block share a product with others. Returns doc_id,
    product and side (0 or 1).
    """
    sizes = members.groupBy("component", "n_shingles").agg(F.sum("n_shingles").alias("weight"))
    before = F.coalesce(F.sum("weight").over(Window.partitionBy("component").orderBy("n_shingles")
                                             .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("component", "n_shingles", F.floor(before / BLOCK_SHINGLES).alias("start"),
                         F.ceil(F.col("weight") / BLOCK_SHINGLES).alias("parts"))
    placed = members.join(sizes, ["component", "n_shingles"]).select(
        "doc_id", "n_shingles", "component",
        (F.col("start") + F.pmod(F.xxhash64("doc_id"), F.col("parts"))).alias("block"))
    placed = stored(placed, "shingle-blocks")
    blocks = placed.groupBy("component", "block").agg(
        F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    total = placed.agg(F.sum("n_shingles")).first()[0] or 0
    later = blocks.select("component", F.col("block").alias("other"), F.col("least").alias("other_least"),
                          F.col("most").alias("other_most"))
    near = (F.col("other_least") * min_percent <= F.col("most") * 100) & (F.col("least") * min_percent <= F.col("other_most") * 100)
    pairs = blocks.join(later, "component").where((F.col("block") <= F.col("other")) & near)
    alone = F.col("component").isin([]) if not total else F.max("other").over(Window.partitionBy("component")) == 0
    packs = total // BLOCK_SHINGLES + 1
    pairs = pairs.withColumn("product", F.when(alone, F.pmod(F.xxhash64("component"), F.lit(packs)).cast("string"))
                             .otherwise(F.concat_ws("-", "component", "block", "other")))
    sides = pairs.select("component", "product", F.explode(F.when(
        F.col("block") == F.col("other"), F.array(F.struct(F.col("block"), F.lit(0).alias("side"))))
        .otherwise(F.array(F.struct(F.col("block"), F.lit(0).alias("side")),
                           F.struct(F.col("other").alias("block"), F.lit(1).alias("side"))))).alias("part"))
    sides = sides.select("component", "product", "part.block", "part.side")
    return placed.join(sides, ["component", "block"]).select("doc_id", "product", "side")


def linked_documents(docs: DataFrame, min_percent: int = 80) -> DataFrame:
    """Every document with its set size and component.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: doc_id, n_shingles and component_id, the smallest
    doc_id reachable by links, its own included. A null or empty text has size
    0 and links with nothing. A text under five words is one shingle. Rows that
    repeat a doc_id are texts of one document and share its component. A row
    without doc_id gets the component of documents with its very shingles, or
    null.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = texts.mapInArrow(_signatures(min_percent), "doc_id long, n_shingles long, sum long, mixed long, first array<long>")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "shingle-signatures")
    same = ["n_shingles", "sum", "mixed"]
    classes = stored(rows.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                     .agg(F.min(F.struct("doc_id", "row")).alias("least"))
                     .select(*same, "least.doc_id", "least.row"), "shingle-classes")

    entries = rows.select("row", F.explode("first").alias("column"))
    shared = entries.groupBy("column").agg(F.count("*").alias("rows")).where("rows > 1")
    need = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n_shingles") * min_percent / 100) / 10)).cast("int")
    kept = (entries.join(shared, "column").groupBy("row")
            .agg(F.sort_array(F.collect_list(F.struct("rows", "column"))).alias("columns"))
            .join(classes, "row").where(F.size("columns") >= need)
            .select("doc_id", "n_shingles", F.slice("columns.column", F.lit(1), F.size("columns") - need + 1).alias("columns")))
    kept = stored(kept, "shingle-rows")
    leads = kept.select("doc_id", F.explode("columns").alias("column"))
    hubs = leads.groupBy("column").agg(F.min("doc_id").alias("hub"), F.count("*").alias("rows")).where("rows > 1")
    groups = components(leads.join(hubs, "column").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    members = kept.select("doc_id", "n_shingles").join(groups, F.col("doc_id") == F.col("node"))
    parts = _blocks(members.select("doc_id", "n_shingles", "component"), min_percent)

    sets = (texts.join(members.select("doc_id").distinct(), "doc_id")
            .mapInArrow(_full_sets, "doc_id long, shingles binary"))

    def product(block: pd.DataFrame) -> pd.DataFrame:
        # In one order, so that a repeated task finds the same links.
        block = block.drop_duplicates(["doc_id", "side", "shingles"]).sort_values(["doc_id", "side", "shingles"])
        found = block_links(block["doc_id"].tolist(), [np.frombuffer(s, np.uint64) for s in block["shingles"]],
                            block["side"].tolist(), min_percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    links = sets.join(parts, "doc_id").groupBy("product").applyInPandas(product, "a long, b long")
    found = components(links)
    labels = classes.join(found, F.col("doc_id") == F.col("node"), "left").select(
        *same, F.coalesce("component", "doc_id").alias("class_component"))
    repeated = found.select(F.col("node").alias("doc_id"), F.col("component").alias("own_component"))
    return (rows.select("doc_id", *same).join(labels, same, "left").join(repeated, "doc_id", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce(F.least("class_component", "own_component"), "doc_id").alias("component_id")))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share at least 80% of their five-word shingles."""
    return linked_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
