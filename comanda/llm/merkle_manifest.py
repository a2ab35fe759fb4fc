"""A Merkle manifest of a dataset, and the check of a received copy against it.

Each source has a tree over its rows' digests, and one more tree joins the sources'
roots. While more than one node remains, every three neighbours become one: the
SHA-256 of their digests in hexadecimal. A parent keeps a copy of its hash state
before each child. To find the root that a changed row would give, only the state
before that child is resumed, with the new digest and the siblings to its right.

Trees are built and read in blocks of consecutive nodes, several levels at once, so
a tree of any size takes few passes and no task holds more than one block.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.llm.storage import stored

CHILDREN = 3
#: Levels that one task climbs at once, from at most ``CHILDREN ** LEVELS`` nodes.
LEVELS = 7
_PATH = "array<struct<left: string, right: string>>"
_NODE = "tree string, place long, total long"


def row_digest(*columns: Column) -> Column:
    """The digest of a row's values: each ``-`` if null, else its length in bytes, ``:`` and the value."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


class Block:
    """Up to ``levels`` levels above consecutive nodes of a tree with ``total`` nodes."""

    def __init__(self, nodes: pa.Table, levels: int):
        digests, total = nodes["digest"].to_pylist(), nodes["total"][0].as_py()
        self.levels, self.states = [digests], []
        while total > 1 and len(self.states) < levels:
            below, parents, states = self.levels[-1], [], []
            for begin in range(0, len(below), CHILDREN):
                state = hashlib.sha256()
                for digest in below[begin:begin + CHILDREN]:
                    states.append(state.copy())
                    state.update(digest.encode())
                parents.append(state.hexdigest())
            self.levels.append(parents)
            self.states.append(states)
            total = -(-total // CHILDREN)
        self.total = total

    def path(self, at: int) -> list[tuple[str, str]]:
        """The siblings left and right of a node and of each node above it."""
        found = []
        for nodes in self.levels[:-1]:
            begin = at - at % CHILDREN
            found.append(("".join(nodes[begin:at]), "".join(nodes[at + 1:begin + CHILDREN])))
            at //= CHILDREN
        return found

    def fold(self, at: int, digest: str) -> str:
        """The digest at the top if this node had the given one."""
        for nodes, states in zip(self.levels, self.states):
            state = states[at].copy()
            state.update(digest.encode())
            for right in nodes[at + 1:at - at % CHILDREN + CHILDREN]:
                state.update(right.encode())
            digest = state.hexdigest()
            at //= CHILDREN
        return digest


def fold_path(states: list, digest: str) -> str:
    """The same along a path: each level's state after its left siblings, and its right siblings."""
    for before, right in states:
        state = before.copy()
        state.update(digest.encode() + right)
        digest = state.hexdigest()
    return digest


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """The nodes with their place in their tree and its number of nodes; any tree can be spread over many tasks."""
    lined = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(lined.withColumn("row", F.monotonically_increasing_id()), "manifest-nodes").withColumn(
        "part", F.shiftright("row", 33))
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    before = F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("rows").over(whole).alias("total"))
    return rows.join(runs, ["tree", "part"]).select(*nodes.columns, (F.col("row") + F.col("shift")).alias("place"), "total")


def _blocks(levels: int) -> tuple:
    return "tree", F.floor(F.col("place") / CHILDREN ** levels).cast("long").alias("block")


def _layers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The given nodes, then the tops of their blocks, and so on up to one node a tree."""
    def climb(key: tuple, nodes: pa.Table) -> pa.Table:
        block = Block(nodes.sort_by("place"), levels)
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "total": [block.total],
                         "digest": block.levels[-1]})

    layers = [nodes]
    most = nodes.agg(F.max("total")).first()[0] or 0
    while most > 1 or len(layers) == 1:
        below = layers[-1].select("tree", "place", "total", "digest")
        layers.append(stored(below.groupBy(*_blocks(levels)).applyInArrow(climb, f"{_NODE}, digest string"), "manifest-tops"))
        most = -(-most // CHILDREN ** levels)
    return layers


def _descend(layer: DataFrame, paths: DataFrame, levels: int, roots: bool = False) -> DataFrame:
    """The path of every node to the root, from those of the blocks' tops.

    With ``roots`` the nodes are the roots of trees of their own, named by ``name``.
    """
    def extend(key: tuple, nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, rest = nodes.sort_by("place"), above["path"][0].as_py()
        block = Block(nodes, levels)
        paths = [[{"left": a, "right": b} for a, b in block.path(i)] + rest for i in range(len(nodes))]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": nodes["name"] if roots else nodes["tree"],
                         "place": pa.array([0] * len(nodes), pa.int64()) if roots else nodes["place"],
                         "subroot": nodes["digest"] if roots else pa.repeat(above["subroot"][0], len(nodes)),
                         "path": pa.array(paths, kind)})

    groups = layer.groupBy(*_blocks(levels)).cogroup(paths.groupBy("tree", F.col("place").alias("block")))
    return stored(groups.applyInArrow(extend, f"tree string, place long, subroot string, path {_PATH}"), "manifest-paths")


def verify_rows(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The manifest of a dataset, with each row of a received copy checked against it.

    ``rows`` has doc_id, source, leaf (the digest of the original row, see
    ``row_digest``) and received (that of the copy's row; null if it is missing).
    Within a source, rows ascend by doc_id, then leaf; null comes first. Returns doc_id,
    leaf, subroot, root, proof_sha256 (of the leaf's siblings on all levels, left to
    right and upwards), folded_root (that of the dataset if only this row had come
    as received) and verified. A missing row has no folded root and is not verified.
    Rows that repeat are leaves of their own. No rows give no rows.
    """
    # A tree's name: null sorts before any source, and differs from all of them.
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    leaves = _numbered(rows.select(name.alias("tree"), "doc_id", F.col("leaf").alias("digest"), "received"), ["doc_id", "digest"])
    layers = _layers(leaves, levels)
    subroots = layers[-1].select(F.col("tree").alias("name"), F.lit("").alias("tree"), "digest")
    upper = _layers(_numbered(subroots, ["name"]), levels)
    root = upper[-1].select("digest").first()
    root = root[0] if root else None
    paths = upper[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.array().cast(_PATH).alias("path"))
    for layer in upper[-2:0:-1]:
        paths = _descend(layer, paths, levels)
    paths = _descend(upper[0], paths, levels, roots=True)
    for layer in layers[-2:0:-1]:
        paths = _descend(layer, paths, levels)

    def check(key: tuple, nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, rest = nodes.sort_by("place"), above["path"][0].as_py()
        block = Block(nodes, levels)
        states = [(hashlib.sha256(level["left"].encode()), level["right"].encode()) for level in rest]
        upwards = "".join(level["left"] + level["right"] for level in rest)
        proofs = [hashlib.sha256(("".join(a + b for a, b in block.path(i)) + upwards).encode()).hexdigest()
                  for i in range(len(nodes))]
        folded = [None if digest is None else fold_path(states, block.fold(i, digest))
                  for i, digest in enumerate(nodes["received"].to_pylist())]
        return pa.table({"doc_id": nodes["doc_id"], "leaf": nodes["digest"], "subroot": pa.repeat(above["subroot"][0], len(nodes)),
                         "proof_sha256": proofs, "folded_root": pa.array(folded, pa.string())})

    groups = leaves.groupBy(*_blocks(levels)).cogroup(paths.groupBy("tree", F.col("place").alias("block")))
    schema = rows.select("doc_id").schema.add("leaf", "string").add("subroot", "string")
    checked = groups.applyInArrow(check, schema.add("proof_sha256", "string").add("folded_root", "string"))
    return checked.select("doc_id", "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root",
                          F.coalesce(F.col("folded_root") == F.lit(root), F.lit(False)).alias("verified"))
