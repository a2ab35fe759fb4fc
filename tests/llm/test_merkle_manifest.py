"""The manifest equals one built level by level, and finds every changed row."""

import hashlib

import pytest
from pyspark.sql import functions as F

from comanda.llm import merkle_manifest as manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """All levels of a tree."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, at):
    found = ""
    for nodes in levels[:-1]:
        begin = at - at % 3
        found += "".join(nodes[i] for i in range(begin, min(begin + 3, len(nodes))) if i != at)
        at //= 3
    return found


def expected(rows):
    """(doc_id, leaf, subroot, root, proof) of every row."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for s in sources}
    levels = {s: climb([r[2] for r in trees[s]]) for s in sources}
    upper = climb([levels[s][-1][0] for s in sources])
    return sorted((str(r[0]), r[2], levels[s][-1][0], upper[-1][0], digest(siblings(levels[s], i) + siblings(upper, k)))
                  for k, s in enumerate(sources) for i, r in enumerate(trees[s]))


@pytest.mark.parametrize("levels", [1, 7])
def test_equals_a_tree_built_level_by_level(spark, levels):
    rows = [(i, source, digest(str(i), source or "null")) for source, count in
            [(None, 1), ("", 3), ("-", 4), ("é", 2), ("hot", 29)] for i in range(count)]
    rows += [(None, "hot", digest("none")), (5, "hot", digest("5", "hot")), (5, "hot", digest("other"))]
    frame = spark.createDataFrame([(*r, r[2], "x") for r in rows], "doc_id long, source string, leaf string, received string, root string")
    found = manifest.verify_rows(frame, levels).collect()
    assert sorted((str(r[0]), *r[1:5]) for r in found) == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_changed_and_missing_rows_are_found(spark):
    rows = [(i, "a" if i % 3 else "b", digest(str(i)), None if i == 4 else digest(str(i), "x" * (i == 7))) for i in range(40)]
    found = {r.doc_id: r for r in manifest.verify_rows(spark.createDataFrame(rows, "doc_id long, source string, leaf string, received string")).collect()}
    assert {i for i, r in found.items() if not r.verified} == {4, 7}
    assert found[4].folded_root is None
    changed = [(*r[:2], r[3] if i == 7 else r[2]) for i, r in enumerate(rows)]
    assert found[7].folded_root == expected(changed)[0][3]


def test_digest_of_a_row(spark):
    row = spark.createDataFrame([(5, None, "é\n", "")], "a long, b string, c string, d string")
    assert row.select(manifest.row_digest(*map(F.col, "abcd"))).first()[0] == digest("1:5", "-", "3:é\n", "0:")


def test_no_rows(spark):
    assert manifest.verify_rows(spark.createDataFrame([], "doc_id long, source string, leaf string, received string")).count() == 0
