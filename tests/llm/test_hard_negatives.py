"""Hard negatives equal those of a plain search, and scores are exact."""

import random

import numpy as np
import pytest

from comanda.llm import hard_negatives as mined

SCHEMA = "vec_id long, embedding array<float>, label int, anchor boolean, rank string"


def plain_search(rows, positives=5, negatives=5):
    known = {}
    for vec_id, vector, label, anchor, _ in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not np.isfinite(x) for x in vector):
            continue
        row = label, [int(np.floor(256 * float(np.float32(x)))) for x in vector], bool(anchor)
        known[vec_id] = min(known.get(vec_id, row), row)
    out = set()
    for anchor_id, (label, vector, anchor) in known.items():
        if not anchor:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, (own, other, _) in known.items() if i != anchor_id)
        for high, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(s, i) for s, i, own in scored if own != label and 80 * -high <= 100 * -s <= 100 * -high]
            out |= {(anchor_id, positive, rank, i, -high, -s) for rank, (s, i) in enumerate(near[:negatives], 1)}
    return out


def test_equals_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(mined, "GROUP_BYTES", 400)
    draw = random.Random(3)
    rows = [(i, [draw.uniform(-0.2, 1) for _ in range(6)], draw.randrange(3), i % 10 == 0, "x") for i in range(90)]
    rows += [(100 + i, [0.5] * 6, i % 2, i == 0, None) for i in range(20)]  # one vector many times: ties
    rows += [rows[0], rows[5], (10, [0.1] * 6, 0, True, "x")]  # repeated rows and keys
    rows += [(200, None, 1, True, None), (201, [0.1, None], 1, True, None), (202, [float("nan")], 1, False, None),
             (203, [float("inf")] * 6, 1, True, None), (204, [0.3] * 6, None, True, None), (None, [0.3] * 6, 1, True, None),
             (205, [], 1, True, None), (206, [0.7, 0.9], 1, None, None)]
    found = mined.hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(set(found)) > 50
    assert {tuple(r) for r in found} == plain_search(rows)


def test_no_rows_give_none(spark):
    assert mined.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("width, largest", [(1, 3), (64, 300), (2_500, 40_000), (3, 40_000_000)])
def test_scores_are_exact(width, largest):
    numbers = np.random.default_rng(width)
    a, b = (numbers.integers(-largest, largest + 1, (n, width)) for n in (7, 9))
    a[0], b[0] = largest, -largest
    assert (mined.exact_scores(a, b) == a @ b.T).all()


def test_scores_that_do_not_fit_raise():
    with pytest.raises(ValueError):
        mined.exact_scores(np.array([[1 << 31]]), np.array([[1 << 31]]))
