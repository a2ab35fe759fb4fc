"""Fingerprints stay close under edits and tell other texts apart."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from comanda.llm import fingerprints as module
from comanda.llm.fingerprints import as_hex, banded_matches, compare_with_edits, fingerprints, likeness, near_prints

SCHEMA = "doc_id long, text string, tie string, range int"


def test_likeness_falls_with_the_edits():
    draw = random.Random(1)
    means = []
    for edits in (0, 3, 30, 300):
        texts = ["".join(draw.choices("abcdefgh ", k=1500)) for _ in range(20)]
        changed = []
        for text in texts:
            signs = list(text)
            for _ in range(edits):
                place = draw.randrange(len(signs))
                signs[place:place + draw.randint(0, 1)] = draw.choice(["", "x", "yz"])
            changed.append("".join(signs))
        means.append(float(likeness(fingerprints(texts), fingerprints(changed)).mean()))
    assert means[0] == 1.0 and means == sorted(means, reverse=True)
    assert means[1] > 0.8 and means[3] < 0.5


def test_an_insertion_near_the_start_of_a_long_text():
    draw = random.Random(4)
    texts = ["".join(draw.choices("abcdefgh ", k=20_000)) for _ in range(10)]
    changed = [t[:100] + "".join(draw.choices("abcdefgh ", k=50)) + t[100:] for t in texts]
    assert likeness(fingerprints(texts), fingerprints(changed)).min() > 0.8


def test_other_texts_are_unlike():
    draw = random.Random(2)
    prints = fingerprints(["".join(draw.choices("abcdefgh ", k=2000)) for _ in range(40)])
    assert likeness(prints[::2], prints[1::2]).max() < 0.5


def test_edited_texts(spark):
    rows = [(9, "last text, with é😀 signs"), (4, None), (1, "a" * 5000), (3, "short"), (2, "bcd"), (8, "short")]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in rows], SCHEMA)
    got = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    ordered = sorted((i, t or "") for i, t in rows)
    for place, (i, text) in enumerate(ordered):
        after = ordered[(place + 1) % len(ordered)][1]
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        row = got[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, new, following = (np.unpackbits(np.frombuffer(bytes.fromhex(x), np.uint8)).astype(bool)
                               for x in (row.fingerprint, row.edited_fingerprint, got[ordered[(place + 1) % len(ordered)][0]].fingerprint))
        assert row.near_edited == likeness(own, new) and row.near_next == likeness(own, following)
    assert got[3].fingerprint == got[8].fingerprint


def test_repeated_and_missing_ids(spark):
    rows = [(1, "one"), (1, "one"), (1, "two"), (None, "three"), (None, None)]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in rows], SCHEMA)
    assert sorted(r.n_chars for r in compare_with_edits(docs).collect()) == [0, 3, 3, 3, 5]
    assert compare_with_edits(docs.limit(0)).count() == 0
    assert [r.n_chars for r in compare_with_edits(docs.where("text = 'three'")).collect()] == [5]


def test_bands_lead_to_near_copies(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choices("abcdefgh ", k=3000)) for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t[:1500] + "!" + t[1500:]) for i, t in enumerate(texts)]
    prints = compare_with_edits(spark.createDataFrame([(i, t, "", 0) for i, t in rows], SCHEMA))
    bits = fingerprints([t for _, t in rows])
    near = {(100 + i, i) for i in range(30) if likeness(bits[30 + i], bits[i]) >= 0.8}
    pairs = {(r.doc_id, r.match_id) for r in banded_matches(prints).collect()}
    assert pairs <= near and len(pairs) >= 0.9 * len(near) > 0


@pytest.mark.parametrize("block", [4096, 7])
def test_all_partners_in_a_band_are_compared(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    draw = np.random.default_rng(6)
    bits = draw.random((60, 256)) < 0.5
    # All agree in the first band, and the later half are near copies of the earlier half.
    bits[:, :16] = bits[0, :16]
    bits[30:] = bits[:30]
    bits[30:, 40:50] ^= True
    bits[59] = bits[58]
    prints = spark.createDataFrame(list(enumerate(as_hex(bits))), "doc_id long, fingerprint string")
    near = likeness(bits[:, None], bits[None]) >= 0.8
    got = {r.doc_id: (r.first_near, r.n_near) for r in prints.join(near_prints(prints), "fingerprint").collect()}
    assert got == {i: (int(near[i].argmax()), int(near[i].sum()) - 1) for i in range(60)}
    assert {(r.doc_id, r.match_id) for r in banded_matches(prints).collect()} == {
        (i, int(near[i].argmax())) for i in range(60) if near[i].argmax() < i}
