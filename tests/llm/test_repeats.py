"""Repeated bytes against a count of every string of the minimum length."""

import random
from collections import Counter

import numpy as np
import pytest

from clickscope.llm.repeats import anchors, cut_repeats, intervals, repeated_stretches
from tests.llm.documents import documents, odd_rows, prose


def brute(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    counts = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    out = {}
    for doc, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        out[doc] = (len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g))
    return out


def cases():
    rng = random.Random(8)
    line, passage = prose(rng, 9), prose(rng, 60)
    rows = [r for r in odd_rows() if len(r[1] or "") < 20_000]
    for i in range(60):
        parts = [prose(rng, rng.randint(0, 40)) for _ in range(4)]
        parts.insert(rng.randint(0, 4), rng.choice([line, passage, passage[rng.randint(0, 90):]]))
        rows.append((200 + i, " ".join(parts)))
    rows += [(300, "a" * 700), (301, "ab" * 80), (302, "\0" * 90 + "x"), (303, "y" + "\0" * 95), (304, "é" * 100)]
    return rows


@pytest.mark.parametrize("length,crowd", [(40, 3), (97, 20_000)])
def test_every_repeated_byte_is_found(spark, length, crowd):
    rows = cases()
    covered = {}
    for r in repeated_stretches(documents(spark, rows), length=length, crowd=crowd).collect():
        covered.setdefault(r["doc"], set()).update(range(r["first"], r["last"]))
    for doc, (size, removed, _, _) in brute(rows, length).items():
        assert len([i for i in covered.get(doc, ()) if i < size]) == removed, doc


def test_cut(spark):
    rows = cases()
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in cut_repeats(documents(spark, rows), length=60).collect()}
    want = brute(rows, 60)
    assert not [i for i in want if got[i] != want[i]] and len(got) == len(want)
    assert cut_repeats(documents(spark, [])).count() == 0


def test_long_texts_have_the_anchors_of_their_parts():
    text = prose(random.Random(1), 120_000).encode()
    places, hashes = anchors(text, 200)
    gaps = np.diff(places)
    assert gaps.min() > 0 and gaps.max() <= 135
    part, part_hashes = anchors(text[500_000:700_000], 200)
    inside = (places >= 500_000 + 200) & (places < 700_000 - 400)
    assert set(places[inside] - 500_000) <= set(part) and set(hashes[inside]) <= set(part_hashes)


def test_intervals():
    # prefixes shared by neighbours of: a, ab, abc, b
    assert sorted(intervals(np.array([1, 2, 0]))) == [(1, 0, 2), (2, 1, 2)]
