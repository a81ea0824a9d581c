"""Exact copies, near copies and connected components against brute-force versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from clickscope.llm import simhash
from clickscope.llm.exact_dedup import drop_duplicates, duplicate_groups
from clickscope.operators.components import connected_components
from tests.llm.documents import documents, odd_rows


def test_exact_groups(spark):
    rows = odd_rows()
    norm = lambda t: re.sub(r"[\x20\x09-\x0d]+", " ", t or "")
    groups = defaultdict(list)
    for i, t in rows:
        groups[norm(t)].append(i)
    want = Counter(
        (i, min(groups[norm(t)]), len(groups[norm(t)]), i == min(groups[norm(t)]),
         hashlib.sha256(norm(t).encode()).hexdigest()) for i, t in rows)
    for frequent in (1, 1000):  # the result does not depend on what counts as frequent
        got = duplicate_groups(documents(spark, rows), frequent=frequent, counters=max(frequent, 10))
        assert Counter(map(tuple, got.collect())) == want


def test_drop_duplicates_keeps_columns_and_rows_without_id(spark):
    docs = documents(spark, [(1, "a b"), (2, "a  b"), (None, "a b"), (3, "c")])
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, None, 3}


def brute_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(fps):
    label = {i: i for i in fps}
    moved = True
    while moved:
        moved = False
        for a in fps:
            for b in fps:
                if (fps[a] ^ fps[b]).bit_count() <= 3 and label[b] < label[a]:
                    label[a], moved = label[b], True
    return label


def test_near_duplicates(spark):
    rows = odd_rows()
    fps = {i: brute_fingerprint(t) for i, t in rows}
    label = brute_components(fps)
    got = simhash.near_duplicate_components(documents(spark, rows)).collect()
    assert Counter(map(tuple, got)) == Counter((i, f"{fps[i]:016x}", label[i]) for i, _ in rows)
    assert len(set(label.values())) < len(label) - 10


@pytest.mark.parametrize("limit", [2, 50_000])
@pytest.mark.parametrize("max_bits", [1, 3, 4])
def test_links_join_all_close_fingerprints(spark, limit, max_bits):
    rng = random.Random(max_bits)
    fps = {rng.getrandbits(64) for _ in range(40)}
    for fp in list(fps)[:10]:
        for _ in range(8):
            fp ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, max_bits + 1)))
            fps.add(fp)
    signed = sorted(f - (1 << 64) if f >> 63 else f for f in fps)
    near = {a: [b for b in signed if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits] for a in signed}
    want = {}
    for a in signed:
        reach, todo = {a}, [a]
        while todo:
            new = set(near[todo.pop()]) - reach
            reach |= new
            todo += new
        want[a] = min(reach)
    links = simhash.close_links(spark.createDataFrame([(f,) for f in signed], "fp long"), max_bits, limit)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {a: got.get(a, a) for a in signed} == want


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(200, 300)] + [(7, 7), (None, 3), (900, 901)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(101)} | {i: 200 for i in [*range(200, 300), 500]} | {900: 900, 901: 900}


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert duplicate_groups(docs).count() == simhash.near_duplicate_components(docs).count() == 0
