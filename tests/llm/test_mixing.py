"""Mixing: targets by hand, near targets, whole blocks and equal reruns."""

import random
from collections import Counter, defaultdict

import pytest

from clickscope.llm.mixing import mix_sources, mix_texts, source_targets
from tests.llm.documents import documents, prose


def test_targets():
    assert source_targets([60, 60, 60], [1, 2, 3]) == [30, 60, 90]
    # the third source stops at 3 * 10, the rest is shared 1 : 2
    assert source_targets([90, 80, 10], [1, 2, 3]) == [50, 100, 30]
    assert source_targets([0, 10], [1, 2]) == [0, 10]
    assert source_targets([], []) == []


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sources = ["a", "b", "ä", None, "hot", "hot", "hot"]
    rows = [(i, prose(rng, rng.randint(0, 200)), rng.choice(sources)) for i in range(600)]
    return rows + [(700, None, "a"), (701, "", "only empty"), (702, prose(rng, 9000), "b"), (703, "few words here", "tiny"),
                   (704, "same row", "a"), (704, "same row", "a")]


def test_mix(spark, rows):
    docs = documents(spark, rows)
    found, slots, pieces = mix_sources(docs, shard_slots=100)
    got = found.collect()
    assert Counter((r["doc_id"], r["size"], r["source"]) for r in got) == Counter(
        (i, len((t or "").split()), s) for i, t, s in rows)
    taken, target, size = defaultdict(int), {}, {}
    for r in got:
        assert r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]], size[r["source"]] = r["target"], r["source_size"]
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    # every shard is full, and every block is filled by pieces of its source
    shards = Counter(r["shard"] for r in slots.collect())
    assert all(n == 100 for s, n in shards.items() if s != max(shards))
    filled = defaultdict(int)
    for r in pieces.collect():
        filled[r["source_no"], r["block"]] += r["words"]
    assert max(filled.values()) == 64
    assert {(r["source_no"], r["block"]) for r in slots.collect()} <= set(filled)
    again, _, _ = mix_sources(docs.repartition(7), shard_slots=100)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, got))


def test_texts_of_the_mix(spark, rows):
    docs = documents(spark, rows)
    taken = Counter()
    for r in mix_sources(docs, shard_slots=100)[0].collect():
        taken[r["doc_id"]] += r["taken"]
    mixed = mix_texts(docs, shard_slots=100)
    assert mixed.columns == [*docs.columns, "shard", "slot", "offset", "words"]
    texts, given, filled = {r[0]: r[1] for r in rows}, Counter(), defaultdict(list)
    for r in mixed.collect():
        assert r["text"] in texts[r["doc_id"]] and len(r["text"].split()) == r["words"]
        given[r["doc_id"]] += r["words"]
        filled[r["shard"], r["slot"]].append((r["offset"], r["words"], r["source"]))
    assert given == +taken
    # the stretches of a slot follow each other without gaps and are of one source
    for stretches in filled.values():
        stretches.sort(key=lambda s: s[0])
        assert [s[0] for s in stretches] == [sum(s[1] for s in stretches[:i]) for i in range(len(stretches))]
        assert len({s[2] for s in stretches}) == 1


@pytest.mark.parametrize("size", [10, 100, 128])
def test_small_sources_reach_their_targets(spark, size):
    rows = [(i, "one two three four five " * (size // 5) + "six " * (size % 5), source) for i, source in enumerate("abc")]
    found, slots, pieces = mix_sources(documents(spark, rows))
    assert {r["source"]: r["taken"] for r in found.collect()} == {"a": size // 2, "b": size, "c": 3 * size // 2}
    # the mix itself holds as many words
    words = pieces.withColumnRenamed("words", "n").join(slots, ["source_no", "block"]).selectExpr(
        "sum(greatest(0, least(n, words - offset)))").first()[0]
    assert words == 3 * size


def test_empty_table(spark):
    assert all(df.count() == 0 for df in (*mix_sources(documents(spark, [])), mix_texts(documents(spark, []))))
