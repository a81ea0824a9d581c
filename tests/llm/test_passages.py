"""Shared passages that the test plants, exact and changed, among unrelated texts."""

import random

import numpy as np
import pytest

from clickscope.llm.passages import compact_windows, near_duplicate_passages, passage_classes, rarest
from clickscope.llm.queries import shared_passages
from tests.llm.documents import documents, prose


def test_windows_group_all_passages_by_their_least_shingle():
    hashes = np.random.default_rng(1).permutation(300)
    places = set(compact_windows(hashes, 20))
    assert {i + int(hashes[i:i + n].argmin()) for n in (20, 33, 90) for i in range(300 - n + 1)} <= places


def test_long_texts_of_few_shingles_have_the_windows_of_the_first_least_places():
    hashes = np.random.default_rng(2).integers(0, 3, 5_000)
    hashes[1_000:4_000] = 0
    expected, todo = [], [(0, 5_000)]
    while todo:
        first, last = todo.pop()
        if last - first >= 20:
            at = first + int(hashes[first:last].argmin())
            expected.append(at)
            todo += (first, at), (at + 1, last)
    assert sorted(compact_windows(hashes, 20)) == sorted(expected)
    assert len(compact_windows(np.zeros(1_000_000, np.uint64), 20)) == 999_981


def test_planted_passages(spark):
    rng = random.Random(2)
    passages = [prose(rng, 60) for _ in range(3)]
    rows, holders = [], {0: set(), 1: set(), 2: set()}
    for i in range(90):
        words = [prose(rng, rng.randint(0, 80)), prose(rng, rng.randint(0, 80))]
        if i % 3 == 0:
            which = i // 3 % 3
            own = passages[which].split()
            if i % 2:
                own[rng.choice([2, 57])] = "changed"
            words.insert(1, " ".join(own))
            holders[which].add(i)
        rows.append((i, " ".join(words)))
    rows += [(100, None), (101, ""), (102, passages[0][:100]), (103, "same " * 5_000), (3, rows[3][1])]
    links = [(r["doc_id"], r["other_id"]) for r in near_duplicate_passages(documents(spark, rows)).collect()]
    group = {i: i for i in range(104)}
    for a, b in sorted(links, key=lambda x: x[1]) * 4:
        group[a] = group[b] = min(group[a], group[b])
    for own in holders.values():
        assert {group[i] for i in own} == {min(own)}
    held = set().union(*holders.values())
    assert all(a in held and b in held for a, b in links)
    assert len(links) < 3 * 10 * 9 / 2
    assert near_duplicate_passages(documents(spark, [])).count() == 0


@pytest.mark.parametrize("crowd", [5, 50, 1_000])
def test_passages_around_a_phrase_that_many_texts_hold(spark, crowd):
    rng = random.Random(7)
    phrase = prose(rng, 40)
    rows = [(i, " ".join([prose(rng, 60), phrase, prose(rng, 60)])) for i in range(300)]
    pairs = set()
    for i in range(300, 340, 2):
        passage = " ".join([prose(rng, 6), phrase, prose(rng, 6)])
        rows += [(j, " ".join([prose(rng, 60), passage, prose(rng, 60)])) for j in (i, i + 1)]
        pairs.add((i + 1, i))
    found = near_duplicate_passages(documents(spark, rows), crowd=crowd)
    assert {(r["doc_id"], r["other_id"]) for r in found.collect()} == pairs


def test_rarest_of_each_run():
    ranks = np.random.default_rng(3).integers(0, 40, (50, 19)).astype(np.uint64)
    expected = np.zeros(ranks.shape, bool)
    for row, marks in zip(ranks, expected):
        for i in range(10):
            run = row[i:i + 10]
            if run.all():
                marks[i:i + 10] |= np.isin(run, np.unique(run)[:3])
    assert (rarest(ranks, 10, 3) == expected).all()


def test_every_two_holders_of_a_passage_are_in_one_class(spark, tmp_path):
    rng = random.Random(11)
    passages = [prose(rng, 70).split() for _ in range(2)]
    rows, expected = [(100, None), (101, "")], {100: (100, 1), 101: (101, 1)}
    for i in range(36):
        own = list(passages[i % 3]) if i % 3 < 2 else prose(rng, 70).split()
        own[i] = f"changed{i}"
        rows.append((i, " ".join([prose(rng, 60), *own, prose(rng, 60)])))
        expected[i] = (i % 3, 12) if i % 3 < 2 else (i, 1)
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = shared_passages(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["class_id"], r["class_size"]) for r in found} == expected


def test_classes_reach_through_documents_that_hold_two_passages(spark):
    rng = random.Random(12)
    one, two = prose(rng, 60), prose(rng, 60)
    rows = [(5, one), (6, f"{one} {prose(rng, 40)} {two}"), (7, two), (8, prose(rng, 60))]
    found = {r["doc_id"]: r["class_id"] for r in passage_classes(documents(spark, rows)).collect()}
    assert found == {5: 5, 6: 5, 7: 5, 8: 8}
