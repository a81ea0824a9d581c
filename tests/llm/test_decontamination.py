"""Benchmark overlap against a search that compares every window."""

import random
import re

from clickscope.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.llm.documents import documents, odd_rows, prose

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, span=10):
    out = {}
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(span, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(own) - size + 1):
                if size and tuple(own[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(item_id))
        out[doc_id] = (len(own), len(hit), len(found), sorted(found), bool(hit))
    return out


def cases():
    rng = random.Random(3)
    items = [(i, prose(rng, n)) for i, n in enumerate((30, 12, 10, 9, 4, 1, 50))]
    items += [(10, items[0][1]), (11, None), (12, ""), (13, "tok " * 25), (14, items[6][1] + " tail")]
    docs = odd_rows()
    for i in range(60):
        item = items[rng.choice([0, 1, 2, 3, 4, 6, 9])][1] or ""
        part = item.split()
        a = rng.randint(0, len(part))
        part = part[a:a + rng.randint(5, 40)]
        docs.append((200 + i, " ".join([prose(rng, rng.randint(0, 30)), *part, prose(rng, 5), *part[:11]]).replace("a", "A")))
    docs += [(300, "tok! " * 9), (301, "x " + "tok," * 10), (302, "tok " * 40), (303, items[5][1])]
    return docs, items


def test_overlap_equals_every_window(spark):
    docs, items = cases()
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in benchmark_overlap(documents(spark, docs), table).collect()}
    assert got == brute(docs, items)
    assert 20 < sum(r[-1] for r in got.values()) < len(got)


def test_drop_contaminated(spark):
    docs, items = cases()
    want = {i for i, r in brute(docs, items).items() if not r[-1]}
    table = spark.createDataFrame(items, "item_id long, text string")
    kept = drop_contaminated(documents(spark, docs), table)
    assert {r["doc_id"] for r in kept.collect()} == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlap(documents(spark, []), none).count() == 0
    assert not benchmark_overlap(documents(spark, [(1, "a b")]), none).first()["contaminated"]
