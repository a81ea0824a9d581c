"""Collocations against a count of all phrases in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from clickscope.llm.collocations import phrase_collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, a long, copies string, print long"


def expected(rows, longest, least_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = {}
    for lang, f in counts.items():
        found = []
        candidates = [p for p, a in f.items() if a >= least_count and len(p) >= 2]
        for p in candidates:
            if any(len(q) > len(p) and 100 * f[q] >= 50 * f[p] and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q in candidates):
                continue
            cuts = [(10**6 * f[p]**2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out[lang, rank] = (phrase.decode(), -a, l, r, totals[lang], -score)
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["new", "York", "city", "of", "the", "é", "É", "a-b", "\x1cx", "zu"]
    weights = [8, 7, 6, 9, 9, 1, 1, 2, 1, 1]
    rows = []
    for i in range(250):
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for w in rng.choices(words, weights, k=rng.randint(0, 30)))
        rows.append((i, text, rng.choice(["en", "en", "en", "de", None])))
    rows += [(300, None, "en"), (301, "", "fr"), (302, "New york CITY " * 5000, "en"), (303, "...", "de")]
    # a repeated row, two texts under one id and a missing id
    return rows + [(304, "new york city", "en")] * 2 + [(304, "of the zu", "en"), (None, "the zu", "de"), (None, "zu é", "de")]


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_against_plain_counts(spark, rows, longest):
    docs = spark.createDataFrame([(*r, "x", 1, "y", 2) for r in rows], SCHEMA)
    found = phrase_collocations(docs, longest=longest, least_count=5, top=40).collect()
    assert {(r["lang"], r["rank"]): tuple(r)[2:] for r in found} == expected(rows, longest, 5, 40)


@pytest.mark.parametrize("bits", [4, 9])
def test_phrases_that_share_a_fingerprint(spark, rows, bits):
    docs = spark.createDataFrame([(*r, "x", 1, "y", 2) for r in rows], SCHEMA)
    found = phrase_collocations(docs, longest=3, least_count=5, top=40, bits=bits).collect()
    assert {(r["lang"], r["rank"]): tuple(r)[2:] for r in found} == expected(rows, 3, 5, 40)


def test_empty_table(spark):
    assert phrase_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
