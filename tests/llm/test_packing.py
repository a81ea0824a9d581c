"""Packing: every token once, full sequences, ids of the public tokenizer."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickscope.llm.packing import Rooms, first_fit_decreasing, pack_documents, sequence_lengths
from tests.llm.documents import documents, odd_rows


def test_rooms_give_the_first_place_that_fits():
    rooms = Rooms([5, 9, 7])
    assert [rooms.take(n) for n in (6, 6, 5, 4, 4)] == [(1, 6), (2, 6), (0, 5), (1, 3), (2, 1)]


def test_first_fit_decreasing_against_a_plain_search():
    rng = random.Random(2)
    for _ in range(50):
        sizes = [rng.choice([1, 5, 40, 100, 250]) + rng.randrange(9) for _ in range(rng.randint(1, 40))]
        room = sequence_lengths(sum(sizes), 128)
        assert all(n == 128 or n & n - 1 == 0 for n in room) and sum(room) == sum(sizes)
        expected = []
        for doc in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            left = sizes[doc]
            while left:
                fits = [i for i, r in enumerate(room) if r >= left] or [room.index(max(room))]
                take = min(left, room[fits[0]])
                expected.append((doc, sizes[doc] - left, take, fits[0]))
                room[fits[0]] -= take
                left -= take
        assert [p[:4] for p in first_fit_decreasing(sizes, 128)[0]] == expected


@pytest.mark.parametrize("group_docs", [10, 1000])
def test_pieces_hold_every_token_once(spark, group_docs):
    rows = odd_rows() + [(200, "<|endoftext|> and </s>"), (None, "no id"), (201, "x" * 5000)]
    docs = documents(spark, rows)
    found = [r.asDict() for r in pack_documents(docs, group_docs=group_docs, longest=256).collect()]
    again = pack_documents(docs.repartition(5), group_docs=group_docs, longest=256).collect()
    assert sorted(map(str, found)) == sorted(str(r.asDict()) for r in again)

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    ids = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in rows]
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        own = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(own) == r["length"] > 0
        by_doc[r["doc_id"]].append((r["start"], own, r["doc_tokens"]))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc in {i for i, _ in rows} - {90}:  # 90 stands for two equal rows
        pieces = sorted(by_doc[doc])
        assert [(doc, [t for _, own, _ in pieces for t in own])] == [x for x in ids if x[0] == doc]
        assert {n for _, _, n in pieces} == {sum(len(own) for _, own, _ in pieces)}
    assert sum(len(own) for _, own, _ in by_doc[90]) == 2 * len(next(t for i, t in ids if i == 90))
    for places in by_sequence.values():
        filled = 0
        for offset, length in sorted(places):
            assert offset == filled
            filled += length
        assert filled == 256 or filled & filled - 1 == 0


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).count() == 0
