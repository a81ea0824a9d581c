"""Repair of conversations against a plain search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from clickscope.llm.turn_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, nth string, fault long"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def expected(turns):
    """Faults and the cheapest repair, found by always extending the cheapest edits so far."""
    turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    turns.sort(key=lambda t: (t[0] is not None, t))
    numbers = [t for t, _, _ in turns if t is not None]
    seen, faults = set(), []
    for _, role, text in turns:
        ink = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not ink else "duplicate" if (role, text) in seen else "" if ink[-1] in ".!?" else "truncated")
        seen.add((role, text))
    todo, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(todo)
        if i == len(turns) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in NEXT[last]:
            if role != "s":
                heapq.heappush(todo, (cost + 2, audit + "I", i, role, (*out, f"{NAMES[role]}:")))
        if i < len(turns):
            heapq.heappush(todo, (cost + 3, audit + "D", i + 1, last, out))
            if faults[i] in ("", "truncated"):
                _, own, text = turns[i]
                for role in NEXT[last]:
                    more = cost + (faults[i] == "truncated")
                    if own[:1] == role:
                        heapq.heappush(todo, (more, audit + "K", i + 1, role, (*out, f"{own}:{text}")))
                    elif role != "s":
                        heapq.heappush(todo, (more + 2, audit + "R", i + 1, role, (*out, f"{NAMES[role]}:{text}")))
    initials = "".join(line[0] for line in out)
    assert re.fullmatch("(s?(ua)+)?", initials)
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def conversation(rng, length):
    turns = []
    for t in range(length):
        role = rng.choice(["user", "assistant"] * 3 + ["system", "tool", None, ""]) if rng.random() < .4 else ["user", "assistant"][t % 2]
        text = rng.choice(["Yes.", "No!", "so it is", "", None, " \n", f"What is {t}?", f"It is {t}. \t", f"cut {t}", "é. "])
        turns.append((rng.choice([t, t, t, 2 * t, None]), role, text))
    return turns


@pytest.mark.parametrize("block", [3, 64])
def test_against_a_plain_search(spark, block):
    rng = random.Random(block)
    talks = {i: conversation(rng, rng.randint(1, 9)) for i in range(300)}
    talks[1000] = conversation(rng, 200)
    talks[1001] = [(0, "user", "Same.")] * 4
    rows = [(i, *turn, "x", 1) for i, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA), block=block).collect()
    assert {r["conv_id"]: tuple(r)[1:] for r in found} == {i: expected(turns) for i, turns in talks.items()}


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hello.", "x", 1)], SCHEMA)
    named = spark.createDataFrame([(1, "x"), (2, "x"), (2, "x"), (None, "x")], "conv_id long, text string")
    found = {r["conv_id"]: r for r in repair_conversations(turns, named).collect()}
    assert len(found) == 3 and found[1]["audit"] == "KI"
    assert tuple(found[2]) == (2, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repair_conversations(turns.limit(0)).count() == 0
