"""Repair the turn structure of damaged conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user's and an
assistant's turn, or it is empty. A conversation is aligned with this alternating string of
roles at each length that it could take. One table of edit costs serves all lengths, since
the strings share their ends, and only a band of it is filled: cells that need more edits
than the best repair known so far can't lie on a cheaper one. The edits of the cheapest
alignments are traced back and compared, so that the outcome is unique.

Long conversations are aligned in blocks of turns, each from every role that the blocks
before it can have ended with, so the memory needed does not grow with the texts.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KEEP, _REROLE, _DELETE, _INSERT, _TRUNCATED = 0, 2, 3, 2, 1
_ROLES = {"s": "system", "u": "user", "a": "assistant"}
# A turn that must go, whatever its role. Truncated turns have upper-case initials, other roles "o".
_MUST_GO = "x"
# No state of the repair can fall behind the best one by more and still win.
_CATCH_UP = 2 * _INSERT + 1


def _keep_cost(turn: str, role: str) -> int:
    return (_KEEP if turn.lower() == role else _REROLE) + (_TRUNCATED if turn.isupper() else 0)


def _simple_repair(turns: str) -> int:
    """Cost of one repair that always works: rerole what does not alternate, pad at both ends."""
    kept = [t for t in turns if t != _MUST_GO]
    cost = sum(_keep_cost(t, "ua"[i % 2]) for i, t in enumerate(kept))
    return cost + _DELETE * (len(turns) - len(kept)) + 3 * _INSERT


def _costs(turns: str, end: str, most: int) -> list[dict[int, int]]:
    """``costs[i][k]``: aligning the turns from ``i`` on with the last ``k`` roles of a string ending in ``end``."""
    n = len(turns)
    role = {0: end, 1: "ua"[end == "u"]}
    costs: list[dict[int, int]] = [{} for _ in range(n + 1)]
    for i in range(n, -1, -1):
        left, row, below = n - i, costs[i], costs[i + 1] if i < n else {}
        for k in range(max(0, left - most // _DELETE), left + most // _INSERT + 1):
            ways = [0] if i == n and k == 0 else []
            if k in below:
                ways.append(_DELETE + below[k])
            if k - 1 in row:
                ways.append(_INSERT + row[k - 1])
            if k - 1 in below and turns[i] != _MUST_GO:
                ways.append(_keep_cost(turns[i], role[(k - 1) % 2]) + below[k - 1])
            if ways and min(ways) <= most:
                row[k] = min(ways)
    return costs


def _trace(turns: str, costs: list[dict[int, int]], end: str, i: int, k: int) -> str:
    """The first in ASCII order of the cheapest edits from a cell of the table on."""
    role, edits = {0: end, 1: "ua"[end == "u"]}, []
    while i < len(turns) or k:
        cost = costs[i][k]
        below = costs[i + 1] if i < len(turns) else {}
        if below.get(k, cost) + _DELETE == cost:
            edits.append("D")
            i += 1
        elif k and costs[i].get(k - 1, cost) + _INSERT == cost:
            edits.append("I")
            k -= 1
        else:
            edits.append("K" if turns[i].lower() == role[(k - 1) % 2] else "R")
            i, k = i + 1, k - 1
    return "".join(edits)


@functools.lru_cache(maxsize=1 << 16)
def align(turns: str, begun: str, end: str) -> tuple[int, str] | None:
    """Cheapest edits, as ``cost, audit``, that lead from one state of the grammar to another.

    A state is the role put out last, or empty at the start.
    """
    # Where the alternating part starts: after its turns and edits so far. A system turn is kept only at the very start.
    starts = [(0, "", 0, begun)]
    if not begun:
        starts += [(_DELETE * i + _keep_cost(t, "s"), "D" * i + "K", i + 1, "s")
                   for i, t in enumerate(turns) if t.lower() == "s"]
    if end in ("", "s"):
        ways = [(cost + _DELETE * (len(turns) - i), audit + "D" * (len(turns) - i))
                for cost, audit, i, last in starts if last == end]
        return min(ways, default=None)
    most = _simple_repair(turns)
    costs = _costs(turns, end, most)
    found = []
    for cost, audit, i, last in starts:
        following = "a" if last == "u" else "u"
        for k, rest in costs[i].items():
            if (k == 0 and last == end) or (k > 0 and (end == following) == (k % 2 == 1)):
                found.append((cost + rest, audit, i, k))
    least = min(found)[0]
    return least, min(audit + _trace(turns, costs, end, i, k) for cost, audit, i, k in found if cost == least)


class _Repair:
    """The repair of one conversation, fed turn by turn."""

    def __init__(self, block: int):
        self.block, self.turns, self.held = block, "", []
        # by the role put out last: cost, audit and digest of the repaired turns
        self.states = {"": (0, "", hashlib.sha256())}

    def add(self, code: str, role: str, text: str) -> None:
        if len(self.turns) == self.block:
            self._advance(("", "s", "u", "a"))
        self.turns += code
        self.held.append((role, text))

    def _advance(self, ends: tuple[str, ...]) -> None:
        reached = {}
        for end in ends:
            ways = [(cost + way[0], audit + way[1], len(audit), begun)
                    for begun, (cost, audit, _) in self.states.items() if (way := align(self.turns, begun, end))]
            if ways:
                reached[end] = min(ways)
        least = min(cost for cost, *_ in reached.values())
        self.states = {
            end: (cost, audit, self._digest(begun, audit[old:]))
            for end, (cost, audit, old, begun) in reached.items() if cost <= least + _CATCH_UP}
        self.turns, self.held = "", []

    def _digest(self, last: str, edits: str):
        digest, turns = self.states[last][2].copy(), iter(self.held)
        for edit in edits:
            role, text = next(turns) if edit != "I" else ("", "")
            if edit == "D":
                continue
            following = "a" if last == "u" else "u"
            if edit != "K":
                role = _ROLES[following]
            digest.update(("\n" if last else "").encode() + f"{role}:{text}".encode())
            last = role[0]
        return digest

    def result(self) -> tuple[int, str, str]:
        self._advance(("", "a"))
        cost, audit, digest = min(self.states.values(), key=lambda state: state[:2])
        return cost, audit, digest.hexdigest()


class _Conversation:
    """Counts faults and feeds the repair, turn by turn."""

    def __init__(self, conv, block: int):
        self.conv, self.repair, self.faults = conv, _Repair(block), {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.turn = self.role = None
        self.distinct = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.distinct = turn, self.distinct + 1
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role
        code = role[:1] if role[:1] in _ROLES else "o"
        if fault:
            self.faults[fault] += 1
            code = code.upper() if fault == "truncated" else _MUST_GO
        self.repair.add(code, role, text)

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.distinct if self.distinct else 0
        return self.conv, gaps, *self.faults.values(), self.illegal, *self.repair.result()


_FIGURES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_DIGESTS = ["audit", "repaired_sha256"]


def _repair_all(block: int):
    """Arrow task over ``conv, turn, role, text, fault`` in the order of turns; a null role only names a conversation."""

    def table(talks: list[_Conversation], kind: pa.DataType) -> pa.RecordBatch:
        types = [kind, *[pa.int64()] * len(_FIGURES), *[pa.string()] * len(_DIGESTS)]
        columns = zip(*(talk.row() for talk in talks))
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["conv_id", *_FIGURES, *_DIGESTS])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        talk = kind = None
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for conv, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns)):
                if talk is None or conv != talk.conv:
                    if talk is not None:
                        done.append(talk)
                    talk = _Conversation(conv, block)
                if role is not None:
                    talk.add(turn, role, text, fault)
            if done:
                yield table(done, kind)
        if talk is not None:
            yield table([talk], kind)

    return rows


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, block: int = 64) -> DataFrame:
    """One row per conversation: ``conv_id``, its faults, and its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``; a null role or text counts as one space.
    Turns run by number, null first, then by role and text. A turn's first fault counts:
    ``blank`` (white space only), ``duplicate`` (role and text came before) or ``truncated``
    (no ``.``, ``!`` or ``?`` at the end). ``gaps`` counts missing turn numbers and
    ``illegal`` neighbours whose roles can't follow each other.

    ``audit`` has a letter per edit: K keeps a turn (free), R gives it the role user or
    assistant (2), D deletes it (3, and all that is left to do with blank and duplicate
    turns), I inserts an empty turn of a user or an assistant (2). A truncated turn that
    stays costs 1 more. Of equally cheap repairs the first audit in ASCII order is taken.
    ``repaired_sha256`` covers the repaired turns as ``role:text``, joined by newlines.

    ``conversations`` may name further conversations (``conv_id``) that have no turns left;
    they need no repair. Repeated rows are duplicates. Rows with a null ``conv_id`` form one
    conversation. Each conversation
    streams through one task, ``block`` turns at a time.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), space).alias("role"),
        F.coalesce(F.col("text").cast("string"), space).alias("text"))
    if conversations is not None:
        rows = rows.unionByName(
            conversations.select(F.col("conv_id").alias("conv")).distinct(), allowMissingColumns=True)
    # Repeats are found within the partitioning that the repair needs anyway.
    same = Window.partitionBy("conv", "role", F.md5("text")).orderBy("turn")
    fault = (
        F.when(F.col("role").isNull(), F.lit(None))
        .when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("nth") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    columns = [f"conv_id {kind}", *(f"{name} long" for name in _FIGURES), *(f"{name} string" for name in _DIGESTS)]
    return (
        rows.repartition("conv").withColumn("nth", F.row_number().over(same))
        .sortWithinPartitions("conv", "turn", "role", "text", "nth")
        .select("conv", "turn", "role", "text", fault.alias("fault"))
        .mapInArrow(_repair_all(block), ", ".join(columns))
    )
