"""Find and remove byte strings that occur more than once in a corpus.

A full suffix array of all documents would be many times the corpus. Here only suffixes
at anchors are sorted: the place with the least hash in each window of the minimum
length. Equal strings of that length have their anchors at the same offset, so every
repeat is met at an anchor.

Anchors with equal hashes form a stretch of the suffix array. Occurrences whose whole
surroundings are equal are one entry, settled without sorting. The others are sorted by
what follows the anchor; a scan with a stack over the common prefixes of neighbours gives
the tree of intervals, and in each interval the text before the anchors tells which
occurrences extend to the left together and which differ.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.session import materialize

_CHUNK = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


@functools.cache
def _powers(base: int) -> np.ndarray:
    powers = np.full(_CHUNK + 4096, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _gram(length: int) -> int:
    """Bytes hashed at an anchor: a third of the string leaves anchors few and hits true."""
    return max(1, length // 3)


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes such that every ``length`` bytes hold the place of their least hash."""
    gram, places, hashes, last = _gram(length), [], [], -1
    for start in range(0, max(0, len(text) - length + 1), _CHUNK):
        piece = np.frombuffer(text, np.uint8, min(_CHUNK + length - 1, len(text) - start), start)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTES[piece] * _powers(_BASE)[:len(piece)], out=sums[1:])
        value = (sums[gram:] - sums[:-gram]) * _powers(pow(_BASE, -1, 1 << 64))[:len(piece) - gram + 1]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        least = value & ~_PLACE | np.arange(len(value), dtype=np.uint64)
        window, width = length - gram + 1, 1
        while width < window:  # the least of 2, 4, 8 ... places, then of all
            step = min(width, window - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least & _PLACE).astype(np.int64)
        place = place[np.concatenate(([True], place[1:] != place[:-1]))]
        found = place[place + start > last]
        if len(found):
            last = int(found[-1]) + start
            places.append(found + start)
            hashes.append(value[found])
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(places), np.concatenate(hashes).view(np.int64)


def _find_anchors(length: int):
    before = length - _gram(length)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or b""
                places, hashes = anchors(text, length)
                if len(places):
                    around = np.array([digest(text[max(0, p - before):p + length], min(p, before))
                                       for p in places.tolist()], np.uint64)
                    yield pa.record_batch(
                        [pa.array(hashes), pa.array(around.view(np.int64)),
                         pa.repeat(doc, len(places)), pa.array(places)],
                        names=["hash", "around", "doc", "at"])

    return joined(rows)


def joined(rows, least: int = 50_000):
    """Put small record batches together before they leave Python."""

    def task(batches):
        held, n = [], 0
        for batch in rows(batches):
            held.append(batch)
            n += len(batch)
            if n >= least:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, n = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return task


def _shared(a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many first bytes two rows of byte matrices share, ``most`` at most."""
    differs = a != b
    return np.minimum(np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1]), most)


def intervals(common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The tree of common prefixes as ``depth, first, last`` over sorted rows.

    ``common[i]`` is the prefix that rows ``i`` and ``i + 1`` share.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*common.tolist(), 0]):
        first = i
        while stack and stack[-1][0] > depth:
            above, first = stack.pop()
            yield above, first, i
        if depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def _extend(left, n_left, right, n_right, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Occurrences that repeat, as ``rows, bytes before the anchor, bytes after it``.

    Rows are sorted by ``right``. In each interval of the tree the rows are put in the order
    of their left sides, where neighbours share most: that is how far an occurrence extends
    together with another one.
    """
    common = _shared(right[:-1], right[1:], np.minimum(n_right[:-1], n_right[1:]))
    rank = np.argsort(np.argsort(left.view(f"S{left.shape[1]}").ravel(), kind="stable"))
    for depth, first, last in intervals(common):
        if depth + left.shape[1] < length:
            continue
        rows = first + np.argsort(rank[first:last + 1])
        near = _shared(left[rows[:-1]], left[rows[1:]], np.minimum(n_left[rows[:-1]], n_left[rows[1:]]))
        most = np.maximum(np.concatenate(([0], near)), np.concatenate((near, [0])))
        enough = most + depth >= length
        if enough.any():
            yield rows[enough], most[enough], depth


# Texts around anchors are compared with every byte raised by one, which leaves zero for
# the places beyond a document's ends. UTF-8 has no byte 255.
_RAISED = bytes((b + 1) % 256 for b in range(256))


def _surroundings(length: int):
    """Arrow task: cut out the text before (backwards) and after each open anchor."""
    before = length - _gram(length)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, opened in zip(*batch.columns):
                text, (hashes, at) = text.as_py().translate(_RAISED), opened.values.flatten()
                places = at.to_pylist()
                yield pa.record_batch([
                    hashes, pa.repeat(doc, len(places)), at,
                    pa.array([text[max(0, p - before):p][::-1].ljust(before, b"\0") for p in places], pa.binary()),
                    pa.array([text[p:p + length].ljust(length, b"\0") for p in places], pa.binary()),
                ], names=["hash", "doc", "at", "left", "right"])

    return joined(rows, 5_000)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _compare(length: int, crowd: int):
    """Arrow task over rows sorted by ``hash, right``: the repeats under each hash.

    Under a hash with more than ``crowd`` kinds of surroundings every string of ``length``
    bytes around the anchor is handed on with its own hash, to be counted.
    """
    before = length - _gram(length)

    def found(doc, at, first, last, window=None):
        n = len(at)
        window = pa.nulls(n, pa.int64()) if window is None else pa.array(window)
        return pa.record_batch([doc, pa.array(first), pa.array(last), window], names=["doc", "first", "last", "window"])

    def handed_on(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for doc, at, left, right in zip(table["doc"], table["at"].to_pylist(), table["left"].to_pylist(), table["right"].to_pylist()):
            text, start = left.rstrip(b"\0")[::-1] + right.rstrip(b"\0"), at - len(left.rstrip(b"\0"))
            offsets = np.arange(len(text) - length + 1)
            hashes = [xxhash.xxh64_intdigest(text[i:i + length]) for i in offsets.tolist()]
            first = start + offsets
            yield found(pa.repeat(doc, len(first)), first, first, first + length, np.array(hashes, np.uint64).view(np.int64))

    def compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        hashes, at = table["hash"].to_numpy(), table["at"].to_numpy()
        left, right = _matrix(table["left"], before), _matrix(table["right"], length)
        n_left, n_right = np.minimum(at, before), np.count_nonzero(right, axis=1)
        starts = np.concatenate(([0], np.flatnonzero(np.diff(hashes)) + 1, [len(hashes)]))
        sizes, docs = np.diff(starts), table["doc"].combine_chunks()
        a = starts[:-1][sizes == 2]
        b = a + 1
        l = _shared(left[a], left[b], np.minimum(n_left[a], n_left[b]))
        r = _shared(right[a], right[b], np.minimum(n_right[a], n_right[b]))
        enough = l + r >= length
        for rows in (a[enough], b[enough]):
            yield found(docs.take(pa.array(rows)), at[rows], at[rows] - l[enough], at[rows] + r[enough])
        for first, last in zip(starts[:-1][sizes > 2].tolist(), starts[1:][sizes > 2].tolist()):
            own = slice(first, last)
            for rows, l, depth in _extend(left[own], n_left[own], right[own], n_right[own], length):
                rows = rows + first
                yield found(docs.take(pa.array(rows)), at[rows], at[rows] - l, at[rows] + depth)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, crowded = None, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            hashes = table["hash"].to_numpy()
            if crowded is not None:  # the rest of a crowd goes the same way
                n = int(np.searchsorted(hashes != crowded, True))
                yield from handed_on(table.slice(0, n))
                table, hashes = table.slice(n), hashes[n:]
                if not len(hashes):
                    held = None
                    continue
                crowded = None
            cut = int(np.argmax(hashes == hashes[-1]))
            if cut:
                yield from compared(table.slice(0, cut))
            held = table.slice(cut)
            if len(held) > crowd:
                yield from handed_on(held)
                held, crowded = None, hashes[-1]
        if held is not None and len(held):
            yield from compared(held)

    return joined(rows)


def kinds_of_surroundings(found: DataFrame, counted: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split places with a ``key``, a digest ``around`` them, ``doc`` and ``at``.

    ``counted`` has their number of ``copies`` and first ``holder`` by key and digest. The
    first table returned has all places whose surroundings occur again, with the first such
    place as ``holder``. The second has one place for each kind of surroundings under a
    key that has several kinds. Counts are joined back to the places, so a passage that is
    everywhere does not end up in one task.
    """
    kinds = materialize(
        counted.selectExpr("*", f"min(around) OVER (PARTITION BY {key}) <> max(around) OVER (PARTITION BY {key}) AS varied")
        .where("copies > 1 OR varied"), "kinds")
    again = found.join(kinds.where("copies > 1").select(key, "around", "holder"), [key, "around"])
    return again, kinds.where("varied").select(key, "holder.*")


def repeated_stretches(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, crowd: int = 20_000
) -> DataFrame:
    """``doc, first, last``: stretches of bytes that also stand elsewhere.

    Together the stretches of a document cover exactly the bytes that lie in a string of
    ``length`` bytes starting anywhere else too, in the same document included. They may
    overlap and may reach past the document's end. Null and short texts have none. Rows
    that repeat an id must repeat the text.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    before = length - _gram(length)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("text")).where(
        F.octet_length("text") >= length)
    found = texts.mapInArrow(_find_anchors(length), f"hash long, around long, doc {kind}, at long")
    found = materialize(found, "anchors")
    counted = found.groupBy("hash", "around").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "at")).alias("holder"))
    settled, opened = kinds_of_surroundings(found, counted, "hash")
    settled = settled.select(
        "doc", F.greatest(F.lit(0), F.col("at") - before).alias("first"), (F.col("at") + length).alias("last"))
    opened = opened.groupBy(F.col("doc").alias("open_doc")).agg(F.collect_list(F.struct("hash", "at")).alias("anchors"))
    around = texts.join(opened, F.col("doc").eqNullSafe(F.col("open_doc"))).select("doc", "text", "anchors")
    compared = materialize(
        around.mapInArrow(_surroundings(length), f"hash long, doc {kind}, at long, left binary, right binary")
        .repartition("hash").sortWithinPartitions("hash", "right")
        .mapInArrow(_compare(length, crowd), f"doc {kind}, first long, last long, window long"), "compared")
    # Anchors close to each other hand on the same string of a document; it counts once.
    handed_on = compared.where("window is not null").dropDuplicates(["doc", "first", "window"])
    counted = handed_on.selectExpr(
        "doc", "first", "last", "count(*) OVER (PARTITION BY window) AS n").where("n > 1")
    return settled.unionByName(compared.where("window is null").drop("window")).unionByName(counted.drop("n"))


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    ``kept`` holds the bytes outside all repeated stretches, ``n_spans`` counts the runs
    removed. A cut may fall within a character, so ``kept`` is binary.
    """
    spans = repeated_stretches(docs, id_col, text_col, length).groupBy(F.col("doc").alias("span_doc")).agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        out = []
        for text, first, last in zip(texts, firsts, lasts):
            if first is None:
                out.append((0, 0, text))
                continue
            order = np.argsort(first, kind="stable")
            first, last = first[order], np.maximum.accumulate(np.minimum(last[order], len(text)))
            new = np.concatenate(([True], first[1:] > last[:-1]))
            starts, ends = first[new], last[np.concatenate((new[1:], [True]))]
            kept = b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)]))
            out.append((len(text) - len(kept), len(starts), kept))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .join(spans, F.col("doc_id").eqNullSafe(F.col("span_doc")), "left")
        .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), cut(text, "firsts", "lasts").alias("cut"))
        .select("doc_id", "n_bytes", "cut.*")
    )
