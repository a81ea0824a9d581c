"""Near-duplicate passages anywhere in documents, by compact windows.

Under one hash function, the Cartesian tree over the hashes of a text's word shingles
groups its passages: all that lie in a node's range and hold the node's shingle have that
shingle as their least, so one window stands for very many passages. Only ranges long
enough for a passage are kept, about two per passage length. Passages that resemble each
other share their least shingle under most hash functions; windows that meet are verified
on the shingles around it.

A phrase that stands in very many texts makes all of them meet. Those windows are dealt out
anew by the rarest shingles of each passage around the phrase: passages that are similar
enough have one of these in common.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.known_bits import known_bits, may_be_known
from clickscope.llm.repeats import joined, kinds_of_surroundings
from clickscope.llm.text import WordHashes, alphanumeric_words
from clickscope.operators.components import connected_components
from clickscope.session import materialize

_SHINGLE = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LONG = 2_000
_SHIFT = 3  # words that one passage may have more than the other before a compared place
_COUNTERS = 1 << 20
_PAIRS = 1 << 13


def shingles(text: bytes | None, words: WordHashes) -> np.ndarray:
    """Hash of every five words in a row."""
    own = words.array(alphanumeric_words(text))
    n = max(0, len(own) - _SHINGLE + 1)
    total = np.zeros(n, np.uint64)
    for i in range(_SHINGLE):
        total = (total ^ own[i:i + n]) * _MIX
        total ^= total >> np.uint64(31)
    return total


def compact_windows(hashes: np.ndarray, least: int) -> list[int]:
    """Places of the Cartesian tree's nodes whose range has ``least`` places or more."""
    found, todo = [], [(0, len(hashes))]
    while todo:
        first, last = todo.pop()
        if last - first < least:
            continue
        piece = hashes[first:last]
        # Long texts may repeat their least shingle very often: take all its places at once.
        places = [int(piece.argmin())] if len(piece) < _LONG else np.flatnonzero(piece == piece.min()).tolist()
        start = first
        for at in places:
            if last - first < least:
                break
            at += start
            found.append(at)
            todo.append((first, at))
            first = at + 1
        todo.append((first, last))
    return found


def _shingle_codes(near: np.ndarray) -> np.ndarray:
    """A code for every five words in a row; zero where a text has none.

    Words are two bytes each, so a changed word passes for the same once in 65,536 times.
    """
    width = near.shape[1] - _SHINGLE + 1
    codes = np.zeros((len(near), width), np.uint32)
    for i in range(_SHINGLE):
        codes = (codes + near[:, i:i + width]) * np.uint32(0x9E3779B1)
    return np.where((near[:, :width] != 0) & (near[:, _SHINGLE - 1:] != 0), codes | np.uint32(1), np.uint32(0))


def _windows(own: np.ndarray, least: int, functions: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all windows and their keys: the least shingle with the number of the hash function.

    Where a text repeats one word, the places in a run of equal shingles are replaced by the
    run's ends. A passage that holds part of the run holds one of them, or is all of one shingle.
    """
    new = np.flatnonzero(own[1:] != own[:-1])
    begins, ends = np.concatenate(([0], new + 1)), np.concatenate((new, [len(own) - 1]))
    at, keys = [], []
    for i in range(functions):
        mixed = (own ^ np.uint64(i * 0x5851F42D4C957F2D & (1 << 64) - 1)) * _MIX
        places = np.array(compact_windows(mixed ^ mixed >> np.uint64(32), least))
        if len(begins) < len(own):
            run = np.unique(np.searchsorted(begins, places, "right") - 1)
            places = np.unique(np.concatenate((begins[run], ends[run])))
        at.append(places)
        keys.append(own[places] * np.uint64(8) + np.uint64(i))
    return np.concatenate(at).astype(np.int32), np.concatenate(keys)


def _count_windows(least: int, functions: int):
    """Arrow task: how many windows have a key."""

    def counted(keys: list[np.ndarray]) -> pa.RecordBatch:
        key, n = np.unique(np.concatenate(keys), return_counts=True)
        return pa.record_batch([pa.array(key.view(np.int64)), pa.array(n.astype(np.int32))], names=["key", "n"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, keys, n = WordHashes(), [], 0
        for batch in batches:
            for text in batch.column(1):
                own = shingles(text.as_py(), words)
                if len(own) < least:
                    continue
                keys.append(_windows(own, least, functions)[1])
                n += len(keys[-1])
                if n > _COUNTERS:
                    yield counted(keys)
                    keys, n = [], 0
        if keys:
            yield counted(keys)

    return rows


def _find_windows(least: int, functions: int, known):
    """Arrow task: windows that may meet others, with a digest of what is around their places."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                own = shingles(text.as_py(), words)
                if len(own) < least:
                    continue
                at, keys = _windows(own, least, functions)
                met = may_be_known(known.value, keys)
                at, keys = at[met], keys[met]
                view = own.tobytes()
                around = [xxhash.xxh64_intdigest(view[8 * max(0, p - least):8 * (p + least)]) for p in at.tolist()]
                yield pa.record_batch([
                    pa.array(keys.view(np.int64)), pa.array(np.array(around, np.uint64).view(np.int64)),
                    pa.repeat(doc, len(at)), pa.array(at)], names=["key", "around", "doc", "at"])

    return joined(rows)


def _surroundings(reach: int):
    """Arrow task: the words of all shingles up to ``reach`` places from each window's place; zero beyond the text."""
    width = 2 * reach + _SHINGLE

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            for doc, text, opened in zip(*batch.columns):
                keys, at = opened.values.flatten()
                own = words.array(alphanumeric_words(text.as_py())) >> np.uint64(48)
                own = np.pad(np.maximum(own, 1).astype(np.uint16), reach)
                near = np.lib.stride_tricks.sliding_window_view(own, width)[at.to_numpy()]
                near = pa.Array.from_buffers(pa.binary(2 * width), len(at), [None, pa.py_buffer(near.tobytes())])
                yield pa.record_batch([keys, pa.repeat(doc, len(at)), at, near.cast(pa.binary())],
                                      names=["key", "doc", "at", "near"])

    return joined(rows, 5_000)


def _alike(a: np.ndarray, b: np.ndarray, least: int) -> np.ndarray:
    """Greatest similarity of two passages of ``least`` shingles that hold the middle one.

    A shingle counts as shared if the other text has it at most ``_SHIFT`` places away.
    """
    wide = np.pad(b, ((0, 0), (_SHIFT, _SHIFT)))
    shared = np.zeros(a.shape, bool)
    for i in range(2 * _SHIFT + 1):
        shared |= (a == wide[:, i:i + a.shape[1]]) & (a != 0)
    sums = np.pad(shared.cumsum(axis=1), ((0, 0), (1, 0)))
    best = (sums[:, least:] - sums[:, :-least]).max(axis=1)
    return best / (2 * least - best)


def _may_differ(least: int, similarity: float) -> int:
    """How many of its ``least`` shingles a passage may have alone at that similarity."""
    return least - math.ceil(round(2 * least * similarity / (1 + similarity), 6))


def _met(near: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The codes that stand again within ``_SHIFT`` places under the same group; zero for all others."""
    width = near.shape[1]
    place = (group[:, None].astype(np.uint64) << np.uint64(32) | near) * np.uint64(width + _SHIFT)
    place = (place + np.arange(width, dtype=np.uint64)).ravel()
    order = np.argsort(place)
    close = np.diff(place[order]) <= _SHIFT
    again = np.zeros(len(place), bool)
    again[order] = np.concatenate((close, [False])) | np.concatenate(([False], close))
    return np.where(again.reshape(near.shape), near, np.uint32(0))


def _links(near: np.ndarray, begins: np.ndarray, docs: np.ndarray, least: int, similarity: float) -> Iterator[tuple]:
    """Pairs of alike rows, as ``rows, later rows, similarity``, that join all alike rows of each group.

    Rows of the same document count as joined. Codes that no other row has match nothing. Without them most rows have no passage left
    that could be alike, and rows that become equal need only one comparison with the others.
    """
    group = np.cumsum(begins) - 1
    near = _met(near, group)
    own = np.concatenate([_alike(near[i:i + _PAIRS], near[i:i + _PAIRS], least) for i in range(0, len(near), _PAIRS)])
    rows = np.flatnonzero(own >= similarity)
    factors = np.random.default_rng(1).integers(1, 1 << 63, near.shape[1], dtype=np.uint64)
    digest = (near[rows] * factors).sum(axis=1, dtype=np.uint64) ^ group[rows].astype(np.uint64) * _MIX
    _, first, kind = np.unique(digest, return_index=True, return_inverse=True)
    equal = rows[first][kind]
    more = equal != rows
    yield equal[more], rows[more], own[rows[more]]

    # Each row in turn is compared with the later ones of its group that no link joins to it yet.
    rows = np.sort(rows[first])
    _, first, same = np.unique(group << 32 | docs, return_index=True, return_inverse=True)
    part = first[same]
    turn = np.searchsorted(group[rows], group[rows])
    chosen = rows
    while len(rows):
        lead = chosen[turn]
        apart = (rows > lead) & (part[rows] != part[lead])
        leads, later = lead[apart], rows[apart]
        going = np.zeros(group[-1] + 1, bool)
        going[group[later]] = True
        for i in range(0, len(later), _PAIRS):
            a, b = leads[i:i + _PAIRS], later[i:i + _PAIRS]
            alike = _alike(near[a], near[b], least)
            good = alike >= similarity
            if good.any():
                a, b = a[good], b[good]
                yield a, b, alike[good]
                to = np.arange(len(near))
                to[part[b]] = part[a]
                part[rows] = to[part[rows]]
        keep = going[group[rows]] & (rows > lead)
        rows, turn = rows[keep], turn[keep] + 1


def _codes_near(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return _shingle_codes(np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1))


def _verify(least: int, similarity: float):
    """Arrow task over rows sorted by ``key``: link the alike rows under each key."""

    def compared(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        keys, docs, at = table["key"].to_numpy(), table["doc"].combine_chunks(), table["at"].to_numpy()
        begins = np.concatenate(([True], keys[1:] != keys[:-1]))
        numbers = docs.dictionary_encode("encode").indices.to_numpy().astype(np.int64)
        for a, b, alike in _links(_codes_near(table["near"]), begins, numbers, least, similarity):
            yield pa.record_batch([
                docs.take(pa.array(b)), docs.take(pa.array(a)), pa.array(at[b]), pa.array(at[a]),
                pa.array(keys[b] & 7), pa.array(alike)],
                names=["doc", "other", "at", "other_at", "function", "similarity"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            if not len(batch):
                continue
            keys = batch["key"].to_numpy()
            if held and (keys[0] != last or keys[-1] != last) or not held and keys[0] != keys[-1]:
                cut = int(np.argmax(keys == keys[-1]))
                yield from compared([*held, batch.slice(0, cut)])
                held, batch = [], batch.slice(cut)
            held.append(batch)
            last = keys[-1]
        if held:
            yield from compared(held)

    return joined(rows)


def _under(keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A key for each shingle under each row's key, with the same hash function in its last bits."""
    mixed = (keys.view(np.uint64)[:, None] ^ codes * _MIX) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> np.uint64(32)) & ~np.uint64(7) | keys.view(np.uint64)[:, None] & np.uint64(7)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow task: how often the shingles around the places stand under their keys, in a fixed number of counters."""
    table = np.zeros(_COUNTERS, np.int64)
    for batch in batches:
        codes = _codes_near(batch["near"])
        under = _under(batch["key"].to_numpy(), codes)[codes != 0]
        table += np.bincount((under >> np.uint64(44)).astype(np.int64), minlength=_COUNTERS)
    seen = np.flatnonzero(table)
    yield pa.record_batch([pa.array(seen), pa.array(table[seen])], names=["counter", "n"])


def rarest(ranks: np.ndarray, least: int, number: int) -> np.ndarray:
    """Marks what is among the ``number`` lowest different ranks of any ``least`` places in a row.

    Rank zero stands for a place beyond the text; runs with such a place do not count.
    """
    runs = np.sort(np.lib.stride_tricks.sliding_window_view(ranks, least, axis=1), axis=2)
    different = np.cumsum(runs[:, :, 1:] != runs[:, :, :-1], axis=2, dtype=np.int16) < number
    highest = np.take_along_axis(runs, different.sum(axis=2)[:, :, None], axis=2)
    highest[runs[:, :, :1] == 0] = 0
    marked = np.zeros(ranks.shape, bool)
    for i in range(runs.shape[1]):
        marked[:, i:i + least] |= ranks[:, i:i + least] <= highest[:, i]
    return marked & (ranks != 0)


def _deal_anew(least: int, similarity: float, counts):
    """Arrow task: the rarest shingles of each passage around a place, as new keys."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            codes = _codes_near(batch["near"])
            under = _under(batch["key"].to_numpy(), codes)
            n = counts.value[(under >> np.uint64(44)).astype(np.int64)].astype(np.uint64)
            ranks = np.where(codes != 0, n << np.uint64(32) | codes, np.uint64(0))
            # what is counted once meets nothing
            row, place = np.nonzero(rarest(ranks, least, _may_differ(least, similarity) + 1) & (n > 1))
            fresh = pa.array(under[row, place].view(np.int64))
            yield pa.record_batch([fresh, *batch.select(["key", "doc", "at"]).take(pa.array(row)).columns],
                                  names=["fresh", "key", "doc", "at"])

    return joined(rows)


def _dealt_anew(near: DataFrame, least: int, similarity: float) -> DataFrame:
    """Rows ``key, doc, at, near`` under new keys, once for each rare shingle that another row has too."""
    kind = near.schema["doc"].dataType.simpleString()
    counted = near.mapInArrow(_count_shingles, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(_COUNTERS, np.uint32)
    table[counted["counter"].to_numpy()] = np.minimum(counted["n"].to_numpy(), (1 << 32) - 1)
    counts = near.sparkSession.sparkContext.broadcast(table)
    met = (
        near.mapInArrow(_deal_anew(least, similarity, counts), f"fresh long, key long, doc {kind}, at int")
        .dropDuplicates(["fresh", "key", "doc", "at"])
        .selectExpr("*", "count(*) OVER (PARTITION BY fresh) AS n").where("n > 1")
        .groupBy(F.col("key").alias("old"), F.col("doc").alias("met_doc"), F.col("at").alias("met_at"))
        .agg(F.collect_list("fresh").alias("fresh"))
    )
    same = (F.col("key") == F.col("old")) & F.col("doc").eqNullSafe(F.col("met_doc")) & (F.col("at") == F.col("met_at"))
    return near.join(met, same).select(F.explode("fresh").alias("key"), "doc", "at", "near")


def near_duplicate_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_words: int = 50,
    similarity: float = 0.8,
    functions: int = 3,
    crowd: int = 1_000,
) -> DataFrame:
    """Linked documents: ``doc_id, other_id, word, other_word, n_places, n_hashes, similarity``.

    A link says that both documents hold a passage of ``least_words`` words whose sets of
    five-word shingles have at least that ``similarity``. ``word`` and ``other_word`` are
    places in the first such passage, ``n_places`` counts places and ``n_hashes`` the hash
    functions that met. All passages that meet are compared, unless links join them already,
    so a group of holders hangs together without a link between every two of them; whole groups
    come from ``passage_classes``. A document is not linked to itself. Similar passages share no least shingle under any of the
    functions with probability (1 - similarity) to the power of ``functions``. Null, empty and
    short texts have no passages. ``crowd`` is the number of different surroundings from which
    a shared shingle's places are dealt out anew; it steers the cost only.
    """
    least = least_words - _SHINGLE + 1
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("text"))
    # Most windows meet no other one. Their keys are counted first; the windows are found
    # again rather than stored, and only those that may meet others are kept.
    keys = texts.mapInArrow(_count_windows(least, functions), "key long, n int").groupBy("key").agg(
        F.sum("n").alias("n")).where("n > 1")
    known = known_bits(keys, "key")
    found = materialize(
        texts.mapInArrow(_find_windows(least, functions, known), f"key long, around long, doc {kind}, at int"), "windows")
    counted = found.groupBy("key", "around").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc").alias("doc"), F.min_by("at", "doc").alias("at"))
    kinds = counted.groupBy(F.col("key").alias("held")).agg((F.count(F.lit(1)) > crowd).alias("crowded"))
    counted = counted.join(kinds, F.col("key") == F.col("held")).select(
        "key", "around", "copies", F.struct("doc", "at", "crowded").alias("holder"))
    again, opened = kinds_of_surroundings(found, counted, "key")
    copies = again.selectExpr(
        "doc", "holder.doc AS other", "at", "holder.at AS other_at", "key & 7 AS function", "1.0D AS similarity")

    def surroundings(opened: DataFrame) -> DataFrame:
        opened = opened.groupBy(F.col("doc").alias("open_doc")).agg(F.collect_list(F.struct("key", "at")).alias("windows"))
        return (
            texts.join(opened, F.col("doc").eqNullSafe(F.col("open_doc"))).select("doc", "text", "windows")
            .mapInArrow(_surroundings(least - 1), f"key long, doc {kind}, at int, near binary")
        )

    crowded = materialize(surroundings(opened.where("crowded")), "crowded")
    verified = (
        surroundings(opened.where("not crowded")).unionByName(_dealt_anew(crowded, least, similarity))
        .repartition("key").sortWithinPartitions("key", "near", "doc", "at")
        .mapInArrow(_verify(least, similarity),
                    f"doc {kind}, other {kind}, at int, other_at int, function long, similarity double")
    )
    links = copies.unionByName(verified).where("doc <> other").selectExpr(
        "greatest(doc, other) AS doc_id", "least(doc, other) AS other_id",
        "IF(doc > other, at, other_at) AS word", "IF(doc > other, other_at, at) AS other_word", "function", "similarity")
    return links.groupBy("doc_id", "other_id").agg(
        F.min(F.struct("word", "other_word")).alias("place"), F.countDistinct("word").alias("n_places"),
        F.countDistinct("function").alias("n_hashes"), F.max("similarity").alias("similarity"),
    ).select("doc_id", "other_id", "place.*", "n_places", "n_hashes", "similarity")


def passage_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """One row per document: ``doc_id, class_id, class_size``.

    Documents that share a passage, or nearly so, are in one class, directly or through others.
    ``class_id`` is the class's least id; a document that shares nothing is a class of its own.
    ``settings`` are those of ``near_duplicate_passages``. Its links leave out only pairs that
    other links join, so no such pair is parted here.
    """
    links = near_duplicate_passages(docs, id_col, text_col, **settings)
    classes = connected_components(links.select(F.col("doc_id").alias("a"), F.col("other_id").alias("b")))
    sizes = classes.groupBy("component").agg(F.count(F.lit(1)).alias("class_size"))
    return docs.select(F.col(id_col).alias("doc_id")).join(
        classes.join(sizes, "component"), F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))
