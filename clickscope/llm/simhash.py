"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is cut into so few segments that, within the allowed distance, one
segment differs by at most one bit. Each segment is indexed once per bit with that bit
wiped, so two close fingerprints meet under an equal key. Every meeting is verified on
all 64 bits. A key's fingerprints are linked to the least one of their component
there, which keeps the links linear in the input where groups are large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.text import spaced_words
from clickscope.operators.components import connected_components
from clickscope.session import materialize

_SEED = 42
_CHUNK = 1 << 15


def fingerprint(text: bytes | None, words_per_shingle: int = 3) -> int:
    """SimHash of all word shingles, as a signed 64-bit integer; 0 without words."""
    words = spaced_words(text)
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    set_bits = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), _CHUNK):
        hashes = np.array(
            [digest(line[a:b], _SEED) for a, b in zip(starts[i:i + _CHUNK], ends[i:i + _CHUNK])],
            ">u8",
        )
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int) -> DataFrame:
    """``doc_id, fp`` of every row."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, words_per_shingle) for t in batch], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), of(F.col(text_col).cast("binary")).alias("fp"))


def _segments(first: int, last: int, max_bits: int) -> list[tuple[int, int]]:
    """``[first, last)`` cut so that ``max_bits`` differences leave a segment with one at most."""
    cuts = np.linspace(first, last, max_bits // 2 + 2).astype(int).tolist()
    return list(zip(cuts, cuts[1:]))


def _variants(segments: list[tuple[int, int]]) -> list[int]:
    """Masks that keep one segment without one of its bits, as signed integers."""
    return [_signed(((1 << b) - (1 << a)) & ~(1 << bit)) for a, b in segments for bit in range(a, b)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a signed number it counts the magnitude's bits


def _local_links(fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Components of the fingerprints of one key: members and the least of them."""
    rest = np.sort(fps)
    while len(rest):
        root, queue, members = rest[0], [rest[:1]], []
        rest = rest[1:]
        while queue and len(rest):
            for fp in queue.pop():
                near = _differing(rest, fp) <= max_bits
                if near.any():
                    queue.append(rest[near])
                    members.append(rest[near])
                    rest = rest[~near]
        if members:
            yield np.concatenate(members), root


def _link_keys(max_bits: int, limit: int | None):
    """Links among the rows of each key; input is sorted by ``variant, part``.

    A key with more than ``limit`` fingerprints is handed on, with ``b`` null, to be
    cut further.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(variant, part, fps):
            if limit is not None and len(fps) > limit:
                nulls = pa.nulls(len(fps), pa.int64())
                yield pa.record_batch([pa.array(fps), nulls, pa.array(np.full(len(fps), variant))],
                                      names=["a", "b", "variant"])
                return
            for members, root in _local_links(fps, max_bits):
                yield pa.record_batch(
                    [pa.array(members), pa.array(np.full(len(members), root)), pa.nulls(len(members), pa.int64())],
                    names=["a", "b", "variant"])

        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            columns = [np.concatenate((h, batch.column(i).to_numpy())) for i, h in enumerate(held)]
            variant, part, fps = columns
            if not len(fps):
                continue
            edges = np.flatnonzero((np.diff(variant) != 0) | (np.diff(part) != 0)) + 1
            if not len(edges):
                held = columns
                continue
            starts = np.concatenate(([0], edges))
            sizes = np.diff(starts)
            two = starts[:-1][sizes == 2]
            two = two[_differing(fps[two], fps[two + 1]) <= max_bits]
            if len(two):
                yield pa.record_batch([pa.array(fps[two]), pa.array(fps[two + 1]), pa.nulls(len(two), pa.int64())],
                                      names=["a", "b", "variant"])
            for i in np.flatnonzero(sizes > 2):
                yield from found(variant[starts[i]], part[starts[i]], fps[starts[i]:starts[i + 1]])
            held = [c[edges[-1]:].copy() for c in columns]
        if len(held[2]) > 1:
            yield from found(held[0][0], held[1][0], held[2])

    return link


def close_links(fps: DataFrame, max_bits: int, limit: int = 50_000) -> DataFrame:
    """Links ``a, b`` that join every two distinct values of ``fps.fp`` at most ``max_bits`` apart.

    Keys with more than ``limit`` fingerprints are cut again by their other bits. What
    shares such a second key differs in few bits only, which bounds its size.
    """
    schema = "a long, b long, variant long"
    segments = _segments(0, 64, max_bits)
    masks = _variants(segments)
    keys = fps.select("fp", F.posexplode(F.array(*map(F.lit, masks))).alias("variant", "mask")).select(
        F.col("variant").cast("long").alias("variant"), F.col("fp").bitwiseAND(F.col("mask")).alias("part"), "fp")
    met = materialize(
        keys.repartition("variant", "part").sortWithinPartitions("variant", "part")
        .mapInArrow(_link_keys(max_bits, limit), schema), "close")
    links, large = met.where("b is not null"), met.where("b is null")
    if large.isEmpty():
        return links.select("a", "b")
    finer = []
    for i, (first, last) in enumerate(segments):
        others = [s for k, s in enumerate(segments) if k != i] or segments
        masks = [m for a, b in others for m in _variants(_segments(a, b, max_bits))]
        # A first key keeps its segment without the bit that its number names.
        shared = F.lit(_signed((1 << last) - (1 << first))).bitwiseAND(
            F.expr("~shiftleft(1L, cast(variant AS int))"))
        finer.append(
            large.where(F.col("variant").between(first, last - 1))
            .select("a", "variant", F.posexplode(F.array(*map(F.lit, masks))).alias("second", "mask"))
            .select(
                (F.col("variant") * 4096 + F.col("second")).alias("variant"),
                F.col("a").bitwiseAND(F.col("mask").bitwiseOR(shared)).alias("part"),
                F.col("a").alias("fp"),
            ))
    keys = finer[0]
    for more in finer[1:]:
        keys = keys.unionByName(more)
    rest = (keys.repartition("variant", "part").sortWithinPartitions("variant", "part")
            .mapInArrow(_link_keys(max_bits, None), schema))
    return links.unionByName(rest).select("a", "b")


def near_duplicate_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_shingle: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """One row per input row: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest id that
    can be reached over fingerprints at most ``max_bits`` apart. Texts without words,
    null included, have fingerprint zero and link like any other. Repeated rows give
    repeated results; an empty table gives an empty one.
    """
    marked = materialize(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    classes = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "classes")
    joined = connected_components(close_links(classes.select("fp"), max_bits))
    linked = classes.join(joined, classes["fp"] == joined["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(least, "component").select("fp", "component_id")
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
