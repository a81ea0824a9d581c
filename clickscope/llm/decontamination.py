"""Find benchmark passages in documents by winnowed fingerprints.

Of every window of neighbouring word groups only the group with the least hash is kept,
on both sides. Two texts that share enough words in a row therefore keep the same group
of that stretch. Kept groups are joined by hash and extended over the neighbouring
words, so that a hit is a stretch of truly equal words and every long enough stretch is
found.

Documents are read once. A filter of fixed size, built from the benchmark's hashes,
drops nearly all other groups before the shuffle; it never drops a shared one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.exact_dedup import without
from clickscope.llm.text import WordHashes, alphanumeric_words
from clickscope.session import materialize

_FILTER_BITS = 24
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PRINT_COLUMNS = "n_words long, print long, at long, before array<long>, after array<long>"


def _group_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words."""
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = (total ^ words[i:i + n]) * _MIX
        total ^= total >> np.uint64(29)
    return total


def _kept_groups(words: np.ndarray, span: int, group: int) -> np.ndarray:
    """Start of the least group in each stretch of ``span`` words (the first of equals)."""
    hashes = _group_hashes(words, group)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, span - group + 1)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def _prints(span: int, group: int, whole: list[int] | None, known: np.ndarray | None):
    """Arrow task: one row per document, then one per kept group.

    ``whole`` lists the lengths of items shorter than ``span``; a document's groups of
    those lengths are all kept. It is None for the items themselves, of which a short one
    is a single group. ``known`` is the filter.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        out: list[dict] = []
        for batch in batches:
            schema = pa.schema([("id", batch.schema.field(0).type), ("n_words", pa.int64()), ("print", pa.int64()), ("at", pa.int64()),
                                ("before", pa.list_(pa.int64())), ("after", pa.list_(pa.int64()))])
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = hashes.array(alphanumeric_words(text.as_py()))
                n = len(words)
                out.append({"id": doc_id, "n_words": n})
                sizes = [(size, np.arange(n - size + 1)) for size in whole or () if size <= n]
                if n >= span:
                    sizes.append((group, _kept_groups(words, span, group)))
                elif n and whole is None:
                    sizes.append((n, np.zeros(1, np.int64)))
                for size, starts in sizes:
                    prints = _group_hashes(words, size)[starts]
                    if known is not None:
                        bit = prints >> np.uint64(64 - _FILTER_BITS)
                        hit = known[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) != 0
                        prints, starts = prints[hit], starts[hit]
                    left, right = (span - group, span) if size == group and n >= span else (0, size)
                    signed = words.view(np.int64)
                    for value, at in zip(prints.view(np.int64).tolist(), starts.tolist()):
                        out.append({
                            "id": doc_id, "print": value, "at": at,
                            "before": signed[max(0, at - left):at][::-1].tolist(),
                            "after": signed[at:at + right].tolist(),
                        })
                        if len(out) >= 10_000:
                            yield pa.RecordBatch.from_pylist(out, schema)
                            out = []
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []

    return rows


def _common(a: Column, b: Column) -> Column:
    """How many first elements two arrays share."""
    size = F.least(F.size(a), F.size(b))
    differs = F.array_position(
        F.zip_with(F.slice(a, 1, size), F.slice(b, 1, size), lambda x, y: x == y), F.lit(False))
    return F.when(differs == 0, size).otherwise(differs - 1)


def _filter_of(prints: DataFrame) -> np.ndarray:
    """A bit per leading part of a hash: at most ``2**_FILTER_BITS`` bits reach the driver."""
    bit = F.shiftrightunsigned("print", 64 - _FILTER_BITS)
    bits = prints.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(print, {64 - _FILTER_BITS}) & 63 AS int))")).alias("bits"))
    known = np.zeros(1 << (_FILTER_BITS - 6), np.uint64)
    for row in bits.collect():
        known[row["word"]] = np.uint64(row["bits"] & 0xFFFFFFFFFFFFFFFF)
    return known


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    span: int = 10,
    group: int = 4,
) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, n_items, item_ids, contaminated``.

    A document's word is hit if it lies in ``span`` consecutive words that also stand in
    an item, or in the whole of a shorter item. ``item_ids`` lists the items found, sorted
    as strings. Null and empty texts have no words and match nothing; so do empty tables.
    Rows that repeat an id share their hits.
    """
    wanted = materialize(_read(items, item_id_col, item_text_col, _prints(span, group, None, None)), "item-prints")
    short = wanted.where(F.col("n_words").between(1, span - 1)).select("n_words").distinct()
    short = sorted(row["n_words"] for row in short.collect())  # fewer than span values
    wanted = (
        wanted.where("print is not null")
        .groupBy("print", "before", "after")
        .agg(F.collect_set(F.col("id").cast("string")).alias("items"))
        .withColumnsRenamed({"before": "item_before", "after": "item_after"})
    )
    read = materialize(
        _read(docs, id_col, text_col, _prints(span, group, short, _filter_of(wanted))), "document-prints")
    left, right = _common(F.col("before"), F.col("item_before")), _common(F.col("after"), F.col("item_after"))
    hits = (
        read.where("print is not null").join(wanted, "print")
        .select("id", "at", "items", left.alias("left"), right.alias("right"),
                F.when((F.size("item_before") == 0) & (F.size("item_after") < span), F.size("item_after"))
                .otherwise(span).alias("least"))
        .where("left + right >= least")
        .groupBy("id").agg(
            F.sort_array(F.collect_set(F.struct(
                (F.col("at") - F.col("left")).alias("first"), (F.col("at") + F.col("right")).alias("last"))))
            .alias("stretches"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
        .select(F.col("id").alias("hit_id"), _covered(F.col("stretches")).alias("n_hit"), "item_ids")
    )
    all_docs = read.where("print is null").select(F.col("id").alias("doc_id"), "n_words")
    found = all_docs.join(hits, all_docs["doc_id"].eqNullSafe(hits["hit_id"]), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        (n_hit > 0).alias("contaminated"),
    )


def _read(table: DataFrame, id_col: str, text_col: str, task) -> DataFrame:
    kind = table.schema[id_col].dataType.simpleString()
    return table.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(task, f"id {kind}, {_PRINT_COLUMNS}")


def _covered(stretches: Column) -> Column:
    """Number of words in a sorted array of stretches that may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(stretches, start, lambda seen, s: F.struct(
        (seen["words"] + F.greatest(F.lit(0), s["last"] - F.greatest(seen["upto"], s["first"]))).alias("words"),
        F.greatest(seen["upto"], s["last"]).alias("upto")), lambda seen: seen["words"])


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that share a stretch with an item; all columns are kept."""
    found = benchmark_overlap(docs, items, id_col, text_col)
    return without(docs, found.where("contaminated"), id_col)
