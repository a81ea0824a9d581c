"""Mix sources to target weights, in blocks of a fixed number of words.

Each source's documents are laid end to end and cut into blocks. The mix is a row of
output shards of equal size. How many slots of a shard each source gets is a random draw
in proportion to what it still has to give; a source's slots then run through
pseudorandom orders of its blocks, one order per pass, so that no block comes up twice
before all others came up once. Slots and blocks are joined by source and index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.llm.text import spaced_words, stretches_of_words
from clickscope.session import materialize


def source_targets(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Share out the sum of ``sizes`` by weight; no source gets over ``most`` times its size."""
    targets, open_ = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s}
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def _draw(left: np.ndarray, slots: int, rng: np.random.Generator) -> np.ndarray:
    """A multinomial draw of ``slots`` in proportion to ``left``, which it never exceeds."""
    drawn = np.zeros_like(left)
    while (short := slots - int(drawn.sum())) > 0:
        room = left - drawn
        drawn += np.minimum(rng.multinomial(short, room / room.sum()), room)
    return drawn


def _shard(quotas: np.ndarray, shard: int, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots per source before and in a shard.

    The row of shards is halved again and again, drawing the left half's slots each time,
    so every task finds its shard's draw alone and the draws add up to the quotas.
    """
    before, counts = np.zeros_like(quotas), quotas
    first, last = 0, -(-int(quotas.sum()) // size)
    while last - first > 1:
        middle = (first + last) // 2
        rng = np.random.default_rng([seed, first, last])
        half = _draw(counts, (middle - first) * size, rng)
        if shard < middle:
            last, counts = middle, half
        else:
            first, before, counts = middle, before + half, counts - half
    return before, counts


def _permuted(index: np.ndarray, n: int, key: np.ndarray) -> np.ndarray:
    """``index`` under a pseudorandom permutation of ``range(n)`` that ``key`` names."""
    half = np.uint64(max(1, (int(n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            mixed = (right + key[todo] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(33) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def mix_slots(spark, sizes: list[int], words: list[int], block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """The mix as ``shard, slot, source_no, block, words``, generated shard by shard.

    Source ``i`` has ``sizes[i]`` words and gives ``words[i]``. Its short last block ends each
    pass over its blocks, and its very last slot is cut to the words still missing.
    """
    size, wanted = np.array(sizes, np.int64), np.array(words, np.int64)
    whole, blocks = size // block_words, -(-size // block_words)
    passes, rest = np.divmod(wanted, np.maximum(size, 1))
    quota = passes * blocks + -(-rest // block_words)
    # Words in the last slot; the others take their whole block.
    last = np.where(rest > 0, (rest - 1) % block_words + 1, block_words)
    shards = -(-int(quota.sum()) // shard_slots)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (int(i) for batch in batches for i in batch["id"]):
            before, counts = _shard(quota, shard, shard_slots, seed)
            source = np.repeat(np.arange(len(size)), counts)
            turn = np.concatenate([np.arange(b, b + c) for b, c in zip(before, counts)])
            block = turn % np.maximum(blocks, 1)[source]
            for s in np.flatnonzero(counts):
                own = (source == s) & (block < whole[s])
                if own.any():
                    key = (turn[own] // blocks[s]).astype(np.uint64) * np.uint64(1_000_003) + np.uint64(s * 7919 + seed)
                    block[own] = _permuted(block[own], int(whole[s]), key)
            order = np.random.default_rng([seed, shard]).permutation(len(source))
            words = np.where(turn == quota[source] - 1, last[source], block_words)
            yield pd.DataFrame({"shard": shard, "slot": np.arange(len(order)), "source_no": source[order],
                                "block": block[order], "words": words[order]})

    return spark.range(0, shards, 1, max(1, min(shards, 10_000))).mapInPandas(
        fill, "shard long, slot long, source_no long, block long, words long")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    most: float = 3.0,
    block_words: int = 64,
    shard_slots: int = 8_192,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mix ``docs``: returns ``(documents, slots, pieces)``.

    ``documents`` has one row per input row: ``doc_id, source, size, source_size, target,
    taken``. ``slots`` is the mix in order: ``shard, slot, source_no, block, words``, where
    ``words`` says how many of the block's first words the slot takes. ``pieces`` says which
    words of which documents fill a block: ``source_no, block, offset, doc_id, first, words``.
    A source gives its target, rounded to whole words.

    Sources weigh in turn by ``weights`` in the order of their names, a null source last,
    and share the words of all documents; see ``source_targets`` for the limit. A null
    text has no words, and an empty table gives empty results. Rows that repeat an id are
    taken each on its own. The same rows give the same mix, however they are partitioned. The list of sources must fit the driver.
    """
    documents, slots, pieces = _mix(
        docs, F.monotonically_increasing_id(), id_col, text_col, source_col, weights, most, block_words, shard_slots, seed)
    return documents, slots, pieces.drop("row")


def _mix(docs: DataFrame, row: Column, id_col: str, text_col: str, source_col: str, weights: tuple[float, ...],
         most: float, block_words: int, shard_slots: int, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """As ``mix_sources``; ``pieces`` also name the ``row``, which tells apart rows that repeat an id."""
    spark = docs.sparkSession

    @F.pandas_udf("long")
    def n_words(texts: pd.Series) -> pd.Series:
        return pd.Series([len(spaced_words(t)) for t in texts], dtype="int64")

    sized = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        n_words(F.col(text_col).cast("binary")).alias("size"), row.alias("row")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["n"] for r in totals]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most)
    catalogue = spark.createDataFrame(
        [(i, r["source"], s, float(t)) for i, (r, s, t) in enumerate(zip(totals, sizes, targets))],
        "source_no long, name string, source_size long, target double")
    numbered = sized.join(F.broadcast(catalogue), sized["source"].eqNullSafe(catalogue["name"])).drop("name")

    # Running sums per source in two steps, so that a large source is many tasks' work.
    parts = 64 + sum(r["rows"] for r in totals) // 20_000
    dealt = numbered.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    part_sums = dealt.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_sums.select("source_no", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source_no", "part").orderBy("doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("upto", F.sum("size").over(within)).join(offsets, ["source_no", "part"]).select(
        "source_no", "doc_id", "row", "size", (F.col("offset") + F.col("upto") - F.col("size")).alias("start"))
    end = F.col("start") + F.col("size")
    first = F.greatest("start", F.col("block") * block_words)
    pieces = (
        placed.where("size > 0")
        .withColumn("block", F.explode(F.sequence(
            F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))))
        .select("source_no", "block", (first - F.col("block") * block_words).alias("offset"), "doc_id", "row",
                (first - F.col("start")).alias("first"),
                (F.least(end, (F.col("block") + 1) * block_words) - first).alias("words"))
    )
    slots = mix_slots(spark, sizes, [round(t) for t in targets], block_words, shard_slots, seed)
    uses = slots.groupBy("source_no", "block", F.col("words").alias("upto")).agg(F.count(F.lit(1)).alias("uses"))
    used = F.greatest(F.least("words", F.col("upto") - F.col("offset")), F.lit(0)) * F.col("uses")
    # Both tables grow with the corpus, so neither may be broadcast.
    taken = pieces.join(uses.hint("merge"), ["source_no", "block"]).groupBy("row").agg(F.sum(used).alias("taken"))
    documents = numbered.join(taken.hint("merge"), "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    return documents, slots, pieces


def mix_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    most: float = 3.0,
    block_words: int = 64,
    shard_slots: int = 8_192,
    seed: int = 17,
) -> DataFrame:
    """The mix itself: one row for each stretch of a document in a slot.

    Rows have the document's columns, with the stretch as its text, and ``shard, slot, offset,
    words``: where the stretch stands and how many words it has. In this order the texts are the
    mix. These four replace columns of those names. A document comes up as often as the mix
    takes it; see ``mix_sources`` for how much that is and for unusual input.
    """
    place = ["shard", "slot", "offset", "words"]
    others = [c for c in docs.columns if c != text_col and c.lower() not in place]
    numbered = materialize(docs.select(
        F.struct(*others).alias("doc"), F.col(text_col).cast("binary").alias("text"),
        F.monotonically_increasing_id().alias("number")), "mix-documents")
    _, slots, pieces = _mix(
        numbered, F.col("number"), f"doc.`{id_col}`", "text", f"doc.`{source_col}`", weights, most, block_words, shard_slots, seed)
    # Both tables grow with the corpus, so neither may be broadcast.
    cuts = (
        pieces.join(slots.withColumnRenamed("words", "upto").hint("merge"), ["source_no", "block"])
        .withColumn("words", F.least("words", F.col("upto") - F.col("offset"))).where("words > 0")
        .groupBy("row").agg(F.collect_list(F.struct(*place, "first")).alias("cuts"))
    )

    @F.pandas_udf("array<string>")
    def stretches(texts: pd.Series, first: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([stretches_of_words(*row) for row in zip(texts, first, words)])

    cut = numbered.join(cuts.hint("merge"), F.col("number") == F.col("row")).select(
        "doc", "cuts", stretches("text", "cuts.first", "cuts.words").alias("texts"))
    cut = cut.select("doc", F.explode(F.arrays_zip("cuts", "texts")).alias("cut"))
    return cut.select(
        *[F.col("cut.texts").alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns if c == text_col or c in others],
        *[F.col(f"cut.cuts.{name}").alias(name) for name in place])
