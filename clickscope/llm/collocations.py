"""Phrases whose words occur together far more often than apart.

Phrases are counted without spelling them out. Prefix sums of a polynomial over the word
hashes give the fingerprint of every run of words in a text (Rabin-Karp); tasks count equal
fingerprints, and the shuffle adds up the counts and keeps the place of one occurrence.
Only frequent phrases are then read back from the texts. A second fingerprint tells
where different phrases share the first one, and those are counted by their text.

Longer phrases are counted in later passes, and only if the phrases within them may be
frequent. What is known of those is a table of bits with a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.llm.known_bits import known_bits, may_be_known
from clickscope.llm.repeats import joined
from clickscope.session import materialize

_CHUNK = 1 << 20
_VOCABULARY = 1 << 20
_LENGTHS = 16  # a place and a length share one number
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_TO_BREAKS = bytes.maketrans(b",;:!?\n\v\f\r", b"." * 9)
_TOTAL = 0  # the phrase of no words stands wherever a word does


def words_and_breaks(text: bytes | None) -> list[bytes]:
    """Lower-case words, and a full stop for each mark or line end that parts them."""
    return text.lower().translate(_TO_BREAKS).replace(b".", b" . ").split() if text else []


class _Vocabulary(dict):
    """Words as numbers, in the order of their 128-bit hashes in ``digests``. A break is zero."""

    def __init__(self):
        super().__init__({b".": 0})
        self.digests = bytearray(16)

    def __missing__(self, word: bytes) -> int:
        self.digests += xxhash.xxh3_128_digest(word)
        number = self[word] = len(self)
        return number


def _powers(base: int, number: int) -> np.ndarray:
    powers = np.full(number, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class _Run:
    """The words of several documents in a row, with the polynomials over their hashes."""

    def __init__(self, vocabulary: _Vocabulary, bits: int):
        self.vocabulary, self.unused = vocabulary, np.uint64(64 - bits)
        self.words, self.starts, self.docs, self.groups = [], [], [], []

    def add(self, doc: pa.Scalar, group: str, words: list[bytes]) -> None:
        self.starts.append(len(self.words))
        self.docs.append(doc)
        self.groups.append(xxhash.xxh64_intdigest(group))
        self.words += map(self.vocabulary.__getitem__, words)
        self.words.append(0)

    def seal(self) -> None:
        self.words = np.array(self.words, np.int64)
        self.starts = np.array(self.starts, np.int64)
        self.owner = np.repeat(np.arange(len(self.docs)), np.diff(self.starts, append=len(self.words)))
        self.breaks = np.concatenate(([0], np.cumsum(self.words == 0)))
        powers, self.back = _powers(_BASE, len(self.words)), _powers(pow(_BASE, -1, 1 << 64), len(self.words))
        hashes = np.frombuffer(bytes(self.vocabulary.digests), np.uint64).reshape(-1, 2).T
        self.sums = np.zeros((2, len(self.words) + 1), np.uint64)
        for hashed, sums in zip(hashes, self.sums):
            np.cumsum(hashed[self.words] * powers, out=sums[1:])
        self.groups = np.array(self.groups, np.uint64)

    def phrases(self, length: int) -> np.ndarray:
        """Where ``length`` words stand without a break; for none, where any word stands."""
        if length == _TOTAL:
            return np.flatnonzero(self.words)
        return np.flatnonzero(self.breaks[length:] == self.breaks[:-length])

    def fingerprints(self, at: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Fingerprints of the phrases at these places; they differ between groups."""
        return self._hashed(0, at, length) >> self.unused << self.unused

    def checks(self, at: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Second, shorter fingerprints."""
        return (self._hashed(1, at, length) >> np.uint64(33)).astype(np.int32)

    def _hashed(self, which: int, at: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        value = (self.sums[which][at + length] - self.sums[which][at]) * self.back[at]
        value = ((value ^ self.groups[self.owner[at]]) + np.asarray(length, np.uint64)) * _MIX
        return value ^ value >> np.uint64(32)


def _count_phrases(lengths: list[int], known, bits: int):
    """Arrow task over ``doc, group, text``: fingerprints with their counts and one place each."""

    def counted(run: _Run) -> Iterator[pa.RecordBatch]:
        run.seal()
        docs = pa.array(run.docs)
        for length in lengths:
            at = run.phrases(length)
            if known is not None:
                for first in (0, 1):
                    at = at[may_be_known(known.value, run.fingerprints(at + first, length - 1))]
            if not len(at):
                continue
            prints = run.fingerprints(at, length)
            order = np.argsort(prints)
            at, prints = at[order], prints[order]
            checks = run.checks(at, length)
            new = np.concatenate(([True], (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])))
            first = np.flatnonzero(new)
            place = at[first]
            owner = run.owner[place]
            yield pa.record_batch([
                pa.array(prints[first].view(np.int64)), pa.array(checks[first]), pa.array(np.diff(first, append=len(at))),
                docs.take(pa.array(owner)),
                pa.array((place - run.starts[owner]) * _LENGTHS + length)], names=["print", "check", "copies", "doc", "at"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = _Run(_Vocabulary(), bits)
        for batch in batches:
            for doc, group, text in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2)):
                run.add(doc, group, words_and_breaks(text.as_py()))
                if len(run.words) >= _CHUNK:
                    yield from counted(run)
                    run = _Run(run.vocabulary if len(run.vocabulary) < _VOCABULARY else _Vocabulary(), bits)
        if run.docs:
            yield from counted(run)

    return rows


def _read_phrases(bits: int):
    """Arrow task over ``doc, group, text, places``: the phrases at these places, if their fingerprints agree."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, group, text, places in zip(*batch.columns):
                words = words_and_breaks(text.as_py())
                run = _Run(_Vocabulary(), bits)
                run.add(doc, group.as_py(), words)
                run.seal()
                prints, checks, copies, packed = places.values.flatten()
                at, length = np.divmod(packed.to_numpy(), _LENGTHS)
                same = np.flatnonzero(at + length <= len(words))
                same = same[(run.fingerprints(at[same], length[same]).view(np.int64) == prints.to_numpy()[same])
                            & (run.checks(at[same], length[same]) == checks.to_numpy()[same])]
                phrases = [b" ".join(words[a:a + n]).decode() for a, n in zip(at[same].tolist(), length[same].tolist())]
                same = pa.array(same)
                yield pa.record_batch([
                    prints.take(same), checks.take(same), pa.repeat(doc, len(same)), packed.take(same),
                    pa.repeat(group, len(same)), pa.array(phrases, pa.string()), copies.take(same)],
                    names=["print", "check", "doc", "at", "group", "phrase", "copies"])

    return joined(rows)


def _spelled(texts: DataFrame, places: DataFrame, bits: int) -> DataFrame:
    """``group, phrase, copies, length`` for rows ``print, check, copies, doc, at``."""
    kind = texts.schema["doc"].dataType.simpleString()
    by_doc = places.groupBy(F.col("doc").alias("held")).agg(
        F.collect_list(F.struct("print", "check", "copies", "at")).alias("places"))
    read = (
        texts.join(by_doc, F.col("doc").eqNullSafe(F.col("held"))).select("doc", "group", "text", "places")
        .mapInArrow(_read_phrases(bits),
                    f"print long, check int, doc {kind}, at long, group string, phrase string, copies long")
    )
    # Documents that share an id are read at each other's places too.
    return read.dropDuplicates(["print", "check", "doc", "at"]).select(
        "group", "phrase", "copies", (F.col("at") % _LENGTHS).alias("length"))


def frequent_phrases(
    docs: DataFrame, id_col: str, text_col: str, group_col: str, longest: int, least_count: int, bits: int = 64
) -> DataFrame:
    """``group, phrase, copies, length`` of all phrases of up to ``longest`` words that occur often enough.

    A row of length zero per group counts all its words. ``bits`` is the size of the first
    fingerprint; with fewer bits more phrases are counted by their text.
    """
    texts = docs.select(
        F.col(id_col).alias("doc"), F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("group"),
        F.col(text_col).cast("binary").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    often = f"copies >= {least_count} OR shortest = {_TOTAL}"
    found, known = [], None
    for lengths in [[_TOTAL, 1, 2], *([n] for n in range(3, longest + 1))]:
        counted = texts.mapInArrow(
            _count_phrases(lengths, known, bits), f"print long, check int, copies long, doc {kind}, at long")
        frequent = materialize(
            counted.groupBy("print").agg(
                F.sum("copies").alias("copies"), F.min("check").alias("check"), F.max("check").alias("other"),
                F.first("doc").alias("doc"), F.first("at").alias("at"), F.min(F.col("at") % _LENGTHS).alias("shortest"),
            ).where(often),
            "frequent-fingerprints")
        shared = frequent.where("check <> other").select("print")
        if not shared.isEmpty():
            again = counted.join(shared, "print").groupBy("print", "check", "doc", "at").agg(F.sum("copies").alias("copies"))
            found.append(_spelled(texts, again, bits).groupBy("group", "phrase", "length").agg(F.sum("copies").alias("copies"))
                         .where(f"copies >= {least_count} OR length = {_TOTAL}"))
        found.append(_spelled(texts, frequent.where("check = other").drop("other", "shortest"), bits))
        if lengths[-1] < longest:
            known = known_bits(frequent, "print")
    phrases = found[0].select("group", "phrase", "copies", "length")
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return materialize(phrases, "frequent-phrases")


def phrase_collocations(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_col: str = "lang",
    longest: int = 3,
    least_count: int = 10,
    top: int = 2_000,
    absorbed_percent: int = 50,
    bits: int = 64,
) -> DataFrame:
    """The best phrases of each group: ``lang, rank, phrase, a, l, r, n, score``.

    Words are parted by spaces and tabs; phrases of 2 to ``longest`` words don't run across
    ``.,;:!?`` or line ends. ``a`` counts a phrase's occurrences, ``least_count`` at least.
    Cut in two, its parts occur ``l`` and ``r`` times, and it scores a million times
    a * a / (l * r), rounded down, at the cut that scores least (the first of equal ones).
    ``n`` counts the group's words. A phrase is left out if a longer one that holds it has at
    least ``absorbed_percent`` of its occurrences. Equal scores are ordered by ``a``, then by
    the phrase. ``bits`` is the size of the fingerprints; it steers the cost only.

    A null group is called ``und``; null and empty texts have no words. Repeated rows count
    each time. An empty table gives an empty result.
    """
    phrases = frequent_phrases(docs, id_col, text_col, group_col, longest, least_count, bits)
    words = F.split("phrase", " ", -1)
    part = lambda first, length: F.array_join(F.slice(words, first, length), " ")
    candidates = phrases.where("length >= 2").select("group", "phrase", F.col("copies").alias("a"), "length")
    counts = phrases.where("length >= 1")
    count_of = lambda name: counts.select("group", F.col("phrase").alias(f"{name}_part"), F.col("copies").alias(name))
    whole = lambda name: F.col(name).cast("decimal(38,0)")
    cuts = (
        candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length").cast("int") - 1)))
        .withColumns({"l_part": part(F.lit(1), F.col("k")), "r_part": part(F.col("k") + 1, F.col("length").cast("int") - F.col("k"))})
        .join(count_of("l"), ["group", "l_part"]).join(count_of("r"), ["group", "r_part"])
        .withColumns({"above": whole("a") * whole("a") * 1_000_000, "below": whole("l") * whole("r")})
        .groupBy("group", "phrase", "a")
        .agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
    )
    spans = [F.when(F.col("length") >= max(i + n, n + 1), part(F.lit(i + 1), F.lit(n)))
             for n in range(2, longest) for i in range(longest - n + 1)]
    if spans:
        absorbing = candidates.where("length >= 3").select("group", F.explode(F.array(*spans)).alias("phrase"), "a").groupBy(
            "group", "phrase").agg(F.max("a").alias("longer"))
        cuts = cuts.join(absorbing, ["group", "phrase"], "left").where(
            f"longer IS NULL OR 100 * longer < {absorbed_percent} * a")
    best = Window.partitionBy("group").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = phrases.where(f"length = {_TOTAL}").select("group", F.col("copies").alias("n"))
    return (
        cuts.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
        .join(totals, "group")
        .select(F.col("group").alias(group_col), "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
