"""Languages of a document as a mixture, fitted by expectation-maximisation.

Each language is a table of byte trigram probabilities learned from labelled texts. A
text is cut into short units; the mixture's shares are fitted to the units' likelihoods
under each language. Of the sets of the strongest languages the one with the best
penalised likelihood is chosen, so a stray word does not add a language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_BUCKETS = 1 << 16
_UNIT = 64
_CHUNK = 1 << 20
_NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
_TO_LETTERS = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))


def _trigrams(letters: bytes) -> np.ndarray:
    """Bucket of every three bytes in a row."""
    b = np.frombuffer(letters, np.uint8).astype(np.uint32)
    packed = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
    return packed >> np.uint32(16)


def _letters(text: str | None) -> bytes:
    """Lower-case text with all else than letters as spaces; empty if it has no letter."""
    if not text or not any(map(str.isalpha, text)):
        return b""
    return b" " + text.lower().encode("utf-8", "replace").translate(_TO_LETTERS) + b" "


@dataclass
class LanguageModel:
    """Log probability of each trigram bucket, one column per language."""

    languages: list[str]
    log_probs: np.ndarray

    def units(self, letters: bytes) -> np.ndarray:
        """Log likelihood of each unit of the text under each language."""
        parts = []
        for i in range(0, len(letters) - 2, _CHUNK):
            grams = _trigrams(letters[i:i + _CHUNK + 2])
            parts.append(np.add.reduceat(self.log_probs[grams], np.arange(0, len(grams), _UNIT), axis=0))
        return np.concatenate(parts).astype(np.float64)

    def shares(self, text: str | None, penalty: float) -> dict[str, float]:
        """Share of each language of the chosen set; empty for a text without letters."""
        letters = _letters(text)
        if not letters or not self.languages:
            return {}
        units = self.units(letters)
        cost = penalty * np.log(1 + len(units))
        alone = units.sum(axis=0)
        best = int(alone.argmax())
        if units.max(axis=1).sum() - alone[best] <= cost:  # no mixture can gain more than this
            return {self.languages[best]: 1.0}
        order = np.argsort(-_mixture(units)[0], kind="stable")
        chosen, value = ([best], np.ones(1)), alone[best]
        for size in range(2, len(order) + 1):
            share, fit = _mixture(units[:, order[:size]])
            if fit - cost * (size - 1) > value:
                chosen, value = (order[:size].tolist(), share), fit - cost * (size - 1)
        return {self.languages[i]: float(s) for i, s in zip(*chosen)}


def _mixture(units: np.ndarray, steps: int = 50) -> tuple[np.ndarray, float]:
    """Shares that maximise the likelihood of the units, and its logarithm."""
    top = units.max(axis=1, keepdims=True)
    likely = np.exp(units - top)
    share = np.full(units.shape[1], 1 / units.shape[1])
    for _ in range(steps):
        mixed = likely @ share
        new = share * (likely / mixed[:, None]).mean(axis=0)
        moved, share = np.abs(new - share).max(), new
        if moved < 1e-4:
            break
    return share, float((np.log(likely @ share + 1e-300) + top[:, 0]).sum())


def learn_languages(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    rows_per_language: int = 4_000,
    smoothing: float = 0.5,
) -> LanguageModel:
    """Learn from rows with a text and a language.

    About ``rows_per_language`` different texts of each language are used, picked by a hash,
    so the model's cost does not grow with the table. Copies of a text count once: however
    many there are, no language is lost. The model itself holds 65,536 numbers per language.
    Without usable rows it knows no language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.zeros((_BUCKETS, 0), np.float32))
    pick = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.element_at(
        F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(min(1, rows_per_language / max(1, n)) * (1 << 30)))]),
        F.col("lang"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                letters = _letters(text)
                if letters:
                    tables[lang] += np.bincount(_trigrams(letters), minlength=_BUCKETS)
        for lang, table in tables.items():
            seen = np.flatnonzero(table)
            yield pd.DataFrame({"lang": lang, "gram": seen, "n": table[seen]})

    grams = rows.where(pick).dropDuplicates(["text", "lang"]).mapInPandas(count, "lang string, gram long, n long")
    grams = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(grams["lang"].unique())
    table = np.full((_BUCKETS, len(languages)), smoothing)
    table[grams["gram"], np.searchsorted(languages, grams["lang"])] += grams["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    penalty: float = 3.0,
) -> DataFrame:
    """Per document: ``doc_id, lang_pred, score, shares``.

    ``shares`` maps each language found to its part of the text, ``lang_pred`` is the
    largest and ``score`` its share. Null texts and texts without letters give ``und``
    with score 0, as does a model without languages. Repeated rows each get a row, and an
    empty table gives an empty result. ``penalty`` is the log likelihood,
    per logarithm of the text's units, that one more language must gain.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed table per language

    @F.pandas_udf("map<string,double>")
    def shares(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shared.value.shares(t, penalty) for t in batch], dtype=object)

    found = docs.select(F.col(id_col).alias("doc_id"), shares(F.col(text_col).cast("string")).alias("shares"))
    score = F.array_max(F.map_values("shares"))
    best = F.get(F.array_sort(F.map_keys(F.map_filter("shares", lambda _, s: s == score))), F.lit(0))
    return found.select(
        "doc_id", F.coalesce(best, F.lit(UNKNOWN)).alias("lang_pred"),
        F.least(F.coalesce(score, F.lit(0.0)), F.lit(1.0)).alias("score"), "shares")
