"""Find licence notices by their rarest words and where those stand to each other.

Templates are indexed by word and position. How rare a word is comes from all documents
scanned. In a file only the rarest licence words are looked up; where such a word stands
says where its template would start. The template's other rare words must agree on that
start, and its key phrase must stand there word for word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.text import alphanumeric_words


@dataclass(frozen=True)
class Template:
    """A licence notice: its label, a key phrase it must contain, and its text."""

    label: str
    phrase: str
    text: str


# Names of licences: the phrase is the whole template, and every place of it counts.
NAMES = (
    Template("mit", "mit license", "mit license"),
    Template("apache", "apache license", "apache license"),
    Template("gpl", "general public license", "general public license"),
)

# Without what varies between files: the work's name and the version.
_GNU = ("free software you can redistribute it and or modify it under the terms of the gnu {name} as published by "
        "the free software foundation either version")
_NO_WARRANTY = ("is distributed in the hope that it will be useful but without any warranty without even the implied warranty of "
                "merchantability or fitness for a particular purpose see the gnu {name} for more details")


def _gnu(label: str, name: str) -> tuple[Template, Template]:
    """The two sentences that the GNU licences ask for at the head of a file."""
    return (Template(label, f"gnu {name} as published by", _GNU.format(name=name)),
            Template(label, f"see the gnu {name} for more details", _NO_WARRANTY.format(name=name)))


# Sentences from the notices that the licences ask to be included, and from their conditions.
NOTICES = (
    *_gnu("gpl", "general public license"),
    *_gnu("lgpl", "lesser general public license"),
    *_gnu("agpl", "affero general public license"),
    Template("apache", "licensed under the apache license",
             "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
             "with the license you may obtain a copy of the license at"),
    Template("apache", "distributed under the license is distributed on an as is basis",
             "unless required by applicable law or agreed to in writing software distributed under the license is distributed "
             "on an as is basis without warranties or conditions of any kind either express or implied"),
    Template("mit", "the above copyright notice and this permission notice shall be included",
             "the above copyright notice and this permission notice shall be included in all copies or substantial "
             "portions of the software"),
    Template("bsd", "redistributions of source code must retain the above copyright notice",
             "redistributions of source code must retain the above copyright notice this list of conditions and the "
             "following disclaimer"),
    Template("bsd-3-clause", "contributors may be used to endorse or promote products",
             "contributors may be used to endorse or promote products derived from this software without specific prior "
             "written permission"),
    Template("mpl", "mozilla public license v 2 0",
             "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
             "distributed with this file you can obtain one at"),
    Template("mit", "permission is hereby granted free of charge",
             "permission is hereby granted free of charge to any person obtaining a copy of this software "
             "and associated documentation files"),
    Template("bsd", "redistribution and use in source and binary forms",
             "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met"),
    Template("isc", "permission to use copy modify",
             "permission to use copy modify and or distribute this software for any purpose with or without fee "
             "is hereby granted"),
    Template("mpl", "mozilla public license",
             "this source code form is subject to the terms of the mozilla public license"),
    Template("lgpl", "lesser general public license", "gnu lesser general public license"),
    Template("cc", "creative commons", "this work is licensed under a creative commons"),
    Template("cc-by-nc", "cc by nc", "licensed under cc by nc"),
    Template("unlicense", "released into the public domain",
             "this is free and unencumbered software released into the public domain"),
)


class RareWordIndex:
    """Postings of the templates' rarest words, with positions relative to the key phrase.

    A template counts if ``least`` of its ``anchors`` rarest words stand in their places.
    Then one of the very rarest does, so no others need postings, and common words are
    never looked up.
    """

    def __init__(self, frequency: dict[bytes, int], least: float, anchors: int = 4):
        self.least = least
        self.postings: dict[bytes, list] = {}
        for template in (*NAMES, *NOTICES):
            phrase, text = template.phrase.encode().split(), template.text.encode().split()
            start = next(i for i in range(len(text)) if text[i:i + len(phrase)] == phrase)
            rare = sorted(range(len(text)), key=lambda i: (frequency.get(text[i], 0), text[i], i))[:anchors]
            places = [(i - start, text[i]) for i in rare]
            for place, word in places[:len(rare) - math.ceil(least * len(rare)) + 1]:
                self.postings.setdefault(word, []).append((place, template, phrase, places))

    def find(self, words: list[bytes]) -> Iterator[tuple[Template, int, float]]:
        """Template, start of its phrase and share of its rare words in their places."""
        seen = set()
        for rare in self.postings.keys() & set(words):
            at = -1
            for _ in range(words.count(rare)):
                at = words.index(rare, at + 1)
                for place, template, phrase, places in self.postings[rare]:
                    start = at - place
                    if start < 0 or (template, start) in seen or words[start:start + len(phrase)] != phrase:
                        continue
                    seen.add((template, start))
                    met = sum(0 <= start + i < len(words) and words[start + i] == word for i, word in places)
                    if met >= self.least * len(places):
                        yield template, start, met / len(places)


def _document_frequency(docs: DataFrame, text_col: str) -> dict[bytes, int]:
    """In how many documents each template word occurs; a row per such word at most."""
    vocabulary = {w for t in (*NAMES, *NOTICES) for w in t.text.encode().split()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = dict.fromkeys(vocabulary, 0)
        for batch in batches:
            for text in batch["text"]:
                for word in vocabulary.intersection(alphanumeric_words(text)):
                    seen[word] += 1
        yield pd.DataFrame({"word": [w.decode() for w in seen], "n": list(seen.values())})

    counted = docs.select(F.col(text_col).cast("binary").alias("text")).mapInPandas(count, "word string, n long")
    return {r["word"].encode(): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.75
) -> DataFrame:
    """Per document: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``n_base`` counts all places of a licence's name, and ``first_word`` and ``last_word``
    are the least and greatest of their word numbers (null without any). ``labels`` adds
    the notices of which ``least`` of the rare words stand in place; ``score`` is the
    best such share, or 0.5 where only a name stands. Null and empty texts have no words,
    repeated rows get a row each, and an empty table gives an empty result.
    """
    index = RareWordIndex(_document_frequency(docs, text_col), least)
    names = set(NAMES)

    def scan(text: bytes | None) -> tuple:
        words = alphanumeric_words(text)
        places, base, labels, score = [], set(), set(), 0.0
        for template, start, share in index.find(words):
            if template in names:
                places.append(start)
                base.add(template.label)
                score = max(score, 0.5)
            else:
                labels.add(template.label)
                score = max(score, share)
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | labels)), score)

    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, "
                  "base_labels string, labels string, score double")
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = pd.DataFrame([scan(t) for t in batch], columns=columns)
            yield rows.astype({"first_word": "Int64", "last_word": "Int64", "score": np.float64})

    return docs.select(F.col(id_col).alias("doc_id"), found(F.col(text_col).cast("binary")).alias("found")).select(
        "doc_id", "found.*")
