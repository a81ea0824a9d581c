"""Language shares: held-out accuracy, mixtures and odd texts."""

import random

import pytest

from clickscope.llm.language_id import identify_languages, learn_languages
from tests.llm.documents import documents

SOUNDS = {
    "aa": ["the", "ing", "tion", "ough", "and", "wh"],
    "bb": ["ung", "sch", "keit", "über", "ein", "pf"],
    "cc": ["eau", "ille", "ère", "que", "oux", "ç"],
}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(text(rng, lang, 80), lang) for lang in SOUNDS for _ in range(30)] + [(None, "aa"), ("the", None), ("", "bb")]
    return learn_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_accuracy_and_odd_texts(spark, model):
    rng = random.Random(2)
    langs = {i: rng.choice(list(SOUNDS)) for i in range(200)}
    rows = [(i, text(rng, lang, rng.randint(4, 300))) for i, lang in langs.items()]
    odd = [(900, None), (901, ""), (902, "12 + 3 = !"), (903, "Über " * 50_000)]
    got = {r["doc_id"]: r for r in identify_languages(documents(spark, rows + odd), model).collect()}
    assert sum(got[i]["lang_pred"] == lang for i, lang in langs.items()) >= 198
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (900, 901, 902))
    assert got[903]["lang_pred"] == "bb"
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_mixtures_have_the_right_shares(spark, model):
    rng = random.Random(3)
    mixed = text(rng, "aa", 300) + ". " + text(rng, "cc", 150)
    part = len(mixed.split(". ")[0].encode()) / len(mixed.encode())
    row = identify_languages(documents(spark, [(1, mixed)]), model).first()
    assert set(row["shares"]) == {"aa", "cc"}
    assert row["lang_pred"] == "aa" and row["score"] == pytest.approx(part, abs=0.05)


@pytest.mark.parametrize("seed", range(4))
def test_a_language_of_few_texts_with_many_copies_is_learned(spark, seed):
    rng = random.Random(seed)
    few = spark.createDataFrame([(text(rng, "cc", 40), "cc") for _ in range(10)], "text string, lang string")
    many = spark.createDataFrame([(text(rng, "aa", 40), "aa") for _ in range(300)], "text string, lang string")
    copies = few.crossJoin(spark.range(4_000)).drop("id")
    model = learn_languages(copies.unionByName(many), rows_per_language=50)
    assert model.languages == ["aa", "cc"]
    rows = [(i, text(rng, lang, 60)) for i, lang in enumerate(["aa", "cc"] * 5)]
    assert [r["lang_pred"] for r in identify_languages(documents(spark, rows), model).orderBy("doc_id").collect()] == ["aa", "cc"] * 5


def test_without_labels_nothing_is_known(spark):
    model = learn_languages(spark.createDataFrame([("x", None)], "text string, lang string"))
    assert identify_languages(documents(spark, [(1, "abc")]), model).first()["lang_pred"] == "und"
    assert identify_languages(documents(spark, []), model).count() == 0
