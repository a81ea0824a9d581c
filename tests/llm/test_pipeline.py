"""The pipeline's stages on small documents: what goes, what stays and which columns remain."""

import random

import pytest

import corpus_pipeline
from tests.llm.documents import documents, prose
from tests.llm.test_languages import SOUNDS, text


def test_stages(spark, scratch):
    rng = random.Random(6)
    item = prose(rng, 30)
    texts = {i: prose(rng, 200) for i in range(40)}
    rows = [(i, t, "ab"[i % 2]) for i, t in texts.items()]
    rows += [(50, texts[3].replace(" ", "  ")), (51, texts[4] + "."), (52, prose(rng, 40) + " " + item), (53, "123 !"), (54, None)]
    docs = documents(spark, rows).replace("z", "xx", "id").selectExpr("* EXCEPT (lang)", "'xx' AS lang")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    gone = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        ids = lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}
        gone.append(ids(docs) - ids(kept))
        docs = kept
    assert gone[0] == {53, 54} and gone[1] == {50} and gone[2] <= {51} and gone[3] == {52}
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert mixed.columns == [*docs.columns, "shard", "slot", "offset", "words"] and ids(mixed) <= ids(docs)
    words = lambda df: {r[0]: r[1] for r in df.selectExpr("source", "size(split(trim(text), ' +')) AS n").groupBy("source").sum("n").collect()}
    before, after = words(docs), words(mixed)
    assert after == pytest.approx({"a": sum(before.values()) / 3, "b": sum(before.values()) * 2 / 3}, abs=1)


def test_mixed_and_unlabelled_documents_stay(spark, scratch):
    rng = random.Random(8)
    rows = [(i, text(rng, lang, 80), lang) for i, lang in enumerate(list(SOUNDS) * 30)]
    rows += [(100, ". ".join(text(rng, lang, n) for lang, n in (("aa", 400), ("bb", 300), ("cc", 300))), None), (101, "1 + 2", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for known in (docs, docs.selectExpr("doc_id", "text", "CAST(null AS string) AS lang")):
        kept = corpus_pipeline.identify_language(spark, known, scratch)
        assert {r["doc_id"] for r in kept.collect()} == {*range(90), 100}
