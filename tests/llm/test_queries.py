"""The queries over a folder of tables keep what they promise."""

import hashlib
import os
import re
import zlib

import pytest

from clickscope.llm import queries


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def texts(spark, tables):
    return [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]


def test_every_document_has_a_row(spark, tables, texts):
    for query in (queries.exact_duplicates, queries.near_duplicates, queries.benchmark_hits, queries.document_languages,
                  queries.source_mix, queries.license_notices):
        found = query(spark, tables).select("doc_id").collect()
        assert sorted(str(r[0]) for r in found) == sorted(str(i) for i, _ in texts), query.__name__


def test_held_out_documents_and_item_digests(spark, tables):
    for r in queries.document_languages(spark, tables).collect():
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1
    for r in queries.benchmark_hits(spark, tables).collect():
        assert r["items_sha256"] == hashlib.sha256(",".join(r["item_ids"]).encode()).hexdigest()
        assert r["n_items"] == len(r["item_ids"]) and r["contaminated"] == (r["n_hit"] > 0)


def test_kept_text_of_documents_without_repeats(spark, tables, texts):
    kept = {(r["doc_id"], r["n_bytes"]): r for r in queries.repeated_text(spark, tables).collect()}
    for i, text in texts:
        own = (text or "").encode()
        r = kept[i, len(own)]
        if not r["n_removed"]:
            assert r["n_spans"] == 0 and r["kept_sha256"] == hashlib.sha256(own).hexdigest()


def test_packed_pieces_and_collocations(spark, tables, texts):
    sizes = {}
    for r in queries.packed_sequences(spark, tables).collect():
        assert 0 < r["length"] <= 2048 - r["offset"]
        sizes[r["sequence_id"]] = sizes.get(r["sequence_id"], 0) + r["length"]
    assert all(n == 2048 or n & n - 1 == 0 for n in sizes.values())
    for r in queries.collocations_by_language(spark, tables).collect():
        assert r["score"] == 10**6 * r["a"]**2 // (r["l"] * r["r"]) and r["a"] >= 10 and r["rank"] <= 2000
        assert not re.search(r"[.,;:!?\n\t]", r["phrase"])
