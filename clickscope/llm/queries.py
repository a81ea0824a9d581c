"""The operators with production settings, over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm import (
    collocations, decontamination, exact_dedup, language_id, licenses, mixing, packing, passages, repeats, simhash,
)
from clickscope.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _held_out(doc_id: str = "doc_id"):
    """Every fifth document, by a checksum of its id, is kept for testing."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat an earlier text, and which one stays for them."""
    return exact_dedup.duplicate_groups(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.near_duplicate_components(
        _table(spark, tables_dir, "documents"), words_per_shingle=3, max_bits=3)


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontamination.benchmark_overlap(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.withColumn("items_sha256", F.sha2(F.array_join("item_ids", ","), 256))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document; a fifth of the documents is never learned from."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.learn_languages(docs.where(~_held_out()))
    found = language_id.identify_languages(docs, model)
    return found.withColumn("held_out", _held_out()).select("doc_id", "held_out", "lang_pred", "score", "shares")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2 and 3 takes from each document."""
    documents, _, _ = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return documents


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents name or whose notices they hold."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur again."""
    found = repeats.cut_repeats(_table(spark, tables_dir, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share passages of fifty words or nearly so."""
    return passages.passage_classes(_table(spark, tables_dir, "documents"), least_words=50, similarity=0.8)


def collocations_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words keep together most."""
    return collocations.phrase_collocations(
        _table(spark, tables_dir, "documents"), group_col="lang", longest=3, least_count=10, top=2_000)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2,048 tokens."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), longest=2_048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
