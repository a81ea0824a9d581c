"""From raw documents to a training mix, in five stages.

Each stage takes what the one before it kept. ``run`` writes a stage's result to the
shared folder named by ``spark.checkpoint.dir`` and reads it again for the next, so a
lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm import decontamination, exact_dedup, language_id, mixing, simhash
from clickscope.session import materialize
from clickscope.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in known languages, mixed ones too; without any labels, all that have letters."""
    model = language_id.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    found = language_id.identify_languages(docs, model)
    return exact_dedup.without(docs, found.where(F.col("lang_pred") == language_id.UNKNOWN))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the smallest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of nearly equal documents, keep the one with the smallest id."""
    found = simhash.near_duplicate_components(docs, words_per_shingle=3, max_bits=3)
    return exact_dedup.without(docs, found.where("doc_id <> component_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: stretches of documents in their slots, each as often as the mix takes it."""
    return mixing.mix_texts(docs)


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
