"""Exact duplicate removal that survives texts copied into a third of all rows.

A frequent-items sketch (Misra-Gries counters, merged over all partitions) names the
digests that may be frequent. Their exact counts and first documents form a table of
bounded size, which is broadcast: rows of frequent texts are decided where they are
read. Only the other digests are shuffled, and none of those has a large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.session import materialize

# A run of white space that is not already a single space.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), _UNEVEN_SPACE, " ")


def duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent: int = 1_000,
    counters: int = 10_000,
) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their normalised forms are; of equal texts the smallest id
    stays. ``frequent`` bounds the broadcast table and ``counters`` the sketch; they
    steer the cost only, never the result. Rows that repeat an id share its fate, and
    a null id never wins over a given one. An empty table gives an empty result.
    """
    digests = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256"),
        ),
        "digests",
    )
    group = [F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    candidates = digests.select(
        F.explode(F.expr(f"approx_top_k(text_sha256, {frequent}, {counters})")).alias("top")
    ).select(F.col("top.item").alias("text_sha256"))
    winners = (
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256").agg(*group)
        .where("group_size > 1")
    )
    winners = materialize(winners, "frequent-digests")
    marked = digests.join(F.broadcast(winners), "text_sha256", "left")
    decided = marked.where(F.col("group_size").isNotNull())
    same = Window.partitionBy("text_sha256")
    others = (
        marked.where(F.col("group_size").isNull())
        .select("doc_id", "text_sha256")
        .withColumn("keep_id", F.min("doc_id").over(same))
        .withColumn("group_size", F.count(F.lit(1)).over(same))
    )
    return decided.unionByName(others).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text an earlier id has; all columns are kept.

    Rows without an id cannot be named, so they stay.
    """
    return without(docs, duplicate_groups(docs, id_col, text_col).where("not kept"), id_col)


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` minus the rows whose id is among ``dropped.doc_id``."""
    gone = dropped.select(F.col("doc_id").alias("__dropped_id"))
    return docs.join(gone, docs[id_col] == gone["__dropped_id"], "left_anti")
