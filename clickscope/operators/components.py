"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.session import materialize


def _hook(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node to the least of them.

    The least neighbour comes from an aggregate that combines before the shuffle and a
    join that Spark can split, so a node with very many links is no single task's work.
    """
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    joined = links.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two integer columns ``a, b``).

    ``component`` is the least node that can be reached. Stars are merged in alternating
    steps until nothing moves, which takes few rounds even for long chains. Each round
    is written to the shared folder, so lost executors cost one round at most. Links
    from a node to itself and links with a null end are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = materialize(links.where("a > b").distinct(), "links")
    before = None
    while True:
        links = materialize(_hook(_hook(links, larger=True), larger=False), "links")
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
