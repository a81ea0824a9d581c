"""Row numbers over a global order without moving every row into one task.

``row_number()`` over a window with no partition gathers the whole table into a
single partition. Here the table is range-partitioned by the sort keys and written once
with each row's partition number. Rows are then numbered within their partition, and the
start of every partition comes from a cumulative sum over the partitions' counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.session import materialize


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (ties broken arbitrarily)."""
    ranged = materialize(
        df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranked")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    # One row per partition: bounded by the shuffle partition count.
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )
