"""How far the values of a table have moved from those of an older one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.session import materialize


def distribution_distances(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: ``feature, old_values, new_values, distance, unseen_values``.

    ``distance`` is the greatest difference, over all numbers v, between the shares of old
    and of new values up to v (the two-sample Kolmogorov-Smirnov statistic). It is exact,
    and null if a side has no values. ``unseen_values`` counts new values that equal no old
    one. Nulls are ignored.

    Equal values are counted before the shuffle. Range partitions then hold neighbouring
    values, and a column's running shares start from the sums of the partitions before, so
    a column with very many values is many tasks' work.
    """

    def values(rows: DataFrame, side: str) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]
        return (
            rows.select(F.explode(F.array(*pairs)).alias("pair")).select("pair.*").where("value IS NOT NULL")
            .select("feature", "value", F.lit(int(side == "old")).alias("old"), F.lit(int(side == "new")).alias("new"))
        )

    counts = values(old, "old").unionByName(values(new, "new")).groupBy("feature", "value").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))
    ranged = materialize(
        counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()), "value-counts")

    # One row per column and partition.
    parts = ranged.groupBy("feature", "part").agg(F.sum("old").alias("old_part"), F.sum("new").alias("new_part"))
    whole, earlier = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = parts.select(
        "feature", "part",
        *[F.coalesce(F.sum(f"{side}_part").over(earlier), F.lit(0)).alias(f"{side}_before") for side in ("old", "new")],
        *[F.sum(f"{side}_part").over(whole).alias(f"{side}_values") for side in ("old", "new")])

    upto = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda side: F.try_divide(
        (F.col(f"{side}_before") + F.sum(side).over(upto)).cast("double"), F.col(f"{side}_values"))
    measured = (
        ranged.join(parts, ["feature", "part"])
        .select("feature", "old", "new", "old_values", "new_values", F.abs(share("old") - share("new")).alias("apart"))
        .groupBy("feature").agg(
            F.first("old_values").alias("old_values"), F.first("new_values").alias("new_values"),
            F.max("apart").alias("distance"),
            F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)).alias("unseen_values"))
    )
    every = old.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return every.join(measured, "feature", "left").fillna(0, ["old_values", "new_values", "unseen_values"])
