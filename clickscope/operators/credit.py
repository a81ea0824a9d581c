"""Which click an install should be credited to: the source's last one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_click_credit(clicks: DataFrame, slice_seconds: int = 60) -> DataFrame:
    """One row per install: ``click_id, channel, last_click_id, last_channel``.

    Installs are the rows with ``is_attributed = 1`` and an ``attributed_time``. The last click is
    the latest of the same ``ip`` and ``app`` up to that time, ties going to the larger click id.
    It is null if there is none, or if the install's ip or app is null.

    Histories are cut into slices of time. A task sorts one slice of a source and app, and the last
    click of earlier slices is carried in, so a busy source is many tasks' work.
    """
    known = F.col("ip").isNotNull() & F.col("app").isNotNull()
    click = F.struct("click_time", "click_id", "channel")
    install = F.struct("click_id", "channel")
    installs = clicks.where("is_attributed = 1 AND attributed_time IS NOT NULL")
    events = (
        clicks.where(known & F.col("click_time").isNotNull())
        .select("ip", "app", F.col("click_time").alias("time"), click.alias("click"), F.lit(None).cast("struct<click_id:bigint,channel:bigint>").alias("install"))
        .unionByName(installs.where(known).select(
            "ip", "app", F.col("attributed_time").alias("time"),
            F.lit(None).cast("struct<click_time:timestamp,click_id:bigint,channel:bigint>").alias("click"), install.alias("install")))
        .withColumn("slice", F.floor(F.unix_seconds("time") / slice_seconds))
    )
    keys = ["ip", "app", "slice"]
    earlier = Window.partitionBy("ip", "app").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy(*keys).agg(F.max("click").alias("click"), F.count("install").alias("installs")).withColumn(
        "before", F.max("click").over(earlier)).where("installs > 0").select(*keys, "before")
    so_far = Window.partitionBy(*keys).orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("last", F.max("click").over(so_far)).where("install IS NOT NULL").join(before, keys).select(
        "install.*", F.coalesce("last", "before").alias("last"))
    return found.select(
        "click_id", "channel", F.col("last.click_id").alias("last_click_id"), F.col("last.channel").alias("last_channel"),
    ).unionByName(installs.where(~known).select(
        "click_id", "channel", F.lit(None).cast("long").alias("last_click_id"), F.lit(None).cast("long").alias("last_channel")))
