"""How sources behave over time: visits, rhythm, and how fast they click."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.time import epoch_seconds
from clickscope.operators.click_windows import TIME, add_source_stats, with_epoch_seconds


def click_sessions(clicks: DataFrame, gap: int = 600) -> DataFrame:
    """One row per visit: ``ip, visit_start, visit_end, clicks, apps, attributed``.

    A visit goes on while each click follows the one before by at most ``gap`` seconds.
    Clicks without a time are left out; null ips count as one source.

    Clicks in the same ``gap`` seconds of the clock always share a visit, so they are
    summed up before the shuffle. A source then has few rows a day, however much it clicks.
    """
    slots = clicks.where("click_time IS NOT NULL").withColumn("second", epoch_seconds("click_time")).groupBy(
        "ip", F.floor(F.col("second") / gap).alias("slot")).agg(
        F.min("second").alias("first"), F.max("second").alias("last"), F.count(F.lit(1)).alias("clicks"),
        F.collect_set("app").alias("apps"), F.count_if(F.col("is_attributed") == 1).alias("attributed"))
    # A slot reaches half a second further than the longest pause within a visit.
    reach = F.concat((F.col("last") - F.col("first") + gap).cast("string"), F.lit(".5 seconds"))
    return (
        slots.withColumn("start", F.timestamp_seconds("first"))
        .groupBy("ip", F.session_window("start", reach)).agg(
            F.timestamp_seconds(F.min("first")).alias("visit_start"), F.timestamp_seconds(F.max("last")).alias("visit_end"),
            F.sum("clicks").alias("clicks"),
            F.size(F.array_distinct(F.flatten(F.collect_set("apps")))).cast("long").alias("apps"),
            F.sum("attributed").alias("attributed"))
        .select("ip", "visit_start", "visit_end", "clicks", "apps", "attributed")
    )


def click_cadence(clicks: DataFrame, least_gaps: int = 20, least_beat: int = 10) -> DataFrame:
    """Per source with enough gaps: ``ip, gaps, beat, on_beat, clockwork``.

    Gaps are the seconds between a source's successive click times; clicks in the same second
    are one. ``beat`` is the median gap (a gap that occurs), ``on_beat`` the share of gaps
    within a tenth of it. ``clockwork`` marks sources with a beat of ``least_beat`` seconds or
    more and at least half of their gaps on it. Clicks without an ip or a time are left out.

    Gaps are counted by length before the shuffle. Different lengths add up to the span of
    the log at most, so a source has few of them.
    """
    timed = with_epoch_seconds(clicks.where("ip IS NOT NULL AND click_time IS NOT NULL"))
    lengths = add_source_stats(timed).where("click_time_delta > 0").groupBy(
        "ip", F.col("click_time_delta").alias("gap")).agg(F.count(F.lit(1)).alias("n"))
    source = Window.partitionBy("ip")
    return (
        lengths.withColumns({
            "gaps": F.sum("n").over(source),
            "upto": F.sum("n").over(source.orderBy("gap").rowsBetween(Window.unboundedPreceding, 0))})
        .where(F.col("gaps") >= least_gaps)
        .withColumn("beat", F.min(F.when(F.col("upto") * 2 >= F.col("gaps"), F.col("gap"))).over(source))
        .groupBy("ip", "gaps", "beat").agg(
            (F.sum(F.when(F.abs(F.col("gap") - F.col("beat")) * 10 <= F.col("beat"), F.col("n")).otherwise(0))
             / F.col("gaps")).alias("on_beat"))
        .withColumn("clockwork", (F.col("beat") >= least_beat) & (F.col("on_beat") >= 0.5))
    )


def delta_sketches(features: DataFrame, accuracy: int = 1_600) -> DataFrame:
    """One summary per app and UTC day: ``app, day, n, sketch`` of ``click_time_delta``.

    Rows without a click time are left out. A sketch (KLL) has a bounded size; a greater
    ``accuracy`` makes it larger. At 1,600 the ranks of its quantiles are off by about 0.3%.
    """
    return features.where(F.col(TIME).isNotNull()).groupBy(
        "app", F.date_from_unix_date(F.floor(F.col(TIME) / 86_400).cast("int")).alias("day")).agg(
        F.count("click_time_delta").alias("n"),
        F.kll_sketch_agg_bigint("click_time_delta", F.lit(accuracy)).alias("sketch"))


def delta_quantiles(sketches: DataFrame) -> DataFrame:
    """``app, first_day, last_day, n, p50, p90, p99`` for every range of days, from the summaries alone.

    An app has a row for each range in which it has values. The driver holds the list of days.
    """
    days = sorted(row["day"] for row in sketches.select("day").distinct().collect())
    known = F.array(*[F.lit(day) for day in days]).cast("array<date>")
    ranges = (
        sketches.withColumn("first_day", F.explode(F.filter(known, lambda d: d <= F.col("day"))))
        .withColumn("last_day", F.explode(F.filter(known, lambda d: d >= F.col("day"))))
        .groupBy("app", "first_day", "last_day").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    )
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
    return ranges.select("app", "first_day", "last_day", "n", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"),
                         quantile(0.99).alias("p99"))
