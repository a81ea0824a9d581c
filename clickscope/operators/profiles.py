"""Profiles, audits and cleaning of the click log.

All of these are grouped aggregations. Spark aggregates each partition before the
shuffle, so a source with a third of all clicks still sends only one partial row
per task; no operator here collects a group's rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.time import epoch_seconds
from clickscope.operators.click_windows import with_epoch_seconds
from clickscope.schema import CLICK_COLUMNS


def dedup_clicks(clicks: DataFrame, key: str = "click_id") -> DataFrame:
    """One row per click id. Rows sharing an id are replays of one another."""
    return clicks.dropDuplicates([key])


def _rate(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator)


def ip_click_summary(clicks: DataFrame) -> DataFrame:
    """Per source ip: volume, conversions, time range and breadth (apps, channels)."""
    return clicks.groupBy("ip").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(F.col("is_attributed") == 1).alias("attributed"),
        _rate(F.count_if(F.col("is_attributed") == 1), F.count("is_attributed")).alias(
            "attribution_rate"
        ),
        F.min("click_time").alias("first_click"),
        F.max("click_time").alias("last_click"),
        F.count_distinct("app").alias("apps"),
        F.count_distinct("channel").alias("channels"),
    )


def app_conversion_rates(clicks: DataFrame) -> DataFrame:
    """Per app: clicks, distinct sources and attribution rate."""
    return clicks.groupBy("app").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("ip").alias("ips"),
        F.count_if(F.col("is_attributed") == 1).alias("attributed"),
        _rate(F.count_if(F.col("is_attributed") == 1), F.count("is_attributed")).alias(
            "attribution_rate"
        ),
    )


def ip_app_state(clicks: DataFrame) -> DataFrame:
    """Latest running state per (ip, app): what a scorer needs for a new click's rate.

    ``rate`` equals the last ``avg_valid_click_count`` of the pair in the feature
    table, so a new click's rate follows from these counts and its own label.
    """
    return clicks.groupBy("ip", "app").agg(
        F.count("click_time").alias("timed_clicks"),
        F.sum("is_attributed").alias("attributed_sum"),
        F.max("click_time").alias("last_click"),
    ).select(
        "ip",
        "app",
        "timed_clicks",
        "attributed_sum",
        _rate(F.col("attributed_sum"), F.col("timed_clicks")).alias("rate"),
        "last_click",
    )


def burst_ips(clicks: DataFrame, min_clicks: int = 100, span: int = 600) -> DataFrame:
    """Sources whose clicks in some ``[t, t + span]`` seconds reach ``min_clicks``.

    Works on per-(ip, second) counts, so the window per source is bounded by the
    number of distinct seconds, not by its clicks. ``peak_start`` is the earliest
    second at which the peak is reached.
    """
    per_second = (
        with_epoch_seconds(clicks.select("ip", "click_time", "attributed_time"))
        .where(F.col("ip").isNotNull() & F.col("utc_click_time").isNotNull())
        .groupBy("ip", "utc_click_time")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # clicks in [t, t + span] as the difference of two growing frames, which Spark
    # updates incrementally (a sliding frame is re-aggregated for every row)
    by_ip = Window.partitionBy("ip").orderBy("utc_click_time")
    upto_end = F.sum("n").over(by_ip.rangeBetween(Window.unboundedPreceding, span))
    before = F.coalesce(F.sum("n").over(by_ip.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = per_second.select("ip", "utc_click_time", (upto_end - before).alias("in_span"))
    peaks = spans.groupBy("ip").agg(
        F.max(F.struct(F.col("in_span"), (-F.col("utc_click_time")).alias("neg_t"))).alias("p")
    )
    return peaks.select(
        "ip",
        F.col("p.in_span").alias("peak_clicks"),
        F.timestamp_seconds(-F.col("p.neg_t")).alias("peak_start"),
    ).where(F.col("peak_clicks") >= min_clicks)


def same_second_repeats(clicks: DataFrame) -> DataFrame:
    """Per source: clicks that repeat a second already clicked, and the busiest second."""
    per_second = (
        clicks.where(F.col("ip").isNotNull() & F.col("click_time").isNotNull())
        .groupBy("ip", "click_time")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_second.groupBy("ip")
        .agg(
            (F.sum("n") - F.count(F.lit(1))).alias("repeats"),
            F.max("n").alias("busiest_second_clicks"),
        )
        .where(F.col("repeats") > 0)
    )


def top_ips_by_clicks(clicks: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` sources with the most clicks; ties by ip. ``share`` is of all rows.

    The total is a scalar subquery, and only the ``k`` winners reach one partition.
    """
    total = clicks.select(F.count(F.lit(1))).scalar()
    counts = clicks.where(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.count(F.lit(1)).alias("clicks")
    )
    top = counts.orderBy(F.col("clicks").desc(), F.col("ip").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("clicks").desc(), F.col("ip").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "ip",
        "clicks",
        (F.col("clicks") / total).alias("share"),
    )


SUMMARY_COLUMNS = [
    "ip",
    "app",
    "device",
    "os",
    "channel",
    "utc_click_time",
    "avg_valid_click_count",
    "click_time_delta",
    "count_click_in_ten_mins",
    "is_attributed",
]


def feature_summary_stats(features: DataFrame, columns: list[str] = SUMMARY_COLUMNS) -> DataFrame:
    """Per feature column: non-null and null counts, min, max, mean, sample stddev.

    One aggregation pass computes every statistic of every column; ``stack`` then
    turns the single result row into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__nn"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__sd"),
        ]
    wide = features.agg(*aggs)
    pieces = ", ".join(
        f"'{c}', `{c}__nn`, `{c}__min`, `{c}__max`, `{c}__mean`, `{c}__sd`" for c in columns
    )
    long = wide.selectExpr(
        "_rows",
        f"stack({len(columns)}, {pieces}) AS (feature_name, non_null, min, max, mean, stddev)",
    )
    return long.select(
        "feature_name",
        F.col("non_null").cast("long").alias("non_null"),
        (F.col("_rows") - F.col("non_null")).cast("long").alias("nulls"),
        F.col("min").cast("double").alias("min"),
        F.col("max").cast("double").alias("max"),
        F.col("mean").cast("double").alias("mean"),
        F.col("stddev").cast("double").alias("stddev"),
    )


def late_click_audit(clicks: DataFrame, late_after: int = 3600) -> DataFrame:
    """Per UTC hour of arrival: rows, rows more than ``late_after`` s late, max delay."""
    arrived = epoch_seconds("received_at")
    clicked = epoch_seconds("click_time")
    delay = arrived - clicked
    hour = F.timestamp_seconds(arrived - F.pmod(arrived, F.lit(3600)))
    return clicks.groupBy(hour.alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(delay > late_after).alias("late_rows"),
        F.max(delay).alias("max_delay_seconds"),
        F.count_if(F.col("click_time").isNull()).alias("null_time_rows"),
    )


def label_time_conflicts(clicks: DataFrame) -> DataFrame:
    """Clicks whose label and attribution time contradict each other, with the reason."""
    label = F.col("is_attributed")
    at = F.col("attributed_time")
    conflict = (
        F.when((label == 1) & at.isNull(), F.lit("attributed_without_time"))
        .when((label == 0) & at.isNotNull(), F.lit("time_without_label"))
        .when(at < F.col("click_time"), F.lit("attributed_before_click"))
    )
    return clicks.select("click_id", conflict.alias("conflict")).where(
        F.col("conflict").isNotNull()
    )


def click_problem() -> Column:
    """The first reason a click row cannot be used for features and training, or null."""
    label = F.col("is_attributed")
    return (
        F.when(F.col("ip").isNull(), F.lit("null_ip"))
        .when(F.col("device").isNull(), F.lit("null_device"))
        .when(F.col("click_time").isNull(), F.lit("null_click_time"))
        .when(label.isNull(), F.lit("null_label"))
        .when(~label.isin(0, 1), F.lit("bad_label"))
    )


def validate_clicks(clicks: DataFrame) -> DataFrame:
    """Every click row with ``problem``: null for usable rows, else the first reason."""
    return clicks.select(*CLICK_COLUMNS, click_problem().alias("problem"))


def approx_distinct_ips_per_app(clicks: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Per app: exact clicks and an estimate of distinct sources from a theta sketch.

    A theta sketch keeps every hash until it holds ``2**lg_nom_entries`` of them, so
    small counts are exact; above that the relative standard error is about
    ``1 / sqrt(2**lg_nom_entries)`` (0.8% at the default). Sketches merge across
    partitions, so the cost is one pass and a small shuffle.
    """
    return clicks.groupBy("app").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.theta_sketch_estimate(F.theta_sketch_agg("ip", lg_nom_entries)).alias("approx_ips"),
    )


def approx_delta_quantiles(
    features: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per app: approximate quantiles of ``click_time_delta`` among timed clicks.

    ``percentile_approx`` returns values present in the data whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    q = F.percentile_approx("click_time_delta", list(probs), accuracy)
    per_app = (
        features.where(F.col("utc_click_time").isNotNull())
        .groupBy("app")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    )
    return per_app.select(
        "app",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_top_ips(clicks: DataFrame, min_share: float = 0.01, counters: int = 100_000) -> DataFrame:
    """Heavy-hitter sources with at least ``min_share`` of all rows, in one pass.

    A frequent-items sketch of ``counters`` entries never counts a source too low and
    overcounts by a few rows in ``counters`` at most, so every heavy hitter is found.
    """
    most = 2 * math.ceil(1 / min_share)
    sketch = clicks.agg(
        F.expr(f"approx_top_k(ip, {most}, {counters})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    return (
        sketch.select("total", F.explode("top").alias("found"))
        .where(F.col("found.item").isNotNull() & (F.col("found.count") >= min_share * F.col("total")))
        .select(F.col("found.item").alias("ip"), F.col("found.count").alias("approx_clicks"))
    )


def install_delay_by_channel(clicks: DataFrame) -> DataFrame:
    """Per channel: clicks, installs, and how many seconds after the click installs follow.

    ``p10``, ``p50`` and ``p90`` are delays that occur: the least one that so many percent of
    the channel's delays of 0 or more do not exceed. Installs without both times count as
    untimed. Only counts per channel and second of delay are sorted.
    """
    install = F.coalesce(F.col("is_attributed") == 1, F.lit(False))
    delay = F.when(install, epoch_seconds("attributed_time") - epoch_seconds("click_time"))
    counts = clicks.select("channel", install.alias("install"), delay.alias("delay")).groupBy("channel", "delay").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("install").alias("n_installs")
    )
    valid = F.when(F.col("delay") >= 0, F.col("n"))
    channel = Window.partitionBy("channel")
    ranked = counts.withColumns({
        "upto": F.sum(valid).over(channel.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)),
        "total": F.sum(valid).over(channel),
    })

    def least(percent: int) -> Column:
        reached = (F.col("delay") >= 0) & (F.col("upto") * 100 >= F.col("total") * percent)
        return F.min(F.when(reached, F.col("delay"))).alias(f"p{percent}")

    def installs(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col("n_installs"))), F.lit(0))

    return ranked.groupBy("channel").agg(
        F.sum("n").alias("clicks"),
        F.sum("n_installs").alias("installs"),
        installs(F.col("delay").isNull()).alias("untimed_installs"),
        installs(F.col("delay") < 0).alias("negative_delays"),
        least(10), least(50), least(90),
    )
