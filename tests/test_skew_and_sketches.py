import math
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickscope.operators import profiles as P
from clickscope.operators.click_windows import add_window_stats
from clickscope.operators.ranking import global_rank
from clickscope.plans.features import click_feature_frame
from clickscope.sources.tables import read_click_log


def test_one_source_with_200k_clicks(spark):
    # One made-up bot: click i (from 0) at second i % 1200.
    clicks = spark.range(0, 200_000).select(
        F.col("id").alias("click_id"),
        F.lit(7).cast("long").alias("ip"),
        F.lit(1).cast("long").alias("app"),
        (F.col("id") % 1200).alias("utc_click_time"),
        F.lit(0).alias("is_attributed"),
    )
    stats = add_window_stats(clicks)
    total = stats.agg(F.sum("range_click_count")).first()[0]
    assert total == 15_031_500_100


def test_window_stats_equal_plain_windows_on_skewed_data(spark):
    # Skewed made-up log: one hot source with bursts, a few small ones, odd rows.
    hot = spark.range(0, 3000).select(
        F.col("id").alias("click_id"),
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 13).cast("long").alias("ip"),
        (F.col("id") % 3).cast("long").alias("app"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.col("id") % 700 * 3).cast("long").alias("utc_click_time"),
        F.when(F.col("id") % 89 == 0, F.lit(None)).otherwise((F.col("id") % 5 == 0).cast("int")).alias("is_attributed"),
    )
    got = add_window_stats(hot).select(
        "click_id", "running_click_count", "running_attributed_sum", "prev_click_time", "range_click_count"
    )
    t = F.col("utc_click_time").asc_nulls_first()
    run = Window.partitionBy("ip", "app").orderBy(t, "click_id").rowsBetween(Window.unboundedPreceding, 0)
    seq = Window.partitionBy("ip").orderBy(t, "click_id")
    fwd = Window.partitionBy("ip").orderBy(t).rangeBetween(0, 600)
    want = hot.select(
        "click_id",
        F.count("utc_click_time").over(run).alias("running_click_count"),
        F.sum("is_attributed").over(run).alias("running_attributed_sum"),
        F.lag("utc_click_time").over(seq).alias("prev_click_time"),
        (F.count("utc_click_time").over(fwd) - 1).alias("range_click_count"),
    )
    assert sorted(got.collect()) == sorted(want.collect())


def test_approx_distinct_ips_per_app(spark, odd_dir):
    clicks = read_click_log(spark, odd_dir)
    got = {r.app: r for r in P.approx_distinct_ips_per_app(clicks).collect()}
    exact = clicks.groupBy("app").agg(F.count_distinct("ip").alias("n"), F.count(F.lit(1)).alias("c")).collect()
    for r in exact:
        g = got[r.app]
        assert g.clicks == r.c
        if r.n < 100:
            assert g.approx_ips == r.n
        else:
            assert abs(g.approx_ips - r.n) <= 0.05 * r.n


def test_approx_delta_quantiles(spark, small_dir):
    feats = click_feature_frame(spark, small_dir)
    got = {r.app: r for r in P.approx_delta_quantiles(feats).collect()}
    values = {}
    for r in feats.where(F.col("utc_click_time").isNotNull()).select("app", "click_time_delta").collect():
        values.setdefault(r.app, []).append(r.click_time_delta)
    for app, vs in values.items():
        vs.sort()
        n = len(vs)
        g = got[app]
        assert g.n == n
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert v in vs
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert min(abs(k - rank) for k in ranks) <= max(1, 0.01 * n)


def test_approx_top_ips(spark, data_dir):
    clicks = read_click_log(spark, os.path.join(data_dir, "sf0.01"))
    total = clicks.count()
    got = {r.ip: r.approx_clicks for r in P.approx_top_ips(clicks).collect()}
    exact = {r.ip: r["count"] for r in clicks.where("ip is not null").groupBy("ip").count().collect()}
    for ip, n in exact.items():
        if n >= 0.01 * total:
            assert ip in got
    for ip, approx in got.items():
        assert exact[ip] >= 0.009 * total
        assert abs(approx - exact[ip]) <= 0.001 * total


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select(
        (F.col("id") * 7919 % 1000).alias("k"), (F.col("id") % 3).alias("g")
    ).repartition(5)
    ranked = global_rank(df, [F.col("g").desc(), F.col("k").asc()], "rank").collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 1001))
    in_order = sorted(ranked, key=lambda r: r["rank"])
    assert [(r.g, r.k) for r in in_order] == sorted(((r.g, r.k) for r in ranked), key=lambda x: (-x[0], x[1]))


def test_histories_cut_within_bursts_match_plain_windows(spark):
    # Made-up bursts: 4000 clicks of a few sources within 40 seconds, with replays
    # (repeated click ids), null times and null labels; cut every 4 and 7 seconds.
    base = spark.range(0, 4000).select(
        (F.col("id") % 3700).alias("click_id"),
        (F.col("id") % 3).cast("long").alias("ip"),
        (F.col("id") % 2).cast("long").alias("app"),
        F.when(F.col("id") % 101 == 0, F.lit(None)).otherwise(F.col("id") % 40).cast("long").alias("utc_click_time"),
        F.when(F.col("id") % 67 == 0, F.lit(None)).otherwise((F.col("id") % 7 == 0).cast("int")).alias("is_attributed"),
    )
    # replays must be identical copies: derive every column from the click id
    clicks = base.select("click_id").distinct().join(
        base.dropDuplicates(["click_id"]), "click_id"
    ).unionByName(base.where(F.col("click_id") < 300).dropDuplicates(["click_id"]))
    got = add_window_stats(clicks, slice_seconds=4, block_seconds=7).select(
        "click_id", "running_click_count", "running_attributed_sum", "prior_rate",
        "prev_click_time", "range_click_count",
    )
    t = F.col("utc_click_time").asc_nulls_first()
    run = Window.partitionBy("ip", "app").orderBy(t, "click_id").rowsBetween(Window.unboundedPreceding, 0)
    prior = Window.partitionBy("ip", "app").orderBy(t, "click_id").rowsBetween(Window.unboundedPreceding, -1)
    seq = Window.partitionBy("ip").orderBy(t, "click_id")
    fwd = Window.partitionBy("ip").orderBy(t).rangeBetween(0, 600)
    want = clicks.select(
        "click_id",
        F.count("utc_click_time").over(run).alias("running_click_count"),
        F.sum("is_attributed").over(run).alias("running_attributed_sum"),
        F.when(F.count(F.lit(1)).over(prior) == 0, F.lit(0.0)).otherwise(
            F.try_divide(F.sum("is_attributed").over(prior).cast("double"), F.count("utc_click_time").over(prior))
        ).alias("prior_rate"),
        F.lag("utc_click_time").over(seq).alias("prev_click_time"),
        (F.count("utc_click_time").over(fwd) - 1).alias("range_click_count"),
    )
    # replayed twins are identical, so compare as multisets of rows
    def key(row):
        return tuple((v is None, v if v is not None else 0) for v in row)

    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


def test_busy_histories_cut_into_blocks_match_whole_ones(spark):
    # Made-up log: source 1 is busy, the others and the clicks without a source are not.
    clicks = spark.range(0, 2000).select(
        F.col("id").alias("click_id"),
        F.when(F.col("id") % 10 < 6, F.lit(1)).when(F.col("id") % 10 < 9, F.col("id") % 13 + 2).cast("long").alias("ip"),
        (F.col("id") % 3).cast("long").alias("app"),
        F.when(F.col("id") % 97 > 0, F.col("id") * 7919 % 900).cast("long").alias("utc_click_time"),
        F.when(F.col("id") % 89 > 0, (F.col("id") % 5 == 0).cast("int")).alias("is_attributed"),
    )
    for span in ({}, {"lower": -60, "upper": 0}, {"lower": -5, "upper": 90}):
        whole = add_window_stats(clicks, **span)
        for busy in (400, 0):
            cut = add_window_stats(clicks, busy=busy, slice_seconds=20, block_seconds=50, **span)
            assert cut.columns == whole.columns
            assert cut.exceptAll(whole).isEmpty() and whole.exceptAll(cut).isEmpty()


def test_rows_are_shuffled_once_for_all_window_statistics(spark, odd_dir):
    plan = click_feature_frame(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    # The exchange of whole rows lies above the union; those below it are of busy sources' summaries.
    assert plan.split("Union")[0].count("Exchange") == 1
