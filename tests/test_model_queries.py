"""Laws of the model queries on the odd tables (nulls, replays, repeated keys)."""

import os

import pytest
from pyspark.sql import functions as F

from clickscope.operators import model as M
from clickscope.plans import model as Q
from clickscope.plans.features import click_feature_frame
from clickscope.schema import CLICK_LOG_SCHEMA, CSV_LINES_SCHEMA
from clickscope.sources.tables import read_tree_settings
from tests.fixtures import click_rows, write_tables


@pytest.fixture(scope="module")
def kept_stats(spark, odd_dir):
    kept = M.usable_rows(click_feature_frame(spark, odd_dir))
    row = kept.agg(F.count(F.lit(1)).alias("n"), F.sum("is_attributed").alias("pos")).first()
    return row.n, row.pos


def test_fit_and_score_all_laws(spark, odd_dir, kept_stats):
    scored = Q.fit_and_score_all(spark, odd_dir)
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("prediction").alias("p"),
        F.avg("is_attributed").alias("y"),
        F.min("prediction").alias("lo"),
        F.max("prediction").alias("hi"),
    ).first()
    assert row.n == kept_stats[0]
    assert row.p == pytest.approx(row.y, abs=1e-9)
    assert 0.0 <= row.lo and row.hi <= 1.0


def test_threshold_confusion_counts(spark, odd_dir, kept_stats):
    c = Q.threshold_confusion(spark, odd_dir).first()
    assert c.row_count == kept_stats[0]
    assert c.tp + c.fn == kept_stats[1]
    assert c.accuracy == pytest.approx((c.tp + c.tn) / c.row_count)


def test_train_and_evaluate_and_round_trip(spark, odd_dir, kept_stats):
    row = Q.train_and_evaluate(spark, odd_dir).first()
    assert row.train_rows + row.test_rows == kept_stats[0]
    assert row.depth <= 10 and row.leaves >= 1
    assert row.rmse >= 0 and row.baseline_rmse > 0
    trip = Q.model_round_trip(spark, odd_dir)
    assert trip.count() == row.test_rows
    assert trip.where(F.col("prediction") != F.col("reloaded_prediction")).count() == 0


def test_ip_score_ranking_covers_scored_rows(spark, odd_dir, kept_stats):
    ranked = Q.ip_score_ranking(spark, odd_dir).collect()
    assert sum(r.clicks for r in ranked) == kept_stats[0]
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(ranked) + 1))
    ordered = sorted(ranked, key=lambda r: r["rank"])
    keys = [(-r.clicks, r.mean_prediction) for r in ordered]
    assert keys == sorted(keys)


def test_depth_sweep_follows_settings(spark, odd_dir):
    settings = {r.setting_id: r for r in read_tree_settings(spark, odd_dir).collect()}
    for r in Q.depth_sweep(spark, odd_dir).collect():
        assert r.depth <= settings[r.setting_id].max_depth
        share = r.train_rows / (r.train_rows + r.test_rows)
        assert abs(share - settings[r.setting_id].train_fraction) < 0.05


def test_landed_clicks_with_an_unseen_device_fail(spark, scratch):
    # A made-up log where device has only the values 0 and 1 (a categorical slot),
    # and a made-up landed file with device 7.
    rows = []
    for i in range(400):
        t = f"2024-01-0{1 + i % 3} {i % 24:02d}:{i % 60:02d}:{(i * 7) % 60:02d}"
        rows.append((i + 1, 100 + i % 37, 1 + i % 5, i % 2, 10 + i % 4, 200 + i % 9, t, None, int(i % 11 == 0)))
    clicks = spark.createDataFrame(click_rows(rows), CLICK_LOG_SCHEMA)
    header = "click_id,ip,app,device,os,channel,click_time,attributed_time,is_attributed"
    lines = [("landing/x.csv", 1, header), ("landing/x.csv", 2, "9001,100,1,7,10,200,2024-01-02 10:00:00,,0")]
    tables = write_tables(
        spark, os.path.join(scratch, "tables"),
        click_log=clicks,
        click_csv_lines=spark.createDataFrame(lines, CSV_LINES_SCHEMA),
    )
    with pytest.raises(ValueError, match="device"):
        Q.score_landed_clicks(spark, tables).collect()
