import pytest
from pyspark.sql import functions as F

from clickscope.operators.click_windows import add_window_stats, with_epoch_seconds
from clickscope.operators.features import click_feature_table
from tests.fixtures import EDGE_EXPECTED, edge_clicks


def test_edge_features_match_hand_derived(spark):
    got = {
        r["click_id"]: r
        for r in click_feature_table(edge_clicks(spark)).collect()
    }
    assert set(got) == set(EDGE_EXPECTED)
    for cid, (t, ta, rate, delta, fwd) in EDGE_EXPECTED.items():
        r = got[cid]
        assert r["utc_click_time"] == t, cid
        assert r["utc_attributed_time"] == ta, cid
        if rate is None:
            assert r["avg_valid_click_count"] is None, cid
        else:
            assert r["avg_valid_click_count"] == pytest.approx(rate), cid
        assert r["click_time_delta"] == delta, cid
        assert r["count_click_in_ten_mins"] == fwd, cid


def test_feature_columns_and_types(spark):
    df = click_feature_table(edge_clicks(spark))
    assert [f.name for f in df.schema.fields] == [
        "click_id", "ip", "app", "device", "os", "channel", "is_attributed",
        "utc_click_time", "utc_attributed_time", "avg_valid_click_count",
        "click_time_delta", "count_click_in_ten_mins", "received_at",
    ]
    types = dict(df.dtypes)
    assert types["utc_click_time"] == "bigint"
    assert types["avg_valid_click_count"] == "double"
    assert types["click_time_delta"] == "bigint"
    assert types["count_click_in_ten_mins"] == "bigint"


def test_prior_rate_and_previous_time(spark):
    stats = add_window_stats(with_epoch_seconds(edge_clicks(spark)))
    got = {r["click_id"]: r for r in stats.collect()}
    # earlier clicks only: first click of a pair has no history
    assert got[1]["prior_rate"] == 0.0
    assert got[2]["prior_rate"] == 0.0
    assert got[4]["prior_rate"] == pytest.approx(0.5)
    assert got[8]["prior_rate"] == 0.0
    # row 10 follows a null-time row with label 1: count 0, so null
    assert got[10]["prior_rate"] is None
    # previous click crosses apps; the second click of a second sees its twin second
    assert got[2]["prev_click_time"] == 1704067200
    assert got[3]["prev_click_time"] == 1704067300
    assert got[1]["prev_click_time"] is None
    assert got[9]["prev_click_time"] is None
    assert got[10]["prev_click_time"] is None
    assert got[11]["running_click_count"] == 1
    assert got[11]["running_attributed_sum"] is None


def test_features_ignore_input_order_and_partitioning(spark):
    base = click_feature_table(edge_clicks(spark)).collect()
    shuffled = click_feature_table(
        edge_clicks(spark).repartition(5).orderBy(F.rand(7))
    ).collect()
    assert sorted(map(tuple, base)) == sorted(map(tuple, shuffled))


def test_session_zone_does_not_change_times(spark):
    before = sorted(map(tuple, click_feature_table(edge_clicks(spark)).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(map(tuple, click_feature_table(edge_clicks(spark)).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
