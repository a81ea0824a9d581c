"""Physical plans: built-in expressions only, pruned scans, pushed filters."""

import datetime as dt
import re

from pyspark.sql import functions as F

from clickscope.plans import features, profiles
from clickscope.sources.tables import read_click_log


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python(spark, small_dir):
    text = plan_text(features.click_feature_frame(spark, small_dir))
    assert "Python" not in text and "ArrowEval" not in text
    assert "Window" in text


def test_narrow_query_prunes_scan_columns(spark, small_dir):
    df = features.forward_click_count(spark, small_dir)
    df.explain()  # a readable plan in the test log
    scans = [
        line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
        if "FileScan parquet" in line
    ]
    assert scans
    for line in scans:
        assert "received_at" not in line and "channel" not in line and "device" not in line


def test_day_filter_reaches_the_scan(spark, small_dir):
    start = dt.datetime(2026, 11, 7, tzinfo=dt.timezone.utc)
    day = read_click_log(spark, small_dir).where(
        (F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(start + dt.timedelta(days=1)))
    )
    text = day._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*received_at", text)


def test_profiles_are_aggregates_without_windows(spark, small_dir):
    for q in (profiles.ip_click_summary, profiles.app_conversion_rates, profiles.ip_app_state):
        text = plan_text(q(spark, small_dir))
        assert "Window" not in text
        assert "HashAggregate" in text or "ObjectHashAggregate" in text
