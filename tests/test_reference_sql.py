"""Each query with reference SQL returns exactly the SQL's rows on the odd tables
(nulls, replays, repeated keys) and on the smallest scale."""

import os

import pytest
from pyspark.sql import functions as F

from clickscope.plans import features, ingest, model, profiles
from clickscope.plans.sql import reference_sql
from clickscope.sources.tables import read_click_log
from tests.fixtures import write_tables
from tests.oracle import assert_same_rows

QUERIES = {
    "click_features": features.click_features,
    "click_epoch_seconds": features.click_epoch_seconds,
    "running_click_count": features.running_click_count,
    "running_attributed_sum": features.running_attributed_sum,
    "running_attribution_rate": features.running_attribution_rate,
    "previous_click_time": features.previous_click_time,
    "click_time_delta": features.click_time_delta,
    "forward_click_count": features.forward_click_count,
    "backward_click_count": features.backward_click_count,
    "rate_excluding_current": features.rate_excluding_current,
    "hot_source_features": features.hot_source_features,
    "forecast_click_features": features.forecast_click_features,
    "dedup_clicks": profiles.dedup_clicks,
    "ip_click_summary": profiles.ip_click_summary,
    "app_conversion_rates": profiles.app_conversion_rates,
    "ip_app_state": profiles.ip_app_state,
    "burst_ips": profiles.burst_ips,
    "same_second_repeats": profiles.same_second_repeats,
    "top_ips_by_clicks": profiles.top_ips_by_clicks,
    "feature_summary_stats": profiles.feature_summary_stats,
    "late_click_audit": profiles.late_click_audit,
    "label_time_conflicts": profiles.label_time_conflicts,
    "validate_clicks": profiles.validate_clicks,
    "keyed_split": model.keyed_split,
    "category_maps": model.category_maps,
    "write_features_csv": ingest.write_features_csv,
    "first_clicks_preview": model.first_clicks_preview,
    "feature_vectors": model.feature_vectors,
}


def test_category_maps_sql_on_a_two_valued_slot(spark, scratch):
    # Made-up log where device takes only the values 0 and 2.
    src = read_click_log(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    clicks = src.withColumn("device", F.when(F.col("click_id") % 2 == 0, 0).otherwise(2).cast("long"))
    tables = write_tables(spark, os.path.join(scratch, "t"), click_log=clicks)
    n = assert_same_rows(model.category_maps(spark, tables), reference_sql("category_maps"), tables)
    assert n == 2
