"""Feature queries over the click log: the feature table and each of its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators.click_windows import add_pair_stats, add_source_stats, with_epoch_seconds
from clickscope.operators.features import click_feature_table, forecast_feature_table
from clickscope.schema import FEATURE_SCHEMA
from clickscope.session import new_work_dir
from clickscope.sources.tables import read_click_log


def _timed_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_epoch_seconds(read_click_log(spark, tables_dir))


def click_epoch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click log with both timestamps replaced by whole epoch seconds (UTC)."""
    clicks = read_click_log(spark, tables_dir)
    return with_epoch_seconds(clicks).select(
        "click_id", "ip", "app", "device", "os", "channel", "is_attributed",
        "received_at", "utc_click_time", "utc_attributed_time",
    )


def running_click_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click: timed clicks of its (ip, app) so far, itself included."""
    return add_pair_stats(_timed_clicks(spark, tables_dir)).select(
        "click_id", "ip", "app", "utc_click_time", "running_click_count"
    )


def running_attributed_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click: attributed clicks of its (ip, app) so far, itself included."""
    return add_pair_stats(_timed_clicks(spark, tables_dir)).select(
        "click_id", "ip", "app", "utc_click_time", "running_attributed_sum"
    )


def running_attribution_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click: running attribution rate of its (ip, app), own label included."""
    return add_pair_stats(_timed_clicks(spark, tables_dir)).select(
        "click_id", "ip", "app", "utc_click_time", "avg_valid_click_count"
    )


def previous_click_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click: time of the same ip's previous click in any app."""
    return add_source_stats(_timed_clicks(spark, tables_dir)).select("click_id", "ip", "utc_click_time", "prev_click_time")


def click_time_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click: seconds since the same ip's previous click, 0 when there is none."""
    return add_source_stats(_timed_clicks(spark, tables_dir)).select("click_id", "ip", "utc_click_time", "click_time_delta")


def forward_click_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click: the ip's other clicks from that second through the next 600 s."""
    return add_source_stats(_timed_clicks(spark, tables_dir), lower=0, upper=600).select(
        "click_id", "ip", "utc_click_time",
        F.col("range_click_count").alias("count_click_in_ten_mins"),
    )


def backward_click_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click: the ip's other clicks in the 600 s up to and including its second."""
    return add_source_stats(_timed_clicks(spark, tables_dir), lower=-600, upper=0).select(
        "click_id", "ip", "utc_click_time",
        F.col("range_click_count").alias("count_click_last_ten_mins"),
    )


def rate_excluding_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click: attribution rate of its (ip, app) over earlier clicks only."""
    return add_pair_stats(_timed_clicks(spark, tables_dir)).select("click_id", "ip", "app", "utc_click_time", "prior_rate")


def forecast_click_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table built from the past only (no own label, no later clicks)."""
    return forecast_feature_table(read_click_log(spark, tables_dir))


def click_feature_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table of the whole click log, as a lazy DataFrame."""
    return click_feature_table(read_click_log(spark, tables_dir))


def write_feature_table(features: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a feature table as Parquet; an existing path is an error unless ``overwrite``."""
    features.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def click_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click log to feature table, written to a fresh folder and read back.

    Features: epoch times, running attribution rate per (ip, app), seconds since
    the ip's previous click, and the ip's clicks in the next ten minutes.
    """
    out = new_work_dir(spark, "click_features")
    write_feature_table(click_feature_frame(spark, tables_dir), out)
    return spark.read.schema(FEATURE_SCHEMA).parquet(out)


def hot_source_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table of a click log in which one source holds a third of all rows."""
    return click_feature_table(read_click_log(spark, tables_dir, "hot_click_log"))
