"""Queries that watch sources and features over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import behaviour
from clickscope.operators.drift import distribution_distances
from clickscope.plans.features import click_feature_frame
from clickscope.plans.ingest import csv_click_features
from clickscope.plans.profiles import deduplicated
from clickscope.schema import FEATURE_SLOTS
from clickscope.session import materialize
from clickscope.sources.layout import read_clustered, write_clustered
from clickscope.sources.tables import read_click_log


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model feature: how far landed clicks have moved from the click log."""
    found = distribution_distances(
        click_feature_frame(spark, tables_dir), csv_click_features(spark, tables_dir), FEATURE_SLOTS)
    return found.withColumnsRenamed({"old_values": "log_values", "new_values": "landed_values"})


def click_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's visits, cut where it pauses for more than ten minutes."""
    return behaviour.click_sessions(deduplicated(spark, tables_dir), gap=600)


def click_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources whose clicks keep a rhythm, as bots on a timer do."""
    return behaviour.click_cadence(deduplicated(spark, tables_dir))


def delta_quantiles_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app and range of days: quantiles of the seconds between clicks, from stored daily summaries."""
    sketches = behaviour.delta_sketches(click_feature_frame(spark, tables_dir))
    return behaviour.delta_quantiles(materialize(sketches, "daily-deltas"))


def click_log_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click log in 64 new files, each with few sources and a short time; ``file`` names a row's file."""
    clicks = read_click_log(spark, tables_dir)
    path = write_clustered(clicks, "ip", "click_time", files=64)
    return read_clustered(spark, path, clicks.schema).withColumn("file", F.col("_metadata.file_name"))
