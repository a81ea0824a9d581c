"""Profile, audit and cleaning queries over the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import profiles as P
from clickscope.plans.features import click_feature_frame
from clickscope.schema import CLICK_LOG_SCHEMA
from clickscope.session import new_work_dir
from clickscope.sources.tables import read_click_log


def deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.dedup_clicks(read_click_log(spark, tables_dir))


def write_dedup_clicks(clicks: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write the click table with replays removed (one row per click id)."""
    P.dedup_clicks(clicks).write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def dedup_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click log with replayed rows removed, written to a fresh folder and read back."""
    out = new_work_dir(spark, "dedup_clicks")
    write_dedup_clicks(read_click_log(spark, tables_dir), out)
    return spark.read.schema(CLICK_LOG_SCHEMA).parquet(out)


def ip_click_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source ip: the basic fraud profile over de-duplicated clicks."""
    return P.ip_click_summary(deduplicated(spark, tables_dir))


def app_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app: clicks, distinct sources and attribution rate."""
    return P.app_conversion_rates(deduplicated(spark, tables_dir))


def ip_app_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (ip, app): counts that give a new click its running-rate feature."""
    return P.ip_app_state(read_click_log(spark, tables_dir))


def burst_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources reaching 100 clicks within some ten-minute span."""
    return P.burst_ips(deduplicated(spark, tables_dir), min_clicks=100)


def same_second_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: clicks repeating an already clicked second."""
    return P.same_second_repeats(deduplicated(spark, tables_dir))


def top_ips_by_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 sources with the most clicks, with their share of all clicks."""
    return P.top_ips_by_clicks(deduplicated(spark, tables_dir), k=100)


def feature_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of each model feature and the label over the feature table."""
    return P.feature_summary_stats(click_feature_frame(spark, tables_dir))


def late_click_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of arrival: rows, late rows and the longest delay."""
    return P.late_click_audit(read_click_log(spark, tables_dir))


def label_time_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks whose label and attribution time disagree."""
    return P.label_time_conflicts(deduplicated(spark, tables_dir))


def write_validated(checked: DataFrame, path: str, overwrite: bool = False) -> tuple[str, str]:
    """Write usable rows and the quarantine in one pass; return both table paths.

    The rows are split by a ``status`` partition column, so one scan of the input
    writes ``status=valid`` (the usable clicks) and ``status=quarantine`` (rows with
    their problem).
    """
    status = F.when(F.col("problem").isNull(), "valid").otherwise("quarantine")
    (
        checked.withColumn("status", status)
        .write.mode("overwrite" if overwrite else "errorifexists")
        .partitionBy("status")
        .parquet(path)
    )
    return f"{path}/status=valid", f"{path}/status=quarantine"


def validate_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click row with its first problem, after writing valid rows and quarantine."""
    checked = P.validate_clicks(read_click_log(spark, tables_dir))
    out = new_work_dir(spark, "validate_clicks")
    write_validated(checked, out)
    return (
        spark.read.schema(checked.schema.add("status", "string"))
        .parquet(out)
        .drop("status")
    )


def approx_distinct_ips_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app: exact clicks and estimated distinct sources."""
    return P.approx_distinct_ips_per_app(read_click_log(spark, tables_dir))


def approx_delta_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app: approximate median, p90 and p99 of seconds between a source's clicks."""
    return P.approx_delta_quantiles(click_feature_frame(spark, tables_dir))


def approx_top_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources with at least 1% of all clicks, with approximate counts."""
    return P.approx_top_ips(read_click_log(spark, tables_dir))
