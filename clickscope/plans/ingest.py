"""Queries over landed CSV click files, and CSV/JSON exports of the click tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators.features import click_feature_table
from clickscope.operators.profiles import dedup_clicks
from clickscope.plans.features import click_feature_frame
from clickscope.schema import FEATURE_SCHEMA
from clickscope.session import materialize, new_work_dir
from clickscope.sources import landed_csv as L
from clickscope.sources.exports import json_rows, read_csv, write_csv, write_json_lines
from clickscope.sources.tables import read_click_log, read_csv_lines

# Ties in time order of landed clicks: click id (nulls first), then file and line.
LANDED_ORDER = ("click_id", "file_name", "line_no")

LANDED_FEATURE_SCHEMA = (
    "file_name string, line_no bigint, click_id bigint, ip bigint, app bigint, "
    "device bigint, os bigint, channel bigint, is_attributed int, utc_click_time bigint, "
    "utc_attributed_time bigint, avg_valid_click_count double, click_time_delta bigint, "
    "count_click_in_ten_mins bigint"
)


def landed_click_features(lines: DataFrame, materialize_clicks: bool = False) -> DataFrame:
    """Feature rows of the valid landed clicks, keyed by file and line.

    With ``materialize_clicks`` the parsed clicks are written once and read back, so
    the feature windows (which read their input twice) do not parse the lines twice.
    """
    clicks = L.typed_clicks(L.classify_lines(lines))
    if materialize_clicks:
        clicks = materialize(clicks, "landed_clicks")
    feats = click_feature_table(clicks, order_cols=LANDED_ORDER, keep=("file_name", "line_no"))
    cols = [f.split(" ")[0] for f in LANDED_FEATURE_SCHEMA.split(", ")]
    return feats.select(*cols)


def ingest_click_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV lines to typed click rows, via the restartable ingest."""
    ingest = L.LandedClickIngest(spark, new_work_dir(spark, "ingest_click_csv"))
    ingest.run(read_csv_lines(spark, tables_dir))
    return ingest.clicks()


def csv_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that cannot become clicks, with the first reason found."""
    return L.bad_lines(L.classify_lines(read_csv_lines(spark, tables_dir)))


def csv_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: header, line counts, valid and bad lines, repeats."""
    return L.file_summary(L.classify_lines(read_csv_lines(spark, tables_dir)))


def infer_csv_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file and column: the type a CSV reader would infer from the values."""
    return L.infer_column_types(L.classify_lines(read_csv_lines(spark, tables_dir)))


def csv_click_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV clicks to a CSV folder of features (written, then read back)."""
    return features_through_csv(read_csv_lines(spark, tables_dir))


def features_through_csv(lines: DataFrame) -> DataFrame:
    """Features of landed lines, written as a new folder of CSV files and read back."""
    spark = lines.sparkSession
    out = new_work_dir(spark, "csv_click_features")
    write_csv(landed_click_features(lines, materialize_clicks=True), out)
    return read_csv(spark, out, schema=_schema(spark, LANDED_FEATURE_SCHEMA))


def landed_click_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partners' landed clicks, each once: resent files and repeated lines add nothing."""
    lines = read_csv_lines(spark, tables_dir, "partner_csv_lines")
    return materialize(L.distinct_clicks(L.classify_lines(lines)), "landed_click_dedup")


def log_with_landed_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click log and the partners' landed clicks in one table, written once.

    A landed click whose id is in the log adds nothing, so landing files again changes
    nothing either. Landed clicks without an id are kept apart from the join by id, where
    they would all meet in one task.
    """
    logged = dedup_clicks(read_click_log(spark, tables_dir)).drop("received_at")
    landed = landed_click_dedup(spark, tables_dir)
    new = landed.where("click_id is not null").join(logged.select("click_id"), "click_id", "left_anti")
    return materialize(
        landed.where("click_id is null").unionByName(new).unionByName(logged, allowMissingColumns=True), "all_clicks")


def landed_clicks_into_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features over the click log and the partners' landed clicks together."""
    clicks = log_with_landed_clicks(spark, tables_dir)
    features = click_feature_table(clicks, order_cols=LANDED_ORDER, keep=("file_name", "line_no"))
    return materialize(features.select(*_schema(spark, LANDED_FEATURE_SCHEMA).names), "all_click_features")


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def write_features_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table written as a CSV folder with a header and read back unchanged."""
    out = new_work_dir(spark, "write_features_csv")
    write_csv(click_feature_frame(spark, tables_dir), out)
    return read_csv(spark, out, schema=FEATURE_SCHEMA)


def raw_click_rows_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw click rows as JSON objects, also written as a folder of JSON lines."""
    rows = json_rows(read_click_log(spark, tables_dir))
    write_json_lines(rows, new_work_dir(spark, "raw_click_rows_json"))
    return rows


def feature_rows_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows as JSON objects, also written as a folder of JSON lines."""
    rows = json_rows(materialize(click_feature_frame(spark, tables_dir), "features"))
    write_json_lines(rows, new_work_dir(spark, "feature_rows_json"))
    return rows
