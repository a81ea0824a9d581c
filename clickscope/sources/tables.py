"""Read the click tables from a folder of Parquet tables, with declared schemas.

Declaring the schema skips inference, pins the types the rest of the library
relies on, and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickscope.schema import (
    ATTRIBUTION_UPDATES_SCHEMA,
    CLICK_LOG_SCHEMA,
    CSV_LINES_SCHEMA,
    TREE_SETTINGS_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there.

    Any other failure is raised: taking it for an empty table would lose what is stored.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_click_log(spark: SparkSession, tables_dir: str, name: str = "click_log") -> DataFrame:
    """The logged clicks, one row per logged row (replays included)."""
    return read_parquet(spark, table_path(tables_dir, name), CLICK_LOG_SCHEMA)


def read_attribution_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late attribution messages about logged clicks."""
    return read_parquet(
        spark, table_path(tables_dir, "attribution_updates"), ATTRIBUTION_UPDATES_SCHEMA
    )


def read_csv_lines(spark: SparkSession, tables_dir: str, name: str = "click_csv_lines") -> DataFrame:
    """Raw lines of landed CSV click files: file_name, line_no, line."""
    return read_parquet(spark, table_path(tables_dir, name), CSV_LINES_SCHEMA)


def read_tree_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grid of tree settings to try."""
    return read_parquet(spark, table_path(tables_dir, "tree_settings"), TREE_SETTINGS_SCHEMA)
