"""CSV and JSON-lines export and import of click and feature tables.

Exports are distributed writes: every task writes its own part file, and nothing
is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a folder of CSV files, each with a header line; nulls are empty fields.

    Times are written as ``yyyy-MM-dd HH:mm:ss`` in UTC. An existing path is an
    error unless ``overwrite`` is true.
    """
    (
        df.write.mode(_mode(overwrite))
        .option("header", True)
        .option("timestampFormat", CSV_TIME_FORMAT)
        .option("timeZone", "UTC")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a folder of CSV files with a header, by declared schema or by inference.

    With a schema, columns are bound by name from the files' common header: their order
    does not matter, missing ones are null and others are left out. Reading fails if a
    file's header differs from the others'. Zone-less times are read as UTC whatever the
    session zone.
    """
    reader = (
        spark.read.option("header", True)
        .option("timestampFormat", CSV_TIME_FORMAT)
        .option("timeZone", "UTC")
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    header = spark.read.option("header", True).csv(path).columns
    in_file = T.StructType([schema[c] if c in schema.names else T.StructField(c, T.StringType()) for c in header])
    return reader.schema(in_file).option("enforceSchema", False).csv(path).select(
        *[F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def json_rows(df: DataFrame, key: str | None = "click_id") -> DataFrame:
    """Each row as one JSON object: keys in column order, null fields left out.

    Times are UTC strings like ``2026-11-07T00:00:11.000Z`` whatever the session
    zone; numbers are JSON numbers that read back to the same value.
    """
    obj: Column = F.to_json(
        F.struct(*[F.col(c) for c in df.columns]),
        {"timestampFormat": JSON_TIME_FORMAT, "timeZone": "UTC", "ignoreNullFields": "true"},
    )
    cols = ([F.col(key)] if key else []) + [obj.alias("json")]
    return df.select(*cols)


def write_json_lines(rows: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write the ``json`` column as a folder of JSON-lines files, compressed with gzip.

    As plain text, rows take about ten times the space. Spark and most other tools read the
    compressed files as they are.
    """
    rows.select("json").write.mode(_mode(overwrite)).option("compression", "gzip").text(path)
