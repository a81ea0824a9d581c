"""Small hand-built click tables with known answers.

The clicks are made up for the tests: a few sources, same-second ties, null times,
null labels and a null ip, with expected feature values derived by hand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickscope.schema import CLICK_LOG_SCHEMA

UTC = dt.timezone.utc


def ts(text: str | None):
    if text is None:
        return None
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)


# click_id, ip, app, device, os, channel, click_time, attributed_time, is_attributed
EDGE_ROWS = [
    (1, 10, 1, 1, 13, 100, "2024-01-01 00:00:00", None, 0),
    (2, 10, 1, 1, 13, 100, "2024-01-01 00:01:40", "2024-01-01 00:02:30", 1),
    (3, 10, 2, 1, 13, 200, "2024-01-01 00:01:40", None, 0),
    (4, 10, 1, 1, 19, 100, "2024-01-01 00:10:00", None, 0),
    (5, 10, 1, 0, 19, 100, "2024-01-01 00:10:01", "2024-01-01 00:11:00", 1),
    (6, 20, 1, 1, 13, 300, "2024-01-01 00:00:50", "2024-01-01 00:01:00", 1),
    (7, 30, 3, 0, 22, 100, "2024-01-01 00:05:00", None, 0),
    (8, 30, 3, 0, 22, 100, "2024-01-01 00:05:00", "2024-01-01 00:06:00", 1),
    (9, 40, 1, 1, 13, 100, None, None, 1),
    (10, 40, 1, 1, 13, 100, "2024-01-01 00:00:10", None, 1),
    (11, 50, 1, 1, 13, 100, "2024-01-01 00:00:00", None, None),
    (12, 50, 1, 1, 13, 100, "2024-01-01 00:00:20", None, 1),
    (13, None, 1, 1, 13, 100, "2024-01-01 00:00:00", None, 0),
    (14, None, 1, 1, 13, 100, "2024-01-01 00:00:05", None, 0),
]

# click_id -> (utc_click_time, utc_attributed_time, avg_valid_click_count,
#              click_time_delta, count_click_in_ten_mins)
EDGE_EXPECTED = {
    1: (1704067200, None, 0.0, 0, 3),
    2: (1704067300, 1704067350, 0.5, 100, 3),
    3: (1704067300, None, 0.0, 0, 3),
    4: (1704067800, None, 1 / 3, 500, 1),
    5: (1704067801, 1704067860, 0.5, 1, 0),
    6: (1704067250, 1704067260, 1.0, 0, 0),
    7: (1704067500, None, 0.0, 0, 1),
    8: (1704067500, 1704067560, 0.5, 0, 1),
    9: (None, None, None, 0, -1),
    10: (1704067210, None, 2.0, 0, 0),
    11: (1704067200, None, None, 0, 1),
    12: (1704067220, None, 0.5, 20, 0),
    13: (1704067200, None, 0.0, 0, 1),
    14: (1704067205, None, 0.0, 5, 0),
}


def click_rows(rows, received="2024-01-02 00:00:00"):
    out = []
    for r in rows:
        cid, ip, app, dev, os_, ch, ct, at, lab = r
        out.append((cid, ip, app, dev, os_, ch, ts(ct), ts(at), lab, ts(received)))
    return out


def edge_clicks(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(click_rows(EDGE_ROWS), CLICK_LOG_SCHEMA)


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> str:
    """Write DataFrames as ``<folder>/<name>.parquet`` tables and return the folder."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    return folder
