"""Landed-click features against a plain-Python parse and SQL windows."""

import csv
import datetime as dt
import os

import duckdb
import pandas as pd
import pytest

from clickscope.plans.ingest import landed_click_features
from clickscope.sources.tables import read_csv_lines
from tests.oracle import _norm_frame, _rows_equal
from tests.test_landed_csv import reference_reason

FIELDS = ["click_id", "ip", "app", "device", "os", "channel", "click_time", "attributed_time", "is_attributed"]

FEATURES_SQL = """
WITH c AS (
  SELECT file_name, line_no, click_id, ip, app, device, os, channel, is_attributed,
         CAST(floor(epoch(click_time)) AS BIGINT) AS utc_click_time,
         CAST(floor(epoch(attributed_time)) AS BIGINT) AS utc_attributed_time
  FROM landed)
SELECT file_name, line_no, click_id, ip, app, device, os, channel, is_attributed,
       utc_click_time, utc_attributed_time,
       CAST(sum(is_attributed) OVER run AS DOUBLE) / nullif(count(utc_click_time) OVER run, 0)
         AS avg_valid_click_count,
       coalesce(utc_click_time - lag(utc_click_time) OVER seq, 0) AS click_time_delta,
       count(utc_click_time) OVER fwd - 1 AS count_click_in_ten_mins
FROM c
WINDOW run AS (PARTITION BY ip, app ORDER BY utc_click_time NULLS FIRST, click_id NULLS FIRST,
               file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       seq AS (PARTITION BY ip ORDER BY utc_click_time NULLS FIRST, click_id NULLS FIRST,
               file_name, line_no),
       fwd AS (PARTITION BY ip ORDER BY utc_click_time NULLS FIRST
               RANGE BETWEEN CURRENT ROW AND 600 FOLLOWING)
"""


def python_parse(rows):
    headers = {r.file_name: r.line for r in rows if r.line_no == 1}
    out = []
    for r in rows:
        if r.line_no == 1 or r.line == "" or reference_reason(headers[r.file_name], r.line):
            continue
        names = headers[r.file_name].split(",")
        values = dict(zip(names, next(csv.reader([r.line]))))
        rec = {"file_name": r.file_name, "line_no": r.line_no}
        for f in FIELDS:
            v = values.get(f, "")
            if v == "":
                rec[f] = None
            elif f in ("click_time", "attributed_time"):
                rec[f] = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
            else:
                rec[f] = int(v)
        out.append(rec)
    df = pd.DataFrame(out)
    for f in FIELDS[:6] + ["is_attributed"]:
        df[f] = df[f].astype("Int64")
    for f in ("click_time", "attributed_time"):
        df[f] = pd.to_datetime(df[f], utc=True)
    return df


@pytest.mark.parametrize("which", ["odd", "sf0.1"])
def test_landed_features_match_python_parse_and_sql(spark, data_dir, which):
    # sf0.1 has files without click_id and a resent file: ties on null click ids
    lines = read_csv_lines(spark, os.path.join(data_dir, which))
    landed = python_parse(lines.collect())
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("landed", landed)
    want = con.execute(FEATURES_SQL).df()
    got = landed_click_features(lines).toPandas()
    g = _norm_frame(got, list(want.columns))
    w = _norm_frame(want, list(want.columns))
    assert len(g) == len(w) > 0
    bad = [(a, b) for a, b in zip(g, w) if not _rows_equal(a, b, 1e-9)]
    assert not bad, bad[:3]
