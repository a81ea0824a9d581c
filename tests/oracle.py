"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TABLES = ["click_log", "hot_click_log", "click_csv_lines", "attribution_updates", "tree_settings"]


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def spark_result(df: DataFrame) -> pd.DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(f"unix_micros(`{f.name}`) AS `{f.name}`")
        else:
            cols.append(f"`{f.name}`")
    return df.selectExpr(*cols).toPandas()


def _norm_value(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
    return v


def _norm_frame(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for row in pdf[columns].itertuples(index=False, name=None):
        vals = []
        for v in row:
            if isinstance(v, pd.Timestamp):
                if v.tzinfo is not None:
                    v = v.tz_convert("UTC").tz_localize(None)
                v = int(v.value // 1000)
            vals.append(_norm_value(v))
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(df: DataFrame, sql: str, tables_dir: str, rel: float = 1e-9) -> int:
    """Assert the Spark result equals the SQL result as a multiset of rows."""
    got = spark_result(df)
    want = duckdb_result(sql, tables_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = _norm_frame(got, list(got.columns))
    w = _norm_frame(want, list(want.columns))
    assert len(g) == len(w), (len(g), len(w))
    bad = [(a, b) for a, b in zip(g, w) if not _rows_equal(a, b, rel)]
    if bad:
        from collections import Counter

        only_got = Counter(g) - Counter(w)
        only_want = Counter(w) - Counter(g)
        loose = [r for r in only_got if not any(_rows_equal(r, o, rel) for o in only_want)]
        assert not loose, (
            f"{len(only_got)} rows differ; spark only: {list(only_got)[:3]}; "
            f"sql only: {list(only_want)[:3]}"
        )
    return len(g)


def _rows_equal(a: tuple, b: tuple, rel: float) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None or not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True
