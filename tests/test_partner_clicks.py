"""Partners' landed clicks: each taken once, joined to the log, and trained on."""

import os

import duckdb
import pandas as pd
import pytest

from clickscope.plans import ingest, model
from clickscope.sources.tables import read_csv_lines
from tests.fixtures import write_tables
from tests.oracle import _norm_frame, _rows_equal
from tests.test_landed_features import FEATURES_SQL, FIELDS, python_parse


def first_of_each(lines):
    """Valid clicks by plain Python, the first of each by file and line."""
    headers = {r.file_name: r.line for r in lines if r.line_no == 1}
    text = {(r.file_name, r.line_no): r.line for r in lines}
    clicks = python_parse(lines).sort_values(["file_name", "line_no"])
    same = [
        (headers[f], text[f, n]) if pd.isna(i) else int(i)
        for i, f, n in zip(clicks["click_id"], clicks["file_name"], clicks["line_no"])
    ]
    return clicks[~pd.Series(same, index=clicks.index).duplicated()]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_each_landed_click_is_taken_once_and_joins_the_log(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    landed = first_of_each(read_csv_lines(spark, tables, "partner_csv_lines").collect())
    got = ingest.landed_click_dedup(spark, tables).select("file_name", "line_no", *FIELDS).toPandas()
    places = lambda rows: sorted(zip(rows["file_name"], rows["line_no"]))
    assert len(got) > 0 and places(got) == places(landed)

    log = os.path.join(tables, "click_log.parquet")
    with duckdb.connect() as db:
        db.execute("SET TimeZone = 'UTC'")
        db.register("first_landed", landed)
        db.execute(f"""CREATE VIEW landed AS
            SELECT file_name, line_no, {', '.join(FIELDS)} FROM first_landed
            WHERE click_id IS NULL OR click_id NOT IN (SELECT click_id FROM '{log}')
            UNION ALL SELECT NULL, NULL, {', '.join(FIELDS)} FROM (SELECT DISTINCT * FROM '{log}')""")
        want = db.execute(FEATURES_SQL).df()
    joined = ingest.landed_clicks_into_log(spark, tables).toPandas()
    columns = list(want.columns)
    pairs = list(zip(_norm_frame(joined, columns), _norm_frame(want, columns), strict=True))
    assert all(_rows_equal(a, b, 1e-6) for a, b in pairs)


def test_delivering_files_again_adds_no_click(spark, small_dir, scratch):
    lines = read_csv_lines(spark, small_dir, "partner_csv_lines")
    again = lines.selectExpr("concat(file_name, '-again') AS file_name", "line_no", "line")
    twice = write_tables(spark, scratch + "/t", partner_csv_lines=lines.unionByName(again))
    once = ingest.landed_click_dedup(spark, small_dir).collect()
    assert sorted(map(str, ingest.landed_click_dedup(spark, twice).collect())) == sorted(map(str, once))


def test_training_from_csv_uses_every_complete_click(spark, small_dir):
    features = ingest.features_through_csv(read_csv_lines(spark, small_dir, "partner_csv_lines"))
    kept = model.M.usable_rows(features)
    assert kept.where("click_id is null").count() > 0
    result = model.train_from_csv(spark, small_dir).first()
    assert result.train_rows + result.test_rows == kept.count()
    assert 0 < result.test_rows < result.train_rows and result.depth <= 10
