import csv
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from clickscope import cli
from clickscope.plans.ingest import landed_click_features
from clickscope.sources import landed_csv as L
from clickscope.sources.exports import read_csv
from clickscope.sources.tables import read_csv_lines

INT_FIELDS = {"click_id", "ip", "app", "device", "os", "channel"}
TIME_FIELDS = {"click_time", "attributed_time"}


def reference_reason(header: str, line: str):
    """The validation rules written out in plain Python, one line at a time."""
    names = header.split(",")
    fields = next(csv.reader([line]))
    if len(fields) != len(names):
        return "field_count"
    row = dict(zip(names, fields))
    for n in INT_FIELDS & row.keys():
        v = row[n]
        if v and (not re.fullmatch(r"-?[0-9]+", v) or not -(2**63) <= int(v) < 2**63):
            return "bad_integer"
    for n in TIME_FIELDS & row.keys():
        v = row[n]
        if v:
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v):
                return "bad_time"
            try:
                dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return "bad_time"
    if row.get("is_attributed", "") not in ("", "0", "1"):
        return "bad_label"
    return None


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_classification_matches_plain_python_rules(spark, data_dir, which):
    lines = read_csv_lines(spark, os.path.join(data_dir, which))
    got = {
        (r.file_name, r.line_no): (r.kind, r.reason)
        for r in L.classify_lines(lines).select("file_name", "line_no", "kind", "reason").collect()
    }
    rows = lines.collect()
    headers = {r.file_name: r.line for r in rows if r.line_no == 1}
    for r in rows:
        if r.line_no == 1:
            want = ("header", None)
        elif r.line == "":
            want = ("empty", None)
        else:
            reason = reference_reason(headers[r.file_name], r.line)
            want = ("valid", None) if reason is None else ("bad", reason)
        assert got[(r.file_name, r.line_no)] == want, (r, want)


def test_every_data_line_is_a_click_or_quarantined(spark, odd_dir):
    classified = L.classify_lines(read_csv_lines(spark, odd_dir))
    data = classified.where(F.col("kind").isin("valid", "bad")).count()
    assert L.typed_clicks(classified).count() + L.bad_lines(classified).count() == data
    summary = L.file_summary(classified).collect()
    for s in summary:
        assert s.valid_lines + s.bad_lines + s.empty_lines + 1 == s.lines


# Made-up landed files for the tests: one with click_id, one without, odd lines.
FILE_A = [
    "click_id,ip,app,device,os,channel,click_time,attributed_time,is_attributed",
    "1,10,1,1,13,100,2024-01-01 00:00:00,,0",
    '2,10,"1",1,13,100,2024-01-01 00:01:40,2024-01-01 00:02:30,1',
    "3,10, 2 ,1,13,200,2024-01-01 00:01:40,,0",
    "",
    "4,10,1,1,19,100,2024-02-30 00:10:00,,0",
    "5,10,1,0,19,100,2024-01-01 00:10:01,,yes",
    "6,20,1,1,13",
]
FILE_B = [
    "ip,app,device,os,channel,click_time,attributed_time,is_attributed",
    "30,3,0,22,100,2024-01-01 00:05:00,,0",
    "30,3,0,22,100,2024-01-01 00:05:00,,0",
    "unknown,3,0,22,100,2024-01-01 00:05:00,,0",
]


def write_landed(folder):
    os.makedirs(os.path.join(folder, "dt=2024-01-01"), exist_ok=True)
    for name, lines in (("a.csv", FILE_A), ("b.csv", FILE_B)):
        with open(os.path.join(folder, "dt=2024-01-01", name), "w") as f:
            f.write("\n".join(lines) + "\n")
    return folder


def test_read_landed_files_numbers_lines(spark, scratch):
    lines = L.read_landed_files(spark, write_landed(os.path.join(scratch, "landed")))
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in lines.collect())
    want = sorted(
        [("a.csv", i + 1, x) for i, x in enumerate(FILE_A)]
        + [("b.csv", i + 1, x) for i, x in enumerate(FILE_B)]
    )
    assert got == want


def test_landed_reasons_and_values(spark, scratch):
    lines = L.read_landed_files(spark, write_landed(os.path.join(scratch, "landed")))
    classified = L.classify_lines(lines)
    reasons = {
        (os.path.basename(r.file_name), r.line_no): r.reason
        for r in L.bad_lines(classified).collect()
    }
    assert reasons == {
        ("a.csv", 4): "bad_integer",
        ("a.csv", 6): "bad_time",
        ("a.csv", 7): "bad_label",
        ("a.csv", 8): "field_count",
        ("b.csv", 4): "bad_integer",
    }
    clicks = {(os.path.basename(r.file_name), r.line_no): r for r in L.typed_clicks(classified).collect()}
    assert clicks[("a.csv", 3)].app == 1  # a quoted field is unquoted
    assert clicks[("b.csv", 2)].click_id is None  # no click_id column in this file
    assert clicks[("a.csv", 3)].attributed_time.replace(tzinfo=None) == dt.datetime(2024, 1, 1, 0, 2, 30)


def test_ingest_takes_each_file_once_after_a_failed_run(spark, scratch, monkeypatch):
    lines = L.read_landed_files(spark, write_landed(os.path.join(scratch, "landed")))
    ingest = L.LandedClickIngest(spark, os.path.join(scratch, "ingest"))

    def crash(self, files):
        raise RuntimeError("stopped before commit")

    monkeypatch.setattr(L.LandedClickIngest, "_commit", crash)
    with pytest.raises(RuntimeError):
        ingest.run(lines)
    assert ingest.clicks().count() == 0  # nothing of the failed run is visible
    monkeypatch.undo()
    ingest.run(lines)
    ingest.run(lines)  # nothing new: every file already committed
    clicks = ingest.clicks()
    assert clicks.count() == 4
    assert clicks.select("file_name", "line_no").distinct().count() == 4
    assert ingest.quarantine().count() == 5


def test_csv_features_cli(spark, scratch):
    landed = write_landed(os.path.join(scratch, "landed"))
    out = os.path.join(scratch, "features")
    assert cli.main(["csv-features", landed, out], spark=spark) == 0
    schema = spark.createDataFrame(
        [],
        "file_name string, line_no bigint, click_id bigint, ip bigint, app bigint, device bigint, "
        "os bigint, channel bigint, is_attributed int, utc_click_time bigint, "
        "utc_attributed_time bigint, avg_valid_click_count double, click_time_delta bigint, "
        "count_click_in_ten_mins bigint",
    ).schema
    got = sorted(map(tuple, read_csv(spark, out, schema).collect()))
    want = sorted(map(tuple, landed_click_features(L.read_landed_files(spark, landed)).collect()))
    assert got == want and len(got) == 4
    with pytest.raises(Exception):
        cli.main(["csv-features", landed, out], spark=spark)
    assert cli.main(["csv-features", landed, out, "--overwrite"], spark=spark) == 0
    with pytest.raises(SystemExit) as err:
        cli.main(["csv-features", landed], spark=spark)
    assert err.value.code == 2
