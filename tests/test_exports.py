import json
import os

import pytest
from pyspark.sql import functions as F

from clickscope.operators.features import click_feature_table
from clickscope.schema import CLICK_LOG_SCHEMA, FEATURE_SCHEMA
from clickscope.sources.exports import json_rows, read_csv, write_csv, write_json_lines
from tests.fixtures import edge_clicks


def test_feature_csv_round_trip_keeps_values_and_nulls(spark, scratch):
    feats = click_feature_table(edge_clicks(spark))
    path = os.path.join(scratch, "csv")
    write_csv(feats, path)
    with pytest.raises(Exception):
        write_csv(feats, path)
    back = read_csv(spark, path, schema=FEATURE_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, feats.collect()))
    first = [f for f in os.listdir(path) if f.endswith(".csv")][0]
    with open(os.path.join(path, first)) as f:
        assert f.readline().strip() == ",".join(FEATURE_SCHEMA.fieldNames())


def test_files_with_other_headers_are_refused(spark, scratch):
    # Made-up folders: columns in another order than the schema's, then in two orders.
    for name, header, row in [("a", "app,ip", "3,30"), ("b", "app,ip", "4,40"), ("c", "ip,app", "50,5")]:
        with open(os.path.join(scratch, f"{name}.csv"), "w") as f:
            f.write(f"{header}\n{row}\n")
    path = os.path.join(scratch, "[ab].csv")
    found = read_csv(spark, path, schema=CLICK_LOG_SCHEMA)
    assert sorted(map(tuple, found.select("ip", "app", "os").collect())) == [(30, 3, None), (40, 4, None)]
    for columns in (["ip", "app"], ["ip"]):
        with pytest.raises(Exception, match="CSV header does not conform"):
            read_csv(spark, scratch, schema=CLICK_LOG_SCHEMA).select(columns).collect()


def test_json_rows_leave_out_nulls_and_use_utc(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = {r.click_id: r.json for r in json_rows(edge_clicks(spark)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    obj = json.loads(rows[2])
    assert list(obj) == ["click_id", "ip", "app", "device", "os", "channel", "click_time",
                         "attributed_time", "is_attributed", "received_at"]
    assert obj["click_time"] == "2024-01-01T00:01:40.000Z"
    assert " " not in rows[2]
    assert "attributed_time" not in json.loads(rows[1])
    assert "ip" not in json.loads(rows[13])
    path = os.path.join(scratch, "json")
    write_json_lines(json_rows(edge_clicks(spark)), path)
    back = spark.read.schema(CLICK_LOG_SCHEMA).json(path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, edge_clicks(spark).collect()))


def test_json_lines_take_little_space(spark, scratch):
    clicks = spark.range(20_000).select(
        F.col("id").alias("click_id"), (F.col("id") % 50).alias("ip"), F.lit("2024-01-01 00:00:00").cast("timestamp").alias("click_time"))
    path = os.path.join(scratch, "json")
    rows = json_rows(clicks)
    write_json_lines(rows, path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == sorted(r.json for r in rows.collect())
    text = rows.agg(F.sum(F.length("json"))).first()[0]
    assert sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path)) < text / 4


def test_feature_json_numbers_read_back(spark):
    feats = click_feature_table(edge_clicks(spark))
    rows = {r.click_id: json.loads(r.json) for r in json_rows(feats).collect()}
    assert rows[4]["avg_valid_click_count"] == 1 / 3
    assert rows[9]["count_click_in_ten_mins"] == -1


def test_inferred_csv_with_empty_attribution_times(spark, scratch):
    # Made-up CSV: attributed_time is empty on every line, so inference makes it text.
    path = os.path.join(scratch, "clicks.csv")
    with open(path, "w") as f:
        f.write("click_id,ip,app,device,os,channel,click_time,attributed_time,is_attributed\n")
        f.write("1,10,1,1,13,100,2024-01-01 00:00:00,,0\n")
        f.write("2,10,1,1,13,100,2024-01-01 00:01:40,,1\n")
    clicks = read_csv(spark, path)
    assert dict(clicks.dtypes)["attributed_time"] == "string"
    feats = {r.click_id: r for r in click_feature_table(clicks).collect()}
    assert dict(click_feature_table(clicks).dtypes)["utc_attributed_time"] == "bigint"
    assert feats[1].utc_attributed_time is None
    assert feats[2].utc_click_time == 1704067300
    assert feats[2].avg_valid_click_count == 0.5


def test_train_and_score_cli(spark, scratch, small_dir):
    from clickscope import cli

    feats = os.path.join(scratch, "features")
    assert cli.main(["features", os.path.join(small_dir, "click_log.parquet"), feats], spark=spark) == 0
    model = os.path.join(scratch, "model")
    assert cli.main(["train", feats, model], spark=spark) == 0
    with pytest.raises(Exception):
        cli.main(["train", feats, model], spark=spark)
    scores = os.path.join(scratch, "scores")
    assert cli.main(["score", model, feats, scores], spark=spark) == 0
    back = read_csv(spark, scores)
    assert back.count() > 0
    assert back.where("prediction < 0 or prediction > 1").count() == 0
