"""Results that must not depend on size, bucket counts, stops or the order of columns."""

import pytest
from pyspark.sql import functions as F

from clickscope import cli
from clickscope.operators.ranking import global_rank
from clickscope.schema import FEATURE_COLUMNS
from clickscope.sources import landed_csv
from tests.fixtures import EDGE_ROWS, click_rows, edge_clicks


def test_ranks_over_many_partitions(spark):
    n = 400_000
    df = spark.range(n).select((F.col("id") * 7919 % n).alias("k"), F.md5(F.col("id").cast("string")).alias("other"))
    ranked = global_rank(df, [F.col("k").desc()])
    assert ranked.where(F.col("rank") != n - F.col("k")).count() == 0
    assert ranked.select("rank").distinct().count() == n


def rows_of(df):
    return sorted(map(repr, df.select(*FEATURE_COLUMNS).collect()))


def test_lines_full_of_quotes_and_cut_manifests(spark, scratch):
    header = "ip,app,device,os,channel,click_time,attributed_time,is_attributed"
    # made up: a corrupted line, and two one-click files
    lines = spark.createDataFrame(
        [("a.csv", 1, header), ("a.csv", 2, '",' * 10_000), ("a.csv", 3, "1,1,1,1,1,2026-11-07 00:00:00,,0"),
         ("b.csv", 1, header), ("b.csv", 2, "2,1,1,1,1,2026-11-07 00:00:00,,0")], "file_name string, line_no long, line string")
    ingest = landed_csv.LandedClickIngest(spark, scratch)
    commit = ingest._commit
    ingest._commit = lambda files: commit(files.where("file_name = 'a.csv'"))
    ingest.run(lines)
    ingest._commit = commit
    ingest.run(lines)
    assert sorted(r["ip"] for r in ingest.clicks().collect()) == [1, 2]
    assert [len(r["line"]) for r in ingest.quarantine().collect()] == [20_000]


def test_plain_click_csv_to_model(spark, scratch, capsys):
    columns = ["channel", "ip", "app", "device", "os", "click_time", "attributed_time", "is_attributed"]
    rows = [r for r in click_rows(EDGE_ROWS) if r[1] and r[6] and r[8] is not None]
    clicks = spark.createDataFrame(
        [(*r[:2], r[2] + i % 5, *r[3:]) for i in range(20) for r in rows], edge_clicks(spark).schema)
    clicks.select(*columns).write.option("header", True).option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(f"{scratch}/in")
    cli.main(["csv-features", f"{scratch}/in", f"{scratch}/features"], spark)
    cli.main(["train", f"{scratch}/features", f"{scratch}/model"], spark)
    counts = dict(part.split("=") for part in capsys.readouterr().out.split() if "=" in part)
    usable = spark.read.option("header", True).csv(f"{scratch}/features").where("avg_valid_click_count IS NOT NULL").count()
    assert int(counts["train_rows"]) + int(counts["test_rows"]) == usable > 0
