"""What the model's reports promise: settings, tree text, comparisons and forecasts."""

import pytest
from pyspark.sql import functions as F

from clickscope.operators import model as M
from clickscope.plans import ingest, model
from clickscope.plans.features import click_feature_frame
from clickscope.schema import FEATURE_SLOTS
from clickscope.sources.tables import read_csv_lines

LAST_DAY = 1_794_182_400  # 2026-11-09 00:00:00 UTC


def test_settings_and_text_of_a_saved_tree(spark, small_dir):
    assert tuple(model.model_params(spark, small_dir).first()) == (
        list(FEATURE_SLOTS), "is_attributed", 10, 32, 2, 1, 0.0, "variance", "error")
    lines = [r[-1] for r in model.saved_tree_text(spark, small_dir).collect()]
    count = lambda word: sum(line.strip().startswith(word) for line in lines)
    assert count("If") == count("Else") == count("Predict") - 1 > 0


def test_scores_and_segments_of_a_tree(spark, small_dir):
    scored = model.score_clicks(spark, small_dir)
    by_leaf = scored.groupBy("leaf").agg(F.count_distinct("prediction").alias("n")).collect()
    assert by_leaf and all(r["n"] == 1 for r in by_leaf)
    leaves = model.tree_leaf_segments(spark, small_dir).collect()
    usable = M.usable_rows(click_feature_frame(spark, small_dir)).count()
    assert sum(r["clicks"] for r in leaves) == usable and len({r["rule"] for r in leaves}) == len(leaves)


def test_both_variants_are_judged_on_the_same_rows(spark, small_dir):
    rows = {r["variant"]: r for r in model.leakage_comparison(spark, small_dir).collect()}
    assert set(rows) == {"with_own_label", "past_only"}
    a, b = rows.values()
    assert a["test_rows"] == b["test_rows"] > 0 and a["baseline_rmse"] == pytest.approx(b["baseline_rmse"])


@pytest.mark.parametrize("query", [model.time_split_evaluation, model.forecast_evaluation])
def test_forecasts_are_tested_on_the_last_day(spark, small_dir, query):
    row = query(spark, small_dir).withColumn("cutoff", F.unix_seconds("cutoff")).first()
    assert row["cutoff"] == LAST_DAY and row["rmse"] >= 0
    kept = M.usable_rows(click_feature_frame(spark, small_dir)).toPandas()
    train, test = (kept[kept["utc_click_time"] < LAST_DAY], kept[kept["utc_click_time"] >= LAST_DAY])
    if query is model.time_split_evaluation:
        assert (row["train_rows"], row["test_rows"]) == (len(train), len(test))
        mean = train["is_attributed"].mean()
        assert row["baseline_rmse"] == pytest.approx(((test["is_attributed"] - mean)**2).mean()**.5)




def test_file_summary_and_column_types(spark, small_dir):
    lines = read_csv_lines(spark, small_dir).orderBy("file_name", "line_no").toPandas()
    files = {name: group["line"].tolist() for name, group in lines.groupby("file_name")}
    summary = {r["file_name"]: r for r in ingest.csv_file_summary(spark, small_dir).collect()}
    assert set(summary) == set(files)
    for name, own in files.items():
        r = summary[name]
        assert r["header"] == own[0] and r["lines"] == len(own)
        assert r["has_click_id"] == ("click_id" in own[0].split(","))
        assert r["repeated_lines"] == sum(a == b != "" for a, b in zip(own[1:], own[2:]))
        assert r["empty_lines"] == own[1:].count("")
        assert r["valid_lines"] + r["bad_lines"] + r["empty_lines"] + 1 == r["lines"]
    types = ingest.infer_csv_schema(spark, small_dir).collect()
    assert {(r["file_name"], r["column_name"]) for r in types} == {(name, c) for name, own in files.items() for c in own[0].split(",")}
