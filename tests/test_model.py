import math
import os

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from clickscope.operators import model as M
from clickscope.plans.model import confusion, train_model
from clickscope.plans.features import click_feature_frame
from clickscope.session import setting

X_LABELS = [0, 0, 0, 0, 1, 1, 0, 1]


def one_feature_rows(spark):
    rows = [(i, float(x), y) for i, (x, y) in enumerate(zip(range(1, 9), X_LABELS), start=1)]
    return spark.createDataFrame(rows, "click_id long, x double, is_attributed int")


def test_indexer_category_maps(spark):
    rows = spark.createDataFrame(
        [(3.0, -1.0, 1.0, 7.0), (5.0, 0.0, 2.0, 7.0), (3.0, 0.0, 3.0, 7.0)], "a double, b double, c double, d double"
    )
    indexer = M.fit_indexer(rows, max_categories=2, slots=["a", "b", "c", "d"])
    assert indexer.categoryMaps == {0: {3.0: 0, 5.0: 1}, 1: {0.0: 0, -1.0: 1}, 3: {7.0: 0}}
    maps = M.category_map_rows(spark, indexer, ["a", "b", "c", "d"]).collect()
    assert [(r.slot, r.value, r.category) for r in maps] == [
        (0, 3.0, 0), (0, 5.0, 1), (1, 0.0, 0), (1, -1.0, 1), (3, 7.0, 0)
    ]


def test_one_split_tree_and_metrics(spark, scratch):
    rows = one_feature_rows(spark)
    settings = M.TreeSettings(max_depth=1)
    fitted = M.fit_click_model(rows, rows, settings, slots=["x"])
    path = os.path.join(scratch, "m")
    M.save_model(fitted, path)
    nodes = {n.node_id: n for n in M.tree_nodes(spark, fitted, path).collect()}
    root = nodes[0]
    assert root.threshold == 4.5 and root.feature == 0 and root.row_count == 8
    leaves = sorted((n.prediction, n.row_count) for n in nodes.values() if n.is_leaf)
    assert leaves == [(0.0, 4), (0.75, 4)]
    scored = M.score(fitted, rows)
    rmse = scored.agg(M.rmse_of(scored).alias("r")).first().r
    assert rmse == pytest.approx(math.sqrt(0.75 / 8))
    evaluator = RegressionEvaluator(labelCol="is_attributed", predictionCol="prediction", metricName="rmse")
    assert evaluator.evaluate(scored.withColumn("is_attributed", F.col("is_attributed").cast("double"))) == pytest.approx(rmse)
    c = confusion(scored).first()
    assert (c.tp, c.fp, c.tn, c.fn, c.row_count) == (3, 1, 4, 0, 8)
    assert c.accuracy == pytest.approx(0.875)
    rules = M.leaf_rules(spark, fitted, path).collect()
    assert sorted(r.rule for r in rules) == ["x <= 4.5", "x > 4.5"]


def test_save_refuses_existing_path_and_round_trips(spark, scratch):
    rows = one_feature_rows(spark)
    fitted = M.fit_click_model(rows, rows, M.TreeSettings(max_depth=2), slots=["x"])
    path = os.path.join(scratch, "m")
    M.save_model(fitted, path)
    with pytest.raises(Exception):
        M.save_model(fitted, path)
    M.save_model(fitted, path, overwrite=True)
    loaded = M.load_model(path)
    a = sorted(M.score(fitted, rows, keep=["click_id"]).collect())
    b = sorted(M.score(loaded, rows, keep=["click_id"]).collect())
    assert a == b


def test_unseen_category_fails(spark, scratch):
    rows = spark.createDataFrame(
        [(i, float(i), float(i % 2), i % 2) for i in range(1, 21)],
        "click_id long, x double, device double, is_attributed int",
    )
    fitted = M.fit_click_model(rows, rows, M.TreeSettings(max_depth=2), slots=["x", "device"])
    assert M.indexer_of(fitted).categoryMaps == {1: {0.0: 0, 1.0: 1}}
    new = spark.createDataFrame([(99, 5.0, 2.0, 0)], rows.schema)
    assert M.unseen_category_counts(fitted, new) == {"device": 1}
    with pytest.raises(Exception):
        fitted.transform(new).collect()


def test_keyed_split_is_stable_under_partitioning(spark):
    ids = spark.range(0, 5000).withColumnRenamed("id", "click_id")
    a = M.keyed_split(ids).collect()
    b = M.keyed_split(ids.repartition(7)).collect()
    assert sorted(a) == sorted(b)
    train = sum(1 for r in a if r.split == "train")
    assert 0.65 < train / 5000 < 0.75
    # first 8 hex digits of md5('42:1002'), read as a number, mod 100
    import hashlib

    want = int(hashlib.md5(b"42:1002").hexdigest()[:8], 16) % 100
    got = M.keyed_split(spark.createDataFrame([(1002,)], "click_id long")).first().bucket
    assert got == want


def test_trained_tree_laws(spark, small_dir, scratch):
    features = click_feature_frame(spark, small_dir)
    run = train_model(features, os.path.join(scratch, "model"))
    nodes = {n.node_id: n for n in M.tree_nodes(spark, run.model, run.model_path).collect()}
    assert nodes[0].row_count == run.train.count()
    for n in nodes.values():
        assert n.depth <= 10
        if not n.is_leaf:
            kids = [c for c in nodes.values() if c.parent_id == n.node_id]
            assert len(kids) == 2
            assert sum(k.row_count for k in kids) == n.row_count
    # every usable row satisfies exactly one leaf rule, and lands in that leaf
    rules = M.leaf_rules(spark, run.model, run.model_path).collect()
    kept = run.kept
    matches = sum(F.expr(r.rule).cast("int") for r in rules)
    assert kept.where(matches != 1).count() == 0
    leaf_of = M.with_leaf(run.model, kept, M.leaf_rules(spark, run.model, run.model_path))
    by_rule = {r.leaf: r.rule for r in rules}
    for leaf, rule in list(by_rule.items())[:10]:
        assert leaf_of.where((F.col("leaf") == leaf) & ~F.expr(rule)).count() == 0
    # predictions lie in [0, 1] and equal the leaf's training mean
    scored = M.score(run.model, run.train)
    per_leaf = M.with_leaf(run.model, run.train, M.leaf_rules(spark, run.model, run.model_path))
    stats = per_leaf.groupBy("leaf").agg(F.avg("is_attributed").alias("m"), F.max("prediction").alias("p"))
    for r in stats.collect():
        assert r.p == pytest.approx(r.m)
    assert scored.where((F.col("prediction") < 0) | (F.col("prediction") > 1)).count() == 0


def test_packing_rejects_a_null_feature(spark):
    rows = spark.createDataFrame([(1, 1.0, None, 0)], "click_id long, x double, y double, is_attributed int")
    with pytest.raises(Exception):
        M.assembler(["x", "y"]).transform(rows).collect()
    assert M.rows_with_features(rows, ["x", "y"]).count() == 0


def test_the_learner_reads_small_pieces(spark, scratch, monkeypatch):
    # made up: random labels in three files of about 20 MB, which a task would otherwise read as one piece
    spark.range(0, 7_500_000, 1, 3).select(F.rand(1).alias(M.LABEL), F.lit(1).alias("app")).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    pieces = []

    class Pipeline:
        def __init__(self, stages):
            pass

        def fit(self, train):
            pieces.append(train.select("*").rdd.getNumPartitions())

    monkeypatch.setattr(M, "fit_indexer", lambda *args: None)
    monkeypatch.setattr(M, "Pipeline", Pipeline)
    with setting(spark, "spark.sql.files.minPartitionNum", "1"):
        M.fit_click_model(rows, rows)
        assert rows.select("*").rdd.getNumPartitions() == 1
    assert pieces[0] > 1
