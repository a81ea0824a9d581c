"""The attribution model: feature packing, category indexing, a regression tree.

The model predicts ``is_attributed`` from the nine features with a variance
(regression) tree: a high score means a click is
likely to be attributed. Everything is a stock ``pyspark.ml`` stage, so fitting is
distributed (histograms of binned features are aggregated across the cluster) and
the saved model is a regular ``PipelineModel``:

0. ``VectorAssembler``: the nine slots into ``features`` (a null is an error);
1. ``VectorIndexerModel``: slots with at most ``max_categories`` values, found over
   all usable rows before any split, recoded as categories (an unseen value is an
   error at scoring time);
2. ``DecisionTreeRegressionModel``: the tree, on ``indexedFeatures``.

Saving all three means a loaded model scores a feature table on its own.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler, VectorIndexer, VectorIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.schema import FEATURE_SLOTS, LABEL
from clickscope.session import small_file_splits

# Seed of the tree learner used for the default model (fixed for repeatable fits).
TREE_SEED = 926680331


@dataclasses.dataclass(frozen=True)
class TreeSettings:
    """Tree and split settings; the defaults are those of the default click model."""

    max_depth: int = 10
    max_bins: int = 32
    max_categories: int = 2
    min_instances_per_node: int = 1
    min_info_gain: float = 0.0
    train_share: int = 70
    split_seed: int = 42


def rows_with_features(features: DataFrame, slots: Sequence[str] = FEATURE_SLOTS) -> DataFrame:
    """Rows with all nine features present (the assembler rejects nulls)."""
    cond = F.lit(True)
    for c in slots:
        cond = cond & F.col(c).isNotNull()
    return features.where(cond)


def usable_rows(
    features: DataFrame, slots: Sequence[str] = FEATURE_SLOTS, label: str = LABEL
) -> DataFrame:
    """Rows with all nine features and the label present: the rows a model fits on."""
    return rows_with_features(features, slots).where(F.col(label).isNotNull())


def left_out_counts(
    features: DataFrame, slots: Sequence[str] = FEATURE_SLOTS, label: str = LABEL
) -> DataFrame:
    """One row: rows left out for a null feature, for a null label, and rows kept."""
    null_feature = F.lit(False)
    for c in slots:
        null_feature = null_feature | F.col(c).isNull()
    return features.agg(
        F.count_if(null_feature).alias("null_feature_rows"),
        F.count_if(~null_feature & F.col(label).isNull()).alias("null_label_rows"),
        F.count_if(~null_feature & F.col(label).isNotNull()).alias("kept_rows"),
    )


def keyed_bucket(key: str | Column = "click_id", seed: int = 42) -> Column:
    """Bucket 0..99 of a key: the first 8 hex digits of md5('<seed>:<key>') mod 100.

    Depends only on the key, so a row lands on the same side of a split under any
    partitioning, on every run, and replays of a click stay together.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def keyed_split(df: DataFrame, seed: int = 42, train_share: int = 70, key: str = "click_id") -> DataFrame:
    """Add ``bucket`` and ``split`` ('train' when bucket < train_share, else 'test')."""
    bucket = keyed_bucket(key, seed)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < train_share, "train").otherwise("test")
    )


def assembler(slots: Sequence[str] = FEATURE_SLOTS) -> VectorAssembler:
    return VectorAssembler(inputCols=list(slots), outputCol="features", handleInvalid="error")


def fit_indexer(
    rows: DataFrame, max_categories: int = 2, slots: Sequence[str] = FEATURE_SLOTS
) -> VectorIndexerModel:
    """Find the categorical slots over ``rows`` (all usable rows, before any split)."""
    return VectorIndexer(
        inputCol="features",
        outputCol="indexedFeatures",
        maxCategories=max_categories,
        handleInvalid="error",
    ).fit(assembler(slots).transform(rows))


def tree_estimator(settings: TreeSettings, label: str = LABEL) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(
        featuresCol="indexedFeatures",
        labelCol=label,
        predictionCol="prediction",
        impurity="variance",
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_instances_per_node,
        minInfoGain=settings.min_info_gain,
        seed=TREE_SEED,
    )


def fit_click_model(
    kept: DataFrame,
    train: DataFrame,
    settings: TreeSettings = TreeSettings(),
    slots: Sequence[str] = FEATURE_SLOTS,
    label: str = LABEL,
) -> PipelineModel:
    """Fit packing, indexing (over ``kept``) and the tree (over ``train``)."""
    indexer = fit_indexer(kept, settings.max_categories, slots)
    pipeline = Pipeline(stages=[assembler(slots), indexer, tree_estimator(settings, label)])
    # The learner keeps its rows in memory, and each task goes through one piece of them.
    with small_file_splits(train.sparkSession):
        return pipeline.fit(train)


def tree_of(model: PipelineModel) -> DecisionTreeRegressionModel:
    return model.stages[-1]


def indexer_of(model: PipelineModel) -> VectorIndexerModel:
    return model.stages[1]


def slots_of(model: PipelineModel) -> list[str]:
    return list(model.stages[0].getInputCols())


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save a fitted model; an existing path is an error unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Apply the model; returns ``keep`` columns (default: all input) plus ``prediction``."""
    out = model.transform(rows)
    cols = list(rows.columns) if keep is None else list(keep)
    return out.select(*cols, "prediction")


def rmse_of(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> Column:
    """Root mean squared error, as an aggregate expression."""
    err = F.col(prediction) - F.col(label).cast("double")
    return F.sqrt(F.avg(err * err))


def evaluation(
    model: PipelineModel, train: DataFrame, test: DataFrame, label: str = LABEL
) -> DataFrame:
    """One row: train_rows, test_rows, rmse, baseline_rmse (training mean), depth, leaves."""
    mean = train.select(F.avg(F.col(label).cast("double"))).scalar()
    train_rows = train.select(F.count(F.lit(1))).scalar()
    scored = score(model, test, keep=[label])
    base_err = mean - F.col(label).cast("double")
    tree = tree_of(model)
    return scored.agg(
        train_rows.alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        rmse_of(scored, label).alias("rmse"),
        F.sqrt(F.avg(base_err * base_err)).alias("baseline_rmse"),
    ).select(
        "train_rows",
        "test_rows",
        "rmse",
        "baseline_rmse",
        F.lit(tree.depth).cast("int").alias("depth"),
        F.lit((tree.numNodes + 1) // 2).cast("int").alias("leaves"),
    )


def packed_features(rows: DataFrame, slots: Sequence[str] = FEATURE_SLOTS) -> DataFrame:
    """click_id, is_attributed and the nine features as an array of doubles."""
    return (
        assembler(slots)
        .transform(rows)
        .select("click_id", LABEL, vector_to_array("features").alias("features"))
    )


def category_map_rows(
    spark: SparkSession, indexer: VectorIndexerModel, slots: Sequence[str] = FEATURE_SLOTS
) -> DataFrame:
    """One row per (slot, value) of a categorical slot: slot, feature, value, category."""
    rows = [
        (int(slot), slots[int(slot)], float(value), int(cat))
        for slot, mapping in sorted(indexer.categoryMaps.items())
        for value, cat in sorted(mapping.items(), key=lambda kv: kv[1])
    ]
    return spark.createDataFrame(rows, "slot int, feature string, value double, category int")


def _stage_data_path(model_path: str, stage: int) -> str:
    return f"{model_path.rstrip('/')}/stages/{stage}_*/data"


@dataclasses.dataclass
class TreeNode:
    node_id: int
    parent_id: int | None
    depth: int
    is_leaf: bool
    feature: int | None
    threshold: float | None
    left_categories: list[int] | None
    prediction: float
    row_count: int
    rule: list[str]


def walk_tree(spark: SparkSession, model: PipelineModel, model_path: str) -> list[TreeNode]:
    """The saved tree's nodes in pre-order, each with its depth, parent and rule.

    Reads the tree stage's node data (one small Parquet file). A tree of maximum
    depth ``d`` has at most ``2**(d + 1) - 1`` nodes and is built on the driver by
    the learner in the first place, so walking it there adds no data movement.
    Categorical conditions map category indices back to feature values.
    """
    slots = slots_of(model)
    cat_maps = indexer_of(model).categoryMaps
    stage = len(model.stages) - 1
    rows = {
        r["id"]: r
        for r in spark.read.parquet(_stage_data_path(model_path, stage)).collect()
    }
    out: list[TreeNode] = []
    stack = [(0, None, 0, [])]
    while stack:
        node_id, parent, depth, rule = stack.pop()
        r = rows[node_id]
        split = r["split"]
        is_leaf = r["leftChild"] < 0
        categorical = not is_leaf and split["numCategories"] >= 0
        values = list(split["leftCategoriesOrThreshold"] or [])
        out.append(
            TreeNode(
                node_id=node_id,
                parent_id=parent,
                depth=depth,
                is_leaf=is_leaf,
                feature=None if is_leaf else split["featureIndex"],
                threshold=None if is_leaf or categorical else float(values[0]),
                left_categories=[int(c) for c in values] if categorical else None,
                prediction=float(r["prediction"]),
                row_count=int(r["rawCount"]),
                rule=rule,
            )
        )
        if is_leaf:
            continue
        name = slots[split["featureIndex"]]
        if categorical:
            by_index = {cat: val for val, cat in cat_maps.get(split["featureIndex"], {}).items()}
            left = sorted(int(c) for c in values)
            right = [c for c in range(split["numCategories"]) if c not in left]

            def texts(cats):
                return ", ".join(_num_text(by_index.get(c, c)) for c in cats)

            left_cond = f"{name} in ({texts(left)})"
            right_cond = f"{name} in ({texts(right)})"
        else:
            left_cond = f"{name} <= {values[0]!r}"
            right_cond = f"{name} > {values[0]!r}"
        stack.append((r["rightChild"], node_id, depth + 1, rule + [right_cond]))
        stack.append((r["leftChild"], node_id, depth + 1, rule + [left_cond]))
    return sorted(out, key=lambda n: n.node_id)


def tree_nodes(spark: SparkSession, model: PipelineModel, model_path: str) -> DataFrame:
    """The saved tree as one row per node.

    Columns: node_id (pre-order, root 0), parent_id, depth, is_leaf, feature,
    threshold (continuous splits: left when value <= threshold), left_categories
    (categorical splits: category indices going left), prediction (mean label of the
    training rows reaching the node) and row_count.
    """
    rows = [
        (n.node_id, n.parent_id, n.depth, n.is_leaf, n.feature, n.threshold,
         n.left_categories, n.prediction, n.row_count)
        for n in walk_tree(spark, model, model_path)
    ]
    return spark.createDataFrame(
        rows,
        "node_id int, parent_id int, depth int, is_leaf boolean, feature int, "
        "threshold double, left_categories array<int>, prediction double, row_count bigint",
    )


def leaf_rules(spark: SparkSession, model: PipelineModel, model_path: str) -> DataFrame:
    """One row per leaf: node id, leaf rank (as the tree's leaf column gives it),
    rule (the conditions from the root joined by ' AND '), and prediction."""
    leaves = [n for n in walk_tree(spark, model, model_path) if n.is_leaf]
    rows = [(n.node_id, rank, " AND ".join(n.rule), n.prediction) for rank, n in enumerate(leaves)]
    return spark.createDataFrame(rows, "leaf int, leaf_rank int, rule string, prediction double")


def _num_text(v) -> str:
    return str(int(v)) if float(v).is_integer() else repr(float(v))


def with_leaf(model: PipelineModel, rows: DataFrame, leaves: DataFrame) -> DataFrame:
    """Score ``rows`` and add ``leaf``, the node id of the leaf each row reaches."""
    tree = tree_of(model)
    tree.setLeafCol("_leaf_rank")
    try:
        out = model.transform(rows)
    finally:
        tree.setLeafCol("")
    ranks = leaves.select(F.col("leaf_rank").alias("_leaf_rank_i"), "leaf")
    # The leaf table has one row per leaf, at most 2**max_depth rows.
    return out.join(
        F.broadcast(ranks), F.col("_leaf_rank").cast("int") == F.col("_leaf_rank_i")
    ).drop("_leaf_rank", "_leaf_rank_i")


def unseen_category_counts(model: PipelineModel, rows: DataFrame) -> dict[str, int]:
    """Per categorical slot, how many rows hold a value the model never saw."""
    slots = slots_of(model)
    maps = indexer_of(model).categoryMaps
    if not maps:
        return {}
    aggs = []
    for slot, mapping in maps.items():
        known = [float(v) for v in mapping]
        col = F.col(slots[int(slot)]).cast("double")
        aggs.append(F.count_if(~col.isin(known)).alias(slots[int(slot)]))
    counts = rows.agg(*aggs).first().asDict()
    return {k: int(v) for k, v in counts.items() if v}
