"""Model queries: pack and index features, train, evaluate, save, load, explain, score.

The training job reads the click log, builds the feature table, writes it once
(so the several passes of indexing, fitting and evaluating read files instead of
recomputing the windows), splits the usable rows by a seeded hash of the click id,
fits, saves the whole model, reloads it, and evaluates the reloaded model.
"""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import model as M
from clickscope.operators.click_windows import add_window_stats, with_epoch_seconds
from clickscope.operators.features import click_feature_table
from clickscope.operators.ranking import global_rank
from clickscope.plans.features import click_feature_frame
from clickscope.plans.ingest import features_through_csv, landed_click_features
from clickscope.schema import FEATURE_SLOTS, LABEL
from clickscope.session import materialize, new_work_dir, small_file_splits
from clickscope.sources.exports import json_rows, write_json_lines
from clickscope.sources.tables import read_click_log, read_csv_lines, read_tree_settings

log = logging.getLogger(__name__)

# Click times before this instant are training rows in the forecast-style evaluation.
TIME_SPLIT_CUTOFF = "2026-11-09 00:00:00"


@dataclasses.dataclass
class TrainingRun:
    """A fitted and saved model with the rows it was fitted and tested on."""

    model: PipelineModel
    model_path: str
    kept: DataFrame
    train: DataFrame
    test: DataFrame


def split_rows(kept: DataFrame, settings: M.TreeSettings) -> tuple[DataFrame, DataFrame]:
    """Training and test rows by click id, or by the click's codes and time where a row has none."""
    codes = F.concat_ws(",", "ip", "app", "device", "os", "channel", "utc_click_time")
    key = F.coalesce(F.col("click_id").cast("string"), codes)
    bucket = M.keyed_bucket(key, settings.split_seed)
    return kept.where(bucket < settings.train_share), kept.where(bucket >= settings.train_share)


def train_model(
    features: DataFrame,
    model_path: str,
    settings: M.TreeSettings = M.TreeSettings(),
    overwrite: bool = False,
    slots: Sequence[str] = FEATURE_SLOTS,
    train_filter=None,
) -> TrainingRun:
    """Fit on the training rows of ``features``, save to ``model_path``, reload.

    Rows with a null feature or label are left out (and counted in the log). The
    returned model is the one loaded back from ``model_path``.
    """
    counts = M.left_out_counts(features, slots).first()
    log.info(
        "left out %d rows with a null feature and %d with a null label; kept %d",
        counts["null_feature_rows"], counts["null_label_rows"], counts["kept_rows"],
    )
    kept = M.usable_rows(features, slots)
    if train_filter is None:
        train, test = split_rows(kept, settings)
    else:
        train, test = kept.where(train_filter), kept.where(~train_filter)
    fitted = M.fit_click_model(kept, train, settings, slots)
    M.save_model(fitted, model_path, overwrite=overwrite)
    return TrainingRun(M.load_model(model_path), model_path, kept, train, test)


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table of the click log, written once and read back."""
    return materialize(click_feature_frame(spark, tables_dir), "features")


def preview(rows: DataFrame, n: int = 5, slots: Sequence[str] = FEATURE_SLOTS) -> DataFrame:
    """First ``n`` rows by click id: click_id, label, and the nine features as an array.

    A null feature is a null element. Only ``n`` rows leave each partition.
    """
    feats = F.array(*[F.col(c).cast("double") for c in slots])
    return rows.orderBy("click_id").limit(n).select("click_id", LABEL, feats.alias("features"))


# ---- queries -------------------------------------------------------------------


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine features of each usable feature row packed into one vector (array)."""
    features = feature_table(spark, tables_dir)
    counts = M.left_out_counts(features).first()
    log.info("left out %d rows with a null feature", counts["null_feature_rows"])
    return M.packed_features(M.rows_with_features(features))


def category_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slots with at most two distinct values and the category each value gets."""
    features = click_feature_frame(spark, tables_dir)
    indexer = M.fit_indexer(M.rows_with_features(features), max_categories=2)
    return M.category_map_rows(spark, indexer)


def keyed_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct click id's train/test side by a seeded hash (seed 42, 70% train)."""
    ids = read_click_log(spark, tables_dir).select("click_id").distinct()
    return M.keyed_split(ids, seed=42, train_share=70).select("click_id", "bucket", "split")


def first_clicks_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and nine features of the first five feature rows by click id."""
    return preview(click_feature_frame(spark, tables_dir), 5)


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table to a saved tree and its hold-out RMSE on the keyed 70/30 split."""
    run = train_model(feature_table(spark, tables_dir), new_work_dir(spark, "model"))
    shown = preview(run.test, 5).collect()
    log.info("test rows: %s", shown)
    return M.evaluation(run.model, run.train, run.test)


def train_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partners' CSV click files to a feature folder, and that to a saved tree and its error."""
    features = features_through_csv(read_csv_lines(spark, tables_dir, "partner_csv_lines"))
    run = train_model(features, new_work_dir(spark, "model"))
    return M.evaluation(run.model, run.train, run.test)


def fit_and_score_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on every usable click and score those clicks (in-sample), exported as JSON."""
    return _scored_all(spark, tables_dir, export=True)


def _scored_all(spark: SparkSession, tables_dir: str, export: bool = False) -> DataFrame:
    features = feature_table(spark, tables_dir)
    run = train_model(features, new_work_dir(spark, "model"), train_filter=F.lit(True))
    report = M.score(run.model, run.kept, keep=["click_id", "ip", LABEL])
    if export:
        report = materialize(report, "scores")
        write_json_lines(json_rows(report), new_work_dir(spark, "scores_json"))
    return report


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every test click with the fitted model and with the model loaded back."""
    features = feature_table(spark, tables_dir)
    kept = M.usable_rows(features)
    train, test = split_rows(kept, M.TreeSettings())
    fitted = M.fit_click_model(kept, train)
    path = new_work_dir(spark, "model")
    M.save_model(fitted, path)
    loaded = M.load_model(path)
    first = fitted.transform(test).select(*test.columns, F.col("prediction").alias("_p0"))
    both = loaded.transform(first)
    return both.select("click_id", F.col("_p0").alias("prediction"), F.col("prediction").alias("reloaded_prediction"))


def fit_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree fitted on the training clicks, one row per node."""
    run = train_model(feature_table(spark, tables_dir), new_work_dir(spark, "model"))
    return M.tree_nodes(spark, run.model, run.model_path)


def score_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the test rows with the saved model: the leaf (node id) and its prediction."""
    run = train_model(feature_table(spark, tables_dir), new_work_dir(spark, "model"))
    _fail_on_unseen(run.model, run.test)
    leaves = M.leaf_rules(spark, run.model, run.model_path)
    scored = M.with_leaf(run.model, run.test, leaves)
    return scored.select("click_id", "leaf", "prediction")


def _fail_on_unseen(model: PipelineModel, rows: DataFrame) -> None:
    unseen = M.unseen_category_counts(model, rows)
    if unseen:
        raise ValueError(f"values the model never saw in categorical slots: {unseen}")


def tree_leaf_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per leaf: its rule, prediction, and the usable clicks reaching it."""
    run = train_model(feature_table(spark, tables_dir), new_work_dir(spark, "model"))
    leaves = M.leaf_rules(spark, run.model, run.model_path)
    per_leaf = (
        M.with_leaf(run.model, run.kept, leaves)
        .groupBy("leaf")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.avg(F.col(LABEL).cast("double")).alias("attribution_rate"),
        )
    )
    return leaves.join(per_leaf, "leaf", "left").select(
        "leaf",
        "rule",
        "prediction",
        F.coalesce("clicks", F.lit(0)).alias("clicks"),
        "attribution_rate",
    )


def threshold_confusion(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy and confusion counts of the in-sample scores at a 0.5 threshold."""
    return confusion(_scored_all(spark, tables_dir), threshold)


def confusion(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    positive = F.col("prediction") >= threshold
    label = F.col(LABEL)
    counts = scored.agg(
        F.count_if(positive & (label == 1)).alias("tp"),
        F.count_if(positive & (label == 0)).alias("fp"),
        F.count_if(~positive & (label == 0)).alias("tn"),
        F.count_if(~positive & (label == 1)).alias("fn"),
    )
    total = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return counts.select(
        "tp", "fp", "tn", "fn",
        total.alias("row_count"),
        F.try_divide((F.col("tp") + F.col("tn")).cast("double"), total).alias("accuracy"),
    )


def model_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The settings read back from the saved model."""
    run = train_model(feature_table(spark, tables_dir), new_work_dir(spark, "model"))
    return saved_model_params(spark, run.model_path)


def saved_model_params(spark: SparkSession, model_path: str) -> DataFrame:
    model = M.load_model(model_path)
    tree = M.tree_of(model)
    indexer = M.indexer_of(model)
    row = (
        M.slots_of(model),
        tree.getLabelCol(),
        tree.getOrDefault("maxDepth"),
        tree.getOrDefault("maxBins"),
        indexer.getOrDefault("maxCategories"),
        tree.getOrDefault("minInstancesPerNode"),
        float(tree.getOrDefault("minInfoGain")),
        tree.getOrDefault("impurity"),
        indexer.getOrDefault("handleInvalid"),
    )
    return spark.createDataFrame(
        [row],
        "features array<string>, label_col string, max_depth int, max_bins int, "
        "max_categories int, min_instances_per_node int, min_info_gain double, "
        "impurity string, invalid_category string",
    )


def saved_tree_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved tree as nested If / Else / Predict text, one row per line."""
    run = train_model(feature_table(spark, tables_dir), new_work_dir(spark, "model"))
    return tree_text(spark, run.model_path)


def tree_text(spark: SparkSession, model_path: str) -> DataFrame:
    """Load a saved model and return its tree text with feature names, one row per line."""
    model = M.load_model(model_path)
    text = M.tree_of(model).toDebugString
    names = M.slots_of(model)
    lines = []
    for i, line in enumerate(text.splitlines(), start=1):
        for slot in range(len(names) - 1, -1, -1):
            line = line.replace(f"(feature {slot} ", f"({names[slot]} ")
        lines.append((i, line))
    return spark.createDataFrame(lines, "line_no int, text string")


def _settings_from_row(row) -> M.TreeSettings:
    return M.TreeSettings(
        max_depth=row["max_depth"],
        max_bins=row["max_bins"],
        max_categories=row["max_categories"],
        min_instances_per_node=row["min_instances_per_node"],
        min_info_gain=float(row["min_info_gain"]),
        train_share=int(round(row["train_fraction"] * 100)),
        split_seed=int(row["split_seed"]),
    )


def rate_variant_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table with both rate features: with the own label and past only.

    One window pass gives both; the table is written once because each fit reads it
    several times.
    """
    stats = add_window_stats(with_epoch_seconds(read_click_log(spark, tables_dir)))
    return materialize(
        stats.select(
            "click_id", "ip", "app", "device", "os", "channel", "utc_click_time",
            "avg_valid_click_count", "prior_rate", "click_time_delta",
            F.col("range_click_count").alias("count_click_in_ten_mins"), LABEL,
        ),
        "rate_variants",
    )


def _with_rate(stats: DataFrame, rate: str) -> DataFrame:
    """Put ``rate`` (either rate column) in the model's rate slot."""
    other = "prior_rate" if rate == "avg_valid_click_count" else "avg_valid_click_count"
    return stats.drop(other).withColumnRenamed(rate, "avg_valid_click_count")


def depth_sweep(spark: SparkSession, tables_dir: str, parallel_fits: int = 4) -> DataFrame:
    """One tree per row of the settings table, with its hold-out error.

    The settings grid is a small fixed table of parameters. Its fits are independent,
    so up to ``parallel_fits`` of them are submitted at once from driver threads and
    Spark runs their jobs side by side.
    """
    from concurrent.futures import ThreadPoolExecutor

    stats = rate_variant_features(spark, tables_dir)
    grid = read_tree_settings(spark, tables_dir).orderBy("setting_id").collect()

    def fit_one(row) -> DataFrame:
        settings = _settings_from_row(row)
        rate = "avg_valid_click_count" if row["include_current"] else "prior_rate"
        run = train_model(_with_rate(stats, rate), new_work_dir(spark, "model"), settings)
        ev = M.evaluation(run.model, run.train, run.test).select(
            F.lit(row["setting_id"]).cast("int").alias("setting_id"), "*"
        )
        return materialize(ev, "sweep_result")

    with small_file_splits(spark), ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        results = list(pool.map(fit_one, grid))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def leakage_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out error with the leaking rate feature and with the past-only rate."""
    stats = rate_variant_features(spark, tables_dir)
    both = stats.where(F.col("avg_valid_click_count").isNotNull() & F.col("prior_rate").isNotNull())
    out = None
    for variant, rate in (("with_own_label", "avg_valid_click_count"), ("past_only", "prior_rate")):
        run = train_model(_with_rate(both, rate), new_work_dir(spark, "model"))
        ev = M.evaluation(run.model, run.train, run.test).select(
            F.lit(variant).alias("variant"), "test_rows", "rmse", "baseline_rmse"
        )
        out = ev if out is None else out.unionByName(ev)
    return materialize(out, "leakage_comparison")


def time_split_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on clicks before the last day, test on the last day."""
    features = materialize(
        click_feature_table(read_click_log(spark, tables_dir)), "features"
    )
    cutoff_seconds = utc_seconds(TIME_SPLIT_CUTOFF)
    run = train_model(
        features, new_work_dir(spark, "model"), train_filter=F.col("utc_click_time") < cutoff_seconds
    )
    ev = M.evaluation(run.model, run.train, run.test)
    return ev.select(
        F.timestamp_seconds(F.lit(cutoff_seconds)).alias("cutoff"),
        "train_rows", "test_rows", "rmse", "baseline_rmse",
    )


def utc_seconds(text: str) -> int:
    import datetime as dt

    t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp())


def ip_score_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources ranked by scored clicks (most first), then lower mean prediction, then ip."""
    scored = _scored_all(spark, tables_dir)
    per_ip = scored.groupBy("ip").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(F.col(LABEL) == 1).alias("attributed"),
        F.avg("prediction").alias("mean_prediction"),
    )
    return global_rank(
        per_ip,
        [F.col("clicks").desc(), F.col("mean_prediction").asc(), F.col("ip").asc_nulls_last()],
        "rank",
    ).select("ip", "clicks", "attributed", "mean_prediction", F.col("rank").cast("int"))


def score_landed_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score newly landed CSV clicks with the model saved from the click log.

    Fails, returning nothing, when a landed row holds a value the model never saw in
    a slot it treats as categorical.
    """
    run = train_model(feature_table(spark, tables_dir), new_work_dir(spark, "model"))
    landed = landed_click_features(read_csv_lines(spark, tables_dir), materialize_clicks=True)
    return score_landed(run.model_path, landed)


def score_landed(model_path: str, landed_features: DataFrame) -> DataFrame:
    model = M.load_model(model_path)
    rows = M.rows_with_features(landed_features, M.slots_of(model))
    _fail_on_unseen(model, rows)
    return M.score(model, rows, keep=["file_name", "line_no"])


def forecast_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the tree as a forecast on features that use only the past.

    The rate slot holds the past-only rate and the count slot the clicks of the
    previous ten minutes, and the split is by time (train before the last day, test
    on it). The hold-out error here is what the model is worth on new clicks; the
    leaking rate feature (the click's own label inside the rate) makes the ordinary
    split look better.
    """
    stats = add_window_stats(with_epoch_seconds(read_click_log(spark, tables_dir)), lower=-600, upper=0)
    features = materialize(
        stats.select(
            "click_id", "ip", "app", "device", "os", "channel", "utc_click_time",
            F.col("prior_rate").alias("avg_valid_click_count"), "click_time_delta",
            F.col("range_click_count").alias("count_click_in_ten_mins"), LABEL,
        ),
        "forecast_features",
    )
    cutoff_seconds = utc_seconds(TIME_SPLIT_CUTOFF)
    run = train_model(
        features, new_work_dir(spark, "model"), train_filter=F.col("utc_click_time") < cutoff_seconds
    )
    ev = M.evaluation(run.model, run.train, run.test)
    return ev.select(
        F.timestamp_seconds(F.lit(cutoff_seconds)).alias("cutoff"),
        "train_rows", "test_rows", "rmse", "baseline_rmse", "depth", "leaves",
    )
