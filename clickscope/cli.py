"""Command-line jobs, for ``spark-submit`` or ``python -m clickscope.cli``.

Jobs:

- ``features CLICK_LOG OUTPUT``: a click log (Parquet, or CSV with a header) to a
  folder of feature CSV files;
- ``csv-features LANDED OUTPUT``: landed CSV click files (each parsed by its own
  header, bad lines skipped) to a folder of feature CSV files;
- ``train FEATURES MODEL``: a feature table (CSV folder with header) to a saved model,
  printing the hold-out RMSE;
- ``score MODEL FEATURES OUTPUT``: apply a saved model to a feature table (CSV folder).

Every job refuses an existing output path unless ``--overwrite`` is given. The
session comes from ``spark-submit`` (or a default local one); no master is set here.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from clickscope.schema import CLICK_LOG_SCHEMA, FEATURE_SCHEMA


def _read_clicks(spark: SparkSession, path: str) -> DataFrame:
    from clickscope.sources.exports import read_csv

    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(CLICK_LOG_SCHEMA).parquet(path)
    return read_csv(spark, path, schema=CLICK_LOG_SCHEMA)


def run_features(spark: SparkSession, args) -> None:
    from clickscope.operators.features import click_feature_table
    from clickscope.sources.exports import write_csv

    write_csv(click_feature_table(_read_clicks(spark, args.input)), args.output, args.overwrite)


def run_csv_features(spark: SparkSession, args) -> None:
    from clickscope.plans.ingest import landed_click_features
    from clickscope.sources.exports import write_csv
    from clickscope.sources.landed_csv import read_landed_files

    lines = read_landed_files(spark, args.input)
    write_csv(landed_click_features(lines), args.output, args.overwrite)


def run_train(spark: SparkSession, args) -> None:
    from clickscope.operators.model import evaluation
    from clickscope.plans.model import train_model
    from clickscope.sources.exports import read_csv

    features = read_csv(spark, args.input, schema=FEATURE_SCHEMA)
    run = train_model(features, args.output, overwrite=args.overwrite)
    row = evaluation(run.model, run.train, run.test).first()
    print(f"train_rows={row['train_rows']} test_rows={row['test_rows']} "
          f"rmse={row['rmse']:.6f} baseline_rmse={row['baseline_rmse']:.6f}")


def run_score(spark: SparkSession, args) -> None:
    from clickscope.operators.model import load_model, rows_with_features, score, slots_of
    from clickscope.sources.exports import read_csv, write_csv

    model = load_model(args.model)
    features = read_csv(spark, args.input, schema=FEATURE_SCHEMA)
    rows = rows_with_features(features, slots_of(model))
    write_csv(score(model, rows, keep=["click_id", "ip", "is_attributed"]), args.output, args.overwrite)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="clickscope", description="Click-log feature and model jobs.")
    sub = p.add_subparsers(dest="job", required=True)
    for name, helps in (
        ("features", ("click log (Parquet file or CSV folder)", "output CSV folder")),
        ("csv-features", ("folder of landed CSV click files", "output CSV folder")),
        ("train", ("feature table CSV folder", "model folder")),
    ):
        s = sub.add_parser(name)
        s.add_argument("input", help=helps[0])
        s.add_argument("output", help=helps[1])
        s.add_argument("--overwrite", action="store_true")
    s = sub.add_parser("score")
    s.add_argument("model", help="saved model folder")
    s.add_argument("input", help="feature table CSV folder")
    s.add_argument("output", help="output CSV folder")
    s.add_argument("--overwrite", action="store_true")
    return p


JOBS = {"features": run_features, "csv-features": run_csv_features, "train": run_train, "score": run_score}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    session = spark or SparkSession.builder.appName(f"clickscope-{args.job}").getOrCreate()
    JOBS[args.job](session, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
