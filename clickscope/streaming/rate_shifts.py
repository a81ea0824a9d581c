"""Alerts on the live click feed: an app's attribution rate has doubled or halved.

A Structured Streaming job. Clicks are counted per app and hour of arrival, replays once. As
soon as a click of a later hour arrives, the hour is final and is judged against the app's own
past: two running sums weigh how much better a doubled (or halved) rate explains the hours so
far than the usual one does (CUSUM, for Poisson counts). Spark keeps an app's sums in the
query's state, so batch sizes, stops and restarts change nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickscope.schema import CLICK_LOG_SCHEMA
from clickscope.sources.tables import read_if_exists

HOURS_SCHEMA = "app bigint, hour timestamp, clicks bigint, attributed bigint"
ALERTS_SCHEMA = "app bigint, alert_hour timestamp, direction string, usual_rate double"
STATE_SCHEMA = "clicks bigint, attributed bigint, rise double, fall double"


def hourly_counts(clicks: DataFrame) -> DataFrame:
    """Streaming aggregate ``app, hour, clicks, attributed`` of labelled clicks, one row per finished hour.

    The watermark runs on whole hours: it passes an hour when a row of a later one arrives, labelled
    or not. Rows of an hour that is already final are ignored.
    """
    hours = clicks.withColumn("hour", F.date_trunc("hour", "received_at")).withWatermark("hour", "1 second")
    return (
        hours.dropDuplicatesWithinWatermark(["click_id"]).groupBy("app", "hour")
        .agg(F.count_if(F.col("is_attributed").isin(0, 1)).alias("clicks"), F.count_if(F.col("is_attributed") == 1).alias("attributed"))
        .where("clicks > 0")
    )


def judge(state: tuple, n: int, a: int, limit: float) -> tuple[tuple, str | None, float | None]:
    """Take in an hour of ``n`` clicks, ``a`` of them attributed: new state, direction of an alert, usual rate."""
    clicks, attributed, rise, fall = state
    direction = usual = None
    if clicks:
        usual = attributed / clicks
        rise = max(0.0, rise + a * math.log(2) - n * usual)
        fall = max(0.0, fall - a * math.log(2) + n * usual / 2)
        if rise > limit or fall > limit:
            direction = "rise" if rise > limit else "fall"
            rise = fall = 0.0
    return (clicks + n, attributed + a, rise, fall), direction, usual


def _judge_hours(limit: float):
    def judged(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.get if state.exists else (0, 0, 0.0, 0.0)
        alerts = []
        for hour in pd.concat(frames).sort_values("hour").itertuples():
            now, direction, usual = judge(now, int(hour.clicks), int(hour.attributed), limit)
            if direction:
                alerts.append((key[0], hour.hour, direction, usual))
        state.update(now)
        if alerts:
            yield pd.DataFrame(alerts, columns=["app", "alert_hour", "direction", "usual_rate"])

    return judged


class RateShiftAlerts:
    """The streaming job and its tables below ``root``: ``hours/``, ``alerts/``."""

    def __init__(self, spark: SparkSession, root: str, limit: float = 5.0):
        self.spark = spark
        self.root = root.rstrip("/")
        self.limit = limit

    def run_stream(self, source_dir: str, max_files_per_trigger: int = 1) -> None:
        """Take in the files that have arrived since the last run, in order of arrival.

        One query writes the finished hours; a second one reads them as a stream and judges them.
        """
        clicks = (
            self.spark.readStream.schema(CLICK_LOG_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir)
        )
        self._append(hourly_counts(clicks), "hours")
        hours = self.spark.readStream.schema(HOURS_SCHEMA).parquet(f"{self.root}/hours")
        self._append(
            hours.groupBy("app").applyInPandasWithState(
                _judge_hours(self.limit), ALERTS_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout),
            "alerts")

    def _append(self, rows: DataFrame, name: str) -> None:
        (
            rows.writeStream.format("parquet")
            .option("path", f"{self.root}/{name}")
            .option("checkpointLocation", f"{self.root}/_{name}")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )

    def alerts(self) -> DataFrame:
        """One row per alert: ``app, alert_hour, direction, usual_rate``."""
        found = read_if_exists(self.spark, f"{self.root}/alerts", ALERTS_SCHEMA)
        return self.spark.createDataFrame([], ALERTS_SCHEMA) if found is None else found
