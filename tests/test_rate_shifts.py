"""Alerts on shifted attribution rates against a plain loop. All clicks made here are invented."""

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from clickscope.schema import CLICK_LOG_SCHEMA
from clickscope.streaming.rate_shifts import RateShiftAlerts
from tests.fixtures import ts

START = int(ts("2024-01-01 00:00:00").timestamp())
HOURS = 40


def invented_clicks():
    """``click_id, app, label, second of arrival``; rates double, halve, start from zero or stay."""
    rng = random.Random(5)
    rates = {1: (0.1, 0.3), 2: (0.3, 0.05), 3: (0.2, 0.2), 4: (0.0, 0.1)}
    rows = []
    for hour in range(HOURS):
        for app, (early, late) in rates.items():
            if app == 3 and hour % 3:
                continue
            for _ in range(rng.randrange(20, 50)):
                label = rng.choice([None, 2]) if rng.random() < 0.05 else int(rng.random() < (early if hour < 20 else late))
                rows.append((len(rows), app, label, hour * 3600 + rng.randrange(3600)))
    return rows + rng.sample(rows, 300)


def expected_alerts(rows):
    last = max(second // 3600 for *_, second in rows)
    hours = defaultdict(lambda: [0, 0])
    for _, app, label, second in set(rows):
        if label in (0, 1) and second // 3600 < last:
            hours[app, second // 3600][0] += 1
            hours[app, second // 3600][1] += label
    alerts, past = set(), defaultdict(lambda: [0, 0, 0.0, 0.0])
    for (app, hour), (n, a) in sorted(hours.items()):
        clicks, attributed, rise, fall = past[app]
        if clicks:
            p = attributed / clicks
            rise, fall = max(0, rise + a * math.log(2) - n * p), max(0, fall - a * math.log(2) + n * p / 2)
            if max(rise, fall) > 5:
                alerts.add((app, START + hour * 3600, "rise" if rise > 5 else "fall", round(p, 9)))
                rise = fall = 0.0
        past[app] = [clicks + n, attributed + a, rise, fall]
    return alerts


def land(spark, rows, folder, hours_per_file, first, last):
    clicks = spark.createDataFrame(rows, "click_id bigint, app bigint, is_attributed int, second bigint").withColumn(
        "received_at", F.timestamp_seconds(F.col("second") + START))
    have = set(clicks.columns)
    clicks = clicks.select(*[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in CLICK_LOG_SCHEMA], "second")
    for hour in range(first, last, hours_per_file):
        part = clicks.where((F.col("second") >= hour * 3600) & (F.col("second") < min(last, hour + hours_per_file) * 3600))
        part.drop("second").coalesce(1).write.parquet(f"{folder}/part={hour:05d}")


def found_alerts(job):
    rows = job.alerts().select("app", F.unix_seconds("alert_hour"), "direction", F.round("usual_rate", 9)).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_alerts_for_any_batches_and_restarts(spark, scratch):
    rows = invented_clicks()
    expected = expected_alerts(rows)
    assert {"rise", "fall"} == {direction for _, _, direction, _ in expected} and len({a[0] for a in expected}) >= 3

    land(spark, rows, f"{scratch}/large", 15, 0, HOURS)
    at_once = RateShiftAlerts(spark, f"{scratch}/at-once")
    at_once.run_stream(f"{scratch}/large", max_files_per_trigger=10)
    assert found_alerts(at_once) == expected

    # the feed stops in the middle of an hour's work and goes on in a new job over the same folder
    land(spark, rows, f"{scratch}/small", 8, 0, 24)
    RateShiftAlerts(spark, f"{scratch}/resumed").run_stream(f"{scratch}/small")
    land(spark, rows, f"{scratch}/small", 8, 24, HOURS)
    resumed = RateShiftAlerts(spark, f"{scratch}/resumed")
    resumed.run_stream(f"{scratch}/small")
    assert found_alerts(resumed) == expected
    resumed.run_stream(f"{scratch}/small")
    assert found_alerts(resumed) == expected


def test_no_alerts_yet(spark, scratch):
    assert RateShiftAlerts(spark, scratch).alerts().count() == 0
