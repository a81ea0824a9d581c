"""The click feature table: epoch times plus the three window features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.operators.click_windows import add_click_features, add_window_stats, with_epoch_seconds
from clickscope.schema import FEATURE_COLUMNS


def click_feature_table(
    clicks: DataFrame,
    *,
    include_current: bool = True,
    lower: int = 0,
    upper: int = 600,
    order_cols: Sequence[str] = ("click_id",),
    keep: Sequence[str] = ("received_at",),
    pair_carry: DataFrame | None = None,
    ip_carry: DataFrame | None = None,
) -> DataFrame:
    """Click rows (with ``click_time`` and ``attributed_time``) to feature rows.

    One output row per input row; nothing is filtered. Columns are the feature
    table's, in order, followed by any ``keep`` columns that are present. The carry
    tables summarise earlier history when ``clicks`` is only its tail (see
    :func:`clickscope.operators.click_windows.add_window_stats`).
    """
    feats = add_click_features(
        with_epoch_seconds(clicks),
        include_current=include_current,
        lower=lower,
        upper=upper,
        order_cols=order_cols,
        pair_carry=pair_carry,
        ip_carry=ip_carry,
    )
    cols = [c for c in FEATURE_COLUMNS if c in feats.columns and c != "received_at"]
    extra = [c for c in keep if c in feats.columns]
    return feats.select(*cols, *extra)


def forecast_feature_table(
    clicks: DataFrame, lookback: int = 600, order_cols: Sequence[str] = ("click_id",), keep: Sequence[str] = ()
) -> DataFrame:
    """Features that use only the past: prior rate, delta, and backward count.

    No column of a row depends on its own label or on clicks later than its second.
    ``order_cols`` break ties in time; ``keep`` names further columns to keep.
    """
    stats = add_window_stats(with_epoch_seconds(clicks), lower=-lookback, upper=0, order_cols=order_cols)
    return stats.select(
        *keep, "click_id", "ip", "app", "device", "os", "channel", "is_attributed",
        "utc_click_time", "utc_attributed_time", "prior_rate", "click_time_delta",
        F.col("range_click_count").alias("count_click_last_ten_mins"),
    )
