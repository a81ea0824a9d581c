"""Column names and declared schemas of the click tables.

Column names follow the click log as the fraud model was first built on: five
numeric codes, the click and attribution times, and the 0/1 label.
"""

from __future__ import annotations

from pyspark.sql import types as T

CLICK_LOG_SCHEMA = T.StructType(
    [
        T.StructField("click_id", T.LongType()),
        T.StructField("ip", T.LongType()),
        T.StructField("app", T.LongType()),
        T.StructField("device", T.LongType()),
        T.StructField("os", T.LongType()),
        T.StructField("channel", T.LongType()),
        T.StructField("click_time", T.TimestampType()),
        T.StructField("attributed_time", T.TimestampType()),
        T.StructField("is_attributed", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CLICK_COLUMNS = [f.name for f in CLICK_LOG_SCHEMA.fields]

ATTRIBUTION_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("click_id", T.LongType()),
        T.StructField("attributed_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TREE_SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("setting_id", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("max_bins", T.IntegerType()),
        T.StructField("max_categories", T.IntegerType()),
        T.StructField("min_instances_per_node", T.IntegerType()),
        T.StructField("min_info_gain", T.DoubleType()),
        T.StructField("train_fraction", T.DoubleType()),
        T.StructField("split_seed", T.LongType()),
        T.StructField("include_current", T.BooleanType()),
    ]
)

# The nine model inputs, in the slot order of the feature vector.
FEATURE_SLOTS = [
    "ip",
    "app",
    "device",
    "os",
    "channel",
    "utc_click_time",
    "avg_valid_click_count",
    "click_time_delta",
    "count_click_in_ten_mins",
]

# The same slots with features that use only the past.
FORECAST_SLOTS = [*FEATURE_SLOTS[:6], "prior_rate", "click_time_delta", "count_click_last_ten_mins"]

LABEL = "is_attributed"

# Feature table columns, in output order.
FEATURE_COLUMNS = [
    "click_id",
    "ip",
    "app",
    "device",
    "os",
    "channel",
    "is_attributed",
    "utc_click_time",
    "utc_attributed_time",
    "avg_valid_click_count",
    "click_time_delta",
    "count_click_in_ten_mins",
    "received_at",
]

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("click_id", T.LongType()),
        T.StructField("ip", T.LongType()),
        T.StructField("app", T.LongType()),
        T.StructField("device", T.LongType()),
        T.StructField("os", T.LongType()),
        T.StructField("channel", T.LongType()),
        T.StructField("is_attributed", T.IntegerType()),
        T.StructField("utc_click_time", T.LongType()),
        T.StructField("utc_attributed_time", T.LongType()),
        T.StructField("avg_valid_click_count", T.DoubleType()),
        T.StructField("click_time_delta", T.LongType()),
        T.StructField("count_click_in_ten_mins", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
