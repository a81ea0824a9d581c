"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MICROS = 1_000_000


def epoch_seconds(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC, rounded down; null stays null.

    ``TIMESTAMP`` values are instants, so their epoch offset is the same in every
    session zone. ``TIMESTAMP_NTZ`` values carry no zone and are read as UTC, and so is
    ``yyyy-MM-dd HH:mm:ss`` text (anything else becomes null). All
    go through microseconds and an exact floor division, so instants before 1970
    round down as well.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.StringType):
        # e.g. a CSV column inferred as text because every value was empty
        c, dtype = parse_utc_time(c), T.TimestampType()
    if isinstance(dtype, T.TimestampNTZType):
        micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), c)
    else:
        micros = F.unix_micros(c)
    return ((micros - F.pmod(micros, F.lit(_MICROS))) / F.lit(_MICROS)).cast("long")


def parse_utc_time(col: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse zone-less text as a UTC instant; null when it is not a real time.

    The text is suffixed with an explicit ``+0000`` offset so that the session time
    zone plays no part. Impossible dates such as 2026-11-31 give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(pattern + " Z"))
