"""Per-click window features over each source's click history.

Every feature here is a window over the clicks of one ``ip`` (or one ``(ip, app)``
pair) in time order. A plain ``Window.partitionBy("ip")`` sends all clicks of a
source to one task, and click bots are exactly the sources with the most clicks. So
the histories of busy sources, and only those, are cut into blocks of time. Rows that
stand for what lies outside a block are added to it before the windows:

- per ``(ip, app)``: the totals of its clicks before the block;
- per ``ip``: the clicks of each second that the block's range counts reach, and the
  last second before the block.

All windows then work on rows that are shuffled once, by source and block. The largest
piece of work is one block of a busy source or the whole history of another one.

Ordering follows the feature definitions: time ascending with null times first,
ties broken by the given order columns (``click_id`` by default). A null ``ip`` or
``app`` forms a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.time import epoch_seconds

TIME = "utc_click_time"
ATTRIBUTED_TIME = "utc_attributed_time"

# The block of a busy source's clicks without a time comes before all others, and what is
# known of earlier clicks before that.
_UNTIMED = -(2**62)
_EARLIER = -(2**63)

# What is summed over a pair's clicks.
_TOTALS = ("rows", "timed", "labels", "label_sum")

# A source with more rows than this is cut into blocks.
_BUSY = 100_000


def with_epoch_seconds(
    df: DataFrame,
    click_time: str = "click_time",
    attributed_time: str = "attributed_time",
    drop: bool = True,
) -> DataFrame:
    """Add ``utc_click_time`` and ``utc_attributed_time`` as whole epoch seconds.

    Null stays null and the session time zone plays no part. The two source
    timestamp columns are dropped unless ``drop`` is false.
    """
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    out = df.withColumns(
        {
            TIME: epoch_seconds(click_time, dtypes.get(click_time)),
            ATTRIBUTED_TIME: epoch_seconds(attributed_time, dtypes.get(attributed_time)),
        }
    )
    return out.drop(click_time, attributed_time) if drop else out


def _n(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def _place_in_time(time: str | Column, seconds: int) -> Column:
    t = F.col(time) if isinstance(time, str) else time
    return F.coalesce(F.floor(t / seconds), F.lit(_UNTIMED))


def _stand_in(slice_: Column | None = None, clicks: Column | None = None, **totals: Column) -> Column:
    """What a row added to a block stands for; the clicks themselves have a null there."""
    zero = F.lit(0)
    values = {"slice": slice_, "clicks": clicks, **{n: totals.get(n) for n in _TOTALS}}
    return F.struct(*[(zero if v is None else v).cast("long").alias(n) for n, v in values.items()]).alias("_stands_for")


def _earlier_pairs(
    busy: DataFrame, ip: str, app: str, time: str, label: str, carry: DataFrame | None, slice_seconds: int
) -> DataFrame:
    """Per pair, block and slice of busy sources: the totals of the pair's clicks before it."""
    totals = (F.count(F.lit(1)), F.count(time), F.count(label), _n(F.sum(label)))
    slices = busy.groupBy(ip, app, "_block", _place_in_time(time, slice_seconds).alias("_slice")).agg(
        *[total.cast("long").alias(n) for n, total in zip(_TOTALS, totals)])
    if carry is not None:
        slices = slices.unionByName(
            carry.withColumns({"_block": F.lit(_EARLIER), "_slice": F.lit(_EARLIER)}).select(*slices.columns))
    before = Window.partitionBy(ip, app).orderBy("_block", "_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = slices.select(ip, app, "_block", "_slice", *[F.sum(n).over(before).alias(n) for n in _TOTALS])
    return sums.where((F.col("_block") > _EARLIER) & (F.col("rows") > 0)).select(
        ip, app, "_block", _stand_in(F.col("_slice"), **{n: F.col(n) for n in _TOTALS}))


def _seconds_around(
    busy: DataFrame, ip: str, time: str, lower: int, upper: int, carry: DataFrame | None, block_seconds: int
) -> DataFrame:
    """Per block of busy sources: seconds outside it that its range counts reach, and the last one before it."""
    t = F.col(time)
    seconds = busy.where(t.isNotNull()).groupBy(ip, time, "_block").agg(F.count(F.lit(1)).alias("_clicks"))
    reached = F.sequence(F.floor((t - max(upper, 0)) / block_seconds), F.floor((t - min(lower, 0)) / block_seconds))
    near = seconds.select(ip, time, F.col("_block").alias("_own"), "_clicks", F.explode(reached).alias("_block"))

    last = seconds.groupBy(ip, "_block").agg(F.max(time).alias(time))
    if carry is not None:
        last = last.unionByName(carry.select(ip, F.lit(_EARLIER).alias("_block"), time))
    following = F.lead("_block").over(Window.partitionBy(ip).orderBy("_block"))
    carried = last.select(ip, time, following.alias("_block")).where("_block IS NOT NULL")
    return near.where("_block <> _own").select(ip, time, "_block", _stand_in(clicks=F.col("_clicks"))).unionByName(
        carried.select(ip, time, "_block", _stand_in()))


def _with_blocks(
    df: DataFrame,
    *,
    ip: str,
    time: str,
    app: str | None = None,
    label: str | None = None,
    reach: tuple[int, int] | None = None,
    pair_carry: DataFrame | None = None,
    ip_carry: DataFrame | None = None,
    slice_seconds: int = 60,
    block_seconds: int = 3600,
    busy: int = _BUSY,
) -> DataFrame:
    """``df`` with ``_block`` (null unless the source is busy), and rows that stand for what is outside.

    Such rows have ``_stands_for``. Those for pairs are added if ``app`` is given, those for
    seconds if ``reach`` is.
    """
    # At most one source in ``busy`` rows is in this list, so it is small enough for every task.
    sources = df.groupBy(F.col(ip).alias("_busy_ip")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > busy)
    sources = F.broadcast(sources.select("_busy_ip", F.lit(True).alias("_is_busy")))

    def marked(rows: DataFrame) -> DataFrame:
        return rows.join(sources, F.col(ip).eqNullSafe(F.col("_busy_ip")), "left").drop("_busy_ip")

    def split(carry: DataFrame | None) -> tuple[DataFrame | None, DataFrame | None]:
        if carry is None:
            return None, None
        carry = marked(carry)
        return carry.where("_is_busy").drop("_is_busy"), carry.where("_is_busy IS NULL").drop("_is_busy")

    rows = marked(df).withColumn("_block", F.when(F.col("_is_busy"), _place_in_time(time, block_seconds))).drop("_is_busy")
    cut = rows.where("_block IS NOT NULL")
    out = rows.withColumn("_stands_for", F.lit(None).cast(f"struct<slice:bigint,clicks:bigint,{','.join(f'{n}:bigint' for n in _TOTALS)}>"))
    no_block = F.lit(None).cast("long").alias("_block")
    if app is not None:
        carry = None if pair_carry is None else pair_carry.select(
            F.col("ip").alias(ip), F.col("app").alias(app), *[_n(F.col(f"carry_{n}")).cast("long").alias(n) for n in _TOTALS])
        of_busy, of_others = split(carry)
        out = out.unionByName(_earlier_pairs(cut, ip, app, time, label, of_busy, slice_seconds), allowMissingColumns=True)
        if of_others is not None:
            out = out.unionByName(of_others.select(
                ip, app, no_block, _stand_in(**{n: F.col(n) for n in _TOTALS})), allowMissingColumns=True)
    if reach is not None:
        carry = None if ip_carry is None else ip_carry.where("carry_prev_second IS NOT NULL").select(
            F.col("ip").alias(ip), F.col("carry_prev_second").alias(time))
        of_busy, of_others = split(carry)
        out = out.unionByName(_seconds_around(cut, ip, time, *reach, of_busy, block_seconds), allowMissingColumns=True)
        if of_others is not None:
            out = out.unionByName(of_others.select(ip, time, no_block, _stand_in()), allowMissingColumns=True)
    return out


def _pair_stats(
    rows: DataFrame, ip: str, app: str, time: str, label: str, order: Sequence[str | Column], slice_seconds: int
) -> DataFrame:
    """The columns of :func:`add_pair_stats`, for rows from :func:`_with_blocks`."""
    t, y, other = F.col(time), F.col(label), F.col("_stands_for")
    own = (F.lit(1), t.isNotNull().cast("long"), y.isNotNull().cast("long"), _n(y))
    rows = rows.withColumns({
        "_slice": F.when(F.col("_block").isNotNull(), F.coalesce(other["slice"], _place_in_time(time, slice_seconds))),
        "_own": other.isNull(),
        **{f"_{n}": F.coalesce(other[n], value) for n, value in zip(_TOTALS, own)},
    })
    so_far = Window.partitionBy(ip, "_block", app, "_slice").orderBy("_own", *order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({f"_w_{n}": F.sum(f"_{n}").over(so_far) for n in _TOTALS})
    n_rows, n_timed, n_labels, label_sum = (F.col(f"_w_{n}") for n in _TOTALS)
    earlier_timed = n_timed - t.isNotNull().cast("long")
    earlier_labels = n_labels - y.isNotNull().cast("long")
    earlier_sum = F.when(earlier_labels > 0, label_sum - _n(y))
    running_sum = F.when(n_labels > 0, label_sum)
    return rows.withColumns(
        {
            "running_click_count": n_timed,
            "running_attributed_sum": running_sum,
            "avg_valid_click_count": F.try_divide(running_sum.cast("double"), n_timed),
            "prior_rate": F.when(n_rows == 1, F.lit(0.0)).otherwise(
                F.try_divide(earlier_sum.cast("double"), earlier_timed)
            ),
        }
    ).drop("_slice", "_own", *[f"{side}_{n}" for side in ("", "_w") for n in _TOTALS])


def _source_stats(rows: DataFrame, ip: str, time: str, order_cols: Sequence[str], lower: int, upper: int) -> DataFrame:
    """The columns of :func:`add_source_stats` and ``_place``, for rows from :func:`_with_blocks`."""
    t = F.col(time)
    block = Window.partitionBy(ip, "_block")
    in_order = block.orderBy(t.asc_nulls_first(), *order_cols)

    # Growing frames only: Spark updates them row by row, but computes a sliding one anew.
    def through(end: int) -> Column:
        return _n(F.sum("_clicks").over(block.orderBy(t.asc_nulls_first()).rangeBetween(Window.unboundedPreceding, end)))

    rows = rows.withColumns({
        "_clicks": F.coalesce(F.col("_stands_for.clicks"), t.isNotNull().cast("long")),
        "_place": F.row_number().over(in_order),
        "prev_click_time": F.lag(time).over(in_order),
    })
    return rows.withColumns(
        {
            "click_time_delta": F.coalesce(t - F.col("prev_click_time"), F.lit(0)),
            "range_click_count": F.when(t.isNotNull(), through(upper) - through(lower - 1)).otherwise(0) - 1,
        }
    ).drop("_clicks")


def _clicks_only(rows: DataFrame) -> DataFrame:
    return rows.where("_stands_for IS NULL").drop("_stands_for", "_block", "_place")


def add_pair_stats(
    df: DataFrame,
    *,
    ip: str = "ip",
    app: str = "app",
    time: str = TIME,
    label: str = "is_attributed",
    order_cols: Sequence[str] = ("click_id",),
    pair_carry: DataFrame | None = None,
    slice_seconds: int = 60,
    busy: int = _BUSY,
) -> DataFrame:
    """Add the running statistics of each click's ``(ip, app)``.

    - ``running_click_count``: rows of the same ``(ip, app)`` with a non-null time,
      up to and including this row.
    - ``running_attributed_sum``: sum of the label over the same rows (null labels
      ignored; null when every label so far is null). Rows with null time count.
    - ``avg_valid_click_count``: the two above divided; null on a zero count.
    - ``prior_rate``: the same rate over strictly earlier rows; 0.0 when there is
      no earlier row, null when earlier rows exist but none has a time or a label.

    ``slice_seconds`` and ``busy``, the rows from which a source's history is cut, steer the
    cost; the result does not depend on them.
    """
    rows = _with_blocks(df, ip=ip, app=app, time=time, label=label, pair_carry=pair_carry,
                        slice_seconds=slice_seconds, block_seconds=slice_seconds, busy=busy)
    order = [F.col(time).asc_nulls_first(), *order_cols]
    return _clicks_only(_pair_stats(rows, ip, app, time, label, order, slice_seconds))


def add_source_stats(
    df: DataFrame,
    *,
    ip: str = "ip",
    time: str = TIME,
    order_cols: Sequence[str] = ("click_id",),
    lower: int = 0,
    upper: int = 600,
    ip_carry: DataFrame | None = None,
    block_seconds: int = 3600,
    busy: int = _BUSY,
) -> DataFrame:
    """Add the statistics of each click among all clicks of its ``ip``.

    - ``prev_click_time``: time of the previous row of the same ``ip``, any app;
      null for the first row and after a null-time row.
    - ``click_time_delta``: time minus ``prev_click_time``, 0 when that is null.
    - ``range_click_count``: rows of the same ``ip`` with a time in
      ``[t + lower, t + upper]``, minus one for the row itself; -1 for a null time.

    ``block_seconds`` and ``busy``, the rows from which a source's history is cut, steer the
    cost; the result does not depend on them.
    """
    rows = _with_blocks(df, ip=ip, time=time, reach=(lower, upper), ip_carry=ip_carry, block_seconds=block_seconds, busy=busy)
    return _clicks_only(_source_stats(rows, ip, time, order_cols, lower, upper))


def add_window_stats(
    df: DataFrame,
    *,
    order_cols: Sequence[str] = ("click_id",),
    lower: int = 0,
    upper: int = 600,
    pair_carry: DataFrame | None = None,
    ip_carry: DataFrame | None = None,
    slice_seconds: int = 60,
    block_seconds: int = 3600,
    busy: int = _BUSY,
) -> DataFrame:
    """Add every per-click window statistic to ``df`` (whose time is epoch seconds).

    The columns are those of :func:`add_pair_stats` and :func:`add_source_stats`.

    ``df`` may be the tail of a longer history (every row of a source from some
    second on); the part before it is then summarised by ``pair_carry`` (per ``ip``,
    ``app``: ``carry_rows``, ``carry_timed``, ``carry_labels``, ``carry_label_sum``)
    and ``ip_carry`` (per ``ip``: ``carry_prev_second``, its latest second). Range
    counts only see rows of ``df``, so the tail must reach back ``-lower`` seconds
    before the first row whose count is wanted.
    """
    rows = _with_blocks(
        df, ip="ip", app="app", time=TIME, label="is_attributed", reach=(lower, upper), pair_carry=pair_carry,
        ip_carry=ip_carry, slice_seconds=slice_seconds, block_seconds=block_seconds, busy=busy)
    # Partitioned by source and block, the rows need no further shuffle for their pairs.
    rows = _source_stats(rows, "ip", TIME, order_cols, lower, upper)
    return _clicks_only(_pair_stats(rows, "ip", "app", TIME, "is_attributed", ["_place"], slice_seconds))


def add_click_features(
    df: DataFrame,
    *,
    include_current: bool = True,
    lower: int = 0,
    upper: int = 600,
    order_cols: Sequence[str] = ("click_id",),
    pair_carry: DataFrame | None = None,
    ip_carry: DataFrame | None = None,
) -> DataFrame:
    """Add the three model features to a table that already has epoch seconds.

    ``avg_valid_click_count`` is the running attribution rate of the click's
    ``(ip, app)``; by default it includes the click's own label, as the default
    model's rate feature does (``include_current=False`` uses the earlier clicks only).
    ``click_time_delta`` is the seconds since the ip's previous click, and
    ``count_click_in_ten_mins`` the ip's other clicks in ``[t + lower, t + upper]``.
    """
    stats = add_window_stats(
        df, order_cols=order_cols, lower=lower, upper=upper, pair_carry=pair_carry, ip_carry=ip_carry
    )
    rate = "avg_valid_click_count" if include_current else "prior_rate"
    return stats.withColumns(
        {
            "avg_valid_click_count": F.col(rate),
            "count_click_in_ten_mins": F.col("range_click_count"),
        }
    ).drop(
        "running_click_count",
        "running_attributed_sum",
        "prior_rate",
        "prev_click_time",
        "range_click_count",
    )
