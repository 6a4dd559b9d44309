"""Attribute point events to the intervals that contain them.

One key can hold a large share of both sides, and an interval without an end
contains every later point of its key. So nothing here compares all points of a
key with all of its intervals: running sums along time tell how many intervals
contain a point, and only points that are in some interval are paired with the
intervals of their day.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stands for the day of intervals that last longer than a day or have no end.
_ANY_DAY = -(1 << 40)


def _day(at: Column) -> Column:
    return F.floor(F.unix_micros(at) / F.lit(86_400_000_000))


_SHORT, _LONG, _ENDLESS = "short", "long", "endless"


def _kind(start: str, end: str) -> Column:
    """An interval is short if it ends on the day it starts or on the next one."""
    return (F.when(F.col(end).isNull(), F.lit(_ENDLESS))
            .when(_day(F.col(end)) - _day(F.col(start)) <= 1, F.lit(_SHORT)).otherwise(F.lit(_LONG)))


def _running(*kinds: str) -> Column:
    """How many intervals of these kinds run."""
    return F.sum(F.when(F.col("kind").isin(*kinds), F.col("step")).otherwise(0))


def _along_time(points: DataFrame, intervals: DataFrame, keys: Sequence[str], point_ts: str, start: str, end: str,
                running: dict[str, Column]) -> DataFrame:
    """``points`` with running aggregates over the bounds of their keys' intervals up to each point.

    The aggregates see ``step`` (1 where an interval starts, -1 after its end, 0
    at a point), its ``kind`` and the ``interval`` itself where it starts.
    """
    known = F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) >= F.col(start)))
    for k in keys:
        known = known & F.col(k).isNotNull()
    own = [c for c in intervals.columns if c not in keys]
    bounds = intervals.where(known).select(*keys, F.struct(*own).alias("_own"), _kind(start, end).alias("kind"))
    bound = lambda at, place, step, interval: F.struct(F.col(f"_own.{at}").alias("at"), F.lit(place).alias("place"), F.lit(step).alias("step"),
                                                       interval.alias("interval"))
    none = F.lit(None).cast(bounds.schema["_own"].dataType)
    bounds = bounds.select(*keys, "kind", F.inline(F.array(bound(start, 0, 1, F.col("_own")), bound(end, 2, -1, none)))).where("at is not null")
    point = F.struct(*points.columns)
    shown = points.select(*keys, F.lit(None).cast("string").alias("kind"), F.col(point_ts).alias("at"), F.lit(1).alias("place"), F.lit(0).alias("step"),
                          none.alias("interval"), point.alias("point"))
    bounds = bounds.withColumn("point", F.lit(None).cast(shown.schema["point"].dataType))
    # Points without a whole key are in no interval; they are dealt out, or all of them would be one task's work.
    whole = reduce(and_, [F.col(k).isNotNull() for k in keys])
    dealt = F.when(~whole, F.xxhash64("point"))
    # At one instant starts come first and ends last, so both bounds count as inside.
    so_far = Window.partitionBy(*keys, dealt).orderBy("at", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (shown.union(bounds).withColumns({name: value.over(so_far) for name, value in running.items()})
            .where("place = 1").select("point.*", *running))


def count_containing(points: DataFrame, intervals: DataFrame, keys: Sequence[str], point_ts: str, start: str, end: str, count_col: str) -> DataFrame:
    """``points`` with the number of intervals of their keys that contain them, without pairing the two."""
    return _along_time(points, intervals.select(*keys, start, end), keys, point_ts, start, end, {count_col: F.sum("step")})


def attribute_points(points: DataFrame, intervals: DataFrame, keys: Sequence[str], point_ts: str,
                     start: str, end: str, interval_cols: Sequence[str]) -> DataFrame:
    """Pair each point (an ad impression) with every interval (a playback) of its keys that contains it.

    Bounds are inclusive and an interval without an end is open. Output: all
    point columns plus ``interval_cols``; a point inside no interval stays once,
    with NULLs. Short intervals are joined by key and day, others by key.
    """
    counted = _along_time(points, intervals.select(*keys, start, end), keys, point_ts, start, end,
                          {"_short": _running(_SHORT), "_long": _running(_LONG, _ENDLESS)})
    return _paired(counted, intervals, keys, point_ts, start, end, interval_cols).drop("_short", "_long")


def attribute_latest(points: DataFrame, intervals: DataFrame, keys: Sequence[str], point_ts: str,
                     start: str, end: str, id_col: str) -> DataFrame:
    """Like :func:`attribute_points` with ``start`` and ``id_col``, but of the intervals without an end only the last started one.

    So the latest interval of each point is among its rows, ties by the largest ``id_col``.
    """
    begun = lambda prefix="": F.struct(F.col(f"{prefix}{start}").alias("_start"), F.col(f"{prefix}{id_col}").alias("_id"))
    last = F.max(F.when((F.col("kind") == _ENDLESS) & F.col("interval").isNotNull(), begun("interval.")))
    counted = _along_time(points, intervals.select(*keys, start, end, id_col), keys, point_ts, start, end,
                          {"_short": _running(_SHORT), "_long": _running(_LONG), "_last": last})
    paired = _paired(counted, intervals.where(F.col(end).isNotNull()), keys, point_ts, start, end, [start, id_col])
    latest = F.greatest(F.when(F.col(start).isNotNull(), begun()), F.col("_last"))
    return (paired.withColumn("_latest", latest)
            .select(*points.columns, F.col("_latest._start").alias(start), F.col("_latest._id").alias(id_col)))


def _paired(counted: DataFrame, intervals: DataFrame, keys: Sequence[str], point_ts: str, start: str, end: str,
            interval_cols: Sequence[str]) -> DataFrame:
    """Join points, which know how many short and other intervals contain them, with these intervals."""
    days = F.array_compact(F.array(F.when(F.col("_short") > 0, _day(F.col(point_ts))), F.when(F.col("_long") > 0, F.lit(_ANY_DAY))))
    p = counted.select("*", F.explode_outer(days).alias("_day")).alias("p")
    touched = F.when(_kind(start, end) == _SHORT, F.array_distinct(F.array(_day(F.col(start)), _day(F.col(end))))).otherwise(F.array(F.lit(_ANY_DAY)))
    s = intervals.select(*keys, start, end, *[F.col(c).alias(f"_{c}") for c in interval_cols], F.explode(touched).alias("_day")).alias("s")
    t = F.col(f"p.{point_ts}")
    cond = [F.col(f"p.{k}") == F.col(f"s.{k}") for k in [*keys, "_day"]]
    cond.append((F.col(f"s.{start}") <= t) & (F.col(f"s.{end}").isNull() | (t <= F.col(f"s.{end}"))))
    return p.join(s, cond, "left").select(*[F.col(f"p.{c}") for c in counted.columns],
                                          *[F.col(f"s._{c}").alias(c) for c in interval_cols])
