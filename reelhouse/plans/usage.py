"""Reports over time: simultaneous playbacks, sittings, retention of users, subscription movements and revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import div_round, ratio_pct
from ..operators.keys import first_per_key
from . import config
from .silver import Silver


def peak_concurrent_sessions(s: Silver, start: dt.date = config.CALENDAR_START, end: dt.date = config.CALENDAR_END) -> DataFrame:
    """Per day the most playbacks that ran at one instant, and the first such instant.

    A playback starts as +1 and ends as -1; the running sum over time is the
    number that run. Equal instants are added up first. Each hour is summed on its
    own and starts from what all hours before it left over, so no task has to
    hold a whole day, and only one number per hour is summed in one place.
    """
    runs = (s.sessions.select("raw_log_id", "start_ts", "end_ts").distinct()
            .where(F.col("end_ts") > F.col("start_ts")))
    steps = runs.select(F.inline(F.array(F.struct(F.col("start_ts").alias("at"), F.lit(1).alias("step")),
                                         F.struct(F.col("end_ts").alias("at"), F.lit(-1).alias("step")))))
    # A playback that goes on at midnight counts for the new day, so each day needs its first instant.
    days = s.spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")).select(F.col("day").cast("timestamp").alias("at"), F.lit(0).alias("step"))
    instants = (steps.union(days).groupBy("at").agg(F.sum("step").alias("step"))
                .withColumn("hour", F.date_trunc("hour", "at")))
    hours = instants.groupBy("hour").agg(F.sum("step").alias("left"))
    carried = hours.select("hour", (F.sum("left").over(Window.orderBy("hour")) - F.col("left")).alias("before"))
    running = F.col("before") + F.sum("step").over(Window.partitionBy("hour").orderBy("at"))
    peak = F.min(F.struct((-F.col("running")).alias("less"), "at"))
    return (instants.join(carried, "hour").withColumn("running", running)
            .groupBy(F.to_date("at").alias("session_date")).agg(peak.alias("peak"))
            .where((F.col("peak.less") < 0) & F.col("session_date").between(F.lit(start), F.lit(end)))
            .select("session_date", (-F.col("peak.less")).cast("long").alias("peak_sessions"), F.col("peak.at").alias("peak_at")))


def viewing_sittings(s: Silver, longest_break: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Playbacks of each user, grouped into sittings without a break longer than ``longest_break``.

    Playbacks are cut at midnight, and each day of a user is grouped on its own.
    Only these groups, of which a day has few, are then joined along the user's
    time, so a user with very many playbacks isn't one task's work. The parts of
    a cut playback touch, so a sitting can pass midnight.
    """
    pause = longest_break // dt.timedelta(microseconds=1)
    runs = s.sessions.where(F.col("end_ts") > F.col("start_ts")).select("email", "source_content_id", "start_ts", "end_ts").distinct()
    days = runs.withColumn("day", F.explode(F.sequence(F.to_date("start_ts"), F.to_date("end_ts"))))
    parts = days.select(
        "email", "source_content_id", "day",
        F.unix_micros(F.greatest("start_ts", F.col("day").cast("timestamp"))).alias("begin"),
        F.unix_micros(F.least("end_ts", F.date_add("day", 1).cast("timestamp"))).alias("end")).where("begin < end")

    in_day = Window.partitionBy("email", "day").orderBy("begin", "end", "source_content_id")
    so_far = F.max("end").over(in_day.rowsBetween(Window.unboundedPreceding, -1))
    groups = (parts.withColumn("so_far", so_far)
              .withColumn("group", F.sum(F.when(F.col("begin") <= F.col("so_far") + pause, 0).otherwise(1)).over(in_day))
              .groupBy("email", "day", "group")
              .agg(F.min("begin").alias("begin"), F.max("end").alias("end"), F.collect_set("source_content_id").alias("titles"),
                   F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce("so_far", "begin")))).alias("watched")))

    of_user = Window.partitionBy("email").orderBy("begin")
    joined = groups.withColumn("sitting", F.sum(F.when(F.col("begin") <= F.lag("end").over(of_user) + pause, 0).otherwise(1)).over(of_user))
    return (joined.groupBy("email", "sitting")
            .agg(F.min("begin").alias("begin"), F.max("end").alias("end"), F.sum("watched").alias("watched"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("titles")))).cast("long").alias("titles"))
            .select("email", F.timestamp_micros("begin").alias("sitting_start"), F.timestamp_micros("end").alias("sitting_end"), "titles",
                    div_round(F.col("watched").cast("decimal(20,0)"), 60_000_000).alias("watched_minutes")))


MONTHS_PER_WORD = 60


def _month_number(day) -> F.Column:
    return F.year(day) * 12 + F.month(day) - 1


def retention_cohorts(s: Silver) -> DataFrame:
    """Per registration month and months since then, how many of its users watched something.

    A user's active months are bits of a few numbers, merged with a bitwise or:
    sessions that were sent again set the same bits.
    """
    month = _month_number("start_ts")
    active = (s.sessions.select("email", F.floor(month / MONTHS_PER_WORD).cast("int").alias("word"), (month % MONTHS_PER_WORD).alias("bit"))
              .groupBy("email", "word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("months")))
    users = s.users.where(F.col("registration_ts").isNotNull()).select(
        "email", F.trunc(F.to_date("registration_ts"), "month").alias("cohort_month"))
    sizes = users.groupBy("cohort_month").agg(F.count("*").alias("cohort_users"))
    numbers = F.filter(F.sequence(F.lit(0), F.lit(MONTHS_PER_WORD - 1)), lambda b: F.getbit("months", b) == 1)
    since = F.col("word") * MONTHS_PER_WORD + F.col("bit") - _month_number("cohort_month")
    return (users.join(active, "email").select("cohort_month", "word", F.explode(numbers).alias("bit"))
            .groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active_users"))
            .where(F.col("months_since") >= 0).join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_users", "active_users",
                    ratio_pct(F.col("active_users"), F.col("cohort_users")).alias("retention_pct")))


def _counted_subscriptions(s: Silver, *columns: str) -> DataFrame:
    """The latest record of each subscription, without those that end before they start."""
    latest = first_per_key(s.subscriptions.select("source_subscription_id", "raw_subscription_id", "plan_name", "start_date", "end_date", *columns),
                           ["source_subscription_id"], "raw_subscription_id", descending=True)
    return latest.where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))


def subscription_movements(s: Silver, start: dt.date = config.CALENDAR_START, end: dt.date = config.CALENDAR_END) -> DataFrame:
    """Per plan and month: subscriptions held at its start, started, ended, and held at its end.

    Starts and ends are counted per month and summed along the calendar, so each
    subscription is read once however many months it lasts.
    """
    valid = _counted_subscriptions(s)
    first, last = F.trunc("start_date", "month"), F.trunc("end_date", "month")
    moves = valid.select("plan_name", F.inline(F.array(
        F.struct(first.alias("month"), F.lit(1).alias("started"), F.lit(0).alias("ended"), F.lit(0).alias("left")),
        F.struct(last.alias("month"), F.lit(0).alias("started"), F.lit(1).alias("ended"), (first < last).cast("int").alias("left")))))
    months = F.sequence(F.trunc(F.lit(start), "month"), F.lit(end), F.expr("interval 1 month"))
    grid = s.plans.select("plan_name", F.explode(months).alias("month"), *[F.lit(0).alias(c) for c in ("started", "ended", "left")])
    per_month = moves.where(F.col("month").isNotNull()).union(grid).groupBy("plan_name", "month").agg(*[F.sum(c).alias(c) for c in ("started", "ended", "left")])
    closing = F.sum(F.col("started") - F.col("ended")).over(Window.partitionBy("plan_name").orderBy("month"))
    return (per_month.withColumn("closing", closing).withColumn("opening", F.col("closing") - F.col("started") + F.col("ended"))
            .where(F.col("month").between(F.trunc(F.lit(start), "month"), F.lit(end)))
            .select("plan_name", "month", "opening", "started", "ended", "closing",
                    ratio_pct(F.col("left"), F.col("opening"), zero_when_empty=False).alias("churn_pct")))


def recurring_revenue(s: Silver, start: dt.date = config.CALENDAR_START, end: dt.date = config.CALENDAR_END) -> DataFrame:
    """Subscriptions that run at each month's end and their monthly amounts, per plan, currency and payment status.

    A subscription adds itself in the month it starts and takes itself off in the
    month it ends; sums along the calendar give what runs. An amount is NULL only
    where no running subscription has one.
    """
    group = ["plan_name", "currency", "payment_status"]
    valid = _counted_subscriptions(s, "currency", "payment_status", "payment_amount")
    priced, amount = F.col("payment_amount").isNotNull().cast("int"), F.coalesce("payment_amount", F.lit(0).cast("decimal(10,2)"))
    move = lambda day, sign: F.struct(F.trunc(day, "month").alias("month"), F.lit(sign).alias("n"), (priced * sign).alias("priced"),
                                      (amount * sign).cast("decimal(18,2)").alias("amount"))
    moves = valid.select(*group, F.inline(F.array(move("start_date", 1), move("end_date", -1)))).where("month is not null")
    per_month = moves.groupBy(*group, "month").agg(*[F.sum(c).alias(c) for c in ("n", "priced", "amount")])
    along = Window.partitionBy(*group).orderBy("month")
    # What runs after a month with moves goes on until the next one, so only these months are summed.
    running = per_month.select(*group, "month", *[F.sum(c).over(along).alias(c) for c in ("n", "priced", "amount")],
                               F.add_months(F.lead("month").over(along), -1).alias("until")).where("n > 0")
    first, last = F.trunc(F.lit(start), "month"), F.trunc(F.lit(end), "month")
    begin, until = F.greatest("month", first), F.least(F.coalesce("until", last), last)
    return (running.where(begin <= until)
            .withColumn("month", F.explode(F.sequence(begin, until, F.expr("interval 1 month"))))
            .select("month", *group, F.col("n").alias("subscriptions"),
                    F.when(F.col("priced") > 0, F.col("amount")).cast("decimal(18,2)").alias("monthly_amount")))
