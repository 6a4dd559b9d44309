"""What users were at any time: versions of each user, and reports by the plan held at the moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import div_round
from ..operators.keys import first_per_key
from .silver import Silver

#: A change in any of these opens a new version of a user.
VERSIONED = ["source_user_id", "full_name", "country_name", "plan_name", "registration_ts"]


def versions(records: DataFrame, key: str, order: str, tie: str, fields: list[str]) -> DataFrame:
    """Turn dated records into versions with validity ranges, without gaps or overlaps.

    Of a key's records with the same ``order`` value only the one with the
    highest ``tie`` counts. A record with the same ``fields`` as the one before
    it (NULL equals NULL) opens no version. Repeated records are reduced before
    they are sorted.
    """
    last = first_per_key(records.select(key, order, tie, *fields), [key, order], tie, descending=True)
    of_key = Window.partitionBy(key).orderBy(order)
    state = F.struct(*fields)
    opened = (last.withColumn("_before", F.lag(state).over(of_key))
              .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state)))
    return opened.select(key, F.row_number().over(of_key).alias("version"), *fields, F.col(order).alias("valid_from"),
                         F.lead(order).over(of_key).alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())


def dim_users_history(s: Silver) -> DataFrame:
    """One row per e-mail and version of its user, by the order in which records landed."""
    return versions(s.accepted_registrations(), "email", "landed_at", "raw_id", VERSIONED)


def as_of(events: DataFrame, history: DataFrame, key: str, at: str, fields: list[str]) -> DataFrame:
    """``events`` with ``fields`` of the version that was valid at ``at``; earlier events take the first version.

    The ranges of a key cover all times once, so no event is lost or doubled. It
    is one join on the key with the range as a further condition.
    """
    e, h = events.alias("e"), history.alias("h")
    started = (F.col("h.version") == 1) | (F.col("h.valid_from") <= F.col(f"e.{at}"))
    ended = F.col("h.valid_to").isNotNull() & (F.col("h.valid_to") <= F.col(f"e.{at}"))
    return (e.join(h, (F.col(f"e.{key}") == F.col(f"h.{key}")) & started & ~ended)
            .select("e.*", *[F.col(f"h.{f}") for f in fields]))


def engagement_by_plan_held(s: Silver, history: DataFrame | None = None) -> DataFrame:
    """Viewing and advertising per month and the plan that users held at that moment."""
    history = dim_users_history(s) if history is None else history
    none = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    sessions = s.sessions.select("email", F.col("start_ts").alias("at"), F.col("duration_seconds").alias("seconds"),
                                 one.alias("sessions"), none.alias("impressions"), none.alias("clicks"))
    shown = s.impressions_latest.where(F.col("email").isNotNull()).select(
        "email", F.col("impression_ts").alias("at"), F.lit(None).cast(sessions.schema["seconds"].dataType).alias("seconds"),
        none.alias("sessions"), one.alias("impressions"), F.coalesce(F.col("clicked").cast("long"), none).alias("clicks"))
    held = as_of(sessions.union(shown), history.select("email", "version", "valid_from", "valid_to", "plan_name"), "email", "at", ["plan_name"])
    sums = lambda: [F.sum(c).alias(c) for c in ("seconds", "sessions", "impressions", "clicks")]
    # Per user first: then users are counted without a distinct aggregate.
    per_user = held.groupBy(F.trunc(F.to_date("at"), "month").alias("activity_month"), "plan_name", "email").agg(*sums())
    return (per_user.groupBy("activity_month", "plan_name").agg(F.count_if(F.col("sessions") > 0).alias("active_users"), *sums())
            .select("activity_month", "plan_name", "active_users", F.col("sessions").alias("total_sessions"),
                    div_round(F.col("seconds"), 3600).alias("hours_watched"),
                    F.col("impressions").alias("ad_impressions"), F.col("clicks").alias("ad_clicks")))
