"""Reports over the views, stored aggregates and star schema.

Each report is a small plan on top of an aggregate: a filter, a re-grouping,
or a top-k. Top-k reports sort with a total order (a unique tie-breaker last)
so their output is deterministic, and use ``orderBy().limit()``, which Spark
runs as a distributed top-k (``TakeOrderedAndProject``), never a global sort on
one task. Hours and minutes are rounded from exact decimal second sums.
Time-relative reports take an explicit ``as_of`` instead of the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import div_round, mean2, ratio_pct
from . import config
from .marts import EXACT_SECONDS
from .silver import Silver

AS_OF = dt.date(2025, 12, 20)
SAMPLE_USER = "USR0000000001"


def _hours(seconds: Column) -> Column:
    return div_round(seconds, 3600)


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank``; ``n`` rows at most reach one task."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _emails_of(s: Silver, source_user_id: str) -> DataFrame:
    return s.users.where(F.col("source_user_id") == source_user_id).select("email")


# ---------------------------------------------------------------- view reports
def profile_of_user(s: Silver, profile: DataFrame, user: str = SAMPLE_USER) -> DataFrame:
    """One source user's profile rows with hours watched (``profile`` kept exact)."""
    return (profile.join(_emails_of(s, user), "email", "left_semi")
            .select("email", "full_name", "country_name", "subscription_plan", "plan_price",
                    "subscription_status", "subscription_start_date", "subscription_end_date",
                    "registration_ts", "last_activity_ts", "total_sessions",
                    _hours(F.col(EXACT_SECONDS)).alias("total_watch_time_hours")))


def top_content(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed items (``summary`` kept exact); hours use the inflated measure."""
    watched = summary.where(F.col("total_views") > 0)
    ranked = _ranked(watched, [F.col("total_views").desc(), F.col("unique_viewers").desc(),
                               F.col("raw_catalog_id").asc()], n)
    return ranked.select("rank", "raw_catalog_id", "title", "content_type", "genres", "total_views",
                         "unique_viewers", "avg_completion_rate",
                         _hours(F.col(EXACT_SECONDS)).alias("total_watch_hours"))


def user_habits(s: Silver, history: DataFrame, user: str = SAMPLE_USER) -> DataFrame:
    """One source user's plays by content type: plays, completion, rounded minutes summed."""
    return (history.join(_emails_of(s, user), "email", "left_semi")
            .groupBy("user_name", "content_type")
            .agg(F.count("*").alias("total_plays"),
                 mean2("completion_percentage").alias("avg_completion_rate"),
                 F.sum("session_duration_minutes").cast("decimal(18,2)").alias("total_minutes")))


def device_usage(history: DataFrame) -> DataFrame:
    """Per trimmed device label: distinct users, sessions and mean completion."""
    return history.groupBy("device_type").agg(
        F.countDistinct("email").alias("unique_users"),
        F.count("*").alias("total_sessions"),
        mean2("completion_percentage").alias("avg_completion_rate"))


def campaign_ranking(summary: DataFrame) -> DataFrame:
    """Served campaigns by CTR then impressions, with ad minutes."""
    return (summary.where(F.col("total_impressions") > 0)
            .select("advertiser", "campaign_name", "total_ads", "total_impressions", "total_clicks",
                    "click_through_rate_pct", "unique_users_reached",
                    div_round(F.col("total_ad_time_seconds"), 60).alias("total_ad_time_minutes"))
            .orderBy(F.col("click_through_rate_pct").desc(), F.col("total_impressions").desc(),
                     F.col("advertiser").asc()))


def longest_playlists(details: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest non-empty playlists with their length in hours."""
    ranked = _ranked(details.where(F.col("total_items") > 0),
                     [F.col("total_items").desc(), F.col("total_duration_minutes").desc_nulls_first(),
                      F.col("playlist_id").asc(), F.col("email").asc()], n)
    return ranked.select("rank", "playlist_id", "email", "user_name", "playlist_name", "total_items",
                         div_round(F.col("total_duration_minutes"), 60).alias("total_duration_hours"),
                         "playlist_created_at")


# ------------------------------------------------------- stored-aggregate reports
def top_users_of_month(monthly: DataFrame, as_of: dt.date = AS_OF, n: int = 10) -> DataFrame:
    """The ``n`` users with most hours in ``as_of``'s month (``monthly`` kept exact)."""
    month = F.trunc(F.lit(as_of), "month")
    ranked = _ranked(monthly.where(F.col("activity_month") == month),
                     [F.col(EXACT_SECONDS).desc_nulls_first(), F.col("email").asc()], n)
    return ranked.select("rank", "email", "full_name", "country_name", "plan_name", "activity_month",
                         "total_sessions", "unique_content_watched",
                         _hours(F.col(EXACT_SECONDS)).alias("hours_watched"),
                         "avg_completion_rate", "completed_content_count")


def user_trend(s: Silver, monthly: DataFrame, user: str = SAMPLE_USER, as_of: dt.date = AS_OF,
               months_back: int = 6) -> DataFrame:
    """One source user's months from ``months_back`` months before ``as_of``'s month on."""
    since = F.add_months(F.trunc(F.lit(as_of), "month"), -months_back)
    return (monthly.where(F.col("activity_month") >= since)
            .join(_emails_of(s, user), "email", "left_semi")
            .select("email", "activity_month", "total_sessions", "unique_content_watched",
                    _hours(F.col(EXACT_SECONDS)).alias("hours_watched"),
                    "avg_completion_rate", "completed_content_count"))


def top_genres(popularity: DataFrame) -> DataFrame:
    """Watched (genre, type) rows by views then hours, with views per item."""
    return (popularity.where(F.col("total_views") > 0)
            .orderBy(F.col("total_views").desc(), F.col(EXACT_SECONDS).desc(), "genre_name", "content_type")
            .select("genre_name", "content_type", "total_content_items", "total_views",
                    "unique_viewers", _hours(F.col(EXACT_SECONDS)).alias("hours_watched"),
                    "avg_completion_rate",
                    F.round(F.col("total_views").cast("decimal(20,0)")
                            / F.col("total_content_items").cast("decimal(20,0)"), 2)
                     .cast("decimal(18,2)").alias("avg_views_per_content")))


def content_type_comparison(s: Silver, popularity: DataFrame) -> DataFrame:
    """Per content type: sums over per-genre rows, with exact session-based counts beside."""
    summed = popularity.groupBy("content_type").agg(
        F.sum("total_content_items").alias("total_items"),
        F.sum("total_views").alias("total_views"),
        F.sum("unique_viewers").alias("unique_viewers"),
        _hours(F.sum(EXACT_SECONDS)).alias("total_hours"),
        mean2("avg_completion_rate").alias("avg_completion"))
    with_genre = (s.content.join(s.content_genres.select("raw_catalog_id").distinct(),
                                 "raw_catalog_id", "left_semi")
                  .select("raw_catalog_id", "content_type"))
    exact_items = with_genre.groupBy("content_type").agg(F.count("*").alias("exact_items"))
    plays = s.sessions.select("raw_catalog_id", "email").join(with_genre, "raw_catalog_id", "inner")
    exact_plays = plays.groupBy("content_type").agg(F.count("*").alias("exact_views"),
                                                    F.countDistinct("email").alias("exact_viewers"))
    # Every content type of ``popularity`` has an item with a genre, so ``exact_items`` exists.
    return (summed.join(exact_items, "content_type", "left")
            .join(exact_plays, "content_type", "left")
            .select("content_type", "total_items", "total_views", "unique_viewers", "total_hours",
                    "avg_completion", F.coalesce(F.col("exact_items"), F.lit(0)).alias("exact_items"),
                    F.coalesce(F.col("exact_views"), F.lit(0)).alias("exact_views"),
                    F.coalesce(F.col("exact_viewers"), F.lit(0)).alias("exact_viewers")))


def top_ads(metrics: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` served ads with the best CTR."""
    ranked = _ranked(metrics.where(F.col("total_impressions") > 0),
                     [F.col("ctr_percentage").desc(), F.col("total_impressions").desc(),
                      F.col("source_ad_id").asc_nulls_last(), F.col("advertiser").asc_nulls_last(),
                      F.col("ad_duration_seconds").asc_nulls_last()], n)
    return ranked.select("rank", "source_ad_id", "advertiser", "ad_duration_seconds", "ad_name",
                         "campaign_name", "total_impressions", "total_clicks", "ctr_percentage",
                         "unique_users_reached", "content_placements", "first_impression_ts",
                         "last_impression_ts")


def recent_kpis(daily: DataFrame, as_of: dt.date = AS_OF, days: int = 7) -> DataFrame:
    """Days on or after ``as_of - days`` (no upper bound) with a daily CTR."""
    return (daily.where(F.col("metric_date") >= F.date_sub(F.lit(as_of), days))
            .select("metric_date", "daily_active_users", "total_sessions", "unique_content_played",
                    _hours(F.col(EXACT_SECONDS)).alias("hours_streamed"), "avg_completion_rate",
                    "completed_sessions", "total_ad_impressions", "total_ad_clicks",
                    ratio_pct(F.col("total_ad_clicks"), F.col("total_ad_impressions"),
                              out="decimal(18,2)").alias("daily_ctr"))
            .orderBy(F.col("metric_date").desc()))


def weekly_growth(daily: DataFrame, as_of: dt.date = AS_OF, days: int = 28) -> DataFrame:
    """Days on or after ``as_of - days`` rolled up to Monday-based weeks."""
    return (daily.where(F.col("metric_date") >= F.date_sub(F.lit(as_of), days))
            .groupBy(F.trunc("metric_date", "week").alias("week_start"))
            .agg(F.avg("daily_active_users").alias("avg_daily_users"),
                 F.sum("total_sessions").alias("total_sessions"),
                 _hours(F.sum(EXACT_SECONDS)).alias("total_hours")))


# ------------------------------------------------------------------ star reports
def activity_by_hour(activity: DataFrame, hours: DataFrame) -> DataFrame:
    """Per hour and day period: distinct users, sessions, hours and mean of means."""
    return (activity.join(F.broadcast(hours), "hour", "inner")
            .groupBy("hour", "time_period")
            .agg(F.countDistinct("email").alias("unique_users"),
                 F.sum("total_sessions").alias("total_sessions"),
                 div_round(F.sum("total_duration_minutes"), 60).alias("total_hours"),
                 mean2("avg_completion_rate").alias("avg_completion")))


def top_content_by_country(activity: DataFrame, users: DataFrame, content: DataFrame,
                           k: int = 3) -> DataFrame:
    """Top ``k`` (title, type) by sessions within each user country (NULL is a country)."""
    views = (activity.select("email", "raw_catalog_id", "total_sessions")
             .join(users.select("email", "country_name"), "email", "inner")
             .join(content.select("raw_catalog_id", "title", "content_type"), "raw_catalog_id", "inner")
             .groupBy("country_name", "title", "content_type")
             .agg(F.sum("total_sessions").alias("total_views")))
    w = Window.partitionBy("country_name").orderBy(F.col("total_views").desc(), F.col("title").asc(),
                                                   F.col("content_type").asc())
    return (views.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("country_name", "rank", "title", "content_type", "total_views"))


def weekend_vs_weekday(activity: DataFrame, dates: DataFrame) -> DataFrame:
    """Weekend against weekday viewing: users, sessions, mean hours per fact row, completion."""
    d = dates.select(F.col("full_date").alias("activity_date"), "is_weekend")
    return (activity.join(F.broadcast(d), "activity_date", "inner")
            .groupBy("is_weekend")
            .agg(F.countDistinct("email").alias("unique_users"),
                 F.sum("total_sessions").alias("total_sessions"),
                 F.round(F.sum("total_duration_minutes")
                         / F.count("total_duration_minutes").cast("decimal(20,0)")
                         / F.lit(60).cast("decimal(2,0)"), 2).cast("decimal(18,2)").alias("avg_hours_per_row"),
                 mean2("avg_completion_rate").alias("avg_completion"))
            .select("is_weekend",
                    F.when(F.col("is_weekend"), F.lit(config.WEEKEND_LABEL))
                     .otherwise(F.lit(config.WEEKDAY_LABEL)).alias("period"),
                    "unique_users", "total_sessions", "avg_hours_per_row", "avg_completion"))


def ctr_by_genre(ad_facts: DataFrame, content: DataFrame) -> DataFrame:
    """CTR per primary genre of the items where ads ran (NULL genre is a group)."""
    ad = F.struct("source_ad_id", "advertiser", "ad_duration_seconds")
    return (ad_facts.where(F.col("raw_catalog_id").isNotNull())
            .join(content.select("raw_catalog_id", "primary_genre"), "raw_catalog_id", "inner")
            .groupBy("primary_genre")
            .agg(F.sum("total_impressions").alias("total_impressions"),
                 F.sum("total_clicks").alias("total_clicks"),
                 F.countDistinct(ad).alias("distinct_ads"))
            .where(F.col("total_impressions") > 0)
            .select("primary_genre", "total_impressions", "total_clicks",
                    ratio_pct(F.col("total_clicks"), F.col("total_impressions"),
                              out="decimal(18,2)").alias("ctr_percentage"),
                    "distinct_ads"))


def plan_comparison(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Per plan: users (inactive included) and per-fact-row means of hours, sessions, completion."""
    n = F.count("total_sessions").cast("decimal(20,0)")
    return (users.where(F.col("current_plan_name").isNotNull())
            .select("email", F.col("current_plan_name").alias("plan_name"))
            .join(activity.select("email", "total_duration_minutes", "total_sessions",
                                  "avg_completion_rate"), "email", "left")
            .groupBy("plan_name")
            .agg(F.countDistinct("email").alias("total_users"),
                 F.round(F.sum("total_duration_minutes") / F.count("total_duration_minutes").cast("decimal(20,0)")
                         / F.lit(60).cast("decimal(2,0)"), 2).cast("decimal(18,2)").alias("avg_hours"),
                 F.round(F.sum("total_sessions").cast("decimal(38,0)") / n, 2)
                  .cast("decimal(18,2)").alias("avg_sessions"),
                 mean2("avg_completion_rate").alias("avg_completion")))


def quarterly_popularity(s: Silver, popularity_facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Per (year, quarter): content played, summed views/users/hours, and exact counts."""
    d = dates.select(F.col("full_date").alias("activity_date"), "year", "quarter")
    summed = (popularity_facts.join(F.broadcast(d), "activity_date", "inner")
              .groupBy("year", "quarter")
              .agg(F.countDistinct("raw_catalog_id").alias("content_played"),
                   F.sum("total_views").alias("total_views"),
                   F.sum("unique_users").alias("unique_users"),
                   div_round(F.sum("total_watch_time_minutes"), 60).alias("total_hours")))
    exact = (s.sessions.groupBy(F.year("start_ts").alias("year"), F.quarter("start_ts").alias("quarter"))
             .agg(F.count("*").alias("exact_views"), F.countDistinct("email").alias("exact_users")))
    return (summed.join(exact, ["year", "quarter"], "left")
            .select("year", "quarter", "content_played", "total_views", "unique_users", "total_hours",
                    F.coalesce(F.col("exact_views"), F.lit(0)).alias("exact_views"),
                    F.coalesce(F.col("exact_users"), F.lit(0)).alias("exact_users")))


# ------------------------------------------------------------- quality reports
def content_without_genre(s: Silver) -> DataFrame:
    """Items with no genre."""
    return (s.content.join(s.content_genres, "raw_catalog_id", "left_anti")
            .select("raw_catalog_id", "source_content_id", "title", "content_type", "release_year"))


def anomalous_sessions(s: Silver, low: int = 10, high: int = 18000) -> DataFrame:
    """Sessions shorter than ``low`` or longer than ``high`` seconds (NULL is not flagged)."""
    d = F.col("duration_seconds")
    return (s.sessions.where((d < low) | (d > high))
            .select("raw_log_id", "email", "raw_catalog_id", "start_ts", "end_ts", "duration_seconds",
                    div_round(d, 60).alias("duration_minutes"), "watched_pct"))


PLATFORM_METRICS = ["Total Usuarios", "Total Contenido", "Total Sesiones Streaming",
                    "Total Impresiones Publicidad", "Total Playlists"]


def platform_totals(s: Silver) -> DataFrame:
    """Headline row counts as text: users, content, sessions, impressions, playlists."""
    rows = F.count("*")
    counts = [(s.users, rows), (s.content, rows), (s.sessions, rows),
              (s.impression_counts, F.coalesce(F.sum("pairings"), F.lit(0))), (s.raw.playlists, rows)]
    out = None
    for label, (df, count) in zip(PLATFORM_METRICS, counts):
        row = df.agg(count.cast("string").alias("value")).select(F.lit(label).alias("metric"), "value")
        out = row if out is None else out.unionByName(row)
    return out
