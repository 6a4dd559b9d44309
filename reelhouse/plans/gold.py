"""Silver -> Gold: the star schema for BI.

Dimensions are small, denormalised tables keyed by natural keys. Facts are
pre-aggregated at a fixed grain and limited to the calendar of ``dim_date``;
a session or impression outside it has no date row and is left out (the data
quality job counts them). Facts are replaced whole, so a rerun appends no duplicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.measures import div_round, mean2, ratio_pct
from ..functions.parse import event_date
from ..functions.text import sorted_join
from . import config
from .silver import Silver, clicked_pairings, shown_seconds


def dim_date(spark: SparkSession, start: dt.date = config.CALENDAR_START,
             end: dt.date = config.CALENDAR_END) -> DataFrame:
    """One row per calendar day: year, quarter, month, ISO week, weekday (Sunday = 0), names."""
    d = F.col("full_date")
    dow = F.dayofweek(d) - 1
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))
    return days.select(
        "full_date",
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.weekofyear(d).alias("week"), F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"))


def dim_time_of_day(spark: SparkSession) -> DataFrame:
    """24 hours with day period and business-hours flag."""
    h = F.col("id").cast("int")
    period = None
    for lo, hi, name in config.DAY_PERIODS:
        cond = h.between(lo, hi)
        period = F.when(cond, F.lit(name)) if period is None else period.when(cond, F.lit(name))
    b_lo, b_hi = config.BUSINESS_HOURS
    return spark.range(24).select(h.alias("hour"), period.alias("time_period"),
                                  h.between(b_lo, b_hi).alias("is_business_hours"))


def dim_users(s: Silver, users: DataFrame | None = None) -> DataFrame:
    """Users with country, plan, price, registration date and last activity date."""
    users = s.users if users is None else users
    countries = s.countries.select("country_name", F.col("iso_code").alias("country_iso_code"), "region")
    plans = s.plans.select(F.col("plan_name"), F.col("price").alias("current_plan_price"))
    last = s.sessions.groupBy("email").agg(F.max(F.to_date("start_ts")).alias("last_activity_date"))
    return (users.join(countries, "country_name", "left")
            .join(F.broadcast(plans), "plan_name", "left")
            .join(last, "email", "left")
            .select("email", "source_user_id", "full_name", "country_name", "country_iso_code",
                    "region", F.col("plan_name").alias("current_plan_name"), "current_plan_price",
                    F.to_date("registration_ts").alias("registration_date"),
                    F.col("active").alias("is_active"), "last_activity_date"))


def dim_content(s: Silver) -> DataFrame:
    """Items with sorted genre and artist lists and their first entries."""
    genres = s.content_genres.groupBy("raw_catalog_id").agg(F.collect_list("genre_name").alias("_g"))
    artists = s.content_artists.groupBy("raw_catalog_id").agg(F.collect_list("artist_name").alias("_a"))
    return (s.content.join(genres, "raw_catalog_id", "left")
            .join(artists, "raw_catalog_id", "left")
            .select("raw_catalog_id", "source_content_id", "title", "content_type", "release_year",
                    "duration_minutes", "description",
                    sorted_join(F.col("_g")).alias("genres_list"),
                    F.array_min("_g").alias("primary_genre"),
                    sorted_join(F.col("_a")).alias("artists_list"),
                    F.array_min("_a").alias("primary_artist")))


def device_category(device_type) -> F.Column:
    """Category of a device label by the first matching substring rule (case-insensitive)."""
    low = F.lower(device_type)
    out = None
    for needles, category in config.DEVICE_RULES:
        cond = None
        for n in needles:
            c = low.contains(n)
            cond = c if cond is None else cond | c
        out = F.when(cond, F.lit(category)) if out is None else out.when(cond, F.lit(category))
    return out.otherwise(F.lit(config.DEVICE_OTHER))


def dim_devices(s: Silver) -> DataFrame:
    """Device labels with a device category."""
    return s.devices.select("device_type", "operating_system",
                            device_category(F.col("device_type")).alias("device_category"))


def dim_genres(s: Silver) -> DataFrame:
    """Genres with parent name (one level) and a ``parent > child`` path."""
    child, parent = s.genres.alias("c"), s.genres.alias("p")
    return (child.join(parent, F.col("c.parent_genre_name") == F.col("p.genre_name"), "left")
            .select(F.col("c.genre_name").alias("genre_name"),
                    F.col("p.genre_name").alias("parent_genre_name"),
                    F.when(F.col("p.genre_name").isNotNull(),
                           F.concat_ws(" > ", F.col("p.genre_name"), F.col("c.genre_name")))
                     .otherwise(F.col("c.genre_name")).alias("genre_hierarchy")))


def _in_calendar(day, start: dt.date, end: dt.date):
    return (day >= F.lit(start)) & (day <= F.lit(end))


def fact_user_activity(s: Silver, start: dt.date = config.CALENDAR_START,
                       end: dt.date = config.CALENDAR_END) -> DataFrame:
    """Sessions at (user, item, device, date, hour) grain."""
    secs = F.sum("duration_seconds")
    day = event_date(s.sessions, "start_ts", "start_date")
    return (s.sessions.where(_in_calendar(day, start, end))
            .groupBy("email", "raw_catalog_id", "device_type", day.alias("activity_date"),
                     F.hour("start_ts").alias("hour"))
            .agg(F.count("*").alias("total_sessions"),
                 secs.cast("decimal(18,2)").alias("total_duration_seconds"),
                 div_round(secs, 60).alias("total_duration_minutes"),
                 F.count_if(F.col("watched_pct") >= config.COMPLETED_PCT).alias("completed_content_count"),
                 mean2("watched_pct").alias("avg_completion_rate")))


def fact_content_popularity(s: Silver, start: dt.date = config.CALENDAR_START,
                            end: dt.date = config.CALENDAR_END) -> DataFrame:
    """Sessions at (item, genre, date) grain; a session counts once per genre of its item."""
    day = event_date(s.sessions, "start_ts", "start_date")
    per_day = (s.sessions.where(_in_calendar(day, start, end))
               .groupBy("raw_catalog_id", day.alias("activity_date"))
               .agg(F.count("*").alias("total_views"),
                    F.countDistinct("email").alias("unique_users"),
                    F.sum("duration_seconds").alias("_secs"),
                    F.sum("watched_pct").alias("_pct"), F.count("watched_pct").alias("_n")))
    return (per_day.join(s.content_genres, "raw_catalog_id", "left")
            .select("raw_catalog_id", "genre_name", "activity_date", "total_views", "unique_users",
                    F.col("_secs").cast("decimal(18,2)").alias("total_watch_time_seconds"),
                    div_round(F.col("_secs"), 60).alias("total_watch_time_minutes"),
                    F.round(F.col("_pct") / F.col("_n").cast("decimal(20,0)"), 2)
                     .cast("decimal(5,2)").alias("avg_completion_rate"),
                    F.col("total_views").alias("total_sessions")))


def fact_ad_performance(s: Silver, start: dt.date = config.CALENDAR_START,
                        end: dt.date = config.CALENDAR_END) -> DataFrame:
    """Attributed impressions at (ad, item, date) grain; every attributed row counts."""
    campaigns = s.ad_campaigns.select("advertiser", "campaign_name")
    day = event_date(s.impression_counts, "impression_ts", "impression_date")
    facts = (s.impression_counts.where(_in_calendar(day, start, end))
             .groupBy("source_ad_id", "advertiser", "ad_duration_seconds", "raw_catalog_id",
                      day.alias("activity_date"))
             .agg(F.sum("pairings").alias("total_impressions"),
                  clicked_pairings().alias("total_clicks"),
                  shown_seconds().cast("decimal(18,2)").alias("total_ad_time_seconds"),
                  F.countDistinct("email").alias("unique_users")))
    return (facts.join(campaigns, "advertiser", "left")
            .select("source_ad_id", "advertiser", "ad_duration_seconds", "campaign_name",
                    "raw_catalog_id", "activity_date", "total_impressions", "total_clicks",
                    ratio_pct(F.col("total_clicks"), F.col("total_impressions")).alias("click_through_rate"),
                    "total_ad_time_seconds", "unique_users"))
