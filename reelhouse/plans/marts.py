"""Business views and stored aggregates over Silver.

Views (``user_profile``, ``content_summary``, ``playback_history``,
``playlist_details``, ``campaign_summary``) are evaluated on read; the stored
aggregates (``monthly_user_activity``, ``genre_popularity``, ``ad_metrics``,
``daily_metrics``) are written by :func:`reelhouse.plans.pipeline.refresh_marts`.

Events are aggregated to the grain of their dimension *before* joining it, so
every shuffle carries pre-reduced rows and no join multiplies event rows.
Some measures deliberately keep a long-standing inflation (documented per column)
and are shown beside the exact one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import as_double_div, div_round, mean2, ratio_pct
from ..functions.parse import event_date
from ..functions.text import sorted_join
from ..operators.joins import join_null_safe
from . import config
from .silver import Silver, clicked_pairings, shown_seconds


def _sorted_list(df: DataFrame, key: str, value: str, alias: str, distinct: bool = True) -> DataFrame:
    """Per ``key``: the ``value``s joined with ``', '`` in ascending binary order."""
    coll = F.collect_set(value) if distinct else F.collect_list(value)
    return df.groupBy(key).agg(sorted_join(coll).alias(alias))


#: Name of the optional exact column: summed session seconds behind an hours or
#: minutes measure, so reports can round the exact value instead of a double.
EXACT_SECONDS = "total_watch_seconds"


def _exact(keep: bool, seconds) -> list:
    return [seconds.cast("decimal(38,2)").alias(EXACT_SECONDS)] if keep else []


def _session_totals(sessions: DataFrame, key: str) -> DataFrame:
    """Per ``key``: session count, last start, summed seconds and completion sums."""
    return sessions.groupBy(key).agg(
        F.count("*").alias("n_sessions"),
        F.max("start_ts").alias("last_start"),
        F.sum("duration_seconds").alias("sum_seconds"),
        F.sum("watched_pct").alias("sum_pct"),
        F.count("watched_pct").alias("n_pct"),
    )


def user_profile(s: Silver, keep_exact: bool = False) -> DataFrame:
    """Every user with country, plan, active subscription dates and playback totals.

    ``total_watch_time_minutes`` multiplies the true minutes by the number of
    active subscription rows sharing those dates, kept for comparability with earlier reports;
    ``true_watch_time_minutes`` is the exact value.
    """
    active = (s.subscriptions.where(F.col("payment_status") == "active")
              .groupBy("email", "payment_status", "start_date", "end_date")
              .agg(F.count("*").alias("sub_rows")))
    totals = _session_totals(s.sessions, "email")
    countries = s.countries.select("country_name", F.col("iso_code").alias("country_code"), "region")
    plans = s.plans.select("plan_name", F.col("price").alias("plan_price"))
    true_minutes = as_double_div(F.col("sum_seconds"), 60)
    return (s.users
            .join(F.broadcast(plans), "plan_name", "left")
            .join(countries, "country_name", "left")
            .join(active, "email", "left")
            .join(totals, "email", "left")
            .select("email", "full_name", "country_name", "country_code", "region",
                    F.col("plan_name").alias("subscription_plan"), "plan_price",
                    F.col("payment_status").alias("subscription_status"),
                    F.col("start_date").alias("subscription_start_date"),
                    F.col("end_date").alias("subscription_end_date"),
                    "registration_ts", F.col("active").alias("is_active"),
                    F.col("last_start").alias("last_activity_ts"),
                    F.coalesce(F.col("n_sessions"), F.lit(0)).alias("total_sessions"),
                    (true_minutes * F.coalesce(F.col("sub_rows"), F.lit(1))).alias("total_watch_time_minutes"),
                    true_minutes.alias("true_watch_time_minutes"),
                    *_exact(keep_exact, F.col("sum_seconds") * F.coalesce(F.col("sub_rows"), F.lit(1)))))


def content_summary(s: Silver, keep_exact: bool = False) -> DataFrame:
    """Every item with genres, artists and playback popularity.

    ``total_watch_time_minutes`` keeps the fan-out of earlier reports: true
    minutes x max(1, genre rows) x max(1, artist rows) of the item.
    """
    genres = s.content_genres.groupBy("raw_catalog_id").agg(
        sorted_join(F.collect_set("genre_name")).alias("genres"), F.count("*").alias("genre_rows"))
    artists = s.content_artists.groupBy("raw_catalog_id").agg(
        sorted_join(F.collect_set("artist_name")).alias("artists_directors"),
        F.count("*").alias("artist_rows"))
    plays = s.sessions.groupBy("raw_catalog_id").agg(
        F.count("*").alias("total_views"),
        F.countDistinct("email").alias("unique_viewers"),
        mean2("watched_pct").alias("avg_completion_rate"),
        F.sum("duration_seconds").alias("sum_seconds"))
    true_minutes = as_double_div(F.col("sum_seconds"), 60)
    factor = (F.greatest(F.coalesce(F.col("genre_rows"), F.lit(0)), F.lit(1))
              * F.greatest(F.coalesce(F.col("artist_rows"), F.lit(0)), F.lit(1)))
    return (s.content.join(genres, "raw_catalog_id", "left")
            .join(artists, "raw_catalog_id", "left")
            .join(plays, "raw_catalog_id", "left")
            .select("raw_catalog_id", "title", "content_type", "release_year", "duration_minutes",
                    "genres", "artists_directors",
                    F.coalesce(F.col("total_views"), F.lit(0)).alias("total_views"),
                    F.coalesce(F.col("unique_viewers"), F.lit(0)).alias("unique_viewers"),
                    "avg_completion_rate",
                    (true_minutes * factor).alias("total_watch_time_minutes"),
                    true_minutes.alias("true_watch_time_minutes"),
                    *_exact(keep_exact, F.col("sum_seconds") * factor)))


def item_genre_lists(s: Silver) -> DataFrame:
    """Per item: its distinct genre names joined in ascending binary order."""
    return _sorted_list(s.content_genres, "raw_catalog_id", "genre_name", "genres")


def playback_history(s: Silver) -> DataFrame:
    """One row per session with user, title, device, minutes, completion and genres."""
    users = s.users.select("email", F.col("full_name").alias("user_name"))
    items = s.content.select("raw_catalog_id", F.col("title").alias("content_title"),
                             "content_type", F.col("duration_minutes").alias("content_duration_minutes"))
    return (s.sessions.join(users, "email", "inner")
            .join(items, "raw_catalog_id", "inner")
            .join(item_genre_lists(s), "raw_catalog_id", "left")
            .select("raw_log_id", "email", "raw_catalog_id", "user_name", "content_title",
                    "content_type", "content_duration_minutes",
                    F.col("start_ts").alias("playback_start"), F.col("end_ts").alias("playback_end"),
                    div_round(F.col("duration_seconds"), 60).alias("session_duration_minutes"),
                    F.col("watched_pct").alias("completion_percentage"),
                    "device_type", "genres"))


def playlist_details(s: Silver) -> DataFrame:
    """Per (playlist, owner): item count, titles in list order and total minutes."""
    raw = s.raw
    items = s.content.select(F.col("source_content_id").alias("content_id"), "title", "duration_minutes")
    per_list = (raw.playlist_items.join(items, "content_id", "left")
                .groupBy("playlist_id")
                .agg(F.count("*").alias("total_items"),
                     F.sort_array(F.collect_list(F.when(F.col("title").isNotNull(),
                                                        F.struct("position", "title")))).alias("_titles"),
                     F.sum("duration_minutes").cast("decimal(20,2)").alias("total_duration_minutes")))
    owners = s.users.select(F.col("source_user_id").alias("user_id"), "email",
                            F.col("full_name").alias("user_name"))
    titles = F.transform(F.col("_titles"), lambda x: x["title"])
    return (raw.playlists.join(owners, "user_id", "inner")
            .join(per_list, "playlist_id", "left")
            .select("playlist_id", "email", "user_name",
                    F.col("name").alias("playlist_name"),
                    F.col("description").alias("playlist_description"),
                    F.col("created_at").alias("playlist_created_at"),
                    F.coalesce(F.col("total_items"), F.lit(0)).alias("total_items"),
                    F.when(F.size(titles) > 0, F.array_join(titles, " | ")).alias("content_titles"),
                    "total_duration_minutes"))


def _per_ad(impressions: DataFrame) -> DataFrame:
    return impressions.groupBy("source_ad_id", "advertiser", "ad_duration_seconds").agg(
        F.sum("pairings").alias("total_impressions"),
        clicked_pairings().alias("total_clicks"),
        F.countDistinct("email").alias("unique_users_reached"),
        F.countDistinct("raw_catalog_id").alias("content_placements"),
        F.min("impression_ts").alias("first_impression_ts"),
        F.max("impression_ts").alias("last_impression_ts"))


def campaign_summary(s: Silver) -> DataFrame:
    """Per campaign: ads, impressions, clicks, CTR, reach and ad time.

    ``total_ad_time_seconds`` adds, once, the length of each of the campaign's
    ads that has no impression row (the long-standing definition);
    ``served_ad_time_seconds`` counts impression rows only.
    """
    ad_key = ["source_ad_id", "advertiser", "ad_duration_seconds"]
    per_ad = (s.impression_counts.groupBy(*ad_key).agg(
        F.sum("pairings").alias("imps"), clicked_pairings().alias("clicks"),
        shown_seconds().alias("served")))
    ads = s.ads.select("source_ad_id", "advertiser", F.col("duration_seconds").alias("ad_duration_seconds"))
    by_campaign = (join_null_safe(ads, per_ad, ad_key, "left")
                   .groupBy("advertiser")
                   .agg(F.count("*").alias("total_ads"),
                        F.coalesce(F.sum("imps"), F.lit(0)).alias("total_impressions"),
                        F.coalesce(F.sum("clicks"), F.lit(0)).alias("total_clicks"),
                        F.sum("served").alias("served_ad_time_seconds"),
                        F.sum(F.when(F.col("imps").isNull(), F.col("ad_duration_seconds"))).alias("unserved")))
    reach = (s.impression_counts.where(F.col("email").isNotNull() & F.col("advertiser").isNotNull())
             .select("advertiser", "email").distinct()
             .groupBy("advertiser").agg(F.count("*").alias("unique_users_reached")))
    total_time = F.when(F.col("served_ad_time_seconds").isNull() & F.col("unserved").isNull(), F.lit(None)) \
        .otherwise(F.coalesce(F.col("served_ad_time_seconds"), F.lit(0)) + F.coalesce(F.col("unserved"), F.lit(0)))
    return (s.ad_campaigns.join(by_campaign, "advertiser", "left")
            .join(reach, "advertiser", "left")
            .select("advertiser", "campaign_name",
                    F.col("start_date").alias("campaign_start_date"),
                    F.col("end_date").alias("campaign_end_date"),
                    F.coalesce(F.col("total_ads"), F.lit(0)).alias("total_ads"),
                    F.coalesce(F.col("total_impressions"), F.lit(0)).alias("total_impressions"),
                    F.coalesce(F.col("total_clicks"), F.lit(0)).alias("total_clicks"),
                    ratio_pct(F.coalesce(F.col("total_clicks"), F.lit(0)),
                              F.coalesce(F.col("total_impressions"), F.lit(0))).alias("click_through_rate_pct"),
                    F.coalesce(F.col("unique_users_reached"), F.lit(0)).alias("unique_users_reached"),
                    total_time.cast("decimal(18,2)").alias("total_ad_time_seconds"),
                    F.col("served_ad_time_seconds").cast("decimal(18,2)").alias("served_ad_time_seconds")))


def monthly_user_activity(s: Silver, keep_exact: bool = False) -> DataFrame:
    """Per (user, calendar month): sessions, titles, hours, completion."""
    completed = F.col("watched_pct") >= config.COMPLETED_PCT
    monthly = (s.sessions.withColumn("activity_month", F.trunc(F.to_date("start_ts"), "month"))
               .groupBy("email", "activity_month")
               .agg(F.count("*").alias("total_sessions"),
                    F.countDistinct("raw_catalog_id").alias("unique_content_watched"),
                    as_double_div(F.sum("duration_seconds"), 3600).alias("total_hours_watched"),
                    mean2("watched_pct").alias("avg_completion_rate"),
                    F.count_if(completed).alias("completed_content_count"),
                    F.sum("duration_seconds").alias("_secs")))
    users = s.users.select("email", "full_name", "country_name", "plan_name")
    return (monthly.join(users, "email", "inner")
            .select("email", "activity_month", "full_name", "country_name", "plan_name",
                    "total_sessions", "unique_content_watched", "total_hours_watched",
                    "avg_completion_rate", "completed_content_count",
                    *_exact(keep_exact, F.col("_secs"))))


def genre_popularity(s: Silver, keep_exact: bool = False) -> DataFrame:
    """Per (genre, content type): items, views, viewers, hours, completion."""
    item_genre = (s.content_genres.join(s.content.select("raw_catalog_id", "content_type"),
                                        "raw_catalog_id", "inner"))
    items = item_genre.groupBy("genre_name", "content_type").agg(
        F.countDistinct("raw_catalog_id").alias("total_content_items"))
    # Sessions are read once: summed per item and viewer first, then per genre and
    # viewer, which leaves each viewer of a genre in one row.
    totals = ["views", "secs", "pct_sum", "pct_n"]
    summed = lambda: [F.sum(c).alias(c) for c in totals]
    plays = (s.sessions.groupBy("raw_catalog_id", "email")
             .agg(F.count("*").alias("views"), F.sum("duration_seconds").alias("secs"),
                  F.sum("watched_pct").alias("pct_sum"), F.count("watched_pct").alias("pct_n"))
             .join(item_genre, "raw_catalog_id", "inner")
             .groupBy("genre_name", "content_type", "email").agg(*summed())
             .groupBy("genre_name", "content_type").agg(*summed(), F.count("*").alias("unique_viewers")))
    mean = F.round(F.col("pct_sum") / F.col("pct_n").cast("decimal(20,0)"), 2).cast("decimal(5,2)")
    keys = ["genre_name", "content_type"]
    return (items.join(plays, keys, "left")
            .select("genre_name", "content_type", "total_content_items",
                    F.coalesce(F.col("views"), F.lit(0)).alias("total_views"),
                    F.coalesce(F.col("unique_viewers"), F.lit(0)).alias("unique_viewers"),
                    as_double_div(F.col("secs"), 3600).alias("total_hours_watched"),
                    mean.alias("avg_completion_rate"),
                    *_exact(keep_exact, F.col("secs"))))


def ad_metrics(s: Silver) -> DataFrame:
    """Per ad (unserved kept): impressions, clicks, CTR, reach, placements, first/last."""
    ad_key = ["source_ad_id", "advertiser", "ad_duration_seconds"]
    ads = s.ads.select("source_ad_id", "advertiser",
                       F.col("duration_seconds").alias("ad_duration_seconds"),
                       F.col("title").alias("ad_name"), "campaign_name")
    per_ad = _per_ad(s.impression_counts)
    imps = F.coalesce(F.col("total_impressions"), F.lit(0))
    clicks = F.coalesce(F.col("total_clicks"), F.lit(0))
    return (join_null_safe(ads, per_ad, ad_key, "left")
            .select(*ad_key, "ad_name", "campaign_name",
                    imps.alias("total_impressions"), clicks.alias("total_clicks"),
                    ratio_pct(clicks, imps).alias("ctr_percentage"),
                    F.coalesce(F.col("unique_users_reached"), F.lit(0)).alias("unique_users_reached"),
                    F.coalesce(F.col("content_placements"), F.lit(0)).alias("content_placements"),
                    "first_impression_ts", "last_impression_ts"))


def daily_metrics_from(sessions: DataFrame, impressions: DataFrame, keep_exact: bool = False) -> DataFrame:
    """Per UTC session date: users, sessions, titles, hours, completion, ad figures."""
    completed = F.col("watched_pct") >= config.COMPLETED_PCT
    daily = (sessions.withColumn("metric_date", event_date(sessions, "start_ts", "start_date"))
             .groupBy("metric_date")
             .agg(F.countDistinct("email").alias("daily_active_users"),
                  F.count("*").alias("total_sessions"),
                  F.countDistinct("raw_catalog_id").alias("unique_content_played"),
                  as_double_div(F.sum("duration_seconds"), 3600).alias("total_hours_streamed"),
                  mean2("watched_pct").alias("avg_completion_rate"),
                  F.count_if(completed).alias("completed_sessions"),
                  F.sum("duration_seconds").alias("_secs")))
    ads = (impressions.withColumn("metric_date", event_date(impressions, "impression_ts", "impression_date"))
           .groupBy("metric_date")
           .agg(F.sum("pairings").alias("total_ad_impressions"),
                clicked_pairings().alias("total_ad_clicks")))
    return (daily.join(ads, "metric_date", "left")
            .select("metric_date", "daily_active_users", "total_sessions", "unique_content_played",
                    "total_hours_streamed", "avg_completion_rate", "completed_sessions",
                    F.coalesce(F.col("total_ad_impressions"), F.lit(0)).alias("total_ad_impressions"),
                    F.coalesce(F.col("total_ad_clicks"), F.lit(0)).alias("total_ad_clicks"),
                    *_exact(keep_exact, F.col("_secs"))))


def daily_metrics(s: Silver, keep_exact: bool = False) -> DataFrame:
    """Daily platform metrics from Silver sessions and attributed impressions."""
    return daily_metrics_from(s.sessions, s.impression_counts, keep_exact)
