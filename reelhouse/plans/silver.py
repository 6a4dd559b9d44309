"""Bronze -> Silver: typed, cleaned entities, bridges and events.

:class:`Silver` derives every Silver table from the raw feeds as lazy
DataFrames. Nothing is computed until an action runs, so a report that needs
only sessions reads only the three feeds sessions depend on, and Catalyst
prunes the unused columns down to the Parquet scan.

Identity follows natural keys: a user is an e-mail address, a content item is
a catalog row (``raw_catalog_id``), a session is a (log row, user, item)
pairing and an ad is an (ad id, advertiser, length) variant. Rows whose
required fields cannot be typed go to :meth:`Silver.rejects` instead of
failing the load.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import cleanse
from ..functions.parse import read_date, read_timestamp, seconds_between, written_clock
from ..functions.text import PLAIN_INTEGER, blank_to_null, json_text, split_list, trim_spaces
from ..operators.interval import attribute_latest, attribute_points, count_containing
from ..operators.keys import first_per_key
from ..operators.substring import names_found_in
from ..sources.feeds import RawFeeds
from . import config


def plans_frame(spark: SparkSession, plans: dict | None = None) -> DataFrame:
    """The subscription plan list: ``plan_name``, ``price``."""
    plans = plans or config.PLANS
    schema = T.StructType([T.StructField("plan_name", T.StringType(), False),
                           T.StructField("price", T.DecimalType(10, 2), False)])
    return spark.createDataFrame([(k, v) for k, v in plans.items()], schema)


def single_pairings(impressions: DataFrame) -> DataFrame:
    """Stored impressions in the form of :attr:`Silver.impression_counts`: each row stands for itself."""
    return impressions.withColumn("pairings", F.lit(1).cast("long"))


def clicked_pairings() -> F.Column:
    """Sum of the clicked rows that :attr:`Silver.impression_counts` stands for."""
    return F.sum(F.when(F.col("clicked"), F.col("pairings")).otherwise(0))


def shown_seconds() -> F.Column:
    """Sum of ad seconds over the rows that :attr:`Silver.impression_counts` stands for."""
    return F.sum(F.col("ad_duration_seconds") * F.col("pairings").cast("decimal(18,0)"))


class Silver:
    """Silver tables derived from :class:`RawFeeds`; each property is a lazy DataFrame."""

    def __init__(self, raw: RawFeeds, plans: dict | None = None):
        self.raw = raw
        self.spark = raw.registrations.sparkSession
        self._plans = plans or config.PLANS

    def with_tables(self, **tables: DataFrame) -> "Silver":
        """The same Silver derivation, with the given tables (``users=...``) standing for derived ones."""
        other = Silver(self.raw, self._plans)
        other.__dict__.update(tables)
        return other

    # ------------------------------------------------------------------ lookups
    @cached_property
    def plans(self) -> DataFrame:
        return plans_frame(self.spark, self._plans)

    @cached_property
    def countries(self) -> DataFrame:
        """Distinct trimmed country names of all registrations, with ISO code and region."""
        names = (self.raw.registrations.select(trim_spaces("pais").alias("country_name"))
                 .where(F.col("country_name").isNotNull() & (F.col("country_name") != ""))
                 .distinct())
        # The lookup is fixed reference data (one row per country), safe to broadcast.
        lookup = self.raw.countries.select("country_name", "iso_code", "region")
        return names.join(F.broadcast(lookup), "country_name", "left")

    # ------------------------------------------------------------------- users
    def _typed_users(self) -> DataFrame:
        r = self.raw.registrations.where(F.col("user_id").isNotNull())
        ts = read_timestamp("fecha_registro")
        plan = trim_spaces("tipo_suscripcion")
        return r.select(
            "raw_id",
            F.lower(trim_spaces("email")).alias("email"),
            F.col("user_id").alias("source_user_id"),
            trim_spaces("nombre").alias("full_name"),
            blank_to_null("pais").alias("country_name"),
            F.when(plan.isin(list(self._plans)), plan).alias("plan_name"),
            ts.alias("registration_ts"),
            F.lit(True).alias("active"),
            F.col("fecha_ingesta").alias("landed_at"),
            F.when(F.col("nombre").isNull(), F.lit("null_name"))
             .when(F.col("email").isNull(), F.lit("null_email"))
             .when(F.col("fecha_registro").isNotNull() & ts.isNull(), F.lit("bad_registration_ts"))
             .alias("_reject"),
        )

    def accepted_registrations(self) -> DataFrame:
        """Every registration that can become a user, with its landing time."""
        return self._typed_users().where(F.col("_reject").isNull()).drop("_reject")

    @cached_property
    def users(self) -> DataFrame:
        """One user per e-mail address; the lowest landing id wins."""
        ok = self.accepted_registrations().drop("landed_at")
        return first_per_key(ok, ["email"], "raw_id").select(
            "email", "raw_id", "source_user_id", "full_name", "country_name", "plan_name",
            "registration_ts", "active")

    def latest_users(self) -> DataFrame:
        """One user per e-mail address with the values of its latest record (highest landing id)."""
        ok = self.accepted_registrations().drop("landed_at")
        return first_per_key(ok, ["email"], "raw_id", descending=True).select(
            "email", "raw_id", "source_user_id", "full_name", "country_name", "plan_name",
            "registration_ts", "active")

    # ----------------------------------------------------------------- catalog
    def _typed_content(self) -> DataFrame:
        c = self.raw.catalog.where(F.col("content_id").isNotNull())
        year_txt = blank_to_null("anio")
        year = F.when(year_txt.rlike(PLAIN_INTEGER), year_txt.try_cast("int"))
        minutes, _ = cleanse.duration_minutes("duracion")
        return c.select(
            "raw_catalog_id",
            F.col("content_id").alias("source_content_id"),
            trim_spaces("titulo").alias("title"),
            F.lower(trim_spaces("tipo")).alias("content_type"),
            year.alias("release_year"),
            minutes.try_cast("decimal(10,2)").alias("duration_minutes"),
            trim_spaces("descripcion").alias("description"),
            F.when(F.col("titulo").isNull(), F.lit("null_title"))
             .when(F.col("tipo").isNull(), F.lit("null_type"))
             .when(year_txt.isNotNull() & year.isNull(), F.lit("bad_year"))
             .alias("_reject"),
        )

    @cached_property
    def content(self) -> DataFrame:
        """One item per accepted catalog row, no deduplication."""
        return self._typed_content().where(F.col("_reject").isNull()).drop("_reject")

    @cached_property
    def genres(self) -> DataFrame:
        """Distinct genre names of all catalog rows."""
        return (self.raw.catalog.select(F.explode(split_list("genero")).alias("genre_name"))
                .distinct()
                .withColumn("parent_genre_name", F.lit(None).cast("string")))

    @cached_property
    def content_genres(self) -> DataFrame:
        """(item, genre) pairs; items sharing a content id share their genres."""
        by_source = (self.raw.catalog.where(F.col("content_id").isNotNull())
                     .select(F.col("content_id").alias("source_content_id"),
                             F.explode(split_list("genero")).alias("genre_name"))
                     .distinct())
        return (self.content.select("raw_catalog_id", "source_content_id")
                .join(by_source, "source_content_id", "inner")
                .select("raw_catalog_id", "genre_name"))

    def _credits(self) -> DataFrame:
        """(content id, name, is-video-row) for every credited name of every catalog row."""
        return self.raw.catalog.select(
            "content_id",
            F.explode(split_list("director_artista")).alias("artist_name"),
            F.coalesce(F.col("tipo") == config.VIDEO_TYPE, F.lit(False)).alias("video_row"))

    @cached_property
    def artists(self) -> DataFrame:
        """Distinct credited names, ``director`` when found inside a video row's credit."""
        names = self._credits().select("artist_name")
        video_credits = (self.raw.catalog.where(F.col("tipo") == config.VIDEO_TYPE)
                         .select(F.col("director_artista").alias("credit")))
        found = names_found_in(names, "artist_name", video_credits, "credit")
        return found.select(
            "artist_name",
            F.when(F.col("found"), F.lit(config.ROLE_DIRECTOR))
             .otherwise(F.lit(config.ROLE_ARTIST)).alias("role_type"))

    @cached_property
    def content_artists(self) -> DataFrame:
        """(item, name, role) for every credit of every row with the item's content id."""
        by_source = (self._credits().where(F.col("content_id").isNotNull())
                     .select(F.col("content_id").alias("source_content_id"), "artist_name",
                             F.when(F.col("video_row"), F.lit(config.CREDIT_DIRECTOR))
                              .otherwise(F.lit(config.CREDIT_ARTIST)).alias("role_description"))
                     .distinct())
        return (self.content.select("raw_catalog_id", "source_content_id")
                .join(by_source, "source_content_id", "inner")
                .select("raw_catalog_id", "artist_name", "role_description"))

    # -------------------------------------------------------------- playback
    @cached_property
    def devices(self) -> DataFrame:
        """Distinct trimmed device labels; the empty label is a device."""
        return (self.raw.logs.where(F.col("dispositivo").isNotNull())
                .select(trim_spaces("dispositivo").alias("device_type")).distinct()
                .withColumn("operating_system", F.lit(None).cast("string")))

    def _paired_logs(self, logs: DataFrame | None = None) -> DataFrame:
        logs = self.raw.logs if logs is None else logs
        users = self.users.select(F.col("source_user_id").alias("user_id"), "email")
        items = self.content.select(F.col("source_content_id").alias("content_id"),
                                    "raw_catalog_id")
        start = read_timestamp("timestamp_inicio")
        end = read_timestamp("timestamp_fin")
        pct, _ = cleanse.watched_percentage("tiempo_visto_pct")
        ended = F.col("timestamp_fin").isNotNull()
        seconds = F.when(ended, seconds_between(written_clock("timestamp_inicio", F.col("start_ts")),
                                                written_clock("timestamp_fin", F.col("end_ts"))))
        reject = (F.when(F.col("start_ts").isNull(), F.lit("bad_start_ts"))
                  .when(ended & F.col("end_ts").isNull(), F.lit("bad_end_ts"))
                  .when((F.abs("_pct") >= 1000) | cleanse.share_out_of_range("tiempo_visto_pct"), F.lit("pct_out_of_range")))
        # Each row is typed once, inside generators: expressions on the typed columns
        # cannot be inlined below them, so no text is parsed twice. All in one
        # generator would be a method too large for the JVM to compile.
        typed = lambda *columns: F.inline(F.array(F.struct(*columns)))
        rows = (logs.select("*", typed(start.alias("start_ts"), end.alias("end_ts")))
                .select("*", typed(pct.alias("_pct")))
                .select("raw_log_id", "user_id", "content_id", trim_spaces("dispositivo").alias("device_type"),
                        "start_ts", "end_ts", "_pct", typed(seconds.alias("duration_seconds"), reject.alias("_reject"))))
        paired = rows.join(users, "user_id", "inner").join(items, "content_id", "inner")
        return paired.select(
            "raw_log_id", "email", "raw_catalog_id",
            F.col("user_id").alias("source_user_id"),
            F.col("content_id").alias("source_content_id"),
            "device_type", "start_ts", "end_ts", "duration_seconds", "_pct", "_reject")

    @cached_property
    def paired_logs(self) -> DataFrame:
        """Typed log rows with their users and items, and why a row is refused (``_reject``)."""
        return self._paired_logs()

    @staticmethod
    def _accepted(paired: DataFrame) -> DataFrame:
        return (paired.where(F.col("_reject").isNull())
                .withColumn("watched_pct", F.col("_pct").cast("decimal(5,2)"))
                .drop("_pct", "_reject"))

    def sessions_from(self, logs: DataFrame) -> DataFrame:
        """Sessions of the given log rows (used by incremental and streaming loads)."""
        return self._accepted(self._paired_logs(logs))

    @cached_property
    def sessions(self) -> DataFrame:
        """Typed playback sessions tied to known users and items."""
        return self._accepted(self.paired_logs)

    # --------------------------------------------------------- subscriptions
    @cached_property
    def _paired_subscriptions(self) -> DataFrame:
        users = self.users.select(F.col("source_user_id").alias("user_id"), "email")
        plans = self.plans.select("plan_name")
        start = read_date("start_date")
        end = read_date("end_date")
        amount, _ = cleanse.payment_amount("payment_amount")
        s = (self.raw.subscriptions.where(F.col("subscription_id").isNotNull())
             .withColumn("plan_name", trim_spaces("plan_type"))
             .join(users, "user_id", "inner")
             .join(F.broadcast(plans), "plan_name", "inner"))
        return s.select(
            "raw_subscription_id", "email",
            F.col("subscription_id").alias("source_subscription_id"),
            "plan_name", start.alias("start_date"), end.alias("end_date"),
            F.lower(trim_spaces("payment_status")).alias("payment_status"),
            amount.try_cast("decimal(10,2)").alias("payment_amount"),
            F.upper(trim_spaces("currency")).alias("currency"),
            F.when(start.isNull(), F.lit("bad_start_date"))
             .when(F.col("end_date").isNotNull() & end.isNull(), F.lit("bad_end_date"))
             .when(F.col("payment_status").isNull(), F.lit("null_payment_status"))
             .alias("_reject"))

    @cached_property
    def subscriptions(self) -> DataFrame:
        """Subscription records tied to known users and plans."""
        return self._paired_subscriptions.where(F.col("_reject").isNull()).drop("_reject")

    # ------------------------------------------------------------ advertising
    def _impression_fields(self) -> DataFrame:
        return self.raw.impressions.select(
            "*",
            json_text("metadata_raw", "advertiser").alias("_advertiser"),
            json_text("metadata_raw", "ad_duration_sec").try_cast("decimal(10,2)").alias("_ad_seconds"))

    @cached_property
    def ad_campaigns(self) -> DataFrame:
        """One campaign per advertiser named in impression metadata."""
        return (self._impression_fields().where(F.col("_advertiser").isNotNull())
                .select(F.col("_advertiser").alias("advertiser")).distinct()
                .select("advertiser",
                        F.concat(F.lit(config.CAMPAIGN_PREFIX), F.col("advertiser")).alias("campaign_name"),
                        F.lit(config.CAMPAIGN_START).alias("start_date"),
                        F.lit(config.CAMPAIGN_END).alias("end_date"),
                        F.lit(config.CAMPAIGN_BUDGET).cast("decimal(14,2)").alias("budget_amount")))

    @cached_property
    def ads(self) -> DataFrame:
        """One ad per distinct (ad id, advertiser, length) seen in impressions."""
        variants = (self._impression_fields().where(F.col("ad_id").isNotNull())
                    .select(F.col("ad_id").alias("source_ad_id"),
                            F.col("_advertiser").alias("advertiser"),
                            F.col("_ad_seconds").alias("duration_seconds"))
                    .distinct())
        campaigns = self.ad_campaigns.select("advertiser", "campaign_name")
        return (variants.join(campaigns, "advertiser", "left")
                .select("source_ad_id", "advertiser", "duration_seconds",
                        F.concat(F.lit(config.AD_TITLE_PREFIX), F.col("source_ad_id")).alias("title"),
                        "campaign_name"))

    def _typed_impressions(self) -> DataFrame:
        ts = read_timestamp("timestamp")
        clicked, _ = cleanse.click_flag("clicked")
        return (self._impression_fields().where(F.col("ad_id").isNotNull())
                .select("raw_impression_id", "ad_id", "user_id", "content_id",
                        ts.alias("impression_ts"),
                        trim_spaces("ad_placement").alias("ad_placement"),
                        clicked.alias("clicked"),
                        F.col("_advertiser").alias("own_advertiser"),
                        F.col("_ad_seconds").alias("own_ad_seconds"),
                        F.when(ts.isNull(), F.lit("bad_impression_ts")).alias("_reject")))

    @cached_property
    def _impression_points(self) -> DataFrame:
        """Kept impressions paired with users and items (before sessions and ads)."""
        imp = self._typed_impressions().where(F.col("_reject").isNull()).drop("_reject")
        users = self.users.select(F.col("source_user_id").alias("user_id"), "email")
        items = self.content.select(F.col("source_content_id").alias("content_id"), "raw_catalog_id")
        return (imp.join(users, "user_id", "left").join(items, "content_id", "left")
                .drop("user_id", "content_id"))

    def _playbacks(self) -> DataFrame:
        return self.sessions.select("email", "raw_catalog_id", "start_ts", "end_ts",
                                    F.col("raw_log_id").alias("session_raw_log_id"))

    #: How impressions fall into sessions.
    _INSIDE = dict(keys=["email", "raw_catalog_id"], point_ts="impression_ts", start="start_ts", end="end_ts")

    def _ad_variants(self) -> DataFrame:
        return self.ads.select(F.col("source_ad_id").alias("ad_id"), "source_ad_id", "advertiser",
                               F.col("duration_seconds").alias("ad_duration_seconds"))

    _IMPRESSION_COLS = ["raw_impression_id", "source_ad_id", "advertiser", "ad_duration_seconds",
                        "email", "raw_catalog_id", "session_raw_log_id", "impression_ts",
                        "ad_placement", "clicked"]

    @cached_property
    def impressions(self) -> DataFrame:
        """Attributed impressions: every pairing with ads, users, items and sessions."""
        points = attribute_points(self._impression_points, self._playbacks(), **self._INSIDE,
                                  interval_cols=["session_raw_log_id"])
        return points.join(self._ad_variants(), "ad_id", "inner").select(*self._IMPRESSION_COLS)

    @cached_property
    def impression_sessions(self) -> DataFrame:
        """Kept impressions per user and item, with the number of ``sessions`` they fell inside."""
        return count_containing(self._impression_points, self._playbacks(), **self._INSIDE, count_col="sessions")

    @cached_property
    def impression_counts(self) -> DataFrame:
        """:attr:`impressions` with one row for all sessions of an impression, ad, user and item.

        ``pairings`` is the number of rows it stands for. Open sessions contain all
        later impressions of their user and item, so sums over these rows are much
        cheaper than over every pairing.
        """
        return (self.impression_sessions.join(self._ad_variants(), "ad_id", "inner")
                .select(*[c for c in self._IMPRESSION_COLS if c != "session_raw_log_id"],
                        F.greatest("sessions", F.lit(1)).cast("long").alias("pairings")))

    @cached_property
    def impressions_latest(self) -> DataFrame:
        """One row per kept impression: its own ad and the latest containing session."""
        p = attribute_latest(self._impression_points, self._playbacks(), **self._INSIDE, id_col="session_raw_log_id")
        # Order: with a session first, latest start, larger log id; otherwise
        # smallest e-mail then item, NULLs last. ``min`` of this struct picks it.
        order = F.struct(
            F.col("session_raw_log_id").isNull().alias("no_session"),
            (-F.unix_micros("start_ts")).alias("neg_start"),
            (-F.col("session_raw_log_id")).alias("neg_log"),
            F.col("email").isNull().alias("no_email"), F.col("email").alias("email_o"),
            F.col("raw_catalog_id").isNull().alias("no_item"), F.col("raw_catalog_id").alias("item_o"),
        )
        picked = first_per_key(p.withColumn("_order", order), ["raw_impression_id"], "_order")
        return picked.select(
            "raw_impression_id", F.col("ad_id").alias("source_ad_id"),
            F.col("own_advertiser").alias("advertiser"),
            F.col("own_ad_seconds").alias("ad_duration_seconds"),
            "email", "raw_catalog_id", "session_raw_log_id", "impression_ts",
            "ad_placement", "clicked")

    # ---------------------------------------------------------------- rejects
    @cached_property
    def rejects(self) -> DataFrame:
        """Raw rows a Silver load refused, one per (raw table, landing id)."""
        parts = [
            self._typed_users().where(F.col("_reject").isNotNull())
                .select(F.lit("user_registrations").alias("source_table"),
                        F.col("raw_id").alias("raw_row_id"), F.col("_reject").alias("reason")),
            self._typed_content().where(F.col("_reject").isNotNull())
                .select(F.lit("raw_catalog_data").alias("source_table"),
                        F.col("raw_catalog_id").alias("raw_row_id"), F.col("_reject").alias("reason")),
            self.paired_logs.where(F.col("_reject").isNotNull())
                .select(F.lit("raw_streaming_logs").alias("source_table"),
                        F.col("raw_log_id").alias("raw_row_id"), F.col("_reject").alias("reason")),
            self._paired_subscriptions.where(F.col("_reject").isNotNull())
                .select(F.lit("raw_subscription_data").alias("source_table"),
                        F.col("raw_subscription_id").alias("raw_row_id"), F.col("_reject").alias("reason")),
            self._typed_impressions().where(F.col("_reject").isNotNull())
                .select(F.lit("raw_ad_impressions").alias("source_table"),
                        F.col("raw_impression_id").alias("raw_row_id"), F.col("_reject").alias("reason")),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        # A row paired with several users fails the same check once per pairing.
        return (out.groupBy("source_table", "raw_row_id")
                .agg(F.min("reason").alias("reason")))
