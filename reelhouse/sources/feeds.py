"""Declared schemas of the raw feeds and readers for them.

Every business field of a raw feed is text; only the landing id and the
ingestion time are typed. Feeds are read with these schemas, never inferred, so
a drifted file fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, TS, I = T.StringType(), T.LongType(), T.TimestampType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED_SCHEMAS: dict[str, T.StructType] = {
    "user_registrations": _schema(
        ("raw_id", L), ("user_id", S), ("nombre", S), ("email", S), ("fecha_registro", S),
        ("pais", S), ("tipo_suscripcion", S), ("metadata_raw", S), ("fecha_ingesta", TS)),
    "raw_catalog_data": _schema(
        ("raw_catalog_id", L), ("content_id", S), ("titulo", S), ("tipo", S), ("genero", S),
        ("director_artista", S), ("anio", S), ("duracion", S), ("descripcion", S),
        ("metadata_raw", S), ("fecha_ingesta", TS)),
    "raw_streaming_logs": _schema(
        ("raw_log_id", L), ("user_id", S), ("content_id", S), ("timestamp_inicio", S),
        ("timestamp_fin", S), ("dispositivo", S), ("tiempo_visto_pct", S), ("metadata_raw", S),
        ("fecha_ingesta", TS)),
    "raw_ad_impressions": _schema(
        ("raw_impression_id", L), ("timestamp", S), ("ad_id", S), ("user_id", S),
        ("content_id", S), ("ad_placement", S), ("clicked", S), ("metadata_raw", S),
        ("fecha_ingesta", TS)),
    "raw_subscription_data": _schema(
        ("raw_subscription_id", L), ("subscription_id", S), ("user_id", S), ("plan_type", S),
        ("start_date", S), ("end_date", S), ("payment_status", S), ("payment_amount", S),
        ("currency", S), ("metadata_raw", S), ("fecha_ingesta", TS)),
}

#: Landing id column of each raw feed.
FEED_IDS = {
    "user_registrations": "raw_id",
    "raw_catalog_data": "raw_catalog_id",
    "raw_streaming_logs": "raw_log_id",
    "raw_ad_impressions": "raw_impression_id",
    "raw_subscription_data": "raw_subscription_id",
}

#: Side tables that are not raw feeds but are read by the jobs.
SIDE_SCHEMAS: dict[str, T.StructType] = {
    "country_lookup": _schema(("country_name", S), ("iso_code", S), ("region", S)),
    "playlists": _schema(("playlist_id", L), ("user_id", S), ("name", S), ("description", S),
                         ("created_at", TS), ("updated_at", TS)),
    "playlist_items": _schema(("playlist_item_id", L), ("playlist_id", L), ("content_id", S),
                              ("position", I), ("added_at", TS)),
}

ALL_SCHEMAS = {**FEED_SCHEMAS, **SIDE_SCHEMAS}


def table_path(source_dir: str, name: str) -> str:
    """Location of one table: ``<dir>/<name>.parquet`` if present, else ``<dir>/<name>``."""
    path = os.path.join(source_dir, f"{name}.parquet")
    if "://" in source_dir or os.path.exists(path):
        return path
    return os.path.join(source_dir, name)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one feed or side table with its declared schema."""
    return spark.read.schema(ALL_SCHEMAS[name]).parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class RawFeeds:
    """The raw inputs of the warehouse, as DataFrames."""

    registrations: DataFrame
    catalog: DataFrame
    logs: DataFrame
    impressions: DataFrame
    subscriptions: DataFrame
    countries: DataFrame
    playlists: DataFrame | None = None
    playlist_items: DataFrame | None = None

    @staticmethod
    def read(spark: SparkSession, source_dir: str, with_playlists: bool = True) -> "RawFeeds":
        return RawFeeds(
            registrations=read_table(spark, source_dir, "user_registrations"),
            catalog=read_table(spark, source_dir, "raw_catalog_data"),
            logs=read_table(spark, source_dir, "raw_streaming_logs"),
            impressions=read_table(spark, source_dir, "raw_ad_impressions"),
            subscriptions=read_table(spark, source_dir, "raw_subscription_data"),
            countries=read_table(spark, source_dir, "country_lookup"),
            playlists=read_table(spark, source_dir, "playlists") if with_playlists else None,
            playlist_items=read_table(spark, source_dir, "playlist_items") if with_playlists else None,
        )

    def _landed(self, condition) -> "RawFeeds":
        return replace(self, **{feed: getattr(self, feed).filter(condition) for feed in
                                ("registrations", "catalog", "logs", "impressions", "subscriptions")})

    def landed_before(self, cutoff: datetime) -> "RawFeeds":
        """The feeds as they stood before ``cutoff``; side tables stay whole."""
        from pyspark.sql import functions as F

        return self._landed(F.col("fecha_ingesta") < F.lit(cutoff))

    def landed_since(self, cutoff: datetime) -> "RawFeeds":
        """The rows that landed at ``cutoff`` or later; side tables stay whole."""
        from pyspark.sql import functions as F

        return self._landed(F.col("fecha_ingesta") >= F.lit(cutoff))

    def of_user(self, user_id: str) -> "RawFeeds":
        """The feeds with only one source user's events; sign-ups stay whole, as any of them may own an e-mail."""
        from pyspark.sql import functions as F

        own = F.col("user_id") == user_id
        return replace(self, logs=self.logs.where(own), impressions=self.impressions.where(own),
                       subscriptions=self.subscriptions.where(own))
