"""End-to-end warehouse jobs over a :class:`TableStore`.

* :func:`land_raw_feeds` appends new raw rows (by landing id) to Bronze.
* :func:`load_silver_layer` derives the fourteen Silver tables and the rejects
  table from Bronze, with stable surrogate ids, and publishes them.
* :func:`load_gold_star` builds six dimensions (merged on natural keys) and
  three facts (replaced, stored in date order) from stored Silver.
* :func:`refresh_marts` recomputes the four stored aggregates.
* :func:`build_warehouse` runs all of it after a reset.

Every step reads the previous layer from storage, which also cuts the lineage
between steps. Each step is idempotent: landing skips landed ids, and the
other steps publish complete versions, so a rerun or a resume after a stop
leaves the same tables.
"""

from __future__ import annotations

import time
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import assign_keys, carry_ids, first_per_key
from ..operators.merge import update_from, upsert
from ..sources.feeds import FEED_IDS, FEED_SCHEMAS, SIDE_SCHEMAS, RawFeeds, read_table
from ..sources.store import TableStore, staged
from . import audit, config, gold, marts
from .silver import Silver, single_pairings

BRONZE, SILVER, GOLD, MARTS = "bronze", "silver", "gold", "marts"

#: Silver tables in load order: (table name, Silver attribute, natural key).
SILVER_TABLES = [
    ("countries", "countries", ["country_name"]),
    ("subscription_plans", "plans", ["plan_name"]),
    ("users", "users", ["email"]),
    ("subscriptions", "subscriptions", ["raw_subscription_id", "email"]),
    ("content", "content", ["raw_catalog_id"]),
    ("genres", "genres", ["genre_name"]),
    ("content_genres", "content_genres", ["raw_catalog_id", "genre_name"]),
    ("artists_directors", "artists", ["artist_name"]),
    ("content_artists", "content_artists", ["raw_catalog_id", "artist_name", "role_description"]),
    ("devices", "devices", ["device_type"]),
    ("streaming_sessions", "sessions", ["raw_log_id", "email", "raw_catalog_id"]),
    ("ad_campaigns", "ad_campaigns", ["advertiser"]),
    ("ads", "ads", ["source_ad_id", "advertiser", "duration_seconds"]),
    ("ad_impressions", "impressions", None),
]

#: Surrogate ids: table -> (id column, natural key expression).
SURROGATE_IDS = {
    "users": ("user_id", lambda: F.col("email")),
    "content": ("content_id", lambda: F.format_string("%020d", F.col("raw_catalog_id"))),
    "streaming_sessions": ("session_id", lambda: F.format_string(
        "%020d|%s|%020d", F.col("raw_log_id"), F.col("email"), F.col("raw_catalog_id"))),
    "ad_impressions": ("impression_id", lambda: F.concat(
        F.format_string("%020d", F.col("raw_impression_id")),
        F.to_json(F.struct("advertiser", "ad_duration_seconds", "email", "raw_catalog_id",
                           "session_raw_log_id"), {"ignoreNullFields": "false"}))),
}

#: Tables whose rows can be paired anew by a later load: what part of the key names the event behind the row.
ID_OWNERS = {"ad_impressions": lambda: F.substring("_nk", 1, 20)}

#: Event tables stored in order of their UTC date: table -> (date column, time column, layout key).
EVENT_DATES = {
    "streaming_sessions": ("start_date", "start_ts", "raw_log_id"),
    "ad_impressions": ("impression_date", "impression_ts", "raw_impression_id"),
}

GOLD_DIMENSIONS = {
    "dim_date": ["full_date"], "dim_time_of_day": ["hour"], "dim_users": ["email"],
    "dim_content": ["raw_catalog_id"], "dim_devices": ["device_type"], "dim_genres": ["genre_name"],
}
#: Columns a newer load may overwrite in each dimension (others keep their first value).
DIMENSION_UPDATES = {
    "dim_date": [], "dim_time_of_day": [],
    "dim_users": ["full_name", "email", "country_name", "current_plan_name", "last_activity_date"],
    "dim_content": ["title", "genres_list", "artists_list"],
    "dim_devices": ["device_category", "operating_system"],
    "dim_genres": ["parent_genre_name", "genre_hierarchy"],
}
GOLD_FACTS = ["fact_user_activity", "fact_content_popularity", "fact_ad_performance"]
#: Leading grain columns of each fact after the date, used to lay out its files.
FACT_GRAIN = {"fact_user_activity": ["email", "raw_catalog_id"],
              "fact_content_popularity": ["raw_catalog_id"],
              "fact_ad_performance": ["source_ad_id", "raw_catalog_id"]}
MART_ORDER = [
    ("monthly_user_activity", ["email", "activity_month"]),
    ("genre_popularity", ["genre_name", "content_type"]),
    ("ad_metrics", ["source_ad_id", "advertiser", "ad_duration_seconds"]),
    ("daily_metrics", ["metric_date"]),
]


def _counts(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# -------------------------------------------------------------------- Bronze
def land_raw_feeds(spark: SparkSession, source_dir: str, store: TableStore,
                   feeds: dict[str, DataFrame] | None = None) -> DataFrame:
    """Append each feed's not-yet-landed rows to Bronze; report rows and ingestion span.

    Feeds are read with declared text schemas (nothing inferred). A row is
    landed once per landing id, so a restart after a stop skips what landed.
    The side tables (countries, playlists) are published as they are.
    """
    report = []
    for feed, schema in FEED_SCHEMAS.items():
        src = feeds[feed] if feeds and feed in feeds else read_table(spark, source_dir, feed)
        key = FEED_IDS[feed]
        if store.exists(BRONZE, feed):
            src = src.join(store.read(BRONZE, feed).select(key), key, "left_anti")
        store.append(BRONZE, feed, src.select(*schema.fieldNames()))
        landed = store.read(BRONZE, feed)
        stats = landed.agg(F.count("*"), F.min("fecha_ingesta"), F.max("fecha_ingesta")).first()
        report.append((feed, int(stats[0]), stats[1], stats[2]))
    for side in SIDE_SCHEMAS:
        if source_dir or not store.exists(BRONZE, side):
            store.publish(BRONZE, side, read_table(spark, source_dir, side))
    return _counts(spark, report, "feed string, rows_landed bigint, min_ingested timestamp, "
                                  "max_ingested timestamp")


def bronze_feeds(store: TableStore) -> RawFeeds:
    r = lambda n: store.read(BRONZE, n)
    return RawFeeds(registrations=r("user_registrations"), catalog=r("raw_catalog_data"),
                    logs=r("raw_streaming_logs"), impressions=r("raw_ad_impressions"),
                    subscriptions=r("raw_subscription_data"), countries=r("country_lookup"),
                    playlists=r("playlists"), playlist_items=r("playlist_items"))


def reset_layers(store: TableStore, layers: list[str]) -> None:
    """Empty the Bronze feeds and drop every other layer from view."""
    if BRONZE in layers:
        for feed, schema in FEED_SCHEMAS.items():
            if store.exists(BRONZE, feed):
                store.reset(BRONZE, feed, schema, append_only=True)
        for side, schema in SIDE_SCHEMAS.items():
            if store.exists(BRONZE, side):
                store.reset(BRONZE, side, schema)
    for layer in layers:
        if layer == BRONZE:
            continue
        for name in _layer_tables(layer):
            if store.exists(layer, name):
                current = store.read(layer, name)
                store.reset(layer, name, current.schema)


def _layer_tables(layer: str) -> list[str]:
    if layer == SILVER:
        return [t for t, _, _ in SILVER_TABLES] + ["rejects"] + [f"keys_{t}" for t in SURROGATE_IDS]
    if layer == GOLD:
        return list(GOLD_DIMENSIONS) + GOLD_FACTS
    if layer == MARTS:
        return [m for m, _ in MART_ORDER]
    return []


def in_date_order(df: DataFrame, date_col: str, *then: str) -> DataFrame:
    """Lay out ``df`` in contiguous date ranges, one file each; ``then`` splits a heavy day.

    The files' column statistics let daily jobs skip all other dates. A folder for
    each date would do the same, but makes hundreds of files to write and list.
    """
    return df.repartitionByRange(date_col, *then).sortWithinPartitions(date_col, *then)


# -------------------------------------------------------------------- Silver
def _with_ids(store: TableStore, table: str, df: DataFrame) -> DataFrame:
    """Attach stable surrogate ids, continuing from the stored key map of the table."""
    id_col, natural = SURROGATE_IDS[table]
    keyed = staged(df.withColumn("_nk", natural()), table)  # derived once, read for its keys and for the rows
    existing = store.read(SILVER, f"keys_{table}") if store.exists(SILVER, f"keys_{table}") else None
    if existing is not None and existing.limit(1).count() == 0:
        existing = None
    if existing is not None and table in ID_OWNERS:
        existing = carry_ids(existing, keyed.select("_nk").distinct(), "_nk", id_col, ID_OWNERS[table]())
    ids = assign_keys(keyed, "_nk", id_col, config.ID_STARTS[table], existing=existing)
    all_ids = ids.select("_nk", id_col)
    if existing is not None:
        # Keep ids of keys that are gone from this load too, so they are never reused.
        all_ids = existing.select("_nk", id_col).unionByName(ids.where("is_new").select("_nk", id_col))
    numbered = store.publish(SILVER, f"keys_{table}", all_ids)
    return keyed.join(numbered, "_nk", "left").drop("_nk")


def load_silver_layer(spark: SparkSession, store: TableStore, plans: dict | None = None) -> DataFrame:
    """Derive and publish the Silver tables (plus rejects) from Bronze; report row counts.

    Each table is derived from the stored ones before it, so no table is derived twice.
    """
    s = Silver(bronze_feeds(store), plans)
    report, done = [], {}
    for table, attr, key in SILVER_TABLES:
        if attr == "sessions":  # read for the sessions and for the rejects
            done["paired_logs"] = staged(s.with_tables(**done).paired_logs, "paired-logs")
        df = getattr(s.with_tables(**done), attr)
        columns = df.columns
        if table in SURROGATE_IDS:
            df = _with_ids(store, table, df)
        if table in EVENT_DATES:
            date_col, ts_col, order_col = EVENT_DATES[table]
            df = in_date_order(df.withColumn(date_col, F.to_date(ts_col)), date_col, order_col)
        written = store.publish(SILVER, table, df, unique_key=key or ())
        done[attr] = written.select(*columns)
        report.append((table, written.count()))
    store.publish(SILVER, "rejects", s.with_tables(**done).rejects, unique_key=["source_table", "raw_row_id"])
    return _counts(spark, report, "table_name string, row_count bigint")


def stored_silver(store: TableStore) -> SimpleNamespace:
    """Stored Silver tables under the attribute names the Gold and mart jobs read."""
    r = lambda n: store.read(SILVER, n)
    return SimpleNamespace(
        raw=bronze_feeds(store), countries=r("countries"), plans=r("subscription_plans"),
        users=r("users"), subscriptions=r("subscriptions"), content=r("content"),
        genres=r("genres"), content_genres=r("content_genres"), artists=r("artists_directors"),
        content_artists=r("content_artists"), devices=r("devices"), sessions=r("streaming_sessions"),
        ad_campaigns=r("ad_campaigns"), ads=r("ads"), impressions=r("ad_impressions"),
        impression_counts=single_pairings(r("ad_impressions")),
        rejects=r("rejects"))


# ---------------------------------------------------------------------- Gold
def publish_fact(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Replace a fact table, stored in order of date and grain."""
    return store.publish(GOLD, name, in_date_order(df, "activity_date", *FACT_GRAIN[name]))


def load_gold_star(spark: SparkSession, store: TableStore) -> DataFrame:
    """Build dimensions (merged on natural keys) then facts (replaced); report row counts."""
    s = stored_silver(store)
    dims = {
        "dim_date": gold.dim_date(spark), "dim_time_of_day": gold.dim_time_of_day(spark),
        "dim_users": gold.dim_users(s), "dim_content": gold.dim_content(s),
        "dim_devices": gold.dim_devices(s), "dim_genres": gold.dim_genres(s),
    }
    report = []
    for name, df in dims.items():
        key = GOLD_DIMENSIONS[name]
        if store.exists(GOLD, name):
            previous = store.read(GOLD, name)
            # Columns that only the stored table has, such as stamps, keep their values.
            extra = {c: F.lit(None).cast(t) for c, t in previous.dtypes if c not in df.columns}
            df = upsert(previous, df.withColumns(extra), key, DIMENSION_UPDATES[name])
        written = store.publish(GOLD, name, df, unique_key=key)
        report.append((name, written.count()))
    facts = {
        "fact_user_activity": gold.fact_user_activity(s),
        "fact_content_popularity": gold.fact_content_popularity(s),
        "fact_ad_performance": gold.fact_ad_performance(s),
    }
    for name, df in facts.items():
        report.append((name, publish_fact(store, name, df).count()))
    return _counts(spark, report, "table_name string, row_count bigint")


# --------------------------------------------------------------------- marts
def refresh_marts(spark: SparkSession, store: TableStore) -> DataFrame:
    """Recompute the four stored aggregates in order; publish each after a key check."""
    s = stored_silver(store)
    started = time.monotonic()
    builders = {
        "monthly_user_activity": lambda: marts.monthly_user_activity(s, keep_exact=True),
        "genre_popularity": lambda: marts.genre_popularity(s, keep_exact=True),
        "ad_metrics": lambda: marts.ad_metrics(s),
        "daily_metrics": lambda: marts.daily_metrics(s, keep_exact=True),
    }
    counts = []
    for step, (name, key) in enumerate(MART_ORDER, start=1):
        written = store.publish(MARTS, name, builders[name](), unique_key=key)
        counts.append((step, name, written.count()))
    elapsed = time.monotonic() - started
    return _counts(spark, [(st, n, c, float(elapsed)) for st, n, c in counts],
                   "step int, aggregate string, row_count bigint, elapsed_seconds double")


# ---------------------------------------------------------------- everything
def build_warehouse(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """Reset, then land, clean, model and aggregate; report every written table."""
    reset_layers(store, [BRONZE, SILVER, GOLD, MARTS])
    rows = []
    for r in land_raw_feeds(spark, source_dir, store).collect():
        rows.append((BRONZE, r["feed"], r["rows_landed"]))
    for layer, step in ((SILVER, load_silver_layer), (GOLD, load_gold_star)):
        for r in step(spark, store).collect():
            rows.append((layer, r["table_name"], r["row_count"]))
    for r in refresh_marts(spark, store).collect():
        rows.append((MARTS, r["aggregate"], r["row_count"]))
    return _counts(spark, rows, "layer string, table_name string, row_count bigint")


# ---------------------------------------------------------------- increments
def ingest_batch(spark: SparkSession, store: TableStore, feeds: dict[str, DataFrame],
                 source_dir: str | None = None) -> DataFrame:
    """Land a batch of newly arrived raw rows, then bring Silver up to date.

    Silver is re-derived from all landed rows, so log rows and impressions that
    waited for a late user or item are matched now, and surrogate ids continue
    from the stored key maps, so ids given earlier never change. Landing skips
    known landing ids, so a repeated batch changes nothing.
    """
    land_raw_feeds(spark, source_dir or "", store, feeds=feeds)
    return load_silver_layer(spark, store)


def merge_user_dimension(store: TableStore, old: DataFrame, latest: DataFrame, first_load, changed_at) -> DataFrame:
    """Merge a newer user snapshot into the dimension, stamp changed rows and publish the result.

    Rows of ``old`` without an ``updated_at`` column count as last changed at ``first_load``.
    """
    if "updated_at" not in old.columns:
        old = old.withColumn("updated_at", F.lit(first_load).cast("timestamp"))
    latest = latest.withColumn("updated_at", F.lit(changed_at).cast("timestamp"))
    merged = audit.upsert_dim_users(old, latest, changed_col="_changed")
    merged = (merged.withColumn("updated_at", F.when(F.col("_changed"), F.lit(changed_at).cast("timestamp"))
                                .otherwise(F.col("updated_at")))  # a retry changes no row and keeps its stamp
              .drop("_changed"))
    return store.publish(GOLD, "dim_users", merged, unique_key=["email"])


def stamp_entities(store: TableStore, snapshots: dict[str, DataFrame], load) -> DataFrame:
    """Store each entity table of a load with its creation and update times; report them all.

    Stamps are carried over from the stored tables, so every load needs only its own snapshot.
    """
    stamped = {}
    for name, snapshot in snapshots.items():
        keys, fields = audit.STAMPED[name]
        table = f"{name}_stamped"
        before = store.read(SILVER, table) if store.exists(SILVER, table) else None
        stamped[name] = store.publish(SILVER, table, audit.stamp_load(before, snapshot, keys, fields, load), unique_key=keys)
    return audit.stamped_entities(stamped)


def correct_catalog(store: TableStore, stored: DataFrame, sent_again: DataFrame) -> DataFrame:
    """Correct the stored catalog in place from items that were sent again, and publish it.

    Of several corrections of a content id the last one landed counts. It
    replaces every described value, also with NULL. No item is added or removed.
    """
    latest = first_per_key(sent_again, ["source_content_id"], "raw_catalog_id", descending=True)
    described = [c for c in audit.CONTENT_FIELDS if c != "source_content_id"]
    return store.publish(SILVER, "content", update_from(stored, latest, ["source_content_id"], described, matched_col="corrected")
                         .select("raw_catalog_id", *audit.CONTENT_FIELDS, "corrected"), unique_key=["raw_catalog_id"])


def append_history(store: TableStore, table: str, history: DataFrame) -> DataFrame:
    """Append change rows to the history of ``table`` and return the whole history."""
    store.append("audit", f"{table}_history", history)
    return store.read("audit", f"{table}_history")


def derived_once(s: Silver) -> Silver:
    """``s`` with the tables that most jobs read stored, each derived from the stored ones before it."""
    done = {}
    for table in ("users", "content", "ads", "sessions", "impression_sessions"):
        done[table] = staged(getattr(s.with_tables(**done), table), table)
    return s.with_tables(**done)


def apply_snapshot_changes(spark: SparkSession, store: TableStore, before: Silver, after: Silver,
                           first_load, changed_at, batch_id: str) -> DataFrame:
    """Apply a newer load: merge, stamp, check, write the snapshot, append history, refresh.

    History rows are written under their ``batch_id`` partition, so a retry of
    the same batch replaces them. Returns the batch's operation log.
    """
    after = derived_once(after)
    old_dim = (store.read(GOLD, "dim_users") if store.exists(GOLD, "dim_users")
               else gold.dim_users(before))
    merge_user_dimension(store, old_dim, audit.latest_dim_users(after), first_load, changed_at)
    stamped = audit.stamp_updated_rows(audit.user_snapshot(before), audit.user_snapshot(after),
                                       first_load, changed_at)
    store.publish(SILVER, "users_snapshot", stamped, unique_key=["email"])
    store.publish("audit", "constraint_checks", audit.check_constraints(after))
    histories = {
        "users": audit.change_history_users(before, after, changed_at),
        "subscriptions": audit.change_history_subscriptions(before, after, changed_at),
        "content": audit.change_history_content(before, after, changed_at),
    }
    for table, h in histories.items():
        store.replace_part("audit", f"{table}_history", h, "batch_id", batch_id)
    stored = {t: store.read_parts("audit", f"{t}_history").where(F.col("batch_id") == batch_id) for t in histories}
    builders = [("monthly_user_activity", marts.monthly_user_activity(after, keep_exact=True)),
                ("genre_popularity", marts.genre_popularity(after, keep_exact=True)),
                ("ad_metrics", marts.ad_metrics(after)),
                ("daily_metrics", marts.daily_metrics(after, keep_exact=True))]
    for (name, key), (_, df) in zip(MART_ORDER, builders):
        store.publish(MARTS, name, df, unique_key=key)
    return audit.operation_log(stored)
