"""Audit and data quality: change history, stamps, operation log, constraint checks.

Row-level change capture is done with set-based snapshot diffs: given the Silver
state of an earlier and a later load, :func:`change_history` emits one row per
changed key with before and after JSON images. Only net changes are visible
this way (an update that changes nothing leaves no row), which is what a
history of loads needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import join_null_safe
from ..operators.keys import first_per_key
from ..operators.merge import image_diff, upsert
from . import config, gold
from .silver import Silver

USER_FIELDS = ["email", "source_user_id", "full_name", "country_name", "plan_name", "registration_ts"]
SUBSCRIPTION_FIELDS = ["source_subscription_id", "email", "plan_name", "start_date", "end_date",
                       "payment_status", "payment_amount", "currency"]
CONTENT_FIELDS = ["source_content_id", "title", "content_type", "release_year", "duration_minutes",
                  "description"]

#: Columns of a user dimension row that a newer load may overwrite.
DIM_USER_UPDATES = ["full_name", "country_name", "current_plan_name", "last_activity_date"]


# ------------------------------------------------------------------ snapshots
def user_snapshot(s: Silver) -> DataFrame:
    """Users as of a load: each e-mail with the values of its latest accepted record."""
    return s.latest_users()


def subscription_snapshot(s: Silver) -> DataFrame:
    """Subscriptions as of a load, paired with that load's users; latest row per (id, e-mail)."""
    latest = s.with_tables(users=s.latest_users())
    return first_per_key(latest.subscriptions, ["source_subscription_id", "email"],
                         "raw_subscription_id", descending=True)


def content_snapshot(s: Silver) -> DataFrame:
    """Catalog items as of a load: the latest accepted row per source content id."""
    return first_per_key(s.content, ["source_content_id"], "raw_catalog_id", descending=True)


# -------------------------------------------------------------------- history
def change_history(before: DataFrame, after: DataFrame, keys: list[str], fields: list[str],
                   changed_at: dt.datetime, changed_by: str = config.ETL_ACTOR) -> DataFrame:
    """INSERT / UPDATE / DELETE rows with JSON images between two snapshots."""
    return (image_diff(before, after, keys, fields)
            .withColumn("changed_by", F.lit(changed_by))
            .withColumn("changed_at", F.lit(changed_at).cast("timestamp")))


def change_history_users(before: Silver, after: Silver, changed_at: dt.datetime) -> DataFrame:
    return change_history(user_snapshot(before), user_snapshot(after), ["email"], USER_FIELDS, changed_at)


def change_history_subscriptions(before: Silver, after: Silver, changed_at: dt.datetime) -> DataFrame:
    return change_history(subscription_snapshot(before), subscription_snapshot(after),
                          ["source_subscription_id", "email"], SUBSCRIPTION_FIELDS, changed_at)


def change_history_content(before: Silver, after: Silver, changed_at: dt.datetime) -> DataFrame:
    return change_history(content_snapshot(before), content_snapshot(after),
                          ["source_content_id"], CONTENT_FIELDS, changed_at)


def stamp_updated_rows(before: DataFrame, after: DataFrame, first_load: dt.datetime,
                       second_load: dt.datetime, keys: list[str] | None = None,
                       fields: list[str] | None = None) -> DataFrame:
    """The later snapshot with ``created_at`` and ``updated_at`` stamps.

    ``created_at`` is the first load time for keys already known, else the
    second; ``updated_at`` is the second load time for inserted or changed
    rows, else the first.
    """
    keys = keys or ["email"]
    fields = fields or USER_FIELDS
    rest = [c for c in fields if c not in keys]
    b = before.select(*keys, F.struct(*rest).alias("_old"))
    j = after.select(*keys, *rest).join(b, keys, "left")
    known = F.col("_old").isNotNull()
    same = F.lit(True)
    for c in rest:
        same = same & F.col(c).eqNullSafe(F.col(f"_old.{c}"))
    first, second = F.lit(first_load).cast("timestamp"), F.lit(second_load).cast("timestamp")
    return j.select(*keys, *rest,
                    F.when(known, first).otherwise(second).alias("created_at"),
                    F.when(known & same, first).otherwise(second).alias("updated_at"))


#: Entities that keep their stamps from load to load: key, and the columns whose change counts.
STAMPED = {
    "subscriptions": (["source_subscription_id", "email"], SUBSCRIPTION_FIELDS),
    "content": (["source_content_id"], CONTENT_FIELDS),
    "subscription_plans": (["plan_name"], ["plan_name"]),
    "playlists": (["playlist_id"], ["playlist_id", "changed_at"]),
}


def stamp_load(stored: DataFrame | None, snapshot: DataFrame, keys: list[str], fields: list[str], load: dt.datetime) -> DataFrame:
    """``snapshot`` with the stamps it has after a load at time ``load``.

    ``stored`` is the stamped table of the load before, if any. A known entity
    keeps its ``created_at``, and without a change also its ``updated_at``, so
    the same load applied twice changes no stamp.
    """
    now = F.lit(load).cast("timestamp")
    if stored is None:
        return snapshot.withColumns({"created_at": now, "updated_at": now})
    rest = [c for c in fields if c not in keys]
    image = lambda: F.struct(F.lit(0), *rest)
    known = stored.select(*keys, image().alias("_old"), F.col("created_at").alias("_created"), F.col("updated_at").alias("_updated"))
    joined = join_null_safe(snapshot, known, keys, "left")
    same = F.col("_old").eqNullSafe(image())
    return joined.select(*snapshot.columns, F.coalesce("_created", now).alias("created_at"),
                         F.when(same, F.col("_updated")).otherwise(now).alias("updated_at"))


def entity_snapshots(s: Silver, playlists: DataFrame) -> dict[str, DataFrame]:
    """The entities of a load under the names of :data:`STAMPED`.

    A playlist's contents are its owner's; only the time of its last change counts.
    """
    return {"subscriptions": subscription_snapshot(s), "content": content_snapshot(s), "subscription_plans": s.plans,
            "playlists": playlists.withColumn("changed_at", F.col("updated_at")).drop("created_at", "updated_at")}


def stamped_entities(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, source_id, email, created_at, updated_at) over the stamped tables."""
    out = None
    for name, df in tables.items():
        key = STAMPED[name][0]
        email = F.col("email") if "email" in key else F.lit(None).cast("string")
        part = df.select(F.lit(name).alias("table_name"), F.col(key[0]).cast("string").alias("source_id"), email.alias("email"), "created_at", "updated_at")
        out = part if out is None else out.union(part)
    return out


def operation_log(histories: dict[str, DataFrame], schema_name: str = "silver",
                  user_db: str = config.ETL_ACTOR) -> DataFrame:
    """Affected rows per (table, operation) over the given change histories."""
    out = None
    for table, h in histories.items():
        part = h.select(F.lit(table).alias("table_name"), "operation_type", "changed_at")
        out = part if out is None else out.unionByName(part)
    return (out.groupBy("table_name", "operation_type")
            .agg(F.max("changed_at").alias("logged_at"), F.count("*").alias("affected_rows"))
            .select(F.lit(schema_name).alias("schema_name"), "table_name", "operation_type",
                    F.lit(user_db).alias("user_db"), "logged_at", "affected_rows",
                    F.format_string("%s %s rows on %s.%s", F.col("operation_type"),
                                    F.col("affected_rows"), F.lit(schema_name),
                                    F.col("table_name")).alias("description")))


def recent_user_changes(history: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest user changes with a readable label of the affected name."""
    new_name = F.get_json_object("new_data", "$.full_name")
    old_name = F.get_json_object("old_data", "$.full_name")
    label = (F.when(F.col("operation_type") == "UPDATE",
                    F.concat(new_name, F.lit(" (antes: "), old_name, F.lit(")")))
             .when(F.col("operation_type") == "INSERT", new_name)
             .otherwise(old_name))
    return (history.orderBy(F.col("changed_at").desc(), F.col("email").asc()).limit(n)
            .select("email", "operation_type", "changed_by", "changed_at", label.alias("affected_user")))


def subscription_changes(history: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Subscription changes since ``as_of - hours`` (no upper bound) with old and new status."""
    since = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(hours)} HOURS")
    return (history.where(F.col("changed_at") >= since)
            .select("source_subscription_id", "email", "operation_type",
                    F.get_json_object("old_data", "$.payment_status").alias("old_status"),
                    F.get_json_object("new_data", "$.payment_status").alias("new_status"),
                    "changed_by", "changed_at"))


# -------------------------------------------------------------- dimension merge
def upsert_dim_users(old_dim: DataFrame, new_dim: DataFrame, changed_col: str | None = None) -> DataFrame:
    """Merge a newer user dimension: insert new e-mails, overwrite only the listed columns."""
    return upsert(old_dim, new_dim.select(*old_dim.columns), ["email"], DIM_USER_UPDATES, changed_col)


def latest_dim_users(s: Silver) -> DataFrame:
    """The user dimension with each e-mail's attributes from its latest record."""
    return gold.dim_users(s, users=s.latest_users())


# ----------------------------------------------------------------- constraints
def check_constraints(s: Silver, start: dt.date = config.CALENDAR_START,
                      end: dt.date = config.CALENDAR_END) -> DataFrame:
    """One row per data-quality check with its violation count (every check always present)."""
    raw = s.raw
    reg = raw.registrations
    email_many_ids = (reg.where(F.col("email").isNotNull() & F.col("user_id").isNotNull())
                      .select(F.lower(F.trim("email")).alias("e"), "user_id").distinct()
                      .groupBy("e").count().where(F.col("count") >= 2))
    id_many_users = s.users.groupBy("source_user_id").count().where(F.col("count") >= 2)
    known_users = (s.users.select(F.col("source_user_id").alias("user_id")).distinct()
                   .withColumn("_known_user", F.lit(True)))
    known_items = (s.content.select(F.col("source_content_id").alias("content_id")).distinct()
                   .withColumn("_known_item", F.lit(True)))
    # One pass over the playback feed for both of its checks.
    log_checks = (raw.logs.select("user_id", "content_id")
                  .join(known_users, "user_id", "left").join(known_items, "content_id", "left")
                  .agg(F.count_if(F.col("user_id").isNotNull() & F.col("_known_user").isNull()).alias("u"),
                       F.count_if(F.col("content_id").isNotNull() & F.col("_known_item").isNull()).alias("c")))
    sub_unknown_user = (raw.subscriptions.where(F.col("user_id").isNotNull())
                        .join(known_users, "user_id", "left_anti"))
    outside = lambda c: (F.to_date(c) < F.lit(start)) | (F.to_date(c) > F.lit(end))
    session_outside = s.sessions.where(outside("start_ts"))
    # One pass over the impressions and their session counts: attributed rows
    # outside the calendar (one per session and ad variant), and raw impressions
    # attributed to two or more sessions.
    variants = s.ads.groupBy(F.col("source_ad_id").alias("ad_id")).agg(F.count("*").alias("_ads"))
    rows = F.greatest("sessions", F.lit(1)) * F.col("_ads")
    imp_checks = (s.impression_sessions.join(variants, "ad_id").groupBy("raw_impression_id")
                  .agg(F.sum(F.when(outside("impression_ts"), rows).otherwise(0)).alias("o"),
                       F.sum("sessions").alias("k"))
                  .agg(F.coalesce(F.sum("o"), F.lit(0)).alias("o"), F.count_if(F.col("k") >= 2).alias("m")))
    playlist_ids = raw.playlists.select("playlist_id").distinct().withColumn("_known_list", F.lit(True))
    item_checks = (raw.playlist_items.select("playlist_id", "content_id")
                   .join(playlist_ids, "playlist_id", "left").join(known_items, "content_id", "left")
                   .agg(F.count_if(F.col("_known_list").isNull()).alias("p"),
                        F.count_if(F.col("_known_item").isNull()).alias("i")))

    def count_of(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("violations")).select(F.lit(name).alias("check_name"), "violations")

    def pair(df: DataFrame, first: tuple[str, str], second: tuple[str, str]) -> DataFrame:
        return df.select(F.expr(f"stack(2, '{first[0]}', {first[1]}, '{second[0]}', {second[1]})"
                                " AS (check_name, violations)"))

    parts = [
        count_of("email_many_ids", email_many_ids), count_of("id_many_users", id_many_users),
        pair(log_checks, ("log_unknown_user", "u"), ("log_unknown_content", "c")),
        count_of("sub_unknown_user", sub_unknown_user),
        count_of("session_outside_calendar", session_outside),
        pair(imp_checks, ("impression_outside_calendar", "o"), ("impression_many_sessions", "m")),
        pair(item_checks, ("item_orphan_playlist", "p"), ("item_unknown_content", "i")),
        count_of("rejected_rows", s.rejects),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("check_name", F.col("violations").cast("long").alias("violations"))
