"""Load checks and user history on a few rows made up for the test, with the results written out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.components import components
from reelhouse.operators.keys import carry_ids
from reelhouse.plans import history, identities, pipeline, resent, usage
from reelhouse.plans.silver import Silver
from reelhouse.sources.store import TableStore
from tests.conftest import data_dir

DAY = [dt.datetime(2025, 3, d) for d in range(1, 29)]


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_versions_have_no_gaps_and_values_can_return(spark):
    records = spark.createDataFrame(
        [("a", DAY[0], 1, "free"), ("a", DAY[1], 2, "free"), ("a", DAY[2], 3, "paid"), ("a", DAY[2], 4, "paid"), ("a", DAY[3], 6, "free"), ("a", DAY[3], 5, "lost"),
         ("b", DAY[5], 7, None), ("b", DAY[6], 8, None)], "key string, at timestamp, id long, plan string")
    assert rows(history.versions(records, "key", "at", "id", ["plan"])) == {
        ("a", 1, "free", DAY[0], DAY[2], False), ("a", 2, "paid", DAY[2], DAY[3], False), ("a", 3, "free", DAY[3], None, True), ("b", 1, None, DAY[5], None, True)}


def test_each_event_takes_one_version(spark):
    versions = spark.createDataFrame([("a", 1, "free", DAY[1], DAY[3]), ("a", 2, "paid", DAY[3], None)],
                                     "key string, version int, plan string, valid_from timestamp, valid_to timestamp")
    events = spark.createDataFrame([("a", DAY[d]) for d in (0, 1, 2, 3, 9)], "key string, at timestamp")
    assert rows(history.as_of(events, versions, "key", "at", ["plan"])) == {
        ("a", DAY[0], "free"), ("a", DAY[1], "free"), ("a", DAY[2], "free"), ("a", DAY[3], "paid"), ("a", DAY[9], "paid")}


def test_components_of_long_chains(spark):
    chain = [(i * 37 % 500, (i + 1) * 37 % 500) for i in range(499)]  # one path through all of 0..499, in mixed order
    edges = spark.createDataFrame([*chain, (900, 901), (903, 901), (950, 950)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(edges).collect()}
    assert found == {i: 0 for i in range(500)} | {900: 900, 901: 900, 903: 900, 950: 950}


def test_identities_linked_by_chains(spark):
    registrations = spark.createDataFrame(
        [(" B@x", "u1"), ("b@X", "u2"), ("a@x", "u2"), ("c@x", "c@x"), ("", "u9"), (None, "u1"), ("d@x", " "), ("d@x", None)], "email string, user_id string")
    assert rows(identities.resolve_user_identities(registrations)) == {
        ("email", "a@x", "a@x", 2, 2), ("email", "b@x", "a@x", 2, 2), ("user_id", "u1", "a@x", 2, 2), ("user_id", "u2", "a@x", 2, 2),
        ("email", "c@x", "c@x", 1, 1), ("user_id", "c@x", "c@x", 1, 1)}


class Tables:
    def __init__(self, spark, **tables):
        self.spark = spark
        self.__dict__.update(tables)


def test_peak_of_simultaneous_playbacks(spark):
    at = lambda day, hour, minute=0: dt.datetime(2025, 3, day, hour, minute)
    sessions = [(1, at(1, 10), at(1, 11)), (1, at(1, 10), at(1, 11)), (2, at(1, 11), at(1, 12)),  # one ends as the next starts
                (3, at(1, 23), at(2, 0)), (4, at(3, 22), at(5, 1)), (5, at(4, 9), at(4, 10)), (6, at(4, 9, 30), at(4, 11)), (7, at(6, 5), None), (8, at(6, 5), at(6, 5))]
    found = usage.peak_concurrent_sessions(Tables(spark, sessions=spark.createDataFrame(sessions, "raw_log_id long, start_ts timestamp, end_ts timestamp")))
    day = lambda d: dt.date(2025, 3, d)
    assert rows(found) == {(day(1), 1, at(1, 10)), (day(3), 1, at(3, 22)), (day(4), 3, at(4, 9, 30)), (day(5), 1, at(5, 0))}


def test_sittings_end_with_a_long_break(spark):
    at = lambda day, hour, minute=0, second=0: dt.datetime(2025, 3, day, hour, minute, second)
    sessions = [("a", "t1", at(1, 20), at(1, 22)), ("a", "t1", at(1, 20), at(1, 22)), ("a", "t2", at(1, 20, 30), at(1, 21)),  # inside the first one
                ("a", "t1", at(1, 22, 30), at(2, 0, 10)), ("a", "t3", at(2, 0, 5), at(2, 0, 20)),  # after exactly half an hour; past midnight
                ("a", "t3", at(2, 0, 50, 1), at(2, 1)), ("b", "t1", at(2, 0, 30), at(4, 0)), ("b", "t1", at(4, 0, 30), at(4, 0, 31)),
                ("c", "t1", at(1, 5), None), ("c", "t1", at(1, 5), at(1, 5)), ("c", "t1", at(1, 5), at(1, 4))]
    found = usage.viewing_sittings(Tables(spark, sessions=spark.createDataFrame(sessions, "email string, source_content_id string, start_ts timestamp, end_ts timestamp")))
    assert rows(found) == {
        ("a", at(1, 20), at(2, 0, 20), 3, Decimal("230.00")), ("a", at(2, 0, 50, 1), at(2, 1), 1, Decimal("9.98")),
        ("b", at(2, 0, 30), at(4, 0, 31), 1, Decimal("2851.00"))}


def test_revenue_of_what_runs_at_the_months_end(spark):
    day = lambda month, d: dt.date(2025, month, d)
    records = [("s1", 1, "free", day(1, 5), None, "EUR", "late", Decimal(1)), ("s1", 2, "paid", day(1, 31), day(3, 31), "EUR", "ok", Decimal("9.50")),
               ("s1", 2, "paid", day(1, 31), day(3, 31), "EUR", "ok", Decimal("9.50")),  # one record that pairs with two users
               ("s2", 3, "paid", dt.date(2020, 2, 1), day(2, 1), "EUR", "ok", Decimal(5)), ("s3", 4, "paid", day(2, 1), day(2, 28), "EUR", "ok", Decimal(7)),
               ("s4", 5, "paid", day(3, 2), None, None, "ok", None), ("s5", 6, "paid", day(3, 2), None, "", "ok", Decimal(3)), ("s6", 7, "paid", day(3, 2), day(3, 1), "", "ok", Decimal(3))]
    table = spark.createDataFrame(records, "source_subscription_id string, raw_subscription_id long, plan_name string, start_date date, end_date date, "
                                           "currency string, payment_status string, payment_amount decimal(10,2)")
    assert rows(usage.recurring_revenue(Tables(spark, subscriptions=table), day(1, 1), day(3, 31))) == {
        (day(1, 1), "paid", "EUR", "ok", 2, Decimal("14.50")), (day(2, 1), "paid", "EUR", "ok", 1, Decimal("9.50")),
        (day(3, 1), "paid", None, "ok", 1, None), (day(3, 1), "paid", "", "ok", 1, Decimal("3.00"))}


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_events_sent_again_are_found_and_left_out(spark, store):
    logs = spark.createDataFrame(
        [(3, "u", None, DAY[0]), (1, "u", None, DAY[2]), (2, "u", "", DAY[0]), (4, "U", None, DAY[0]), (5, "u", None, DAY[1]), (6, None, "u", DAY[1]), (7, "u ", None, DAY[1])],
        "raw_log_id long, user_id string, content_id string, fecha_ingesta timestamp")
    found = resent.find_resent_records({"raw_streaming_logs": logs}, store, "clean")
    assert rows(found) == {("raw_streaming_logs", 3, 1), ("raw_streaming_logs", 5, 1)}
    kept = store.read("clean", "raw_streaming_logs")
    assert kept.columns == logs.columns and rows(kept) == {r for r in rows(logs) if r[0] not in (3, 5)}
    assert resent.find_resent_records({"raw_streaming_logs": kept}, store, "clean again").count() == 0


def test_catalog_corrections_apply_once(spark, store):
    fields = "raw_catalog_id long, source_content_id string, title string, content_type string, release_year int, duration_minutes decimal(10,2), description string"
    item = lambda i, source, title, year=None: (i, source, title, "video", year, None, None)
    stored = spark.createDataFrame([item(1, "c1", "Old", 1999), item(2, "c1", "Twin"), item(3, "C1", "Other case"), item(4, "c4", "Same")], fields)
    sent_again = spark.createDataFrame([item(9, "c1", "New"), item(8, "c1", "Not the last"), item(10, "c4", "Same"), item(11, "c5", "Unknown")], fields)
    want = {(*item(1, "c1", "New"), True), (*item(2, "c1", "New"), True), (*item(3, "C1", "Other case"), False), (*item(4, "c4", "Same"), True)}
    corrected = pipeline.correct_catalog(store, stored, sent_again)
    assert rows(corrected) == want
    assert rows(pipeline.correct_catalog(store, corrected, sent_again)) == want == rows(store.read("silver", "content"))


def test_stamps_are_carried_from_load_to_load(spark, store):
    plans = lambda *names: {"subscription_plans": spark.createDataFrame([(n,) for n in names], "plan_name string")}
    lists = lambda *found: {"playlists": spark.createDataFrame(found, "playlist_id long, changed_at timestamp")}
    pipeline.stamp_entities(store, plans("free") | lists((1, None), (2, DAY[0]), (3, None)), DAY[1])
    later = plans("free", "paid") | lists((1, None), (2, DAY[2]), (3, DAY[2]), (4, None))
    want = {("subscription_plans", "free", None, DAY[1], DAY[1]), ("subscription_plans", "paid", None, DAY[3], DAY[3]),
            ("playlists", "1", None, DAY[1], DAY[1]), ("playlists", "2", None, DAY[1], DAY[3]), ("playlists", "3", None, DAY[1], DAY[3]), ("playlists", "4", None, DAY[3], DAY[3])}
    assert rows(pipeline.stamp_entities(store, later, DAY[3])) == want
    assert rows(pipeline.stamp_entities(store, later, DAY[9])) == want  # the same load again


def test_history_of_a_batch_is_replaced_also_by_nothing(spark, store):
    history = spark.createDataFrame([("a@x", "INSERT")], "email string, operation_type string")
    store.replace_part("audit", "users_history", history.limit(0), "batch_id", "b0:00")
    assert rows(store.read_parts("audit", "users_history")) == set()
    for batch in ("b1", "b2"):
        store.replace_part("audit", "users_history", history, "batch_id", batch)
    store.replace_part("audit", "users_history", history.limit(0), "batch_id", "b1")
    assert rows(store.read_parts("audit", "users_history")) == {("a@x", "INSERT", "b2")}


def test_ids_follow_events_that_are_paired_later(spark):
    known = spark.createDataFrame([("e1|none", 1), ("e2|s1", 2), ("e3|none", 3)], "key string, id long")
    current = spark.createDataFrame([("e1|s7",), ("e1|s8",), ("e2|s1",), ("e4|none",)], "key string")
    assert rows(carry_ids(known, current, "key", "id", F.substring("key", 1, 2))) == {("e1|s7", 1), ("e2|s1", 2), ("e3|none", 3)}


def test_a_load_derives_events_from_stored_tables(spark, store, monkeypatch):
    sources, publish = {}, store.publish

    def noted(layer, name, df, **options):
        sources[name] = " ".join(df.inputFiles())
        return publish(layer, name, df, **options)
    monkeypatch.setattr(store, "publish", noted)
    pipeline.land_raw_feeds(spark, data_dir("sf0.001"), store)
    pipeline.load_silver_layer(spark, store)
    assert "bronze" not in sources["streaming_sessions"] + sources["ad_impressions"]


def test_a_load_types_playbacks_once(spark, store, monkeypatch):
    typed, pair = [], Silver._paired_logs
    monkeypatch.setattr(Silver, "_paired_logs", lambda self, *logs: typed.append(1) or pair(self, *logs))
    pipeline.land_raw_feeds(spark, data_dir("sf0.001"), store)
    pipeline.load_silver_layer(spark, store)
    assert len(typed) == 1


def test_large_shuffles_are_cut_small_whatever_the_session_asks_for(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        counted = spark.range(6_000_000).groupBy("id").count()
        assert counted.select(F.spark_partition_id().alias("task")).distinct().count() > 2
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
