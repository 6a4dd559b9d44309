"""Audit steps and reports on a few rows made up for the test, with the results written out."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from reelhouse.plans import audit, reports

FIRST, SECOND = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2, 3, 4, 5, 678901)
FIELDS = ["email", "full_name", "registration_ts"]
USERS = "email string, full_name string, registration_ts timestamp"


@pytest.fixture(scope="module")
def snapshots(spark):
    before = [("a@x", "Ana", FIRST), ("b@x", "Bo", SECOND), ("c@x", "Cy", None), ("d@x", None, None)]
    after = [("a@x", "Anna", SECOND), ("b@x", "Bo", SECOND), ("d@x", None, None), ("e@x", "Eve", None)]
    return spark.createDataFrame(before, USERS), spark.createDataFrame(after, USERS)


def test_user_changes(snapshots):
    history = audit.change_history(*snapshots, ["email"], FIELDS, SECOND)
    rows = {r["email"]: r for r in history.collect()}
    assert {k: r["operation_type"] for k, r in rows.items()} == {"a@x": "UPDATE", "c@x": "DELETE", "e@x": "INSERT"}
    assert "03:04:05.678901" in json.loads(rows["a@x"]["new_data"])["registration_ts"]
    latest = [(r["email"], r["affected_user"]) for r in audit.recent_user_changes(history, 2).collect()]
    assert latest == [("a@x", "Anna (antes: Ana)"), ("c@x", "Cy")]


def test_stamps_of_changed_rows(snapshots):
    stamped = audit.stamp_updated_rows(*snapshots, FIRST, SECOND, ["email"], FIELDS)
    assert {r["email"]: (r["created_at"], r["updated_at"]) for r in stamped.collect()} == {
        "a@x": (FIRST, SECOND), "b@x": (FIRST, FIRST), "d@x": (FIRST, FIRST), "e@x": (SECOND, SECOND)}


def test_subscription_changes_of_the_last_day(spark):
    fields, schema = ["source_subscription_id", "email", "payment_status"], "source_subscription_id string, email string, payment_status string"
    before = spark.createDataFrame([("s1", "a@x", "active"), ("s2", "a@x", "active")], schema)
    after = spark.createDataFrame([("s1", "a@x", "cancelled"), ("s3", "b@x", "active")], schema)
    history = audit.change_history(before, after, fields[:2], fields, FIRST)
    assert audit.subscription_changes(history, SECOND).count() == 0  # older than a day
    changes = audit.subscription_changes(history, FIRST + dt.timedelta(hours=24)).collect()
    assert {(r["source_subscription_id"], r["old_status"], r["new_status"]) for r in changes} == {
        ("s1", "active", "cancelled"), ("s2", "active", None), ("s3", None, "active")}


def test_click_rate_by_genre(spark):
    facts = spark.createDataFrame(
        [("ad1", "A", Decimal(15), 1, 200, 1), ("ad1", "A", Decimal(30), 1, 100, 1), ("ad1", "A", Decimal(15), 2, 3, 1),
         ("ad2", "B", Decimal(15), 3, 8, 0), ("ad2", "B", Decimal(15), None, 9, 9)],
        "source_ad_id string, advertiser string, ad_duration_seconds decimal(10,2), raw_catalog_id long, total_impressions long, total_clicks long")
    content = spark.createDataFrame([(1, "Drama"), (2, "Drama"), (3, None)], "raw_catalog_id long, primary_genre string")
    assert {tuple(r) for r in reports.ctr_by_genre(facts, content).collect()} == {
        ("Drama", 303, 3, Decimal("0.99"), 2), (None, 8, 0, Decimal("0.00"), 1)}
