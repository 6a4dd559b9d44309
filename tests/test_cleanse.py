"""Cleansing rules and timestamp reading on hand-written values, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelhouse.functions import cleanse
from reelhouse.functions.parse import read_date, read_timestamp, read_wallclock, seconds_between, written_clock


def _apply(spark, values, rule):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    value, status = rule("x")
    return [(r[0], r[1]) for r in df.select(value, status).collect()]


def test_durations(spark):
    cases = {
        "120 min": (Decimal("120.00"), "ok"), "3:45": (Decimal("3.75"), "ok"),
        "1:45:00": (Decimal("105.00"), "ok"), "90": (Decimal("90.00"), "ok"),
        "3.5": (Decimal("3.50"), "ok"), "1h 30min": (Decimal("130.00"), "ok"),
        " 95 MIN ": (Decimal("95.00"), "ok"), "min": (None, "invalid"),
        "2h": (Decimal("0.00"), "invalid"), "1:": (Decimal("0.00"), "invalid"),
        "1:2:3:4": (Decimal("0.00"), "invalid"), "1.2.3": (Decimal("0.00"), "invalid"),
        "": (Decimal("0.00"), "blank"), "   ": (Decimal("0.00"), "blank"), None: (Decimal("0.00"), "blank"),
        "1.2.3 min": (Decimal("0.00"), "invalid"), "0:0:10": (Decimal("0.17"), "ok"),
    }
    got = _apply(spark, list(cases), cleanse.duration_minutes)
    assert got == list(cases.values())


def test_percentages(spark):
    cases = {
        "37.5%": (Decimal("37.50"), "ok"), "0.85": (Decimal("85.00"), "ok"), "1%": (Decimal("100.00"), "ok"),
        "0.5%": (Decimal("50.00"), "ok"), "150": (Decimal("150.00"), "ok"), "-5": (Decimal("-5.00"), "ok"),
        " 90 % ": (Decimal("90.00"), "ok"), "%": (Decimal("0.00"), "invalid"),
        "85,5": (Decimal("0.00"), "invalid"), "n/a": (Decimal("0.00"), "invalid"),
        "1000": (Decimal("1000.00"), "ok"), None: (Decimal("0.00"), "blank"), "": (Decimal("0.00"), "blank"),
        "0": (Decimal("0.00"), "ok"), "1.": (Decimal("0.00"), "invalid"), "0.125": (Decimal("12.50"), "ok"),
    }
    assert _apply(spark, list(cases), cleanse.watched_percentage) == list(cases.values())


def test_flags(spark):
    cases = {
        "true": (True, "ok"), "TRUE": (True, "ok"), " y ": (True, "ok"), "1": (True, "ok"), "t": (True, "ok"),
        "yes": (True, "ok"), "false": (False, "ok"), "0": (False, "ok"), "no": (False, "ok"),
        "off": (False, "invalid"), "sí": (False, "invalid"), "on": (False, "invalid"),
        None: (False, "blank"), "": (False, "blank"), "y es": (False, "invalid"),
    }
    assert _apply(spark, list(cases), cleanse.click_flag) == list(cases.values())


def test_amounts(spark):
    cases = {
        "$14.99": (Decimal("14.99"), "ok"), "14.99": (Decimal("14.99"), "ok"),
        "$1,214.99": (Decimal("1214.99"), "ok"), "4,99": (Decimal("499.00"), "ok"),
        "-$4.99": (Decimal("4.99"), "ok"), "€ 4.99": (Decimal("4.99"), "ok"),
        "free": (Decimal("0.00"), "invalid"), "1.2.3": (Decimal("0.00"), "invalid"),
        None: (Decimal("0.00"), "blank"), " ": (Decimal("0.00"), "blank"), "0.005": (Decimal("0.01"), "ok"),
    }
    assert _apply(spark, list(cases), cleanse.payment_amount) == list(cases.values())


def test_timestamps(spark):
    utc = dt.timezone.utc
    cases = {
        "2024-06-28 20:27:12": dt.datetime(2024, 6, 28, 20, 27, 12),
        " 2024-06-28T20:27:12Z ": dt.datetime(2024, 6, 28, 20, 27, 12),
        "2024-06-28 20:27:12+01:00": dt.datetime(2024, 6, 28, 19, 27, 12),
        "2024-06-28T20:27:12-03:30": dt.datetime(2024, 6, 28, 23, 57, 12),
        "2024-06-28 20:27:12.640066": dt.datetime(2024, 6, 28, 20, 27, 12, 640066),
        "2024-04-21": dt.datetime(2024, 4, 21), "2024-04-21Z": dt.datetime(2024, 4, 21),
        "2024-02-30": None, "2024": None, "2024-06": None, "2024-06-28 25:00:00": None,
        "2024-06-28 20:27": None, "junk": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "x string")
    got = [r[0] for r in df.select(read_timestamp("x")).collect()]
    assert got == list(cases.values())


def test_wallclock_duration_ignores_offsets(spark):
    df = spark.createDataFrame([("2025-02-02 14:22:48-05:00", "2025-02-02 19:27:03Z"),
                                ("2025-01-01 10:00:00", "2025-01-01 09:59:59.995"),
                                ("2025-01-01 10:00:00", None)], "a string, b string")
    got = [r[0] for r in df.select(seconds_between(read_wallclock("a"), read_wallclock("b"))).collect()]
    assert got == [Decimal("18255.00"), Decimal("-0.01"), None]


def test_written_clock_is_the_wallclock(spark):
    texts = ["2025-02-02 14:22:48-05:00", "2025-02-02T19:27:03Z", " 2025-01-01 09:59:59.995 ", "2025-01-01", "2025-01-01Z",
             "2025-01-01 10:00:00+99:00", "2025-02-30", "junk", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    for row in df.select(written_clock("x", read_timestamp("x")), read_wallclock("x").cast("timestamp")).collect():
        assert row[0] == row[1]


def test_dates(spark):
    df = spark.createDataFrame([("2025-03-01",), (" 2025/03/01 ",), ("2025-02-30",), ("pendiente",), ("",),
                                (None,), ("2025-03/01",)], "x string")
    got = [r[0] for r in df.select(read_date("x")).collect()]
    d = dt.date(2025, 3, 1)
    assert got == [d, d, None, None, None, None, None]


def test_numbers_too_long_to_store_are_invalid(spark):
    long = "12345678901234567890"
    row = spark.range(1).select(F.lit(long).alias("t"))
    for rule in (cleanse.duration_minutes, cleanse.watched_percentage, cleanse.payment_amount):
        value, status = rule("t")
        assert tuple(row.select(value.cast("int"), status).first()) == (0, "invalid")
    assert row.select(cleanse.share_out_of_range("t")).first()[0]
