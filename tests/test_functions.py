"""Column helpers: lenient numbers, strict times, keys, payload text and geometry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardsentry.config import MAX_DISTANCE_KM
from cardsentry.functions import geo, keys, numbers, text, times


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_truncated_integer(spark):
    vals = ["1000.99", "1.2345E+04", "abc", "12O0", "", None, "-3.7", "00501", "1e30", "+5"]
    got = _one(spark, numbers.truncated_integer(F.col("s")), [(v,) for v in vals], "s string")
    assert got == [1000, 12345, None, None, None, None, -3, 501, None, 5]


def test_lenient_double_and_malformed(spark):
    vals = ["512.0", "nan", "NaN", " ", "", None, "abc", "1.5e3"]
    rows = spark.createDataFrame([(v,) for v in vals], "s string").select(
        numbers.lenient_double(F.col("s")).alias("d"), numbers.malformed_number(F.col("s")).alias("m")
    ).collect()
    assert [r.d for r in rows] == [512.0, None, None, None, None, None, None, 1500.0]
    assert [r.m for r in rows] == [False, False, False, False, False, False, True, False]


def test_transaction_time_is_strict(spark):
    vals = ["21-01-2024 09:30:00", "31-02-2024 00:00:00", "2024-01-21 09:30:00", "1-01-2024 00:00:00",
            "21-01-2024 09:30:00 ", None]
    got = _one(spark, times.parse_transaction_time(F.col("s")), [(v,) for v in vals], "s string")
    assert got == [dt.datetime(2024, 1, 21, 9, 30), None, None, None, None, None]


def test_profile_time_layouts_agree(spark):
    vals = ["2024-01-01T00:00:00.000Z", "2024-01-01 00:00:00", "2024-01-01T00:00:00.999Z", "01-01-2024 00:00:00", ""]
    got = _one(spark, times.parse_profile_time(F.col("s")), [(v,) for v in vals], "s string")
    t0 = dt.datetime(2024, 1, 1)
    assert got == [t0, t0, t0, None, None]


def test_card_key_removes_one_trailing_zero(spark):
    vals = ["4000123412341234", "4000123412341234.0", "5.0.0", None, "12.00"]
    got = _one(spark, keys.normalize_card_key(F.col("s")), [(v,) for v in vals], "s string")
    assert got == ["4000123412341234", "4000123412341234", "5.0", None, "12.00"]


def test_ledger_key_keeps_four_parts(spark):
    df = spark.createDataFrame(
        [("4000", 7, dt.datetime(2024, 1, 2, 3, 4, 5), 11), (None, None, dt.datetime(2024, 1, 2), 12)],
        "c string, m long, t timestamp, x long",
    )
    got = [r[0] for r in df.select(keys.ledger_row_key(F.col("c"), F.col("m"), F.col("t"), F.col("x"))).collect()]
    assert got == ["4000.7.2024-01-02 03:04:05.11", "..2024-01-02 00:00:00.12"]


def test_payload_cleaning(spark):
    # Payloads below are made up for the test.
    vals = [b'{"a":"1"}', b'log \\"x\\" {\\"a\\":\\"1\\"} end', b'{"a":\n"1"}', b"\xff\xfe{}", None, b"no json",
            b'{"a":1}{"b":2}']
    got = _one(spark, text.clean_payload(F.col("v")), [(v,) for v in vals], "v binary")
    assert got == ['{"a":"1"}', '{"a":"1"}', "", None, None, "", '{"a":1}{"b":2}']


def test_great_circle_known_distances(spark):
    df = spark.createDataFrame(
        [(40.0, -74.0, 41.0, -74.0), (40.0, -74.0, 34.0, -118.0), (40.0, -74.0, 40.0, -74.0),
         (40.0, -74.0, None, -74.0), (90.0, 0.0, -90.0, 0.0)],
        "a double, b double, c double, d double",
    )
    got = [r[0] for r in df.select(geo.great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert round(got[0], 3) == 111.190
    assert round(got[1], 3) == 3923.418
    assert round(got[2], 3) == 0.0
    assert got[3] is None
    assert abs(got[4] - MAX_DISTANCE_KM) < 1e-6


def test_speed_edges(spark):
    df = spark.createDataFrame([(900.0, 1.0), (100.0, 0.0), (None, 2.0), (100.0, None)], "km double, h double")
    got = [r[0] for r in df.select(geo.travel_speed(F.col("km"), F.col("h"))).collect()]
    assert got == [900.0, -1.0, None, -1.0]
