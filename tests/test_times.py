import datetime as dt

from pyspark.sql import functions as F

from strata.functions.measures import int32_sum
from strata.functions.times import epoch_ms_to_timestamp, utc_date_from_ms, utc_hour_from_ms

import pytest


CASES = [
    (1700000000999, dt.datetime(2023, 11, 14, 22, 13, 20)),
    (0, dt.datetime(1970, 1, 1)),
    (-1500, dt.datetime(1969, 12, 31, 23, 59, 59)),
    (None, None),
    (9223372036854775807, None),
    (-9223372036854775808, None),
    (1772327254414000, None),  # a microsecond value sent by mistake
]


def test_epoch_ms_to_timestamp(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "ms bigint")
    got = [r[0] for r in df.select(epoch_ms_to_timestamp("ms")).collect()]
    assert got == [c[1] for c in CASES]


def test_range_limits_of_years_1_to_9999(spark):
    edges = [253402300799999, 253402300800000, -62135596800000, -62135596800001, -62135596801000]
    df = spark.createDataFrame([(e,) for e in edges], "ms bigint")
    got = [r[0] for r in df.select(F.unix_seconds(epoch_ms_to_timestamp("ms"))).collect()]
    assert got == [253402300799, None, -62135596800, -62135596800, None]


def test_independent_of_session_time_zone(spark):
    df = spark.createDataFrame([(1699165800000,), (-1500,)], "ms bigint")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(F.unix_seconds(epoch_ms_to_timestamp("ms")).alias("s"), utc_date_from_ms("ms").alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r["s"] for r in got] == [1699165800, -1]
    assert [r["d"] for r in got] == [dt.date(2023, 11, 5), dt.date(1969, 12, 31)]


def test_passenger_total_fails_on_overflow(spark):
    df = spark.createDataFrame([("a", 2**31 - 1), ("a", 1), ("b", None)], "k string, v int")
    with pytest.raises(Exception, match="32-bit"):
        df.groupBy("k").agg(int32_sum("v")).collect()
    ok = df.where("k = 'b'").groupBy("k").agg(int32_sum("v").alias("t")).first()
    assert ok["t"] is None


def test_utc_hour(spark):
    df = spark.createDataFrame([(1700000000999,), (-1500,), (None,), (1772327254414000,)], "ms bigint")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = [r[0] for r in df.select(utc_hour_from_ms("ms")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [22, 23, None, None]
