"""Scalar column functions on awkward inputs."""

import datetime as dt

from pyspark.sql import functions as F

from lapsewise.functions import (
    canonical_channel,
    parse_day,
    parse_decimal_text,
    parse_integer_text,
    parse_key_text,
    utc_day,
)


def test_day_parsing_accepts_two_layouts_and_real_days_only(spark):
    texts = ["2023-02-28", " 2024-02-29 ", "30/04/2023", "31/04/2023", "2023-02-30",
             "0000-00-00", "0000-01-01", "2023-1-5", "N/A", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day("t")).collect()]
    assert got == [dt.date(2023, 2, 28), dt.date(2024, 2, 29), dt.date(2023, 4, 30),
                   None, None, None, None, None, None, None, None]


def test_common_day_layout_needs_no_pattern_parser(spark):
    texts = ["0001-01-01", "9999-12-31", "2023-13-01", "2023-02-29", "2023-01-5T", "+2023-01-1", "1582-10-10"]
    days = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_day("t"))
    assert [r[0] for r in days.collect()] == [
        dt.date(1, 1, 1), dt.date(9999, 12, 31), None, None, None, None, dt.date(1582, 10, 10)]
    assert "yyyy-MM-dd" not in days._jdf.queryExecution().optimizedPlan().toString()


def test_number_and_key_text(spark):
    rows = [("1984.0", "12,5", " 00042 ", "7.0"), ("-3", "NaN", "cust#1", ""),
            ("1.5", "-0.25", "", None)]
    df = spark.createDataFrame(rows, "i string, d string, k string, c string")
    got = [tuple(r) for r in df.select(parse_integer_text("i"), parse_decimal_text("d"),
                                       parse_key_text("k"), canonical_channel("c")).collect()]
    assert got == [(1984, 12.5, 42, "7"), (-3, None, None, None), (None, -0.25, None, None)]


def test_utc_day_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1704151800,)], "s long").select(
            F.timestamp_seconds("s").alias("ts"))  # 2024-01-01 23:30 UTC
        assert df.select(utc_day("ts")).collect()[0][0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
