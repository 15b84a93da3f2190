"""Scalar expressions: names, days, keys and parts, whatever the input type or time zone."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starwright.functions import date_key, date_parts, full_name, hours_between, rental_day


def test_full_name_is_null_when_a_part_is_null(spark):
    # Made-up names, kept exactly as stored (blanks and case included).
    df = spark.createDataFrame([(" Ann", "LEE "), (None, "Lee"), ("Ann", None)], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == [" Ann LEE ", None, None]


def test_rental_day_from_text_date_and_timestamp(spark):
    df = spark.createDataFrame([("2024-02-29 23:59:59", dt.date(2024, 2, 29), dt.datetime(2024, 2, 29, 0, 0))],
                               "s string, d date, t timestamp_ntz")
    row = df.select(rental_day("s"), rental_day("d"), rental_day("t")).first()
    assert tuple(row) == (dt.date(2024, 2, 29),) * 3
    other = spark.createDataFrame([("29/02/2024 23:10",)], "s string")
    assert other.select(rental_day("s", "dd/MM/yyyy HH:mm")).first()[0] == dt.date(2024, 2, 29)


def test_text_that_is_no_timestamp_fails(spark):
    if spark.conf.get("spark.sql.ansi.enabled") != "true":
        pytest.skip("the session does not run in ANSI mode")
    df = spark.createDataFrame([("not a time",)], "s string")
    with pytest.raises(PySparkException):
        df.select(rental_day("s")).collect()


def test_date_key_and_parts(spark):
    df = spark.createDataFrame([(dt.date(2011, 12, 30),), (dt.date(2024, 10, 1),)], "d date")
    parts = date_parts("d")
    got = [tuple(r) for r in df.select(date_key("d"), parts["quarter"], parts["year"], parts["month"],
                                       parts["day"]).collect()]
    assert got == [(20111230, 4, 2011, 12, 30), (20241001, 4, 2024, 10, 1)]


def test_keys_do_not_move_with_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
        df = spark.createDataFrame([(dt.datetime(2011, 12, 30, 12, 0),)], "t timestamp_ntz")
        assert df.select(date_key(rental_day("t"))).first()[0] == 20111230
        later = df.select(F.col("t"), (F.col("t") + F.expr("INTERVAL 36 HOURS")).alias("u"))
        assert later.select(hours_between("u", "t")).first()[0] == 36.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_wall_clock_arithmetic_in_a_zone_that_skipped_a_day(spark):
    from starwright.functions.expressions import instant_wall_clock, wall_clock_instant

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
        df = spark.createDataFrame([(dt.datetime(2011, 12, 30, 12, 0, 0, 250),)], "t timestamp_ntz")
        row = df.select((F.col("t") + F.make_dt_interval(F.lit(2))).alias("due"),
                        instant_wall_clock(wall_clock_instant("t")).alias("back")).first()
        assert row["due"] == dt.datetime(2012, 1, 1, 12, 0, 0, 250)
        assert row["back"] == dt.datetime(2011, 12, 30, 12, 0, 0, 250)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_hour_start_ignores_the_session_time_zone(spark):
    from starwright.functions.expressions import hour_start

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Pacific/Apia", "Asia/Kathmandu"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 15),), (dt.datetime(2011, 12, 30, 9, 59),)],
                                       "t timestamp_ntz")
            got = [r[0] for r in df.select(hour_start("t")).collect()]
            assert got == [dt.datetime(2024, 3, 10, 2, 0), dt.datetime(2011, 12, 30, 9, 0)], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
