from datetime import date, datetime, timezone

import pytest

from cabmetrics.functions import (
    bucket_start,
    duration_minutes,
    hour_of_day,
    integer_id,
    payment_code_text,
    pickup_date,
    truncate_to_second,
    version_stamp,
    year_month,
)
from pyspark.sql import types as T


def _one(spark, sql_expr):
    return spark.sql(f"SELECT {sql_expr} AS v").first()["v"]


@pytest.mark.parametrize(
    "start,end,expected",
    [
        ("2013-01-01 08:00:00", "2013-01-01 08:15:30", 15.5),
        ("2013-01-02 00:00:00", "2013-01-02 00:01:40", 1.67),
        ("2013-01-03 12:00:00", "2013-01-03 11:59:10", -0.83),
        ("2013-01-03 12:00:00", "2013-01-03 12:00:00", 0.0),
        ("2013-01-03 12:00:00.900", "2013-01-03 12:00:01.100", 0.02),
    ],
)
def test_duration_on_whole_seconds(spark, start, end, expected):
    df = spark.sql(f"SELECT timestamp_ntz'{start}' AS p, timestamp_ntz'{end}' AS d")
    assert df.select(duration_minutes("p", "d")).first()[0] == expected


def test_duration_null(spark):
    df = spark.sql("SELECT CAST(NULL AS timestamp_ntz) AS p, timestamp_ntz'2013-01-01 00:00:00' AS d")
    assert df.select(duration_minutes("p", "d")).first()[0] is None


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_wall_clock_functions_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:15.700' AS t, timestamp_ntz'2012-12-31 23:59:59' AS s")
        row = df.select(
            hour_of_day("t").alias("h"),
            pickup_date("s").alias("d"),
            truncate_to_second("t").alias("sec"),
            bucket_start("t", "hour").alias("hb"),
            bucket_start("t", "week").alias("wb"),
            bucket_start("t", "quarter").alias("qb"),
        ).first()
        assert row["h"] == "02"
        assert row["d"] == date(2012, 12, 31)
        assert row["sec"] == datetime(2024, 3, 10, 2, 30, 15)
        assert row["hb"] == datetime(2024, 3, 10, 2, 0, 0)
        assert row["wb"] == datetime(2024, 3, 4)
        assert row["qb"] == datetime(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_truncation_both_paths(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:15.700' AS t, timestamp_ntz'1900-01-01 00:00:00.5' AS u")
        row = df.select(truncate_to_second("t"), truncate_to_second("u")).first()
        assert tuple(row) == (datetime(2024, 3, 10, 2, 30, 15), datetime(1900, 1, 1, 0, 0, 0))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_bucket_rejects_sub_hour(spark):
    with pytest.raises(ValueError):
        bucket_start("t", "minute")


def test_version_stamp():
    now = datetime(2024, 1, 15, 10, 0, 0, tzinfo=timezone.utc)
    assert version_stamp(now) == 1705312800 + 19800
    assert version_stamp(datetime(2024, 1, 15, 10, 0, 0, 999000, tzinfo=timezone.utc)) == 1705332600
    assert version_stamp(datetime(2023, 11, 14, 22, 13, 20)) == 1700000000 + 19800
    assert version_stamp(datetime(2024, 1, 15, 10, 0, 1, tzinfo=timezone.utc)) > version_stamp(now)


def test_year_month(spark):
    df = spark.sql("SELECT DATE'2023-10-31' AS a, DATE'2008-12-31' AS b")
    row = df.select(year_month("a"), year_month("b")).first()
    assert tuple(row) == (202310, 200812)


@pytest.mark.parametrize(
    "text,expected",
    [("1", 1), (" 77 ", 77), ("n/a", None), ("1.5", None), (None, None), ("", None), ("007", 7), ("99999999999999999999", None)],
)
def test_integer_id(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(integer_id("s")).first()[0] == expected


def test_payment_code_text(spark):
    df = spark.createDataFrame([(1, 1.0, "3"), (None, 2.5, None)], "a bigint, b double, c string")
    rows = df.select(
        payment_code_text("a", T.LongType()),
        payment_code_text("b", T.DoubleType()),
        payment_code_text("c", T.StringType()),
    ).collect()
    assert tuple(rows[0]) == ("1", "1", "3")
    assert tuple(rows[1]) == (None, None, None)
