"""Duration, calendar and rounding expressions against hand-checked values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions.numeric import round_share_half_up
from marketlens.functions.time import age_hours, elapsed_hours, period_start, weekday_name, weekday_number, whole_days

DURATIONS = [
    ("2018-01-15 00:00", "2018-02-15 00:00", 31, 744.0, 720.0),
    ("2018-02-15 00:00", "2018-03-15 00:00", 28, 672.0, 720.0),
    ("2018-01-31 00:00", "2018-03-01 00:00", 29, 696.0, 744.0),
    ("2017-01-01 00:00", "2018-01-01 00:00", 365, 8760.0, 8766.0),
    ("2018-01-02 12:00", "2018-01-01 00:00", -1, -36.0, -36.0),
    ("2018-03-10 00:00", "2018-01-20 00:00", -49, -1176.0, -1224.0),
    ("2018-03-25 23:00", "2018-03-26 01:00", 0, 2.0, 2.0),
]


@pytest.mark.parametrize("start,end,days,hours,age", DURATIONS)
def test_durations(spark, start, end, days, hours, age):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end))], "a timestamp_ntz, b timestamp_ntz")
    got = df.select(whole_days("a", "b"), elapsed_hours("a", "b"), age_hours("a", "b")).first()
    assert tuple(got) == (days, hours, age)


def test_nulls_propagate(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 1), None)], "a timestamp_ntz, b timestamp_ntz")
    assert tuple(df.select(whole_days("a", "b"), elapsed_hours("a", "b"), age_hours("a", "b")).first()) == (None, None, None)


def test_period_starts_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(dt.datetime(2017, 10, 15, 0, 30),)], "ts timestamp_ntz")
        got = df.select(*[period_start("ts", g) for g in ("month", "week", "day", "hour")], weekday_number("ts"), weekday_name("ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert tuple(got) == (
        dt.datetime(2017, 10, 1),
        dt.datetime(2017, 10, 9),
        dt.datetime(2017, 10, 15),
        dt.datetime(2017, 10, 15, 0),
        0,
        "Sunday",
    )


@pytest.mark.parametrize(
    "part,whole,unit,expected",
    [
        (Decimal("29"), Decimal("200"), 1, Decimal("0.15")),
        (Decimal("1249999.99"), Decimal("10000000.00"), 100, Decimal("0.12")),
        (Decimal("1"), Decimal("3"), 1, Decimal("0.33")),
        (Decimal("2"), Decimal("3"), 1, Decimal("0.67")),
        (Decimal("5"), Decimal("0"), 1, None),
    ],
)
def test_share_rounds_half_away_from_zero(spark, part, whole, unit, expected):
    df = spark.createDataFrame([(part, whole)], "a decimal(22,2), b decimal(22,2)")
    assert df.select(round_share_half_up(F.col("a"), F.col("b"), unit)).first()[0] == expected


def test_durations_do_not_pass_through_the_session_zone(spark):
    """On 15 October 2017 clocks in São Paulo skipped an hour; times without a zone don't."""
    row = [(dt.datetime(2017, 10, 14, 12), dt.datetime(2017, 10, 15, 12))]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame(row, "a timestamp_ntz, b timestamp_ntz")
        got = df.select(
            whole_days("a", "b"), elapsed_hours("a", "b"), age_hours("a", "b"), whole_days("b", "a")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert tuple(got) == (1, 24.0, 24.0, -1)
