"""Column expressions on hand-built values, odd ones included."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from filmpulse.functions import columns as X


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw,expected",
    [("'0012345'", "tt0012345"), (" '0012345' ", "tt0012345"), ("'12345678'", "tt12345678")],
)
def test_canonical_id_keeps_leading_zeros(spark, raw, expected):
    assert one(spark, X.canonical_id, raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("05 Jun 2013", datetime.date(2013, 6, 5)),
        ("5 Jun 2013", datetime.date(2013, 6, 5)),
        ("21 Sep 1888", datetime.date(1888, 9, 21)),
        ("N/A", None),
        ("31 Feb 2013", None),
        (None, None),
    ],
)
def test_release_date(spark, raw, expected):
    assert one(spark, X.release_date, raw) == expected


@pytest.mark.parametrize(
    "raw,expected", [("2014", 2014), ("2014–2016", None), ("2015–", None), ("N/A", None)]
)
def test_four_digit_year(spark, raw, expected):
    assert one(spark, X.four_digit_year, raw) == expected


@pytest.mark.parametrize("raw,expected", [("12,345", 12345), ("999", 999), ("N/A", None), ("", None)])
def test_vote_count_removes_commas(spark, raw, expected):
    assert one(spark, X.vote_count, raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("$1,234,567", Decimal("1234567.00")), ("$7,579.00", Decimal("7579.00")), ("N/A", None)],
)
def test_money_keeps_cents(spark, raw, expected):
    assert one(spark, X.money, raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("Sci-Fi, Drama", "Sci-Fi"), (" Action , Adventure", "Action"), ("N/A", None), (None, None)],
)
def test_primary_genre(spark, raw, expected):
    assert one(spark, X.primary_genre, raw) == expected


@pytest.mark.parametrize("raw,expected", [("Sci-Fi", "Sci"), ("Film-Noir", "Film"), ("N/A", "N")])
def test_compat_genre_cuts_at_non_word(spark, raw, expected):
    assert one(spark, X.compat_genre, raw) == expected


@pytest.mark.parametrize("tz", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_lag_days_uses_utc_dates_in_any_session_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        release = datetime.date(2015, 6, 10)
        # 2015-06-09 23:00 UTC, 2015-06-10 00:00 UTC and 2015-06-10 23:59:59 UTC
        epochs = [1433890800, 1433894400, 1433980799]
        df = spark.createDataFrame([(e,) for e in epochs], "e long").select(
            X.lag_days(F.timestamp_seconds("e"), F.lit(release)).alias("lag"),
            X.utc_year(F.timestamp_seconds("e")).alias("y"),
        )
        assert [r["lag"] for r in df.collect()] == [-1, 0, 0]
        assert {r["y"] for r in df.collect()} == {2015}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_positive_ln_is_null_at_or_below_zero(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (1.0,)], "v double")
    assert [r[0] for r in df.select(X.positive_ln("v")).collect()] == [None, None, 0.0]


def test_word_count(spark):
    df = spark.createDataFrame([("USA",), ("South Korea",), (" N/A ",), ("",), (None,)], "v string")
    assert [r[0] for r in df.select(X.word_count("v")).collect()] == [1, 2, 1, 0, 0]
