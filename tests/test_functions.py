"""Column functions: baskets, buckets, days, countries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from portlens.functions.columns import basket, bucketize, in_order_subset, normalized_country, session_day


def test_basket_cleaning(spark):
    rows = [("80-80",), ("80-",), ("80",), (None,), ("",), ("---",), ("80--443",), (" 7547- 52869",),
            ("80 - - 443",), ("023-23",), ("-80",), ("443-80-22",)]
    df = spark.createDataFrame(rows, "s string").select(basket("s").alias("b"))
    got = [r["b"] for r in df.collect()]
    assert got == [["80"], ["80"], ["80"], [], [], [], ["443", "80"], ["52869", "7547"],
                   ["443", "80"], ["023", "23"], ["80"], ["22", "443", "80"]]


def test_basket_keeps_occurrences_when_asked(spark):
    df = spark.createDataFrame([("80-80-22",)], "s string")
    assert df.select(basket("s", distinct=False)).first()[0] == ["22", "80", "80"]


def test_basket_other_separator(spark):
    df = spark.createDataFrame([("a|b||c| a",)], "s string")
    assert df.select(basket("s", sep="|")).first()[0] == ["a", "b", "c"]


def test_packet_buckets(spark):
    vals = [(-1,), (4,), (5,), (9,), (10,), (50,), (99,), (100,), (1000,), (100001,), (100000000,),
            (100000001,), (-2,), (None,)]
    df = spark.createDataFrame(vals, "p bigint")
    got = [r[0] for r in df.select(bucketize("p")).collect()]
    assert got == [0, 0, 1, 1, 2, 3, 3, 4, 5, 7, 9, 9, None, None]
    clip = [r[0] for r in df.select(bucketize("p", out_of_range="clip")).collect()]
    assert clip[-2:] == [0, None] and clip[-3] == 9
    null = [r[0] for r in df.select(bucketize("p", out_of_range="null")).collect()]
    assert null[-3:] == [None, None, None]


def test_bucket_error_policy(spark):
    import pytest

    df = spark.createDataFrame([(100000001,)], "p bigint")
    with pytest.raises(Exception):
        df.select(bucketize("p", out_of_range="error")).collect()


def test_session_day_is_utc_whatever_the_session_zone(spark):
    ts = dt.datetime(2025, 3, 3, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(session_day("t")).first()[0] == dt.date(2025, 3, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_country_normalised(spark):
    df = spark.createDataFrame([("br",), ("CN ",), ("??",), (None,)], "c string")
    assert [r[0] for r in df.select(normalized_country("c")).collect()] == ["BR", "CN", "??", None]


def test_in_order_subset_follows_vocabulary(spark):
    df = spark.createDataFrame([(["8080", "22", "80", "9"],), ([],)], "p array<string>")
    got = [r[0] for r in df.select(in_order_subset("p", ["80", "23", "8080", "22"])).collect()]
    assert got == [["80", "8080", "22"], []]
    assert df.select(F.size(in_order_subset("p", []))).first()[0] == 0
