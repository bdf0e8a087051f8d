"""Hand-worked cases for the column functions and operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickertone.functions import timeparts
from tickertone.functions.numbers import parse_number, parse_whole_number
from tickertone.functions.text import clean_text, hashtags
from tickertone.operators import calendar, quotes as quote_ops
from tickertone.operators.mentions import tag_mentions
from tickertone.operators.topk import top_n_array


@pytest.mark.parametrize("text,expected", [
    ("RT @trader_9: TCS up 12% today! https://x.example/a", "  TCS up   today  "),
    ("nice bank", "ce ba"),
    ("Buy #big_day", "Buy  day"),
    ("@a says don't", " a says don t"),
    ("See bit.ly/abc now", "See  now"),
    ("price http://x up", "price  up"),
    ("Naïve • growth â rally", "Naïve   growth   rally"),
])
def test_clean_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(clean_text(F.col("t"))).first()[0]
    assert got == expected


def _tags(spark, texts, whole_word):
    posts = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    symbols = spark.createDataFrame([("TCS",), ("ITC",), ("UPL",)], "symbol string")
    rows = tag_mentions(posts, symbols, whole_word=whole_word).collect()
    out = {i: set() for i in range(len(texts))}
    for r in rows:
        out[r["id"]].add(r["symbol"])
    return out


def test_tag_mentions_substring_and_whole_word(spark):
    texts = ["itc beats TCS, tcs slips", "a couple switch banks", "quiet day"]
    assert _tags(spark, texts, False) == {0: {"TCS", "ITC"}, 1: {"ITC", "UPL"}, 2: set()}
    assert _tags(spark, texts, True) == {0: {"TCS", "ITC"}, 1: set(), 2: set()}


def test_tag_mentions_unescapes_ampersand(spark):
    posts = spark.createDataFrame([(1, "buy M&amp;K now"), (2, "(m&k)"), (3, "mk")], "id long, text string")
    symbols = spark.createDataFrame([("M&K",)], "symbol string")
    got = sorted(r["id"] for r in tag_mentions(posts, symbols, whole_word=True).collect())
    assert got == [1, 2]


LEXICON = [("good", 70), ("bad", -70), ("flat", 0)]


def test_top_n_orders_numerically(spark):
    df = spark.createDataFrame([("A", -0.8), ("A", 0.5), ("A", -0.1), ("A", 0.0)], "g string, p double")
    got = top_n_array(df, ["g"], [F.col("p").desc()], 3, ["p"], "top").first()["top"]
    assert [x["p"] for x in got] == [0.5, 0.0, -0.1]


def _quotes(spark, rows):
    return spark.createDataFrame(
        [("AAA", dt.date(2024, 1, 2), 10, a, b, c) for a, b, c in rows],
        "symbol string, trade_date date, hour int, last_price double, day_high double, day_low double")


def test_hourly_rollup_and_zero_fill(spark):
    rows = [(100.0, 105.0, 99.0), (102.0, 106.0, 99.0), (104.0, 106.0, 98.0), (None, None, None)]
    r = quote_ops.hourly_rollup(_quotes(spark, rows)).first()
    assert (r["high"], r["low"], r["avg_price"]) == (106.0, 98.0, 102.0)
    z = quote_ops.hourly_rollup(_quotes(spark, rows), zero_fill=True).first()
    assert (z["high"], z["low"], z["avg_price"]) == (106.0, 0.0, 76.5)


@pytest.mark.parametrize("text,value", [
    ("10", 10.0), ("1,000.10", 1000.1), ("12,34,567.5", 1234567.5), ("-", None),
    ("-1.5", -1.5), ("-1,000.5", -1000.5), ("1.2.3", None), ("", None), (None, None),
    ("1d", None), ("NaN", None), (" 5", None),
])
def test_parse_number(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(parse_number("t")).first()[0]
    assert got == value


def test_parse_whole_number(spark):
    df = spark.createDataFrame([("8,234,245",), ("47.0",), ("47.5",), ("-",)], "t string")
    assert [r[0] for r in df.select(parse_whole_number("t")).collect()] == [8234245, 47, None, None]


def test_local_parts_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 18, 30),)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(timeparts.local_date("ts"),
                          timeparts.local_hour("ts"), timeparts.local_minute("ts")).first()
            assert tuple(r) == (dt.date(2024, 1, 2), 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_calendar_roll_back_and_ranges(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 28),), (dt.date(2024, 5, 1),)], "d date")
    got = [r[0] for r in df.select(calendar.roll_back(F.col("d"))).collect()]
    assert got == [dt.date(2024, 1, 25), dt.date(2024, 4, 30)]
    ranges = spark.createDataFrame([(1, dt.date(2024, 1, 27), dt.date(2024, 1, 30)),
                                    (2, dt.date(2024, 1, 10), dt.date(2024, 1, 8))],
                                   "id int, start date, end date")
    days = calendar.trading_days(ranges).collect()
    assert sorted((r["id"], r["trade_date"].day) for r in days) == [(1, 25), (1, 29), (1, 30)]


def test_roll_back_over_a_long_closure(spark):
    closed = [(3, day) for day in range(4, 19)]
    day = spark.range(1).select(calendar.roll_back(F.lit("2024-03-18").cast("date"), closed)).first()[0]
    assert day == dt.date(2024, 3, 1)


def test_eod_file_name(spark):
    df = spark.createDataFrame([(dt.date(2011, 11, 8),)], "d date")
    assert df.select(calendar.eod_file_name(F.col("d"))).first()[0] == "cm08NOV2011bhav.csv"


def test_hashtags(spark):
    df = spark.createDataFrame([("Go #Bull-run #bull #9x #a_b2",)], "t string")
    assert sorted(df.select(hashtags(F.col("t"))).first()[0]) == ["#a_b2", "#bull"]


def _board(spark):
    morning = dt.datetime(2024, 1, 2, 4, 0)   # 09:30 local
    evening = dt.datetime(2024, 1, 2, 9, 45)  # 15:15 local
    rows = [
        ("AAA", 96.0, 101.0, 96.0, 100.0, morning), ("AAA", 96.0, 104.0, 96.0, 103.0, evening),
        ("BBB", 48.0, 52.0, 48.0, 50.0, morning), ("BBB", 48.0, 55.0, 47.0, 54.0, evening),
        ("CCC", 206.0, 206.0, 198.0, 200.0, morning), ("CCC", 206.0, 206.0, 190.0, 192.0, evening),
        ("DDD", 31.0, 31.0, 28.0, 30.0, morning), ("DDD", 31.0, 32.0, 28.0, 29.0, evening),
    ]
    return spark.createDataFrame(
        [(s, o, h, lo, la, t, f"feeds/watch/{t:%H%M}.json") for s, o, h, lo, la, t in rows],
        "symbol string, open double, high double, low double, last double, fetched_at timestamp, "
        "source_path string")


def test_approx_authors_within_bounds(spark, sf001):
    from tickertone.plans import analytics
    from tickertone.plans.common import decoded_posts, symbols
    approx = analytics.approx_distinct_authors(spark, sf001)
    exact = (tag_mentions(decoded_posts(spark, sf001), symbols(spark, sf001))
             .withColumn("trade_date", timeparts.local_date("ts"))
             .groupBy("symbol", "trade_date")
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("author_id").alias("exact")))
    rows = approx.join(exact, ["symbol", "trade_date"]).collect()
    assert len(rows) == approx.count()
    for r in rows:
        assert r["n_mentions"] == r["n"]
        assert abs(r["approx_authors"] - r["exact"]) <= 0.2 * r["exact"]
