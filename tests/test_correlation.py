"""Mood against the next minute's return; all posts and prices are made up for the tests."""

import datetime as dt
import json
import statistics

import pytest
from pyspark.sql import functions as F

from tickertone.plans import analytics, posts
from tickertone.schemas import QUOTE_SNAPSHOT_FIELDS, TOPIC_RECORD
from tickertone.sources import dims


@pytest.fixture
def root(spark, tmp_path):
    def write(rows, schema, name):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    prices = {(9, 59): "8", (10, 0): "10", (10, 1): "11", (10, 2): "-", (10, 3): "0", (10, 4): "5", (10, 29): "4", (10, 30): "5", (10, 31): "5"}
    snapshots = [("V", price, i, f"stock_data/2024_01_08/stock_data_{h}_{m}.csv")
                 for (h, m), price in prices.items() for i, price in enumerate(["7", price])]
    (spark.createDataFrame(snapshots, "symbol string, lastPrice string, row_index long, file_path string")
     .withColumns({c: F.lit(None).cast("string") for c in QUOTE_SNAPSHOT_FIELDS if c not in ("symbol", "lastPrice")})
     .write.parquet(str(tmp_path / "quote_snapshots.parquet")))
    said = [(10, 0, "V good"), (10, 1, "V good"), (10, 2, "V bad"), (10, 3, "V bad"), (10, 4, "V good"), (10, 29, "V bad"), (10, 30, "V"),
            (10, 0, None), (10, 0, "bad"), (10, 0, "W bad"), (3, 0, "V bad")]
    records = []
    for offset, (hour, minute, text) in enumerate(said):
        at = dt.datetime(2024, 1, 8, hour, minute, 30, tzinfo=dt.timezone.utc) - dt.timedelta(hours=5, minutes=30)
        value = json.dumps({"id": offset, "text": text, "favorite_count": 0, "retweet_count": 0}).encode()
        records.append((None, value, "posts", 0, offset, at, 0))
    write([*records, records[0]], TOPIC_RECORD, "post_records")
    write([(s, *[1.0] * 5) for s in "VW"], dims.WATCHLIST_SCHEMA, "watchlist")
    write([("good", 100), ("bad", -100)], "word string, weight int", "sentiment_words")
    return str(tmp_path)


def test_pairs_need_a_price_in_both_minutes(spark, root):
    found = analytics.sentiment_return_correlation(spark, root).collect()
    assert [(r.symbol, r.n_pairs) for r in found] == [("V", 3)]
    assert found[0].correlation == pytest.approx(statistics.correlation([1, -1, 0], [11 / 10 - 1, 5 / 4 - 1, 0]))


def test_landed_quotes_are_read_once(spark, root):
    """A minute's price and the next one come from the same rows."""
    plan = analytics.sentiment_return_correlation(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lastPrice") == 0


def test_posts_of_hours_without_prices_are_not_scored(spark, root):
    """They leave before tagging, and so before their texts are cleaned."""
    plan = analytics.sentiment_return_correlation(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and plan.index("Join Inner, Contains(") < plan.index("regexp_replace(") < plan.index("LeftSemi")
    hours = spark.createDataFrame([(int(dt.datetime(2024, 1, 8, 5, tzinfo=dt.timezone.utc).timestamp()) // 3600,)], "hour long")
    every, some = (posts.mentions(spark, root, hours=h) for h in (None, hours))
    assert every.columns == some.columns
    assert [r.text for r in some.collect()] == ["V"] and every.count() == 9
