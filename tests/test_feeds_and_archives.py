"""Feeds without a layout, landed minute files and pull archives.

All bodies, names and prices are made up for the tests.
"""

import datetime as dt
import json
from tickertone.sources import feeds
from tickertone.sources.quotes import curate_snapshots, read_landed_csv

WHEN = dt.datetime(2024, 1, 8, 3, 35, tzinfo=dt.timezone.utc)  # 09:05 on the exchange's clock


def bodies(spark, *texts, feed="pre_open"):
    return spark.createDataFrame([(feed, f"p{i}", WHEN, text) for i, text in enumerate(texts)],
                                 "feed string, source_path string, fetched_at timestamp, body string")


def test_fields_of_an_unknown_feed(spark):
    body = """{"time": 1, "data": [{"Sym": "A&B ", "iep": "1,234.50", "n": -2, "big": 12345678.5, "tiny": 1e-7, "like": "1.2E7",
      "gap": "-", "none": null, "ok": true, "sub": {"k": [1, "x"], "k": 2}, "twice": 1, "twice": "last"}, 7, null, {"Sym": ""}]}"""
    found = {(r.position, r.field): (r.text, r.number) for r in feeds.feed_records(bodies(spark, body)).collect()}
    nested = found.pop((0, "sub"))
    assert nested[1] is None and nested[0].replace(" ", "") == '{"k":[1,"x"],"k":2}'
    expected = {"Sym": ("A&B ", None), "iep": (None, 1234.5), "n": (None, -2.0), "big": (None, 12345678.5), "tiny": (None, 1e-7),
                "gap": (None, None), "none": (None, None), "ok": ("true", None), "twice": ("last", None)}
    assert {k: found[0, k] for k in expected} == expected and found[3, "Sym"] == ("", None) and len(found) == 11


def test_a_text_that_looks_like_a_power_stays_text(spark):
    row = feeds.feed_records(bodies(spark, '{"data": [{"isin": "1.2E7"}]}')).first()
    assert (row.text, row.number) == ("1.2E7", None)
