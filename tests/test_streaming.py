"""Watermark semantics of the minute digest stream on a hand-built topic."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tickertone.schemas import TOPIC_RECORD
from tickertone.sinks.streams import start_append
from tickertone.streaming.posts import MINUTE_SHARES, digest_stream

BASE = dt.datetime(2024, 1, 2, 4, 0, 0)
WORDS = ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"]


def _land(spark, folder, rows, offset0):
    # Records made up for the test: each post names VAYU and one scoring word for its value.
    records = []
    for i, (mm_ss, value) in enumerate(rows):
        minutes, seconds = mm_ss
        ts = BASE + dt.timedelta(minutes=minutes, seconds=seconds)
        payload = {"id": value, "text": f"VAYU {WORDS[value]}", "favorite_count": 0, "retweet_count": 0}
        records.append((None, json.dumps(payload).encode(), "posts", 0, offset0 + i, ts, 0))
    spark.createDataFrame(records, TOPIC_RECORD).coalesce(1).write.parquet(folder)


def _run(spark, landing, out, ckpt):
    symbols = spark.createDataFrame([("VAYU",)], "symbol string")
    entries = sorted((w, v * 10) for v, w in enumerate(WORDS))
    src = spark.readStream.schema(TOPIC_RECORD).option("maxFilesPerTrigger", "1").parquet(f"{landing}/*")
    q = start_append(digest_stream(src, symbols, entries), out, ckpt, available_now=True)
    q.awaitTermination()


def _emitted(spark, out):
    rows = spark.read.parquet(out).select(
        ((F.unix_seconds("minute_ts") - int(BASE.replace(tzinfo=dt.timezone.utc).timestamp())) / 60)
        .cast("int").alias("m"),
        F.transform("top_posts", lambda p: p["post_id"]).alias("ids")).collect()
    return {r["m"]: r["ids"] for r in rows}


def test_late_rows_and_restart(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, f"{landing}/a", [((0, 10), 1), ((0, 20), 2), ((1, 10), 3), ((2, 30), 4)], 0)
    _run(spark, landing, out, ckpt)
    assert _emitted(spark, out) == {0: [2, 1]}
    _land(spark, f"{landing}/b", [((0, 30), 9), ((1, 20), 8), ((10, 0), 0)], 4)
    _run(spark, landing, out, ckpt)
    assert _emitted(spark, out) == {0: [2, 1], 1: [8, 3], 2: [4]}


def test_minute_that_closes_with_the_micro_batch_that_brings_it_is_emitted(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # The second file's posts are behind the first one's watermark, which drops rows a micro-batch later.
    _land(spark, f"{landing}/a", [((0, 10), 1), ((10, 0), 2)], 0)
    _land(spark, f"{landing}/b", [((5, 0), 3), ((5, 30), 4)], 2)
    _land(spark, f"{landing}/c", [((20, 0), 5)], 4)
    _run(spark, landing, out, ckpt)
    assert _emitted(spark, out) == {0: [1], 5: [4, 3], 10: [2]}


def test_state_groups_do_not_grow_with_symbols_and_days(spark, tmp_path):
    # Posts made up for the test: one a day for 60 days, each of which names three symbols.
    names = ["VAYU", "BHARO", "ORB LTD"]
    days = [BASE + dt.timedelta(days=day) for day in range(60)]
    records = [(None, json.dumps({"id": i, "text": " ".join(names), "favorite_count": 0, "retweet_count": 0}).encode(),
                "posts", 0, i, ts, 0) for i, ts in enumerate(days)]
    spark.createDataFrame(records, TOPIC_RECORD).coalesce(1).write.parquet(str(tmp_path / "in"))
    source = spark.readStream.schema(TOPIC_RECORD).parquet(str(tmp_path / "in"))
    symbols = spark.createDataFrame([(name,) for name in names], "symbol string")
    q = start_append(digest_stream(source, symbols, [("zero", 0)]), str(tmp_path / "out"), str(tmp_path / "ckpt"),
                     available_now=True, state_partitions=2)
    q.awaitTermination()
    groups = [op.numRowsUpdated for p in q.recentProgress for op in p.stateOperators if op.operatorName == "applyInPandasWithState"]
    assert 0 < max(groups) <= MINUTE_SHARES
    out = spark.read.parquet(str(tmp_path / "out")).select("symbol", F.unix_seconds("minute_ts"), F.col("top_posts")[0]["post_id"]).collect()
    starts = [int(ts.replace(tzinfo=dt.timezone.utc).timestamp()) for ts in days]
    # The last minute stays open.
    assert sorted(map(tuple, out)) == sorted((name, start, i) for name in names for i, start in enumerate(starts[:-1]))
