"""Round trips: landed raw files read back give the same rows as the tables."""

import io
import json
import os
import zipfile

from pyspark.sql import functions as F

from tickertone.plans import market
from tickertone.sources import dims, eod, feeds, posts
from tickertone.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _write(root, rel, data, mode="w"):
    target = os.path.join(root, rel)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, mode, **({} if "b" in mode else {"encoding": "utf-8"})) as fh:
        fh.write(data)


def test_feed_files_round_trip(spark, sf0001, tmp_path):
    table = read_table(spark, sf0001, "market_feeds")
    for r in table.collect():
        _write(tmp_path, r["source_path"], r["body"])
    landed = feeds.read_landed_feeds(spark, str(tmp_path))
    board = feeds.watch_board(landed).withColumn(
        "source_path", F.regexp_extract("source_path", r"(landing/.*)$", 1))
    assert _rows(board) == _rows(market.watch_board_load(spark, sf0001))


def test_lot_size_file_round_trip(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "lot_size_lines").orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == list(range(1, len(lines) + 1))
    _write(tmp_path, "lots.csv", "\n".join(r["line"] for r in lines) + "\n")
    got = dims.parse_lot_sizes(dims.read_lot_size_file(spark, str(tmp_path / "lots.csv")))
    assert _rows(got) == _rows(market.lot_sizes_load(spark, sf0001))


def test_zipped_eod_round_trip(spark, sf0001, tmp_path):
    rows = read_table(spark, sf0001, "eod_rows").toPandas()
    cols = ["symbol", "series", "open", "high", "low", "close", "last", "prevclose", "tottrdqty",
            "tottrdval", "timestamp", "totaltrades", "isin"]
    for name, group in rows.groupby("file_name"):
        text = io.StringIO()
        group[cols].to_csv(text, index=False, header=[c.upper() for c in cols], float_format="%.17g")
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr(name, text.getvalue().replace(".0,", ","))
        _write(tmp_path, name + ".zip", buf.getvalue(), "wb")
    landed = eod.read_eod_zips(spark, str(tmp_path))
    assert _rows(eod.load_eod(landed)) == _rows(eod.load_eod(read_table(spark, sf0001, "eod_rows")))


def test_post_json_files(spark, tmp_path):
    # Payloads made up for the test.
    payloads = [
        {"id": 1, "text": "VAYU up", "favorite_count": 1, "retweet_count": 2, "lang": "en",
         "created_at": "Mon Jan 08 04:12:33 +0000 2024", "user": {"id": 7}},
        {"id": 2, "text": None, "favorite_count": 1, "retweet_count": 2,
         "created_at": "Mon Jan 08 04:12:34 +0000 2024"},
    ]
    _write(tmp_path, "posts/part.json", "\n".join(json.dumps(p) for p in payloads))
    got = posts.read_post_json(spark, str(tmp_path / "posts")).collect()
    assert len(got) == 1
    assert (got[0]["post_id"], got[0]["author_id"], str(got[0]["ts"])) == (1, 7, "2024-01-08 04:12:33")
