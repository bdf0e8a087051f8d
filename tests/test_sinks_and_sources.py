"""Round trips through the writers and decoding of unusual records."""

import datetime as dt
import json

import pytest

from tickertone.plans import market
from tickertone.schemas import TOPIC_RECORD
from tickertone.sources.posts import decode_posts, rejected_records


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _records(spark, values):
    ts = dt.datetime(2024, 1, 2, 4, 0)
    rows = [(None, v, "t", 0, off, ts, 0) for off, v in values]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_decode_sets_aside_unreadable_and_incomplete(spark):
    # Payloads made up for the test, including a truncated one.
    good = b'{"id": 1, "text": "VAYU up", "favorite_count": 2, "retweet_count": 3, "user": {"id": 9}}'
    values = [
        (0, good), (0, good),  # the same record twice
        (1, good),             # the same payload at another offset
        (2, b'{"id": 2, "text": "x", "favorite_count": "4", "retweet_count": 1}'),
        (3, b'{"id": 3, "text": "x", "favo'),
        (4, None),
        (5, b'{"text": "no id", "favorite_count": 0, "retweet_count": 0}'),
    ]
    recs = _records(spark, values)
    got = {r["offset"]: r for r in decode_posts(recs).collect()}
    assert sorted(got) == [0, 1, 5]
    assert got[0]["author_id"] == 9 and got[5]["post_id"] is None
    reasons = {r["offset"]: r["reject_reason"] for r in rejected_records(recs).collect()}
    assert reasons == {2: "incomplete payload", 3: "unreadable payload", 4: "null value"}


@pytest.mark.parametrize("payload,reason", [
    (b'{"text": 123, "favorite_count": 1, "retweet_count": 1}', "incomplete payload"),
    (b'{"text": {"a": 1}, "favorite_count": 1, "retweet_count": 1}', "incomplete payload"),
    (b'{"text": null, "favorite_count": 1, "retweet_count": 1}', "incomplete payload"),
    (b'{"text": "caf\xe9", "favorite_count": 1, "retweet_count": 1}', "unreadable payload"),
    (b'{"text": "x", "favorite_count": 1, "retweet_count": 1} more', "unreadable payload"),
    (b'{"text": "x", "favorite_count": 1, "retweet_count": 1}, {}', "unreadable payload"),
    (b'[{"text": "x", "favorite_count": 1, "retweet_count": 1}]', "unreadable payload"),
    (b"", "unreadable payload"),
])
def test_decode_rejects_wrong_types_and_encodings(spark, payload, reason):
    # Deliberately corrupted payloads, made up for the test.
    records = _records(spark, [(0, payload)])
    assert decode_posts(records).count() == 0
    assert [r["reject_reason"] for r in rejected_records(records).collect()] == [reason]


def test_decode_drops_a_language_that_is_no_string(spark):
    payload = b' {"text": "\\u00e9 \xc3\xa9", "lang": 7, "favorite_count": 1, "retweet_count": 1} '
    row = decode_posts(_records(spark, [(0, payload)])).first()
    assert (row["text"], row["lang"]) == ("\u00e9 \u00e9", None)


def test_board_json_round_trip(spark, sf0001):
    rows = market.board_records_json(spark, sf0001).collect()
    board = {(r["source_path"], r["symbol"]): r for r in market.watch_board_load(spark, sf0001).collect()}
    for r in rows:
        parsed = json.loads(r["json"])
        assert set(parsed) == {"symbol", "open", "high", "low", "last"}
        b = board[(r["source_path"], r["symbol"])]
        assert [parsed[k] for k in ("open", "high", "low", "last")] == [b["open"], b["high"], b["low"], b["last"]]
