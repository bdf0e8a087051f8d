"""Behaviour chosen where the raw inputs are irregular."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from tickertone.functions.dates import read_listing_date
from tickertone.operators import quotes as quote_ops
from tickertone.sources import dims, eod


def test_previous_hour_across_midnight(spark):
    # 00:20 local on 2 Jan is 18:50 UTC on 1 Jan; the previous hour is 23:00-24:00 local on 1 Jan.
    rows = [(dt.datetime(2024, 1, 1, 17, 29),), (dt.datetime(2024, 1, 1, 17, 30),),
            (dt.datetime(2024, 1, 1, 18, 29),), (dt.datetime(2024, 1, 1, 18, 30),)]
    q = spark.createDataFrame(rows, "quote_ts timestamp")
    got = quote_ops.previous_hour(q, F.lit(dt.datetime(2024, 1, 1, 18, 50))).collect()
    assert sorted(r[0] for r in got) == [dt.datetime(2024, 1, 1, 17, 30), dt.datetime(2024, 1, 1, 18, 29)]


def test_master_drops_header_row_and_validation_is_exact(spark):
    sec = spark.createDataFrame([("SYMBOL", "NAME OF COMPANY"), ("VAYU", "Vayu Ltd"), ("Sym", "x")],
                                "symbol string, name_of_company string")
    master = dims.load_symbol_master(sec)
    assert sorted(r["symbol"] for r in master.collect()) == ["Sym", "VAYU"]


def test_zip_without_matching_member_uses_first(spark, tmp_path):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("other.csv", "SYMBOL,SERIES,OPEN,HIGH,LOW,CLOSE,LAST,PREVCLOSE,TOTTRDQTY,TOTTRDVAL,"
                                 "TIMESTAMP,TOTALTRADES,ISIN\nVAYU,EQ,1,2,0.5,1.5,1.5,1,10,15,08-NOV-2011,3,IN1\n")
    (tmp_path / "cm08NOV2011bhav.csv.zip").write_bytes(buf.getvalue())
    (tmp_path / "broken.zip").write_bytes(b"not a zip")
    rows = eod.load_eod(eod.read_eod_zips(spark, str(tmp_path))).collect()
    assert [(r["symbol"], r["trade_date"], r["close"]) for r in rows] == [("VAYU", dt.date(2011, 11, 8), 1.5)]


def test_listing_dates_read_iso_first(spark):
    texts = ["2024-03-05", "05-03-2024", "05/03/2024", "05-mar-2024", " Today ", "yesterday",
             "day before yesterday", "5-3-24", "2024-02-30", "DATE OF LISTING", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(read_listing_date("t", F.lit("2024-03-31").cast("date"))).collect()]
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2024, 3, 5),
                   dt.date(2024, 3, 31), dt.date(2024, 3, 30), dt.date(2024, 3, 29), None, None, None, None]
