"""Reading dates and times written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions.timeparts import LOCAL_OFFSET_SECONDS


def read_day_month_year(c: Column) -> Column:
    """``dd-MMM-yyyy`` text, month name in any case, to a date; else null."""
    pattern = r"^([0-9]{2})-([A-Za-z]{3})-([0-9]{4})$"
    normalized = F.concat(F.regexp_extract(c, pattern, 1), F.lit("-"),
                          F.initcap(F.lower(F.regexp_extract(c, pattern, 2))), F.lit("-"),
                          F.regexp_extract(c, pattern, 3))
    return F.when(c.rlike(pattern), F.try_to_date(normalized, "dd-MMM-yyyy"))


# A date and a time of day, as quotes carry them.
LOCAL_TIME_PATTERN = r"^([^ ]+) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"


def read_local_time(c) -> Column:
    """``dd-MMM-yyyy HH:mm:ss`` local exchange time as a UTC instant; else null."""
    c = F.col(c) if isinstance(c, str) else c
    day = F.unix_date(read_day_month_year(F.regexp_extract(c, LOCAL_TIME_PATTERN, 1))).cast("long")
    hour, minute, second = (F.regexp_extract(c, LOCAL_TIME_PATTERN, i).try_cast("long") for i in (2, 3, 4))
    return F.timestamp_seconds(day * 86400 + hour * 3600 + minute * 60 + second - LOCAL_OFFSET_SECONDS)


def parse_post_time(c) -> F.Column:
    """``EEE MMM dd HH:mm:ss +0000 yyyy`` text to a UTC instant."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(F.substring(col, 5, 100), F.lit("MMM dd HH:mm:ss xx yyyy"))


# Relative words and how many days before ``as_of`` they mean.
RELATIVE_DAYS = {"today": 0, "yesterday": 1, "day before yesterday": 2}

# Accepted layouts, tried in this order; days and months have two digits, years four.
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "dd-MM-yyyy"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
]


def read_listing_date(text, as_of: Column) -> Column:
    """Resolve relative words against ``as_of``; else read a known layout."""
    c = F.col(text) if isinstance(text, str) else text
    t = F.trim(c)
    word = F.lower(t)
    resolved = None
    for phrase, back in RELATIVE_DAYS.items():
        hit = F.date_sub(as_of, back)
        resolved = (F.when(word == F.lit(phrase), hit) if resolved is None
                    else resolved.when(word == F.lit(phrase), hit))
    iso_pattern, iso_format = DATE_LAYOUTS[0]
    readings = [F.when(t.rlike(iso_pattern), F.try_to_date(t, iso_format)),
                read_day_month_year(t)]
    for pattern, fmt in DATE_LAYOUTS[1:]:
        readings.append(F.when(t.rlike(pattern), F.try_to_date(t, fmt)))
    return resolved.otherwise(F.coalesce(*readings))
