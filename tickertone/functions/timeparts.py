"""Time arithmetic on UTC instants, independent of the session time zone.

The exchange keeps Indian Standard Time, a fixed UTC+05:30 offset with no
daylight saving.  Local parts are computed from epoch seconds, so the results
are the same whatever ``spark.sql.session.timeZone`` says, and every
expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_SECONDS = 5 * 3600 + 30 * 60


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_seconds(ts, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Seconds since the epoch on the local wall clock."""
    return F.unix_seconds(_col(ts)) + F.lit(offset_seconds)


def local_date(ts, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    secs = local_seconds(ts, offset_seconds)
    return F.date_from_unix_date(F.floor(secs / 86400).cast("int"))


def local_hour(ts, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    secs = local_seconds(ts, offset_seconds)
    return F.floor(F.pmod(secs, F.lit(86400)) / 3600).cast("int")


def local_minute(ts, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    secs = local_seconds(ts, offset_seconds)
    return F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int")


def local_second_of_day(ts, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    return F.pmod(local_seconds(ts, offset_seconds), F.lit(86400))


def floor_ts(ts, seconds: int) -> Column:
    """Start of the UTC-aligned bucket of ``seconds`` that holds ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / seconds) * seconds)


def utc_hour(ts) -> Column:
    """Number of the UTC hour that holds ``ts``, counted from 1970."""
    return F.floor(F.unix_seconds(_col(ts)) / 3600)


def minute_start(ts) -> Column:
    return floor_ts(ts, 60)


def local_wall_to_utc(trade_date, hour, minute,
                      offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """The UTC instant of a local (date, hour, minute) wall-clock reading."""
    secs = (F.unix_date(_col(trade_date)).cast("long") * 86400
            + _col(hour).cast("long") * 3600 + _col(minute).cast("long") * 60
            - F.lit(offset_seconds))
    return F.timestamp_seconds(secs)


def with_local_parts(df, ts: str = "ts", date_col: str = "trade_date",
                     hour_col: str = "hour", minute_col: str = "minute"):
    """Add local date, hour and minute columns derived from ``ts``."""
    return df.withColumns({
        date_col: local_date(ts),
        hour_col: local_hour(ts),
        minute_col: local_minute(ts),
    })
