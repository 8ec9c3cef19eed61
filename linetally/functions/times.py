"""Timestamps written as ``yyyy-MM-ddTHH:mm:ss.SSS`` in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted text form of a time: date, 'T', time, exactly three fraction digits.
TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS"
_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(value: str | Column) -> Column:
    """The time the text names, read in UTC, or NULL unless it is exactly the pattern.

    The calendar check is strict: day 30 of February or hour 25 give NULL.
    The zone is fixed by the text itself, so the session time zone does not
    change the instant.
    """
    v = _col(value)
    return F.when(
        v.rlike(TIMESTAMP_TEXT),
        F.try_to_timestamp(F.concat(v, F.lit("Z")), F.lit(TIMESTAMP_PATTERN + "X")))


def format_timestamp(ts: str | Column) -> Column:
    """Render a time in UTC as ``yyyy-MM-ddTHH:mm:ss.SSS``; NULL stays NULL.

    The text is built from the instant's microseconds since the epoch, so
    neither the session time zone nor its daylight-saving rules can shift it.
    """
    micros = F.unix_micros(_col(ts))
    day = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    millis = F.floor(of_day / F.lit(1000)).cast("long")
    date_text = F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd")
    time_text = F.format_string("%02d:%02d:%02d.%03d",
                                F.floor(millis / 3_600_000).cast("int"),
                                F.pmod(F.floor(millis / 60_000), F.lit(60)).cast("int"),
                                F.pmod(F.floor(millis / 1000), F.lit(60)).cast("int"),
                                F.pmod(millis, F.lit(1000)).cast("int"))
    return F.when(micros.isNotNull(), F.concat(date_text, F.lit("T"), time_text))


def utc_month(ts: str | Column) -> Column:
    """The UTC calendar month of a time as ``yyyy-MM``; NULL stays NULL.

    The month comes from the instant's day number since the epoch, so the
    session time zone cannot move a time across a month boundary.
    """
    day = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_format(F.date_from_unix_date(day), "yyyy-MM")


def format_summary(min_ts: str | Column, max_ts: str | Column, n: str | Column) -> Column:
    """``min<TAB>max<TAB>n``, with an empty field for a NULL time."""
    return F.concat_ws("\t", F.coalesce(format_timestamp(min_ts), F.lit("")),
                       F.coalesce(format_timestamp(max_ts), F.lit("")),
                       _col(n).cast("string"))
