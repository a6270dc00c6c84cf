"""Time parsing, formatting and the hour key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: How a post time travels on the wire: UTC, milliseconds, no zone.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Accepted post times: a date, 'T' or a space, a time with an optional
# fraction, then optionally 'Z' or a numeric offset.  Anything else is NULL.
_POST_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:?\d{2})$"


def parse_post_time(text: Column) -> Column:
    """ISO 8601 text to a UTC timestamp cut (not rounded) to milliseconds.

    A string without a zone is UTC; ``Z`` and offsets are converted.  NULL or
    malformed strings give NULL.  The zone-less form is given an explicit
    ``Z`` so the result does not depend on the session time zone.
    """
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    parsed = F.when(text.rlike(_POST_TIME), zoned.try_cast("timestamp"))
    return F.date_trunc("millisecond", parsed)


def format_wire_time(ts: Column) -> Column:
    """A timestamp as the wire string ``yyyy-MM-dd HH:mm:ss.SSS`` (UTC session)."""
    return F.date_format(ts, WIRE_TIME_FORMAT)


def hour_key(ts: Column) -> list[Column]:
    """The four INT hour-key columns of a timestamp (UTC session)."""
    return [
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
    ]


def hour_start(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Start of an hour-key hour as a timestamp (UTC session)."""
    return F.make_timestamp(year, month, day, hour, F.lit(0), F.lit(0))


def date_of_hour_key(year: Column, month: Column, day: Column) -> Column:
    """Calendar date of an hour key."""
    return F.make_date(year, month, day)


def lookback_window(now: dt.datetime, days_back: int = 6, start_hour: int = 23, end_hour: int = 18):
    """The collection window for a run at ``now`` (UTC).

    It starts at ``start_hour`` on the calendar day ``days_back`` days before
    ``now``'s day and ends (exclusive) at ``end_hour`` on the day before.  Only
    the date of ``now`` matters.  With the defaults the window is 115 hours.
    """
    day = dt.datetime(now.year, now.month, now.day)
    start = day - dt.timedelta(days=days_back) + dt.timedelta(hours=start_hour)
    end = day - dt.timedelta(days=1) + dt.timedelta(hours=end_hour)
    return start, end


def days_ago_at(now: Column, days: int, hour: int) -> Column:
    """``hour``:00 on the calendar day ``days`` days before ``now``'s day, as
    a column (for bounds that must follow a time column, e.g. in a stream)."""
    return F.date_trunc("day", now) + F.make_dt_interval(F.lit(-days), F.lit(hour))


def hour_keys_between(start: dt.datetime, end: dt.datetime) -> list[tuple[int, int, int, int]]:
    """All hour keys whose hour starts in ``[start, end)``, for partition pruning."""
    first = start.replace(minute=0, second=0, microsecond=0)
    if first < start:
        first += dt.timedelta(hours=1)
    keys = []
    t = first
    while t < end:
        keys.append((t.year, t.month, t.day, t.hour))
        t += dt.timedelta(hours=1)
    return keys


def hour_range_filter(start: dt.datetime, end: dt.datetime) -> Column:
    """A predicate on the hour-key columns covering every hour that overlaps
    ``[start, end)``.  It only uses partition columns, so Spark prunes
    partitions with it; the exact time filter is applied separately.
    """
    first = start.replace(minute=0, second=0, microsecond=0)
    keys = hour_keys_between(first, end)
    days = sorted({(y, m, d) for y, m, d, _ in keys})
    cond = F.lit(False)
    for y, m, d in days:
        hours = sorted(h for yy, mm, dd, h in keys if (yy, mm, dd) == (y, m, d))
        cond = cond | (
            (F.col("year") == y)
            & (F.col("month") == m)
            & (F.col("day") == d)
            & F.col("hour").between(hours[0], hours[-1])
        )
    return cond
