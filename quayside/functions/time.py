"""Timestamp expressions for ``timestamp_ntz`` columns.

Where a function could depend on the session time zone, the formula is
written so that it does not (date parts and calendar-day differences are
zone-free for ``timestamp_ntz``); the remaining ones assume the UTC session
that :func:`quayside.session.pin_utc` sets.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats tried in order when text is parsed as a timestamp: ISO first, then
# month-first as written by spreadsheet exports.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy HH:mm")

# Timestamps outside this calendar range are replaced by REPAIR_SENTINEL
# (the range of a nanosecond timestamp in a 64-bit integer).
EARLIEST_DAY = _dt.date(1677, 9, 21)
LATEST_DAY = _dt.date(2262, 4, 11)
REPAIR_SENTINEL = _dt.datetime(1900, 12, 31, 23, 0, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cut_to_seconds(c: Column | str) -> Column:
    """Drop the fraction of a second; NULL stays NULL."""
    c = _col(c)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c)
    )


def hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Number of hour boundaries crossed from ``start`` to ``end``, signed:
    10:59 -> 11:01 is 1, 11:01 -> 10:59 is -1. NULL if either is NULL."""
    s, e = _col(start), _col(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("bigint")
    return days * 24 + F.hour(e).cast("bigint") - F.hour(s).cast("bigint")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", _col(start), _col(end)).cast("bigint")


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Exact elapsed time in hours (microsecond precision) as a double."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def month_id(c: Column | str) -> Column:
    """``yyyyMM`` text of a timestamp, e.g. ``202103``; NULL stays NULL."""
    return F.date_format(_col(c), "yyyyMM")


def parse_timestamp(c: Column | str, formats: tuple[str, ...] = TIMESTAMP_FORMATS) -> Column:
    """Parse text by the first format that matches; NULL if none does."""
    c = _col(c)
    parsed = [F.try_to_timestamp(c, F.lit(fmt)) for fmt in formats]
    return F.coalesce(*parsed).cast("timestamp_ntz")


def repair_out_of_range(c: Column | str) -> Column:
    """Replace timestamps dated before EARLIEST_DAY or after LATEST_DAY by
    REPAIR_SENTINEL."""
    c = _col(c)
    day = F.to_date(c)
    bad = (day < F.lit(EARLIEST_DAY)) | (day > F.lit(LATEST_DAY))
    return F.when(bad, F.lit(REPAIR_SENTINEL).cast("timestamp_ntz")).otherwise(c)
