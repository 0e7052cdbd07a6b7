"""Time helpers for wall-clock (``timestamp_ntz``) columns.

All record times are local wall-clock time without a time zone. These helpers
never go through the session time zone, so results do not depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_S = 1_000_000
US_PER_DAY = 86_400 * US_PER_S


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_us(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to the wall-clock time ``ts``."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _col(ts))


def from_epoch_us(us) -> Column:
    """Inverse of :func:`epoch_us`: a ``timestamp_ntz`` from epoch microseconds."""
    return F.timestamp_add("MICROSECOND", _col(us).cast("bigint"), _epoch())


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds (bigint)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def floor_ts(ts, seconds: int) -> Column:
    """Truncate ``ts`` to a multiple of ``seconds`` counted from the epoch."""
    width = int(seconds) * US_PER_S
    us = epoch_us(ts)
    return from_epoch_us(F.floor(us / F.lit(width)).cast("bigint") * F.lit(width))


def _seconds_of_day(ts) -> Column:
    t = _col(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def is_night(ts) -> Column:
    """True when the clock time is 21:00:00-23:59:59 or 00:00:00-06:59:59."""
    s = _seconds_of_day(ts)
    return (s >= 21 * 3600) | (s < 7 * 3600)


def is_weekday(ts) -> Column:
    """True Monday to Friday (``dayofweek`` counts Sunday as 1)."""
    return F.dayofweek(_col(ts)).between(2, 6)


def is_work_time(ts) -> Column:
    """True Monday to Friday, 09:00:00-16:59:59."""
    s = _seconds_of_day(ts)
    return is_weekday(ts) & (s >= 9 * 3600) & (s < 17 * 3600)
