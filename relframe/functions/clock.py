"""Time windows relative to an as-of time ``as_of``.

The as-of time stands in for the database clock, so a query gives the same
answer whenever it runs.  Window bounds are computed once, on the driver, and enter
the plan as ``TIMESTAMP_NTZ`` literals; the filters on ``order_created`` then reach
the Parquet scan as pushed predicates and do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_as_of(as_of) -> dt.datetime:
    """Accept a ``datetime``, a ``date`` or an ISO string; default to now (UTC)."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None)
    if isinstance(as_of, dt.date):
        return dt.datetime.combine(as_of, dt.time())
    return dt.datetime.fromisoformat(str(as_of))


def ntz(moment: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal."""
    return F.lit(moment.isoformat(sep=" ")).cast(T.TimestampNTZType())


def midnight(as_of, days_before: int = 0) -> dt.datetime:
    """Midnight starting the calendar day ``days_before`` days before ``as_of``'s date."""
    day = parse_as_of(as_of).date() - dt.timedelta(days=days_before)
    return dt.datetime.combine(day, dt.time())


def last_hour(ts: Column, as_of) -> Column:
    """Created one hour before ``as_of`` or later; no upper bound."""
    return ts >= ntz(parse_as_of(as_of) - dt.timedelta(hours=1))


def last_hours(ts: Column, as_of, hours: int) -> Column:
    """Created ``hours`` hours before ``as_of`` or later; no upper bound."""
    return ts >= ntz(parse_as_of(as_of) - dt.timedelta(hours=hours))


def same_day(ts: Column, as_of) -> Column:
    """Created on ``as_of``'s calendar date: midnight inclusive, next midnight exclusive."""
    return (ts >= ntz(midnight(as_of))) & (ts < ntz(midnight(as_of, -1)))


def after_midnight(ts: Column, as_of, days_before: int) -> Column:
    """Created strictly after midnight starting the day ``days_before`` days back."""
    return ts > ntz(midnight(as_of, days_before))


def previous_day(ts: Column, as_of) -> Column:
    """Created during the whole calendar day before ``as_of``'s date."""
    return (ts >= ntz(midnight(as_of, 1))) & (ts < ntz(midnight(as_of)))


def epoch_to_ntz(c: Column, unit: str = "ms") -> Column:
    """Read an integer as milliseconds or seconds after 1970-01-01 00:00:00 UTC.

    The result is a ``TIMESTAMP_NTZ`` holding the UTC wall time; NULL stays NULL.
    """
    epoch = ntz(dt.datetime(1970, 1, 1))
    if unit == "ms":
        return F.timestamp_add("MILLISECOND", c.cast("bigint"), epoch)
    if unit == "s":
        return F.timestamp_add("SECOND", c.cast("bigint"), epoch)
    raise ValueError(f"unit must be 'ms' or 's', not {unit!r}")


def epoch_seconds(moment) -> int:
    """Epoch seconds of a UTC wall time."""
    value = parse_as_of(moment)
    return int((value - dt.datetime(1970, 1, 1)).total_seconds())
