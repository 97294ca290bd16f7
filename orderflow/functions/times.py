"""Timestamp arithmetic in UTC.

All calculations use microseconds since the epoch, so results do not depend on the session or
system time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    weekday,
)

from orderflow.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc(text: str) -> datetime:
    """Parse an ISO-8601 string into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        return parsed.replace(tzinfo=timezone.utc)
    return parsed.astimezone(timezone.utc)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=epoch_micros)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def shift_time(timestamp: ColumnOrName, duration: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval`` since the epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_micros(interval)))


def ceil_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round ``timestamp`` up to a multiple of ``interval`` since the epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros + pmod(-epoch_micros, to_micros(interval)))


def truncate_to_millis(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to milliseconds, the precision used in messages."""
    return floor_time(timestamp, timedelta(milliseconds=1))


def _intervals_since_epoch(timestamp: ColumnOrName, interval: timedelta) -> Column:
    return call_function(
        "div", unix_micros(floor_time(timestamp, interval)), lit(to_micros(interval))
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(_intervals_since_epoch(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(_intervals_since_epoch(timestamp, HOUR), 24).cast("int")


def timestamp_from_date_hour(date: ColumnOrName, hour: Column) -> Column:
    """Return the timestamp at the start of the given UTC date and hour."""
    return timestamp_seconds((unix_date(date).cast("bigint") * 24 + hour) * 3600)


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before ``date``."""
    return date_sub(date, weekday(date))


def _epoch_ntz() -> Column:
    return lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def from_utc_ntz(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    return timestamp_seconds(
        (as_column(timestamp_ntz) - _epoch_ntz()).cast("decimal(18,6)")
    )


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    return _epoch_ntz() + unix_micros(timestamp) * lit(timedelta(microseconds=1))
