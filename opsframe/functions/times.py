"""Arithmetic on `timestamp_ntz` values interpreted as UTC, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, timestamp_seconds

from opsframe.functions.columns import ColumnOrName, as_column, floor_div

MINUTE = 60
HOUR = 3600
DAY = 86400

_YEAR_ONE_TO_EPOCH = 719162 * DAY


def as_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC, as stored in the tables. Naive input is assumed to be UTC."""
    return (
        value
        if value.tzinfo is None
        else value.astimezone(timezone.utc).replace(tzinfo=None)
    )


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(timezone.utc))


def timestamp_literal(value: datetime | None) -> Column:
    """Create a `timestamp_ntz` literal in UTC."""
    return lit(None if value is None else as_utc(value).isoformat()).cast(
        "timestamp_ntz"
    )


def seconds(num_seconds: Column | int) -> Column:
    """Create an interval from a whole number of seconds."""
    return expr("INTERVAL 1 SECOND") * num_seconds


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, rounding down."""
    # The cast truncates toward zero; measuring from year 1 makes it round down for pre-epoch timestamps too.
    return (as_column(timestamp) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast(
        "long"
    ) - _YEAR_ONE_TO_EPOCH


def from_epoch_seconds(num_seconds: ColumnOrName) -> Column:
    """Convert seconds since the Unix epoch to a `timestamp_ntz`."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds(as_column(num_seconds))


def to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a UTC `timestamp_ntz` to `timestamp`, the only type that watermarks support."""
    since_epoch = as_column(timestamp) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_seconds(since_epoch.cast("decimal(20,6)"))


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from `start` to `end`, rounded down."""
    return floor((as_column(end) - as_column(start)).cast("decimal(20,6)") * 1000).cast(
        "long"
    )


def period_index(timestamp: ColumnOrName, period_seconds: Column | int) -> Column:
    """Return the index of the period containing `timestamp`, counted from the Unix epoch."""
    return floor_div(epoch_seconds(timestamp), period_seconds)


def period_start(timestamp: ColumnOrName, period_seconds: Column | int) -> Column:
    """Return the start of the epoch-aligned period containing `timestamp`."""
    return from_epoch_seconds(period_index(timestamp, period_seconds) * period_seconds)


def period_end(index: ColumnOrName, period_seconds: Column | int) -> Column:
    """Return the end of the period at `index`, the earliest time a monitor can evaluate it."""
    return from_epoch_seconds((as_column(index) + 1) * period_seconds)
