"""UTC timestamp arithmetic. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.functions.numbers import floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Units for the public page's relative time labels, which use 30-day months and 360-day years.
AGE_UNITS = {
    "sec": SECOND,
    "min": MINUTE,
    "h": HOUR,
    "d": DAY,
    "mo": 30 * DAY,
    "y": 360 * DAY,
}


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def in_time_range(
    at: Column, start: Column | datetime, end: Column | datetime
) -> Column:
    """Return whether a timestamp is in the half-open interval ``[start, end)``."""
    return (at >= start) & (at < end)


def period_index(
    at: Column | str, duration: timedelta, origin: datetime = EPOCH
) -> Column:
    """Return the zero-based index of the period containing a timestamp, counted from ``origin``."""
    return floor_div(F.unix_micros(at) - to_micros(origin - EPOCH), to_micros(duration))


def period_start(
    index: Column, duration: timedelta, origin: datetime = EPOCH
) -> Column:
    """Return the start timestamp of the period with the given `period_index`."""
    return F.timestamp_micros(
        index.cast("bigint") * to_micros(duration) + to_micros(origin - EPOCH)
    )


def contest_day(at: Column | str, starts_at: datetime) -> Column:
    """Return the one-based contest day, counted in 24-hour periods from ``starts_at``."""
    return (period_index(at, DAY, starts_at) + 1).cast("int")


def utc_date(at: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_index(at, DAY).cast("int"))


def format_age(at: Column, as_of: datetime) -> Column:
    """Format a timestamp's age in its largest whole unit, e.g. ``3 h ago``.

    Future timestamps are clamped to ``0 sec ago``.
    """
    age_micros = to_micros(as_of - EPOCH) - F.unix_micros(at)
    label = F.when(at.isNotNull(), "0 sec ago")
    for unit, duration in AGE_UNITS.items():
        count = F.call_function("div", age_micros, F.lit(to_micros(duration)))
        unit_label = F.concat(count.cast("string"), F.lit(f" {unit} ago"))
        label = F.when(count >= 1, unit_label).otherwise(label)
    return label
