"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Minimum and maximum Unix seconds for the years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})"


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def local_date(timestamp: Column | str, zone: Column | str) -> Column:
    """Return the timestamp's calendar date in ``zone``, a time zone name or a column of names.

    A plain cast to DATE would apply the session time zone on top of the conversion.
    """
    return utc_date(F.from_utc_timestamp(timestamp, zone))


def utc_midnight(day: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def week_start(day: Column | str) -> Column:
    """Return the Monday of the date's week."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def dates_between(start: Column, end: Column, step_days: Column | int = 1) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if ``start > end``."""
    epoch_days = F.sequence(F.unix_date(start), F.unix_date(end), F.lit(step_days))
    return F.when(
        start <= end, F.transform(epoch_days, lambda day: F.date_from_unix_date(day))
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def timestamp_from_epoch(seconds: Column) -> Column:
    """Convert Unix seconds to a timestamp, returning null outside the years 1 to 9999."""
    return F.timestamp_seconds(F.when(seconds.between(*_EPOCH_RANGE), seconds))


def parse_date(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date, or return null. A plain cast also accepts '2024'."""
    return F.regexp_substr(text, F.lit(rf"\A{_DATE_PATTERN}\z")).try_cast("date")


def parse_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with a ``Z`` or ``+/-HH:mm`` offset, or return null."""
    return F.regexp_substr(
        text, F.lit(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z")
    ).try_cast("timestamp")
