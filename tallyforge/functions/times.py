"""Date and timestamp expressions that are independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

ISO_DATE = "yyyy-MM-dd"


def _intervals_since_epoch(instant: Column, interval: timedelta) -> Column:
    return F.floor(F.unix_seconds(instant) / interval.total_seconds())


def floor_time(instant: Column, interval: timedelta) -> Column:
    """Truncate ``instant`` to the start of its interval. Intervals are aligned to the Unix epoch (a Thursday)."""
    return F.timestamp_seconds(
        _intervals_since_epoch(instant, interval) * int(interval.total_seconds())
    )


def utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(_intervals_since_epoch(instant, DAY).cast("int"))


def utc_hour(instant: Column) -> Column:
    return F.pmod(_intervals_since_epoch(instant, HOUR), F.lit(24)).cast("int")


def local_hour(instant: Column, time_zone: Column) -> Column:
    """Return the hour of day in ``time_zone``, accounting for daylight saving time."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.hour(F.convert_timezone(F.lit("UTC"), time_zone, utc_ntz))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def _field_regex(field: re.Match) -> str:
    specifier = field.group()
    if specifier == "MMM":
        return "[A-Za-z]{3}"
    return "[0-9]{1,2}" if len(specifier) == 1 else f"[0-9]{{{len(specifier)}}}"


def _matches_format(text: Column, pattern: str) -> Column:
    """Check ``text`` against a regex built from ``pattern``, which is much cheaper than a parser exception."""
    format_regex = re.sub(r"([yMdHms])\1*", _field_regex, re.escape(pattern))
    return text.rlike(rf"\A{format_regex}\z")


def parse_date(text: Column, patterns: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse ``text`` with the first pattern that succeeds; return null if none matches or the date is invalid."""
    return F.coalesce(
        *[F.when(_matches_format(text, p), F.try_to_date(text, p)) for p in patterns]
    )


def parse_utc_time(text: Column, patterns: Sequence[str]) -> Column:
    """Parse a naive timestamp as UTC, trying ``patterns`` as in :func:`parse_date`."""
    utc_str = F.concat(text, F.lit("Z"))
    return F.coalesce(
        *[
            F.when(
                _matches_format(text, p), F.try_to_timestamp(utc_str, F.lit(p + "X"))
            )
            for p in patterns
        ]
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` as UTC. Fractional seconds and a trailing ``Z`` are optional."""
    format_regex = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?\z"
    utc_str = F.when(text.endswith("Z"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(format_regex), utc_str.try_cast("timestamp"))


def completed_years(start: Column, end: Column) -> Column:
    """Return the full years between two dates, comparing month and day, or null if ``end`` precedes ``start``."""

    def month_day(date: Column) -> Column:
        return F.month(date) * 100 + F.dayofmonth(date)

    return F.when(
        end >= start,
        F.year(end) - F.year(start) - (month_day(end) < month_day(start)).cast("int"),
    )
