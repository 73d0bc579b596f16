"""Date and timestamp expressions that are independent of the Spark session time zone."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_LONG_DATE_PATTERN = r"\A[A-Za-z]+ \d{1,2}, (?!0000)\d{4}\z"
_ZONE_OFFSET_PATTERN = (
    r"\A(UTC|GMT|UT)?[+-](\d(:[0-5]\d)?|(0\d|1[0-7])(:?[0-5]\d)?|18(:?00)?)\z"
)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


@cache
def _get_supported_timezones() -> tuple[str, ...]:
    """Return the time zone names supported by the JVM. Any other name fails the Spark query."""
    zone_ids = (
        SparkSession.active()._jvm.java.time.ZoneId.getAvailableZoneIds().toString()
    )
    return (*sorted(zone_ids.strip("[]").split(", ")), "EST", "HST", "MST")


def session_date(instant: str, tz_col: str) -> Column:
    """Return a timestamp's local date in the time zone in ``tz_col``, or in UTC if unknown.

    A time zone is a region such as ``Asia/Tokyo``, or an offset such as ``+09:00`` or ``UTC+9``.
    """
    is_known = F.expr(f"`{tz_col}` IN {_get_supported_timezones()}") | F.col(
        tz_col
    ).rlike(_ZONE_OFFSET_PATTERN)
    return utc_date(
        F.from_utc_timestamp(instant, F.when(is_known, F.col(tz_col)).otherwise("UTC"))
    )


def pull_id(instant: Column | str) -> Column:
    """An instant as an id that sorts by time, such as ``20230331T223000Z``."""
    second_of_day = F.pmod(F.unix_seconds(instant), F.lit(_SECONDS_PER_DAY))
    return F.format_string(
        "%sT%02d%02d%02dZ",
        F.translate(utc_date(instant).cast("string"), "-", ""),
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )


def iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def lenient_date(text: Column) -> Column:
    """Parse a date like ``2021-03-05``, ``March 5, 2021`` or ``Mar 5, 2021``; null if invalid."""
    long_date = F.coalesce(
        F.try_to_date(text, "MMMM d, yyyy"), F.try_to_date(text, "MMM d, yyyy")
    )
    return F.when(text.rlike(_LONG_DATE_PATTERN), long_date).otherwise(iso_date(text))


def in_date_range(day: Column, start: Column, end: Column) -> Column:
    """Check whether ``day`` is in ``[start, end)``, treating a null bound as unbounded."""
    return (start.isNull() | (start <= day)) & (end.isNull() | (day < end))
