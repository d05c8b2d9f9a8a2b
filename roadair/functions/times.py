"""Parsing, bucketing and formatting of UTC timestamps.

All calculations use Unix epoch time, so results are independent of the session time zone.
Unparseable strings return null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    cos,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    sin,
    substring,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000
HOURS_PER_WEEK = 168

_ISO_MINUTE_PREFIX = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d"
_ISO_PARTS = r"^((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"


def parse_utc_seconds(text: Column) -> Column:
    """Parse a timestamp in the exact format `2024-02-19T08:00:00Z`."""
    return when(
        text.rlike(_ISO_MINUTE_PREFIX + r":\d\dZ\z"), text.try_cast("timestamp")
    )


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp. Seconds, fraction and offset are optional; defaults to UTC."""

    def extract_group(group: int, default: str) -> Column:
        value = regexp_extract(text, _ISO_PARTS, group)
        return when(value != "", value).otherwise(default)

    is_complete = text.rlike(
        _ISO_MINUTE_PREFIX + r":\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
    )
    normalised = concat(
        extract_group(1, ""), extract_group(2, ":00"), extract_group(3, "Z")
    )
    return (
        when(is_complete, text)
        .when(text.rlike(_ISO_PARTS), normalised)
        .try_cast("timestamp")
    )


def parse_wall_clock(text: Column) -> Column:
    """Parse the `2024-02-19T09:00:00` prefix of a local timestamp as UTC, ignoring any offset."""
    return parse_utc_seconds(concat(substring(text, 1, 19), lit("Z")))


def parse_run_stamp(text: Column) -> Column:
    """Parse a run timestamp in the exact format `20240219T062323`."""
    pattern = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)\z"
    iso_text = regexp_replace(text, pattern, "$1-$2-$3T$4:$5:$6Z")
    return when(text.rlike(pattern), parse_utc_seconds(iso_text))


def clock_hour(instant: Column) -> Column:
    """Return the timestamp's epoch hour (whole hours since the Unix epoch)."""
    return floor(unix_seconds(instant) / SECONDS_PER_HOUR)


def clock_hour_from_keys() -> Column:
    """Compute the epoch hour from the `date_key` and `hour` columns."""
    return unix_date("date_key").cast("long") * 24 + col("hour")


def hour_start(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def utc_date(instant: Column) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column) -> Column:
    """Return the timestamp's hour of day in UTC."""
    return pmod(clock_hour(instant), lit(24)).cast("int")


def days_before(instant: Column, days: Column) -> Column:
    """Subtract `days` fixed 24-hour periods from a timestamp."""
    return timestamp_micros(
        unix_micros(instant) - days.cast("long") * 24 * MICROS_PER_HOUR
    )


def _format_iso_seconds(instant: Column) -> Column:
    second_of_hour = pmod(unix_seconds(instant), lit(SECONDS_PER_HOUR))
    parts = (utc_hour(instant), floor(second_of_hour / 60), second_of_hour % 60)
    time_of_day = concat_ws(":", *(lpad(part.cast("string"), 2, "0") for part in parts))
    return concat(utc_date(instant).cast("string"), lit("T"), time_of_day)


def format_utc_seconds(instant: Column) -> Column:
    """Format a timestamp as `2024-02-19T08:00:00Z`."""
    return concat(_format_iso_seconds(instant), lit("Z"))


def format_iso_instant(instant: Column) -> Column:
    """Format a timestamp as `2024-02-19T02:56:43.529355+00:00`."""
    micros = lpad(pmod(unix_micros(instant), lit(1_000_000)).cast("string"), 6, "0")
    return concat(_format_iso_seconds(instant), lit("."), micros, lit("+00:00"))


def format_run_stamp(instant: Column) -> Column:
    """Format a timestamp as `20240219T062323`."""
    return translate(_format_iso_seconds(instant), "-:", "")


def cyclical_hour(hour: Column) -> dict[str, Column]:
    """Encode the hour cyclically as `hour_sin` and `hour_cos`, so that 23 and 0 are adjacent."""
    angle = 2 * math.pi * pmod(hour, lit(24)) / 24
    return {"hour_sin": sin(angle), "hour_cos": cos(angle)}
