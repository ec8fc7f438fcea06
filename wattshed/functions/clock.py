"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

These functions are independent of the session time zone, so every day has 24 hours. They avoid
``date_trunc`` and ``date_format``, which shift timestamps that fall in a daylight-saving gap.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    cos,
    format_string,
    lit,
    sin,
    timestamp_add,
    unix_timestamp,
    weekday,
    when,
)

from wattshed.functions.numbers import floor_div

QUARTER_HOUR_SECONDS = 900
HOUR = 3600
DAY = 86400
MINUTES_PER_DAY = 1440
HOURS_PER_WEEK = 168
EPOCH = datetime(1970, 1, 1)

# Inclusive hour ranges of the network's peak and valley (off-peak) tariff bands; all other hours are flat.
PEAK_HOURS = (17, 21)
VALLEY_HOURS = (0, 6)


def time_literal(value: datetime | date | None) -> Column:
    """Convert a Python datetime or date to a ``timestamp_ntz`` literal."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def epoch_seconds(time: Column | str) -> Column:
    """Return the whole wall-clock seconds since 1970-01-01."""
    return unix_timestamp(time)


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert nanoseconds since 1970-01-01 to a timestamp, floored to microseconds."""
    return timestamp_add("MICROSECOND", floor_div(nanos, 1000), time_literal(EPOCH))


def time_bucket(time: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``time``."""
    return floor_div(epoch_seconds(time), bucket_seconds)


def datetime_to_bucket(value: datetime, bucket_seconds: int) -> int:
    """Return the ``time_bucket`` index of a Python datetime."""
    return (value - EPOCH) // timedelta(seconds=bucket_seconds)


def bucket_start(bucket: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp of a time bucket."""
    return timestamp_add(
        "SECOND", bucket.cast("bigint") * bucket_seconds, time_literal(EPOCH)
    )


def on_grid(time: Column, bucket_seconds: int) -> Column:
    """Check whether ``time`` falls exactly on a bucket boundary."""
    return time == bucket_start(time_bucket(time, bucket_seconds), bucket_seconds)


def add_hours(time: Column | str, hours: Column | int) -> Column:
    """Add the given number of hours to ``time``."""
    return timestamp_add("HOUR", lit(hours), time)


def week_slot(time: Column | str) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167."""
    return weekday(time) * 24 + F.hour(time)


def is_weekend(time: Column | str) -> Column:
    """Check whether ``time`` is on a Saturday or Sunday."""
    return weekday(time) >= 5


def day_type(time: Column | str) -> Column:
    """Classify ``time`` as ``weekend`` or ``weekday``."""
    return when(is_weekend(time), "weekend").otherwise("weekday")


def tariff_band(time: Column | str) -> Column:
    """Classify ``time`` as ``valley``, ``peak`` or ``flat`` by hour of day."""
    return lookup_by_hour(time, {VALLEY_HOURS: "valley", PEAK_HOURS: "peak"}, "flat")


def lookup_by_hour(
    time: Column | str, values_by_range: dict[tuple[int, int], object], default: object
) -> Column:
    """Look up the hour of ``time`` in a mapping of inclusive hour ranges, falling back to ``default``."""
    hour = F.hour(time)
    return coalesce(
        *(
            when(hour.between(*hour_range), value)
            for hour_range, value in values_by_range.items()
        ),
        lit(default),
    )


def encode_cyclic(name: str, position: Column, period: int) -> dict[str, Column]:
    """Encode a cyclical feature as sine and cosine, so the end of the cycle is adjacent to its start."""
    angle = position * math.tau / period
    return {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}


def clock_text(minute_of_day: Column) -> Column:
    """Format minutes since midnight as ``HH:mm``."""
    return format_string("%02d:%02d", floor_div(minute_of_day, 60), minute_of_day % 60)
