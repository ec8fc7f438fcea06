"""Strict parsers for numeric and time strings. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, split_part, trim, when

INTEGER = r"[+-]?[0-9]+"
DECIMAL_PATTERN = rf"{INTEGER}(\.[0-9]+)?"
SCIENTIFIC_NUMBER_PATTERN = rf"{DECIMAL_PATTERN}([eE]{INTEGER})?"
ISO_TIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
MONTH_FIRST_TIME_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}:[0-9]{2})"
DURATION_PATTERN = r"[0-9]+:[0-9]+:[0-9]+"
TIME_OF_DAY_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]|24:00"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_number(
    text: Column, data_type: str, pattern: str = DECIMAL_PATTERN
) -> Column:
    """Parse a number, ignoring leading and trailing spaces."""
    trimmed = trim(text)
    return when(full_match(trimmed, pattern), trimmed.try_cast(data_type))


def parse_iso_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp, ignoring leading and trailing spaces."""
    trimmed = trim(text)
    return when(
        full_match(trimmed, ISO_TIME_PATTERN), trimmed.try_cast("timestamp_ntz")
    )


def parse_month_first_time(text: Column) -> Column:
    """Parse a valid ``M/d/yyyy H:mm`` timestamp."""
    year_first = regexp_replace(text, MONTH_FIRST_TIME_PATTERN, "$3-$1-$2 $4:00")
    return when(
        full_match(text, MONTH_FIRST_TIME_PATTERN), year_first.try_cast("timestamp_ntz")
    )


def parse_duration(text: Column) -> Column:
    """Parse ``hours:minutes:seconds`` into total seconds. The components have no upper limit."""
    hours, minutes, seconds = (
        split_part(text, lit(":"), lit(n)).try_cast("decimal(20,0)") for n in (1, 2, 3)
    )
    return when(
        full_match(text, DURATION_PATTERN),
        (hours * 3600 + minutes * 60 + seconds).try_cast("bigint"),
    )


def parse_clock(text: Column) -> Column:
    """Parse a strict ``HH:mm`` time, from 00:00 to 24:00, into minutes since midnight."""
    return when(
        full_match(text, TIME_OF_DAY_PATTERN),
        text.substr(1, 2).try_cast("int") * 60 + text.substr(4, 2).try_cast("int"),
    )
