"""Convert times of day between `HH:MM:SS.ffffff` strings and microseconds since midnight."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

TIME_OF_DAY_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{6}\z"


def is_time_of_day(text: Column) -> Column:
    """Return whether the text is a valid time of day; false for null."""
    return text.isNotNull() & text.rlike(TIME_OF_DAY_PATTERN)


def _substring_as_int(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def extract_hour(text: Column) -> Column:
    """Extract the hour from a valid time of day."""
    return _substring_as_int(text, 1, 2)


def minutes_since_midnight(text: Column) -> Column:
    """Convert a valid time of day to minutes since midnight."""
    return extract_hour(text) * 60 + _substring_as_int(text, 4, 2)


def micros_since_midnight(text: Column) -> Column:
    """Convert a valid time of day to microseconds since midnight."""
    micros_in_minute = _substring_as_int(
        text, 7, 2
    ) * MICROS_PER_SECOND + _substring_as_int(text, 10, 6)
    return (
        minutes_since_midnight(text).cast("bigint") * MICROS_PER_MINUTE
        + micros_in_minute
    )


def format_micros(micros: Column) -> Column:
    """Format microseconds as `HH:MM:SS.ffffff`; the inverse of `micros_since_midnight`."""

    def format_field(unit: int, modulus: int, width: int) -> Column:
        return F.lpad((F.floor(micros / unit) % modulus).cast("string"), width, "0")

    hours = format_field(MICROS_PER_HOUR, 24, 2)
    minutes = format_field(MICROS_PER_MINUTE, 60, 2)
    seconds = format_field(MICROS_PER_SECOND, 60, 2)
    colon = F.lit(":")
    return F.concat(
        hours,
        colon,
        minutes,
        colon,
        seconds,
        F.lit("."),
        format_field(1, MICROS_PER_SECOND, 6),
    )
