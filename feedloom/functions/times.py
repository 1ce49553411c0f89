"""Conversions between timestamps, ISO strings and epoch values, independent of the session time zone."""

from datetime import UTC, datetime, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

EpochUnit = Literal["seconds", "millis"]

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DAY_MS = 86_400_000

_LOCAL_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_MICROS_PER_UNIT = {"seconds": 1_000_000, "millis": 1000}


def to_millis(duration: timedelta) -> int:
    """Convert a window or bar duration to a positive whole number of milliseconds."""
    millis, remainder = divmod(duration, timedelta(milliseconds=1))
    if millis <= 0 or remainder:
        raise ValueError(
            f"expected a positive whole number of milliseconds, got {duration}"
        )
    return millis


def parse_timestamp(text: Column) -> Column:
    """Parse a full ISO datetime, truncated to microseconds, returning null for any other input.

    The time zone defaults to UTC. The regexes are needed because a plain cast also accepts ``2025``.
    """
    with_timezone = F.when(
        text.rlike(_LOCAL_TIME_PATTERN + _TIMEZONE_PATTERN + r"\z"), text
    ).when(text.rlike(_LOCAL_TIME_PATTERN + r"\z"), F.concat(text, F.lit("Z")))
    return with_timezone.try_cast("timestamp")


def from_epoch(epoch: Column, unit: EpochUnit = "seconds") -> Column:
    """Convert an epoch value to a timestamp, returning null if it is out of range."""
    limit = (2**63 - 1) // _MICROS_PER_UNIT[unit]
    return F.timestamp_micros(
        F.when(epoch.between(-limit, limit), epoch) * _MICROS_PER_UNIT[unit]
    )


def to_epoch(timestamp: Column, unit: EpochUnit = "seconds") -> Column:
    """Convert a timestamp to an epoch value, rounding down."""
    return {"seconds": F.unix_seconds, "millis": F.unix_millis}[unit](timestamp)


def whole_second_ms(timestamp: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, truncated to whole seconds."""
    return F.unix_seconds(timestamp) * 1000


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS`` in UTC, with six fractional digits unless they are all zero."""
    text = F.translate(_format_utc(timestamp), " ", "T")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def format_slash_timestamp(timestamp: Column) -> Column:
    """Format as ``YYYY/MM/DD HH:MM:SS`` in UTC, which search indexes auto-detect as a date."""
    return F.translate(F.substring_index(_format_utc(timestamp), ".", 1), "-", "/")


def _format_utc(timestamp: Column) -> Column:
    # date_format would apply the session time zone; casting a TIMESTAMP_NTZ to string does not.
    epoch_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch_ntz).cast(
        "string"
    )
