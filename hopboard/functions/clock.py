"""Timestamp arithmetic that is independent of the session and system time zones."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    replace,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to an epoch-aligned multiple of ``seconds``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, seconds * MICROS_PER_SECOND))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds`` to ``timestamp``."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on ``day`` as a timestamp literal. Unlike a date comparison, it allows predicate pushdown."""
    return lit(datetime.combine(day, time(), UTC))


def format_local_time(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Format ``timestamp`` as local time in ``time_zone``, e.g. ``2024-01-31T09:05:00``."""
    since_epoch = unix_seconds(timestamp).cast("interval second")
    local_time = lit("1970-01-01").cast("timestamp_ntz") + since_epoch
    if time_zone != "UTC":
        local_time = convert_timezone(lit("UTC"), lit(time_zone), local_time)
    # Avoid date_format: it uses the session time zone and shifts times that fall in that zone's DST gap.
    return replace(local_time.cast("string"), lit(" "), lit("T"))
