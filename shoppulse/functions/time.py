"""Event-time helpers based on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

SHOP_TIMEZONE = "+08:00"


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{micros(duration)} microseconds"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Create a timestamp literal from epoch microseconds, or null for ``None``."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("bigint"))


def shift(ts: Column | str, offset: timedelta) -> Column:
    """Add a fixed duration to ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + micros(offset))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / micros(SECOND)


def period_number(ts: Column | str, size: timedelta) -> Column:
    """Return the index of the epoch-aligned period of length ``size`` that contains ``ts``."""
    if size < MICROSECOND:
        raise ValueError(f"a period must be longer than zero, got {size}")
    return floor_div(F.unix_micros(ts), micros(size))


def period_start(period_index: Column, size: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_micros(period_index.cast("bigint") * micros(size))


def window_end(ts: Column | str, size: timedelta) -> Column:
    """Return the exclusive end of the epoch-aligned tumbling window that contains ``ts``."""
    return period_start(period_number(ts, size) + 1, size).alias("window_end")


def to_local_date(ts: Column | str, zone: str = "UTC") -> Column:
    """Return the date of ``ts`` in ``zone``, an offset such as ``+08:00`` or a region name."""
    local_ts = ts if zone == "UTC" else F.from_utc_timestamp(ts, zone)
    return F.date_from_unix_date(period_number(local_ts, DAY).cast("int")).alias("day")


def day_start(day: Column | date, zone: str = "UTC") -> Column:
    """Return the timestamp at which ``day`` starts in ``zone``."""
    return F.to_utc_timestamp(period_start(F.unix_date(F.lit(day)), DAY), zone)


def format_utc(ts: Column | str) -> Column:
    """Format ``ts`` in UTC as ``yyyy-MM-dd HH:mm:ss``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")
