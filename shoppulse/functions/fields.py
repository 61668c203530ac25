"""Strict parsers for log line fields. Each parser returns null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EPOCH_SECONDS = 253_402_300_799

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A *+[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
_TIMESTAMP_PATTERN = (
    r"\A(\d\d)/(\d\d)/(?!0000)(\d{4}):((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)\z"
)


def is_finite(number: Column | str) -> Column:
    """Check that a double is finite. Spark orders NaN above infinity, so one comparison suffices."""
    return F.abs(number) < float("inf")


def int64(text: Column) -> Column:
    """Parse a 64-bit integer written as ASCII digits with an optional sign."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def int32(text: Column) -> Column:
    """Parse a 32-bit integer (optional sign, ASCII digits), cast to bigint like all other IDs."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int")).cast("bigint")


def epoch_seconds(text: Column) -> Column:
    """Parse integer epoch seconds for the years 1970-9999, which rules out epoch milliseconds."""
    seconds = int64(text)
    return F.timestamp_seconds(F.when(seconds.between(0, MAX_EPOCH_SECONDS), seconds))


def finite_double(text: Column) -> Column:
    """Parse a finite decimal number, allowing an exponent and surrounding spaces."""
    number = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(is_finite(number), number)


def clock_time(text: Column, zone: str = "UTC") -> Column:
    """Parse a valid local timestamp in ``zone``, formatted exactly as ``dd/MM/yyyy:HH:mm:ss``."""
    iso_text = F.regexp_replace(
        F.regexp_extract(text, _TIMESTAMP_PATTERN, 0),
        _TIMESTAMP_PATTERN,
        "$3-$2-$1T$4Z",
    )
    return F.to_utc_timestamp(iso_text.try_cast("timestamp"), zone)
