"""Event-time conversions from epoch numbers, exact to the microsecond."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_calendar(seconds: Column) -> Column:
    """Epoch seconds within the years 1 to 9999, else null: a clock in other units, or no number."""
    return F.when(seconds.between(-62135596800, 253402300799), seconds)


def from_epoch_seconds(c: str | Column) -> Column:
    """Whole epoch seconds to a UTC instant; null outside the calendar."""
    return F.timestamp_seconds(_in_calendar(_col(c)))


def from_epoch_fractional(c: str | Column) -> Column:
    """Fractional epoch seconds (a double) to an instant rounded to the nearest
    microsecond; null outside the calendar and for values that are not numbers."""
    return F.timestamp_micros(F.round(_in_calendar(_col(c)) * 1_000_000).cast("bigint"))


def from_epoch_millis(c: str | Column) -> Column:
    """Epoch milliseconds to a UTC instant."""
    return F.timestamp_millis(_col(c))


def floor_div(c: str | Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity, without floating point."""
    value = _col(c)
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def from_epoch_nanos(c: str | Column) -> Column:
    """Epoch nanoseconds to an instant, truncated toward negative infinity to microseconds."""
    return F.timestamp_micros(floor_div(c, 1000))


def utc_date_of_seconds(c: str | Column) -> Column:
    """UTC calendar date of epoch seconds (whole or fractional), whatever the session time zone."""
    return F.date_from_unix_date(F.floor(_in_calendar(_col(c)) / F.lit(86400)).cast("int"))


def deadline(time: str | Column, interval: str = "2 minutes") -> Column:
    """A timestamp plus an interval literal."""
    return _col(time) + F.expr(f"INTERVAL {interval}")
