"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_EPOCH = "1970-01-01"


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_add(F.lit(_EPOCH).cast("date"), days)


def utc_hour_start(ts: Column) -> Column:
    """Start of the whole UTC hour holding an instant."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_day_start(day: Column) -> Column:
    """Midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(_MICROS_PER_DAY))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from earlier to later, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("long")


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def utc_instant(text: str) -> Column:
    """An instant written as 'yyyy-MM-dd HH:mm:ss', read as UTC whatever the session time zone."""
    return F.lit(f"{text}+00:00").cast("timestamp")
