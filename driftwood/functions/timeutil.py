"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with microsecond precision (DOUBLE)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds, truncated toward zero (BIGINT).

    Computed from microseconds, so it never wraps after a day and is negative
    when ``end`` is earlier than ``start``.
    """
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.when(micros >= 0, F.floor(micros / MICROS_PER_SECOND)).otherwise(
        -F.floor(-micros / MICROS_PER_SECOND)).cast("bigint")
