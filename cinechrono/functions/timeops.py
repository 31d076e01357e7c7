"""Elapsed-time arithmetic on wall-clock timestamps.

Whole days are *floored elapsed time* (23:00 to 01:00 the next day is 0 days,
two hours backwards is -1), not counts of midnights as ``datediff`` gives.
All arithmetic stays in exact 64-bit microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding towards minus infinity.

    The numerator is made an exact multiple first, so the quotient is exact for
    any magnitude below 2**53 (285 years in microseconds).
    """
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def elapsed_micros(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds."""
    return F.timestamp_diff("MICROSECOND", start, end)


def floor_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, floored."""
    return floor_div(elapsed_micros(start, end), MICROS_PER_DAY)


def floor_seconds(start: Column, end: Column) -> Column:
    return floor_div(elapsed_micros(start, end), MICROS_PER_SECOND)


def time_bucket(ts: Column, seconds: int) -> Column:
    """Index of the ``seconds``-wide slice of time that holds ``ts``."""
    return floor_div(F.timestamp_diff("SECOND", epoch(), ts), seconds)
