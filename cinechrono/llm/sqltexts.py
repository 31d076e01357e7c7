"""Column expressions over words, shared by the operators that stay in SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is named."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of characters other than blank and control characters 9 to 13."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), "")


def least_flipped(hashes: Column, count: int) -> list[Column]:
    """The least hash after flipping fixed bits, for ``count`` sets of bits: two
    sets agree in each with a chance of their Jaccard similarity."""

    def flip(i: int) -> Callable[[Column], Column]:
        bits = 0x9E3779B97F4A7C15 * (i + 1) % (1 << 64)
        # Longs are signed: without the top bit, negative hashes would win every time.
        return lambda x: x.bitwiseXOR(F.lit(bits - (bits >> 63 << 64)))

    return [F.array_min(F.transform(hashes, flip(i))) for i in range(count)]


def positions(count: Column) -> Column:
    """0 to count - 1; empty for no or a negative count."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def grams(hashes: Column, size: int) -> Column:
    """A hash of each run of ``size`` neighbours of an array of numbers."""
    return F.transform(positions(F.size(hashes) - (size - 1)), lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(size)]))
