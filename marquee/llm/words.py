"""Column expressions that cut texts into words and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A to Z in lower case; every other character stays as it is."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column, separators: str) -> Column:
    """The non-empty pieces between runs of ``separators`` (a regex class); null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{separators}+"), "")


# Everything in ASCII but digits and letters separates words; other characters belong to them.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def bounded_range(first: Column, last: Column) -> Column:
    """The whole numbers from ``first`` to ``last``, none if ``last`` is smaller."""
    return F.when(last >= first, F.sequence(first, last)).otherwise(
        F.array().cast("array<int>"))
