"""Typed reads of numbers landed as text.

Point-of-sale files carry amounts as text with dirt such as ``abc``, ``N/A``,
``12.90`` or values beyond 32 bits. Casting with ANSI rules would fail the whole
job on such a row, and a lenient cast would wrap. These helpers keep the job
running and make the bad value visible as NULL for the quality rules to count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed integer or decimal number, e.g. "12", "-1", "129.07", ".5".
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def to_int_truncated(col: Column) -> Column:
    """Text to int: spaces around the value ignored, decimals truncated toward zero,
    anything that is not a number or does not fit 32 bits becomes NULL.

    The text is cut at the decimal point before the cast, so digits behind it
    can never round the value, however many there are.
    """
    text = F.trim(col)
    whole = F.substring_index(text, ".", 1)
    value = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    return F.when(text.rlike(NUMBER_PATTERN), value)


def long_product(a: Column, b: Column) -> Column:
    """Product of two 32-bit values computed in 64 bits, so it cannot overflow."""
    return a.cast("long") * b.cast("long")
