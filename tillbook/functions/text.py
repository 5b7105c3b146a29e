"""String helpers shared by the cleaning rules.

``trim`` in Spark strips spaces only (tabs survive), which is the behaviour the
cleaning rules want: "blank" means NULL or nothing left after removing spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(col: Column) -> Column:
    """True when the value is NULL or has zero length after trimming spaces."""
    return col.isNull() | (F.length(F.trim(col)) == 0)


def not_blank(col: Column) -> Column:
    """True only for a value with something left after trimming spaces.

    Never NULL, so it can serve directly as a pass/fail predicate.
    """
    return F.coalesce(F.length(F.trim(col)) > 0, F.lit(False))


def title_case(col: Column) -> Column:
    """Trim spaces, then upper-case the first letter of each space-separated word
    and lower-case the rest ('USB-c' gives 'Usb-c'). NULL stays NULL."""
    return F.initcap(F.trim(col))


def normalise_name(col: Column) -> Column:
    """Join key for free-typed names: outer spaces removed, upper-cased."""
    return F.upper(F.trim(col))


def default(col: Column, value) -> Column:
    """Replace NULL only; a blank string stays blank."""
    return F.coalesce(col, F.lit(value))
