"""Business bands derived from a single value.

Each band is a CASE over ordered thresholds; the first matching test wins and
NULL falls through to the default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Deal-size bands in the order they are tested: (label, amount strictly below).
DEAL_SIZE_BANDS: tuple[tuple[str, int], ...] = (("SMALL", 100000),)
DEAL_SIZE_DEFAULT = "MID_MARKET"

# Product price segments: (label, unit price strictly above), tested in order.
PRICE_SEGMENTS: tuple[tuple[str, int], ...] = (("PREMIUM", 10000), ("MID_RANGE", 5000))
PRICE_SEGMENT_DEFAULT = "BUDGET"


def deal_size(amount: Column, bands: Sequence[tuple[str, float]] = DEAL_SIZE_BANDS,
              otherwise: str = DEAL_SIZE_DEFAULT) -> Column:
    """Band of a deal amount; NULL amounts take the default band."""
    expr = None
    for label, below in bands:
        expr = (F.when(amount < below, F.lit(label)) if expr is None
                else expr.when(amount < below, F.lit(label)))
    return F.lit(otherwise) if expr is None else expr.otherwise(F.lit(otherwise))


def product_segment(price: Column, segments: Sequence[tuple[str, float]] = PRICE_SEGMENTS,
                    otherwise: str = PRICE_SEGMENT_DEFAULT) -> Column:
    """Price segment from the unrounded unit price; NULL is the default segment."""
    expr = None
    for label, above in segments:
        expr = (F.when(price > above, F.lit(label)) if expr is None
                else expr.when(price > above, F.lit(label)))
    return F.lit(otherwise) if expr is None else expr.otherwise(F.lit(otherwise))


def inventory_status(stock: Column, reorder_level: Column) -> Column:
    """'LOW_STOCK' when stock is strictly below the reorder level, else 'HEALTHY'
    (also when either value is NULL)."""
    return F.when(stock < reorder_level, F.lit("LOW_STOCK")).otherwise(F.lit("HEALTHY"))


def is_current(end_at: Column) -> Column:
    """A history row is the current version when its end is open (NULL)."""
    return end_at.isNull()
