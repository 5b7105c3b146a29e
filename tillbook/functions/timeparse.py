"""Parsing of the point-of-sale sale time.

Tills write ``dd-MMM-yyyy hh.mm.ss a`` (e.g. ``05-Jan-2025 01.00.00 PM``) on a
12-hour clock, with the month and the AM/PM marker in any letter case.
Spark's datetime parser is case-insensitive, needs the two-digit day and hour
the pattern names, rejects hours outside 01..12 and impossible dates such as
``31-Feb-2025``, and allows nothing before or after the pattern; the
``try_`` form turns every such text (ISO text, unpadded fields, dirt) into NULL
instead of failing the job. It is one built-in expression per value, with no
regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALE_TIME_FORMAT = "dd-MMM-yyyy hh.mm.ss a"


def parse_sale_timestamp(col: Column) -> Column:
    """Sale time text to a UTC timestamp, NULL when the text does not fit."""
    return F.try_to_timestamp(col, F.lit(SALE_TIME_FORMAT))
