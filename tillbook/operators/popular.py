"""Lookup of a table whose most wanted keys may each be in a large share of all rows.

An ordinary join sends all rows of a key to one task. Here the entries wanted most are
broadcast, in a number that does not grow with the data, and the rows that want them stay
where they are. Only rows with other keys, each of few rows, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: So many entries are broadcast.
MOST_WANTED = 1_000


def lookup_popular(rows: DataFrame, entries: DataFrame, key: str, wanted: Column) -> DataFrame:
    """Inner join of ``rows`` to ``entries``, which has one row per ``key``. Sorting by ``wanted``
    puts the entries that most rows ask for first."""
    first = entries.orderBy(wanted, key).limit(MOST_WANTED)
    return rows.join(F.broadcast(first), key).unionByName(
        rows.join(F.broadcast(first.select(key)), key, "left_anti").join(entries, key))
