"""Joining rows to the totals of their groups when one group may hold a large share of all rows.

Spark splits a skewed join only when both sides come straight from a shuffle, which an
aggregated side does not.  Here the rows of frequent groups stay in their tasks, and the
few totals of such groups are sent there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group is frequent when it holds more than one in so many rows; fewer groups than that can be frequent.
MAX_FREQUENT = 1000


def join_totals(rows: DataFrame, totals: DataFrame, key: str, size: str, count: int) -> DataFrame:
    """Inner join of ``rows`` to ``totals``, one row per ``key`` whose column ``size`` holds its number of rows.

    ``count`` is the number of all rows.  Rows with a null key match nothing.
    """
    frequent = F.broadcast(totals.where(F.col(size) * MAX_FREQUENT > count))
    others = rows.join(frequent.select(key), key, "left_anti").join(totals, key)
    return rows.join(frequent, key).unionByName(others)
