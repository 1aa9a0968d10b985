"""A blocked Bloom filter made of DataFrame rows.

Each row is one block of eight 32-bit words.  A value picks its block and one bit in every
word, so asking about a value reads a single row.  Building is a grouped ``bit_or`` with
map-side combination, asking is a broadcast join, and both stay inside generated JVM code.

A filter never has more than ``MAX_BLOCKS`` rows (some 20 MB when broadcast).  When more
values are listed than it has room for, more values pass by mistake; those who ask must
follow up with an exact join in any case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 256 bits hold about 20 values with one mistake in several hundred.
VALUES_PER_BLOCK = 20
MAX_BLOCKS = 1 << 18
WORDS = 8


def _bit(value: Column, word: int) -> Column:
    """The bit that ``value`` sets in one word of its block."""
    picked = F.shiftrightunsigned(F.xxhash64(value, F.lit(word)), 59).cast("int")
    return F.call_function("shiftleft", F.lit(1), picked)


def _block(value: Column, blocks: int) -> Column:
    return F.pmod(F.hash(value), F.lit(blocks))


def build_filter(values: DataFrame, column: str, count: int) -> tuple[DataFrame, int]:
    """The filter of the non-null values of ``column``, ``count`` being about how many there are."""
    blocks = min(MAX_BLOCKS, max(1, count // VALUES_PER_BLOCK))
    value = F.col(column)
    words = [F.bit_or(_bit(value, k)).alias(f"_w{k}") for k in range(WORDS)]
    return values.where(value.isNotNull()).groupBy(_block(value, blocks).alias("_block")).agg(*words), blocks


def maybe_listed(rows: DataFrame, value: Column, listed: tuple[DataFrame, int]) -> DataFrame:
    """The rows whose ``value`` may be in the filter; rows whose value is listed always stay."""
    table, blocks = listed
    asked = rows.withColumn("_block", _block(value, blocks)).join(F.broadcast(table), "_block")
    for k in range(WORDS):
        asked = asked.where(F.col(f"_w{k}").bitwiseAND(_bit(value, k)) != 0)
    return asked.drop("_block", *[f"_w{k}" for k in range(WORDS)])
