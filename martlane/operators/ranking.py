"""Ranking operators: top-k reports and exact quantile buckets at scale.

``exact_ntile`` gives the same buckets as ``ntile(n) OVER (ORDER BY ...)`` without
moving every row into one partition, which is what a window without
``PARTITION BY`` does.  The rows are range-partitioned on the full sort key and
sorted inside each partition; each row's partition number and position are
stored as columns and the rows are written as a table in the shared checkpoint
folder, so that the partition counts and the positions come from the same data
even if an executor is lost.  A row's global position is its position inside
its partition plus the number of rows in earlier partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.session import run_folder
from martlane.sources.tables import materialize


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank_no") -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order), numbered from 1.

    Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k followed by a
    merge of k rows per partition, so the limit never sorts the whole input.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def bucket_of_position(pos: Column, total: Column | int, n: int) -> Column:
    """Bucket (1..n) of the 0-based position ``pos`` among ``total`` rows, as ``ntile(n)`` numbers them.

    The first ``total mod n`` buckets hold ``total div n + 1`` rows, the rest ``total div n``.
    """
    total = F.lit(total) if isinstance(total, int) else total
    q = F.floor(total / F.lit(n)).cast("long")
    r = (total - q * F.lit(n)).cast("long")
    big = r * (q + F.lit(1))
    return (
        F.when(pos < big, F.floor(pos / (q + F.lit(1))) + F.lit(1))
        .otherwise(r + F.floor((pos - big) / q) + F.lit(1))
        .cast("bigint")
    )


def _positioned(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` with each row's 0-based position ``_rk_pos`` in the total order ``order``, and the row count ``_rk_total``."""
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_parts = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rk_part", F.spark_partition_id())
        .withColumn("_rk_id", F.monotonically_increasing_id())
    )
    # Written once: the counts below and the positions are read from the same files.
    sorted_parts = materialize(sorted_parts, run_folder(spark, "exact_ntile"))
    part_first = sorted_parts.groupBy("_rk_part").agg(
        F.count(F.lit(1)).alias("_rk_rows"), F.min("_rk_id").alias("_rk_first")
    )
    # One row per partition: the running count of rows in earlier partitions.
    offsets = part_first.select(
        "_rk_part",
        "_rk_first",
        (F.sum("_rk_rows").over(Window.orderBy("_rk_part")) - F.col("_rk_rows")).alias("_rk_offset"),
        F.sum("_rk_rows").over(Window.partitionBy(F.lit(1))).alias("_rk_total"),
    )
    positioned = sorted_parts.join(F.broadcast(offsets), "_rk_part")
    pos = F.col("_rk_offset") + (F.col("_rk_id") - F.col("_rk_first"))
    return positioned.withColumn("_rk_pos", pos).drop("_rk_part", "_rk_id", "_rk_first", "_rk_offset")


def exact_ntile(
    df: DataFrame,
    n: int,
    order: list[Column],
    out_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = ``ntile(n)`` over the whole frame in the total order ``order``.

    ``order`` must end with a unique column (or identical rows may swap buckets).
    """
    found = _positioned(df, order, partitions)
    return found.withColumn(out_col, bucket_of_position(F.col("_rk_pos"), F.col("_rk_total"), n)).drop("_rk_pos", "_rk_total")


def ntile_starts(df: DataFrame, n: int, key: Column) -> list[Column]:
    """The least ``key`` of each bucket but the first of ``ntile(n)`` in the order of ``key``, a struct unique to each row.

    These at most n - 1 values tell every row's bucket (:func:`ntile_from_starts`),
    so wide rows need not be sorted, nor joined to their buckets.  Of a large
    table only the rows near the starts are sorted: an even choice of keys says
    between which two keys each start lies, and exact counts over all rows
    confirm it.  If one does not lie there, all keys are sorted.
    """
    keys = df.select(key.alias("key"))
    total = keys.count()
    starts = sorted({b * (total // n) + min(b, total % n) for b in range(1, n)} & set(range(1, total)))
    found = _keys_between(keys, total, starts) if total > CHOSEN_KEYS else None
    return found or _keys_at(keys, starts)


# Keys that are sorted to find where the starts of buckets lie, and how far around a start's
# expected place among them it is looked for: over five standard deviations.
CHOSEN_KEYS = 100_000
KEYS_AROUND = 900


def _keys_at(keys: DataFrame, positions: list[int]) -> list[Column]:
    """The keys at these positions of the whole order, as constants."""
    if not positions:
        return []
    fields = keys.schema["key"].dataType.fields
    rows = _positioned(keys, [F.col("key")]).where(F.col("_rk_pos").isin(positions)).orderBy("_rk_pos").select("key.*").collect()
    return [F.struct(*[F.lit(r[f.name]).cast(f.dataType).alias(f.name) for f in fields]) for r in rows]


def _keys_between(keys: DataFrame, total: int, positions: list[int]) -> list[Column] | None:
    """As :func:`_keys_at`, sorting only keys near the positions; None if a position lies elsewhere."""
    chosen = materialize(keys.sample(CHOSEN_KEYS / total, seed=7), run_folder(keys.sparkSession, "ntile_keys"))
    size = chosen.count()
    around = [(p * size // total - KEYS_AROUND, p * size // total + KEYS_AROUND) for p in positions]
    if any(low < 0 or high >= size for low, high in around):
        return None
    wanted = sorted({p for pair in around for p in pair})
    bound = dict(zip(wanted, _keys_at(chosen, wanted)))
    k = F.col("key")
    near = reduce(Column.__or__, [(k >= bound[low]) & (k < bound[high]) for low, high in around])
    figures = [
        F.struct(F.count_if(k < bound[low]), F.count_if(k < bound[high]), F.count_if((k < bound[low]) & ~near))
        for low, high in around
    ]
    counts = keys.agg(*figures).first()
    if any(not below <= p < upto for p, (below, upto, _) in zip(positions, counts)):
        return None
    return _keys_at(keys.where(near), [p - left_out for p, (_, _, left_out) in zip(positions, counts)])


def ntile_from_starts(starts: list[Column], key: Column) -> Column:
    """The bucket, from 1, of the row with this ``key``."""
    bucket = F.lit(1).cast("bigint")
    for start in starts:
        bucket += (key >= start).cast("bigint")
    return bucket
