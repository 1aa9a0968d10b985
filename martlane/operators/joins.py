"""Join helpers with explicit size and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, key: str) -> int:
    """How many values of ``key`` stand on more than one row; a left join to such a table multiplies rows."""
    return df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").count()


def adaptive_skew_join(spark) -> bool:
    """Whether the session splits skewed join partitions at run time."""
    conf = spark.conf
    return (
        conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
        and conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true"
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str = "left",
    hot_share: float = 0.01,
    salts: int = 32,
    key_source: DataFrame | None = None,
    force: bool = False,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``keys``, spreading keys that hold many ``big`` rows.

    A key is hot when it holds more than ``hot_share`` of ``big``'s rows, so there
    are at most ``1 / hot_share`` hot keys and their list is safe to broadcast.
    Rows of a hot key on the big side get a salt from a hash of the whole row;
    that key's rows on the small side are repeated once per salt.  Every big row
    still meets each of its matches exactly once, so inner and left joins keep
    their meaning (and their fan-out), while a hot key is joined by ``salts``
    tasks instead of one.  All steps are lazy: the key counts and the total are
    part of the same plan.  ``key_source`` is a cheaper frame with the same key
    columns whose key counts decide hotness (by default ``big`` itself).

    When the session runs adaptive execution with skew-join handling, Spark
    already splits an oversized join partition at run time without the extra
    counting pass, so the plain join is used unless ``force`` is set.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    if not force and adaptive_skew_join(big.sparkSession):
        return big.join(small, keys, how)
    source = key_source if key_source is not None else big
    total = source.agg(F.count(F.lit(1))).scalar()
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    hot = (
        source.where(present)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > total * F.lit(hot_share))
        .select(*keys, F.lit(True).alias("_hot"))
    )
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    big_salted = big.join(F.broadcast(hot), keys, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("int")
    )
    small_salted = small.join(F.broadcast(hot), keys, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    )
    joined = big_salted.drop("_hot").join(small_salted.drop("_hot"), keys + ["_salt"], how)
    return joined.drop("_salt")
