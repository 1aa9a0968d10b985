"""Statistics operators: correlations, exact quantiles, box-plot figures, summaries.

Exact quantiles first count each (group, value) pair, which combines map-side,
and then rank the counts in slices of neighbouring values, so that a group of
any size is spread over many tasks.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.operators.frames import column_values
from martlane.session import run_folder
from martlane.sources.tables import materialize


def pearson(a: Column, b: Column) -> Column:
    """Pearson coefficient over rows where both are present.

    NULL when fewer than two such rows exist or either side is constant there.
    """
    a2 = F.when(b.isNotNull(), a)
    b2 = F.when(a.isNotNull(), b)
    defined = (F.count(a2) >= 2) & (F.var_pop(a2) > 0) & (F.var_pop(b2) > 0)
    # The ratio is formed with try_divide: Spark's corr divides by zero on a
    # constant column, which fails the job under ANSI mode.
    r = F.try_divide(F.covar_pop(a2, b2), F.sqrt(F.var_pop(a2) * F.var_pop(b2)))
    return F.when(defined, r)


def correlation_matrix(df: DataFrame, columns: list[str], listwise: bool) -> DataFrame:
    """Long-form Pearson matrix, one row per ordered pair, in one aggregate.

    ``listwise`` first drops rows with any of the columns missing and reports
    ``kept_rows``; otherwise each pair uses the rows where both are present and
    reports that count as ``pairs``.
    """
    data = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    if listwise:
        data = data.dropna(how="any", subset=columns)
    aggs = []
    for i, j in product(range(len(columns)), repeat=2):
        a, b = F.col(columns[i]), F.col(columns[j])
        r = pearson(a, b)
        if i == j:
            r = F.when(r.isNotNull(), F.lit(1.0))
        aggs.append(r.alias(f"r_{i}_{j}"))
        aggs.append(F.count(F.when(a.isNotNull() & b.isNotNull(), F.lit(1))).alias(f"n_{i}_{j}"))
    wide = data.agg(*aggs)
    count_name = "kept_rows" if listwise else "pairs"
    rows = [
        F.struct(
            F.lit(columns[i]).alias("col_a"),
            F.lit(columns[j]).alias("col_b"),
            F.col(f"r_{i}_{j}").alias("correlation"),
            F.col(f"n_{i}_{j}").cast("bigint").alias(count_name),
        )
        for i, j in product(range(len(columns)), repeat=2)
    ]
    out = wide.select(F.inline(F.array(*rows)))
    if listwise:
        return out.select("col_a", "col_b", "correlation", "kept_rows")
    return out.select("col_a", "col_b", "pairs", "correlation")


def ranked_counts(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Rows per (group, value) with ``_upto`` and ``_rows``: rows of the group up to that value, and all its rows.

    The counts are cut into slices of neighbouring values and written once, so
    that slice numbers stay the same when an executor is lost.  Running counts
    are formed inside a slice and moved on by the rows of the slices before it:
    no task holds a whole group.  Rows with a NULL value or group are left out.
    """
    spark = df.sparkSession
    counts = df.dropna(subset=[*group, value]).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = counts.repartitionByRange(slices, *group, value).withColumn("_slice", F.spark_partition_id())
    sliced = materialize(sliced, run_folder(spark, "ranked_counts"))
    whole = Window.partitionBy(*group)
    starts = (
        sliced.groupBy("_slice", *group)
        .agg(F.sum("_n").alias("_in_slice"))
        .select(
            "_slice",
            *group,
            (F.sum("_in_slice").over(whole.orderBy("_slice")) - F.col("_in_slice")).alias("_start"),
            F.sum("_in_slice").over(whole).alias("_rows"),
        )
    )
    running = F.sum("_n").over(Window.partitionBy("_slice", *group).orderBy(value))
    return (
        sliced.withColumn("_running", running)
        .join(starts, ["_slice", *group])
        .select(*group, value, "_n", (F.col("_start") + F.col("_running")).alias("_upto"), "_rows")
    )


def interpolated_quantiles(ranked: DataFrame, group: list[str], value: str, qs: list[float]) -> DataFrame:
    """Per group of :func:`ranked_counts`: ``_rows``, and quantiles ``_q`` interpolated between order statistics."""
    v = F.col(value).cast("double")

    def value_at(position: Column) -> Column:
        return F.max(F.when((position >= F.col("_upto") - F.col("_n")) & (position < F.col("_upto")), v))

    found = []
    for q in qs:
        position = F.lit(q) * (F.col("_rows") - 1)
        low, high = value_at(F.floor(position)), value_at(F.ceil(position))
        found.append(low + (high - low) * F.max(position - F.floor(position)))
    return ranked.groupBy(*group).agg(F.max("_rows").cast("bigint").alias("_rows"), F.array(*found).alias("_q"))


def discrete_quantile(value: str, q: float) -> Column:
    """Aggregate over :func:`ranked_counts`: the least value that at least a share ``q`` of the rows do not exceed."""
    return F.min(F.when(F.col("_upto") >= F.lit(q) * F.col("_rows"), F.col(value)))


def box_stats(df: DataFrame, group: str | list[str], value: str) -> DataFrame:
    """Per group: n, quartiles, Tukey whiskers (1.5 IQR) and the outlier count."""
    group = [group] if isinstance(group, str) else group
    ranked = ranked_counts(df, group, value)
    quart = interpolated_quantiles(ranked, group, value, [0.25, 0.5, 0.75]).select(
        *group,
        F.col("_rows").alias("n"),
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    fenced = quart.withColumn("_lo", F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))
    )
    v = F.col(value).cast("double")
    joined = ranked.join(fenced, group)
    return joined.groupBy(*group, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("outliers"),
    )


def describe_numeric(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per column.

    One aggregate gives the moments of all columns, and one ranking of their
    (column, value) counts gives all quartiles.
    """
    numbers = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    figures = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(c).alias("count"),
            F.avg(c).alias("mean"),
            F.stddev_samp(c).alias("stddev"),
            F.min(c).alias("min"),
            F.max(c).alias("max"),
        )
        for c in columns
    ]
    moments = numbers.agg(F.array(*figures).alias("_figures")).select(F.inline("_figures"))
    ranked = ranked_counts(column_values(numbers, columns), ["column_name"], "value")
    quartiles = interpolated_quantiles(ranked, ["column_name"], "value", [0.25, 0.5, 0.75])
    return moments.join(quartiles, "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "count",
        "mean",
        "stddev",
        "min",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max",
    )
