"""Small frame operators used by analysts: completeness filters, column picks, previews and counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no NULL in any column (or in any listed column)."""
    return df.dropna(how="any", subset=subset)


def incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows with at least one NULL."""
    any_null = F.lit(False)
    for c in df.columns:
        any_null = any_null | F.col(f"`{c}`").isNull()
    return df.where(any_null)


def select_columns(
    df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None, numeric_only: bool = False
) -> DataFrame:
    """Keep the listed columns that exist, drop named ones, or keep only numeric ones."""
    cols = [c for c in df.columns if keep is None or c in keep]
    cols = [c for c in cols if not drop or c not in drop]
    if numeric_only:
        types = {f.name: f.dataType for f in df.schema.fields}
        cols = [c for c in cols if isinstance(types[c], _NUMERIC)]
    return df.select(*[F.col(f"`{c}`") for c in cols])


def preview(df: DataFrame, n: int, order_by: list[Column], last: bool = False) -> DataFrame:
    """The first (or last) ``n`` rows in the given order; a per-partition top-n, never a full sort."""
    order = [c.desc() for c in order_by] if last else order_by
    return df.orderBy(*order).limit(n)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, total_rows) for each table, one aggregate per table."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("total_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, NULL included."""
    return df.select(column).distinct()


def date_range(df: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """Earliest and latest value of a date or timestamp column, overall or per group."""
    return df.groupBy(*by or []).agg(F.min(column).alias("earliest"), F.max(column).alias("latest"))


def column_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for every row and listed column; the columns share one type."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns]
    return df.select(F.inline(F.array(*pairs)))


def column_value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per distinct value of each listed column, NULL included, in one pass over the table."""
    return column_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def describe_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: non-NULL count, distinct count, most frequent value (ties to the least), its frequency, range.

    All figures come from per-value counts, which combine map-side, so a column
    dominated by one value does not skew the work.  A column without values has
    zero counts and NULL values.
    """
    counts = column_value_counts(df, columns).where(F.col("value").isNotNull())
    top = F.min(F.struct((-F.col("row_count")).alias("neg"), F.col("value").alias("v")))
    found = counts.groupBy("column_name").agg(
        F.sum("row_count").alias("_count"),
        F.count(F.lit(1)).alias("_unique"),
        top.alias("_top"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name",
        F.coalesce("_count", F.lit(0)).alias("count"),
        F.coalesce("_unique", F.lit(0)).alias("unique"),
        F.col("_top.v").alias("top"),
        F.coalesce(-F.col("_top.neg"), F.lit(0)).alias("freq"),
        "least",
        "greatest",
    )
