"""Monitoring the landing tables: load volume, gaps, duplicate keys, orphans and profiles.

Every operator takes a mapping of table name to landing DataFrame and unions
one small aggregate per table, so the work per table is a single scan plus, at
most, one shuffle of pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.casts import blank_to_null
from martlane.operators.frames import column_value_counts, describe_text
from martlane.operators.joins import repeated_keys
from martlane.schemas import ENTITY_BY_NAME, LOAD_STAMP, STAMPED_TABLES


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_days(tables: dict[str, DataFrame], names: tuple[str, ...] = STAMPED_TABLES) -> DataFrame:
    """Rows per (table, load day) for the tables that carry a load stamp."""
    parts = [
        tables[n]
        .where(F.col(LOAD_STAMP).isNotNull())
        .groupBy(F.to_date(LOAD_STAMP).alias("load_date"))
        .agg(F.count(F.lit(1)).alias("rows_loaded"))
        .select(F.lit(n).alias("table_name"), "load_date", "rows_loaded")
        for n in names
        if n in tables
    ]
    return _union(parts)


def daily_load_volume(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows landed per table per load day, with each table's last load day."""
    days = load_days(tables)
    # The window runs over the per-day rows of one table: at most one row per calendar day.
    last = F.max("load_date").over(Window.partitionBy("table_name"))
    return days.select("table_name", "load_date", "rows_loaded", last.alias("last_load_date"))


def missing_load_days(tables: dict[str, DataFrame]) -> DataFrame:
    """Calendar days strictly between a table's first and last load day with no rows."""
    days = load_days(tables).select("table_name", "load_date")
    span = days.groupBy("table_name").agg(F.min("load_date").alias("_first"), F.max("load_date").alias("_last"))
    inner = span.where(F.datediff("_last", "_first") > 1).select(
        "table_name",
        F.explode(F.sequence(F.date_add("_first", 1), F.date_sub("_last", 1))).alias("missing_date"),
    )
    return inner.join(
        days.withColumnRenamed("load_date", "missing_date"), ["table_name", "missing_date"], "left_anti"
    )


def declared_key_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows with a complete key, repeated key values and excess rows."""
    parts = []
    for name, df in tables.items():
        key = list(ENTITY_BY_NAME[name].key)
        complete = F.lit(True)
        for c in key:
            complete = complete & F.col(c).isNotNull() & (F.col(c) != "")
        per_key = df.where(complete).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        stats = per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("keyed_rows"),
            F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_keys"),
            F.count(F.lit(1)).alias("_distinct"),
        )
        parts.append(
            stats.select(
                F.lit(name).alias("table_name"),
                F.array(*[F.lit(c) for c in key]).alias("key_columns"),
                "keyed_rows",
                "duplicate_keys",
                (F.col("keyed_rows") - F.col("_distinct")).cast("bigint").alias("excess_rows"),
            )
        )
    return _union(parts)


def _child_values(child: DataFrame, column: str) -> DataFrame:
    c = F.col(column)
    return child.where(c.isNotNull() & (c != ""))


def orphan_values(tables: dict[str, DataFrame], child: str, column: str, parent: str, parent_column: str) -> DataFrame:
    """One relationship's references that match no parent row (``_v``), with their number of child rows (``_n``).

    The child side is first counted per value, so the anti join moves one row per
    distinct reference and a heavily referenced parent never skews it.
    """
    per_value = _child_values(tables[child], column).groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = tables[parent].select(F.col(parent_column).alias("_p"))
    return per_value.join(keys, F.col("_v") == F.col("_p"), "left_anti")


def orphan_rows(child: DataFrame, column: str, orphans: DataFrame) -> DataFrame:
    """The child rows whose reference is among ``orphans`` (:func:`orphan_values`), for inspection."""
    return child.join(orphans.select("_v"), F.col(column) == F.col("_v"), "left_semi")


def orphan_references(orphans: dict[tuple[str, str, str, str], DataFrame]) -> DataFrame:
    """Per relationship: child rows whose reference matches no parent row, and their distinct values."""
    parts = []
    for (child, column, parent, parent_column), values in orphans.items():
        stats = values.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_values"),
        )
        parts.append(
            stats.select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                F.lit(parent_column).alias("parent_column"),
                "orphan_rows",
                "orphan_values",
            )
        )
    return _union(parts)


def guarded_lookup(
    tables: dict[str, DataFrame], child: str, column: str, parent: str, parent_column: str
) -> tuple[int, DataFrame | None]:
    """The child rows with their parent's columns (as ``parent_<name>``), unless a parent key repeats.

    Returns the number of repeated parent keys, and no rows when there are any:
    the join would multiply child rows.  Blank and NULL keys match nothing.
    """
    keyed = _child_values(tables[parent], parent_column)
    repeated = repeated_keys(keyed, parent_column)
    if repeated:
        return repeated, None
    widened = keyed.select(*[F.col(c).alias(f"parent_{c}") for c in keyed.columns])
    return 0, tables[child].join(widened, F.col(column) == F.col(f"parent_{parent_column}"), "left")


# Columns that hold one of few codes.
CODED_COLUMNS = {
    "order_headers": ["order_status"],
    "order_payments": ["payment_type", "payment_installments"],
    "order_reviews": ["review_score"],
    "customers": ["customer_state"],
    "sellers": ["seller_state"],
    "geolocation": ["geolocation_state"],
    "products": ["product_category_name"],
}


def coded_value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per distinct raw value of every coded column; NULL and '' are two values."""
    return _union(
        [
            column_value_counts(tables[name], columns).select(F.lit(name).alias("table_name"), "*")
            for name, columns in CODED_COLUMNS.items()
        ]
    )


def text_column_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Filled and distinct values, the most frequent value and the range of every text column; '' is missing."""
    parts = []
    for name, df in tables.items():
        texts = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        parts.append(
            describe_text(df.select(*[blank_to_null(c).alias(c) for c in texts]), texts).select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("count").alias("filled"),
                F.col("unique").alias("distinct_values"),
                F.col("top").alias("top_value"),
                F.col("freq").alias("top_count"),
                F.col("least").alias("least_value"),
                F.col("greatest").alias("greatest_value"),
            )
        )
    return _union(parts)


def _type_name(dtype) -> str:
    """Spark's type name; both timestamp kinds (with and without zone) read 'timestamp'."""
    name = dtype.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name


def table_column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): position, type, row count, non-NULL and NULL counts and NULL rate."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
        rows = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).cast("bigint").alias("position"),
                F.lit(_type_name(f.dataType)).alias("data_type"),
                F.col(f"c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
        long = wide.select("_rows", F.inline(F.array(*rows)))
        parts.append(
            long.select(
                F.lit(name).alias("table_name"),
                "column_name",
                "position",
                "data_type",
                F.col("_rows").alias("row_count"),
                F.col("non_null").cast("bigint").alias("non_null"),
                (F.col("_rows") - F.col("non_null")).cast("bigint").alias("null_count"),
                F.coalesce(
                    F.try_divide((F.col("_rows") - F.col("non_null")).cast("double"), F.col("_rows")), F.lit(0.0)
                ).alias("null_rate"),
            )
        )
    return _union(parts)
