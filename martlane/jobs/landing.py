"""Landing-layer jobs: load monitoring, duplicate keys, orphans, profiles, dedupe and current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.operators.upsert import CurrentStateTable
from martlane.plans import landing as plan
from martlane.schemas import ENTITIES, ORDERS, RELATIONSHIPS, STAMPED_TABLES
from martlane.session import run_concurrently, run_folder
from martlane.sources.landing import read_all
from martlane.sources.tables import materialize


def daily_load_volume(spark: SparkSession, root: str) -> DataFrame:
    return plan.daily_load_volume(read_all(spark, root, STAMPED_TABLES))


def missing_load_days(spark: SparkSession, root: str) -> DataFrame:
    return plan.missing_load_days(read_all(spark, root, STAMPED_TABLES))


def declared_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return plan.declared_key_duplicates(read_all(spark, root))


def orphan_references(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Orphan counts per relationship; the orphan rows themselves are written under ``out_dir``."""
    tables = read_all(spark, root)
    out_dir = out_dir or run_folder(spark, "orphan_references")
    values_dir = run_folder(spark, "orphan_values")

    def find(child: str, column: str, parent: str, parent_column: str) -> DataFrame:
        orphans = plan.orphan_values(tables, child, column, parent, parent_column)
        orphans = materialize(orphans, f"{values_dir}/{child}__{column}")
        plan.orphan_rows(tables[child], column, orphans).write.mode("overwrite").parquet(f"{out_dir}/{child}__{column}")
        return orphans

    return plan.orphan_references(run_concurrently({r: (lambda r=r: find(*r)) for r in RELATIONSHIPS}))


LOOKUPS = tuple(RELATIONSHIPS) + (
    ("products", "product_category_name", "category_translation", "product_category_name"),
)


def guarded_lookups(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each child table widened by its parent's columns, and report the lookups refused for repeated keys."""
    tables = read_all(spark, root)
    out_dir = out_dir or run_folder(spark, "guarded_lookups")

    def look_up(child: str, column: str, parent: str, parent_column: str) -> tuple:
        repeated, rows = plan.guarded_lookup(tables, child, column, parent, parent_column)
        counts = (None, None)
        if rows is not None:
            written = materialize(rows, f"{out_dir}/{child}__{column}")
            counts = tuple(written.agg(F.count(F.lit(1)), F.count(f"parent_{parent_column}")).collect()[0])
        return (child, column, parent, parent_column, repeated, rows is not None, *counts)

    found = run_concurrently({lookup: (lambda lookup=lookup: look_up(*lookup)) for lookup in LOOKUPS})
    return spark.createDataFrame(
        list(found.values()),
        "child_table string, child_column string, parent_table string, parent_column string, "
        "repeated_keys bigint, accepted boolean, joined_rows bigint, matched_rows bigint",
    )


def coded_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return plan.coded_value_counts(read_all(spark, root, tuple(plan.CODED_COLUMNS)))


def text_column_summary(spark: SparkSession, root: str) -> DataFrame:
    return plan.text_column_summary(read_all(spark, root))


def table_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return plan.table_column_profile(read_all(spark, root))


def landing_exact_dedupe(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one exact-deduplicated copy per landing table and report the rows removed."""
    out_dir = out_dir or run_folder(spark, "landing_exact_dedupe")
    tables = read_all(spark, root)
    # The nine deduplicated copies are independent writes.
    cleaned = run_concurrently(
        {name: (lambda df=df, name=name: materialize(df.distinct(), f"{out_dir}/{name}")) for name, df in tables.items()}
    )
    parts = []
    for name, df in tables.items():
        clean = cleaned[name]
        before = df.agg(F.count(F.lit(1)).alias("rows_before"))
        after = clean.agg(F.count(F.lit(1)).alias("rows_after"))
        parts.append(
            before.join(after.withColumn("_k", F.lit(1)), F.lit(True), "left").select(
                F.lit(name).alias("table_name"),
                "rows_before",
                "rows_after",
                (F.col("rows_before") - F.col("rows_after")).alias("removed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_state_table(spark: SparkSession, path: str) -> CurrentStateTable:
    """The current-state order table at ``path``: latest load wins, then status, then delivery text."""
    order = [
        F.col("_loaded_at"),
        F.coalesce(F.col("order_status"), F.lit("")),
        F.coalesce(F.col("order_delivered_customer_date"), F.lit("")),
    ]
    return CurrentStateTable(spark, path, "order_id", order)


def order_current_state(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Upsert every loaded order row into an empty current-state table and return it."""
    out_dir = out_dir or run_folder(spark, "order_current_state")
    table = order_state_table(spark, out_dir)
    batch = read_all(spark, root, (ORDERS.name,))[ORDERS.name]
    return table.merge(batch)


def _stamped_union_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, CAST(_loaded_at AS DATE) AS d FROM {n} WHERE _loaded_at IS NOT NULL"
        for n in STAMPED_TABLES
    )


DAILY_LOAD_VOLUME_SQL = f"""
WITH u AS ({_stamped_union_sql()}),
c AS (SELECT table_name, d AS load_date, COUNT(*) AS rows_loaded FROM u GROUP BY 1, 2)
SELECT table_name, load_date, rows_loaded, MAX(load_date) OVER (PARTITION BY table_name) AS last_load_date FROM c
"""

MISSING_LOAD_DAYS_SQL = f"""
WITH u AS (SELECT DISTINCT table_name, d FROM ({_stamped_union_sql()})),
s AS (SELECT table_name, MIN(d) AS f, MAX(d) AS l FROM u GROUP BY 1),
cal AS (SELECT table_name, CAST(unnest(generate_series(f + 1, l - 1, INTERVAL 1 DAY)) AS DATE) AS missing_date
        FROM s WHERE l - f > 1)
SELECT table_name, missing_date FROM cal
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.table_name = cal.table_name AND u.d = cal.missing_date)
"""


def _key_dup_sql(name: str, key: tuple[str, ...]) -> str:
    cond = " AND ".join(f"{c} IS NOT NULL AND {c} <> ''" for c in key)
    cols = ", ".join(key)
    arr = ", ".join(f"'{c}'" for c in key)
    return (
        f"SELECT '{name}' AS table_name, [{arr}] AS key_columns, COALESCE(SUM(n), 0) AS keyed_rows, "
        f"COUNT(*) FILTER (WHERE n > 1) AS duplicate_keys, COALESCE(SUM(n), 0) - COUNT(*) AS excess_rows "
        f"FROM (SELECT {cols}, COUNT(*) AS n FROM {name} WHERE {cond} GROUP BY {cols})"
    )


DECLARED_KEY_DUPLICATES_SQL = " UNION ALL ".join(_key_dup_sql(e.name, e.key) for e in ENTITIES)

ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, '{pc}' AS parent_column, "
    f"COUNT(*) AS orphan_rows, COUNT(DISTINCT x.{cc}) AS orphan_values FROM {c} x "
    f"WHERE x.{cc} IS NOT NULL AND x.{cc} <> '' AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})"
    for c, cc, p, pc in RELATIONSHIPS
)

LANDING_EXACT_DEDUPE_SQL = " UNION ALL ".join(
    f"SELECT '{e.name}' AS table_name, (SELECT COUNT(*) FROM {e.name}) AS rows_before, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {e.name})) AS rows_after, "
    f"(SELECT COUNT(*) FROM {e.name}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {e.name})) AS removed"
    for e in ENTITIES
)

def _profile_sql(entity) -> str:
    cols = list(entity.columns) + (["_loaded_at"] if entity.name in STAMPED_TABLES else [])
    parts = []
    for i, c in enumerate(cols):
        dtype = "timestamp" if c == "_loaded_at" else "string"
        parts.append(
            f"SELECT '{entity.name}' AS table_name, '{c}' AS column_name, {i + 1} AS position, '{dtype}' AS data_type, "
            f"COUNT(*) AS row_count, COUNT({c}) AS non_null, COUNT(*) - COUNT({c}) AS null_count, "
            f"COALESCE((COUNT(*) - COUNT({c})) / nullif(COUNT(*), 0), 0.0) AS null_rate FROM {entity.name}"
        )
    return " UNION ALL ".join(parts)


TABLE_COLUMN_PROFILE_SQL = " UNION ALL ".join(_profile_sql(e) for e in ENTITIES)

ORDER_CURRENT_STATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_headers),
r AS (
  SELECT *, COUNT(*) OVER (PARTITION BY order_id) AS versions,
         row_number() OVER (PARTITION BY order_id
                            ORDER BY _loaded_at DESC NULLS LAST, COALESCE(order_status, '') DESC,
                                     COALESCE(order_delivered_customer_date, '') DESC,
                                     customer_id DESC NULLS LAST, order_status DESC NULLS LAST,
                                     order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
                                     order_delivered_carrier_date DESC NULLS LAST,
                                     order_delivered_customer_date DESC NULLS LAST,
                                     order_estimated_delivery_date DESC NULLS LAST) AS rn
  FROM d
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, _loaded_at,
       versions
FROM r WHERE rn = 1
"""


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total rows of each of the nine landing tables."""
    from martlane.operators.frames import table_row_counts as counts

    return counts(read_all(spark, root))


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{e.name}' AS table_name, COUNT(*) AS total_rows FROM {e.name}" for e in ENTITIES
)

CODED_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, {c} AS value, COUNT(*) AS row_count FROM {name} GROUP BY {c}"
    for name, columns in plan.CODED_COLUMNS.items()
    for c in columns
)

TEXT_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{e.name}' AS table_name, '{c}' AS column_name, COALESCE(SUM(n), 0) AS filled, COUNT(*) AS distinct_values, "
    f"FIRST(v ORDER BY n DESC, v) AS top_value, COALESCE(MAX(n), 0) AS top_count, MIN(v) AS least_value, "
    f"MAX(v) AS greatest_value FROM (SELECT {c} AS v, COUNT(*) AS n FROM {e.name} WHERE {c} <> '' GROUP BY {c})"
    for e in ENTITIES
    for c in e.columns
)


def _lookup_sql(child: str, column: str, parent: str, parent_column: str) -> str:
    repeated = (
        f"(SELECT COUNT(*) FROM (SELECT {parent_column} FROM {parent} WHERE {parent_column} <> '' "
        f"GROUP BY 1 HAVING COUNT(*) > 1))"
    )
    matched = f"(SELECT COUNT(*) FROM {child} c JOIN {parent} p ON c.{column} = p.{parent_column} WHERE c.{column} <> '')"
    return (
        f"SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, "
        f"'{parent_column}' AS parent_column, {repeated} AS repeated_keys, {repeated} = 0 AS accepted, "
        f"CASE WHEN {repeated} = 0 THEN (SELECT COUNT(*) FROM {child}) END AS joined_rows, "
        f"CASE WHEN {repeated} = 0 THEN {matched} END AS matched_rows"
    )


GUARDED_LOOKUPS_SQL = " UNION ALL ".join(_lookup_sql(*lookup) for lookup in LOOKUPS)
