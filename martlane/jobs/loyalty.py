"""Jobs on returning customers, categories bought together, and marts from cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlane.functions.casts import from_cents, to_cents
from martlane.plans import features
from martlane.plans import loyalty as plan
from martlane.plans.extended import build_extended_marts
from martlane.schemas import LOAD_STAMP
from martlane.session import run_concurrently, run_folder
from martlane.sources.landing import read_all, read_table
from martlane.sources.tables import materialize

# The amount that shows how far each mart was inflated.
AMOUNTS = {
    "dim_orders": "total_order_value",
    "dim_order_payments": "total_payment",
    "dim_customers": "total_revenue",
    "dim_sellers": "total_revenue",
    "fact_orders": "total_payment",
    "fact_customer": "total_revenue",
}


def _purchases(spark: SparkSession, root: str) -> DataFrame:
    return plan.person_purchases(read_table(spark, root, "order_headers"), read_table(spark, root, "customers"))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohorts of new customers and their shares that order again in each later month."""
    return plan.customer_retention(_purchases(spark, root))


def repurchase_by_review_score(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers who order again, by the review score of their first order."""
    return plan.repurchase_by_review_score(_purchases(spark, root), read_table(spark, root, "order_reviews"))


def category_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Product categories that are bought together more often than chance."""
    return plan.category_pairs(*(read_table(spark, root, n) for n in ("order_items", "products", "category_translation")))


def customer_features_by_month(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Features of every person at every month's end, written with one folder a month for training and scoring."""
    path = f"{out_dir or run_folder(spark, 'customer_features')}/features"
    names = ("order_headers", "order_items", "order_reviews", "customers")
    found = features.customer_features_by_month(*(read_table(spark, root, n) for n in names))
    # A month's rows meet, and adaptive execution cuts large months, so that each folder holds few files of a good size.
    found.hint("rebalance", "month").write.partitionBy("month").mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)


def clean_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Landing tables without exact repeats, outdated order versions, and re-sent customers and sellers."""
    clean = {n: t.distinct() for n, t in tables.items()}
    clean["order_headers"] = plan.current_orders(tables["order_headers"])
    for name, key in (("customers", "customer_id"), ("sellers", "seller_id")):
        latest = F.max(LOAD_STAMP).over(Window.partitionBy(key))
        # Equal rows have equal keys, so one shuffle serves both the repeats and the latest loads.
        clean[name] = tables[name].repartition(key).distinct().withColumn("_latest", latest).where(F.col(LOAD_STAMP).eqNullSafe(F.col("_latest"))).drop("_latest")
    return clean


def clean_project_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the extended marts from the landing tables and from cleaned ones; rows and amounts of both."""
    out_dir = out_dir or run_folder(spark, "clean_project")
    raw = read_all(spark, root, ("order_headers", "order_items", "order_payments", "customers", "sellers"))
    clean = {n: (lambda n=n, t=t: materialize(t, f"{out_dir}/landing/{n}")) for n, t in clean_tables(raw).items()}
    sides, out = {"raw": raw, "clean": run_concurrently(clean)}, None
    for side, tables in sides.items():
        marts = build_extended_marts(tables, lambda df, name, side=side: materialize(df, f"{out_dir}/{side}/{name}"))
        counts = None
        for name, amount in AMOUNTS.items():
            total = F.coalesce(from_cents(F.sum(to_cents(amount))), F.lit(0.0))
            part = marts[name].agg(F.lit(name).alias("model"), F.count(F.lit(1)).alias(f"{side}_rows"), total.alias(f"{side}_amount"))
            counts = part if counts is None else counts.unionByName(part)
        out = counts if out is None else out.join(counts, "model")
    return out.select("model", "raw_rows", "clean_rows", "raw_amount", "clean_amount")


_CURRENT_ORDERS_CTE = """
current_orders AS (
  SELECT * FROM (SELECT DISTINCT * FROM order_headers)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC NULLS LAST, COALESCE(order_status, '') DESC,
    COALESCE(order_delivered_customer_date, '') DESC, customer_id DESC NULLS LAST, order_status DESC NULLS LAST,
    order_purchase_timestamp DESC NULLS LAST) = 1
), purchases AS (
  SELECT person, order_id, try_strptime(nullif(order_purchase_timestamp, ''), '%Y-%m-%d %H:%M:%S') AS t
  FROM current_orders JOIN (SELECT customer_id, MIN(customer_unique_id) AS person FROM customers GROUP BY 1) USING (customer_id)
  WHERE t IS NOT NULL
)"""

CUSTOMER_RETENTION_SQL = f"""
WITH {_CURRENT_ORDERS_CTE},
m AS (SELECT DISTINCT person, date_trunc('month', t) AS month FROM purchases),
f AS (SELECT person, MIN(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT cohort, cohort_size, unnest(range(0, date_diff('month', cohort, (SELECT MAX(month) FROM m)) + 1)) AS months_since FROM s),
a AS (SELECT cohort, date_diff('month', cohort, month) AS months_since, COUNT(*) AS active FROM m JOIN f USING (person) GROUP BY 1, 2)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, months_since, cohort_size, COALESCE(active, 0) AS active,
       COALESCE(active, 0) / cohort_size AS share
FROM g LEFT JOIN a USING (cohort, months_since)
"""

REPURCHASE_BY_REVIEW_SCORE_SQL = f"""
WITH {_CURRENT_ORDERS_CTE},
f AS (SELECT person, arg_min(order_id, (t, order_id)) AS order_id, COUNT(*) AS orders FROM purchases GROUP BY 1),
r AS (SELECT order_id, TRY_CAST(nullif(review_score, '') AS BIGINT) AS review_score FROM order_reviews
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY nullif(review_creation_date, '') NULLS LAST, review_id) = 1)
SELECT review_score, COUNT(*) AS persons, COUNT(*) FILTER (orders > 1) AS returned, COUNT(*) FILTER (orders > 1) / COUNT(*) AS return_rate
FROM f LEFT JOIN r USING (order_id) GROUP BY 1
"""

CATEGORY_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT i.order_id, t.product_category_name_english AS category
           FROM order_items i JOIN products p USING (product_id) JOIN category_translation t USING (product_category_name)
           WHERE i.order_id IS NOT NULL AND category IS NOT NULL),
e AS (SELECT category, COUNT(*) AS n FROM c GROUP BY 1)
SELECT a.category AS category_a, b.category AS category_b, COUNT(*) AS orders_both, ANY_VALUE(x.n) AS orders_a, ANY_VALUE(y.n) AS orders_b,
       COUNT(*) * (SELECT COUNT(DISTINCT order_id) FROM c) / (ANY_VALUE(x.n) * ANY_VALUE(y.n)) AS lift
FROM c a JOIN c b ON a.order_id = b.order_id AND a.category < b.category
JOIN e x ON x.category = a.category JOIN e y ON y.category = b.category GROUP BY 1, 2
"""

CUSTOMER_FEATURES_BY_MONTH_SQL = f"""
WITH {_CURRENT_ORDERS_CTE},
v AS (SELECT order_id, SUM(CAST(price AS DECIMAL(18, 2)) + CAST(freight_value AS DECIMAL(18, 2))) AS value
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
o AS (SELECT person, order_id, t, COALESCE(value, 0) AS value,
             try_strptime(nullif(order_delivered_customer_date, ''), '%Y-%m-%d %H:%M:%S') AS delivered,
             try_strptime(nullif(order_estimated_delivery_date, ''), '%Y-%m-%d %H:%M:%S') AS estimated
      FROM purchases JOIN current_orders USING (order_id) LEFT JOIN v USING (order_id)),
g AS (SELECT person, unnest(generate_series(date_trunc('month', MIN(t)), (SELECT date_trunc('month', MAX(t)) FROM o), INTERVAL 1 MONTH)) AS month
      FROM o GROUP BY 1),
e AS (SELECT person, month, month + INTERVAL 1 MONTH AS until FROM g),
r AS (SELECT order_id, TRY_CAST(nullif(review_score, '') AS BIGINT) AS score,
             try_strptime(nullif(review_answer_timestamp, ''), '%Y-%m-%d %H:%M:%S') AS answered
      FROM (SELECT DISTINCT * FROM order_reviews)),
a AS (SELECT e.person, month, AVG(score) AS avg_review_score
      FROM e JOIN o ON o.person = e.person AND t < until JOIN r ON r.order_id = o.order_id AND answered < until GROUP BY 1, 2)
SELECT e.person AS customer_unique_id, strftime(e.month, '%Y-%m') AS month, COUNT(*) FILTER (t < until) AS orders,
       CAST(SUM(value) FILTER (t < until) AS DOUBLE) AS revenue,
       date_diff('day', CAST(MAX(t) FILTER (t < until) AS DATE), CAST(until - INTERVAL 1 DAY AS DATE)) AS days_since_last_order,
       COUNT(*) FILTER (t < until AND delivered < until AND delivered > estimated) AS late_orders,
       ANY_VALUE(avg_review_score) AS avg_review_score,
       CASE WHEN e.month < (SELECT MAX(month) FROM e)
            THEN CAST(COALESCE(SUM(value) FILTER (t >= until AND t < until + INTERVAL 1 MONTH), 0) AS DOUBLE) END AS next_month_revenue
FROM e JOIN o USING (person) LEFT JOIN a ON a.person = e.person AND a.month = e.month GROUP BY e.person, e.month, until
"""
