"""Star project jobs: dimensions, item fact, its declared tests and item-fact reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlane.operators.checks import run_tests
from martlane.plans import star as plan
from martlane.session import run_concurrently, run_folder
from martlane.sources.landing import read_table
from martlane.sources.tables import materialize


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return plan.star_fact_order_items(read_table(spark, root, "order_items"), read_table(spark, root, "order_headers"))


def _dim_products(spark: SparkSession, root: str) -> DataFrame:
    return plan.star_dim_products(read_table(spark, root, "products"), read_table(spark, root, "category_translation"))


def star_fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root)


def star_dim_products(spark: SparkSession, root: str) -> DataFrame:
    return _dim_products(spark, root)


def star_dim_dates(spark: SparkSession, root: str) -> DataFrame:
    return plan.star_dim_dates(read_table(spark, root, "order_headers"))


def star_project_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the four dimensions and the item fact, then run the eleven declared tests on the written tables."""
    out_dir = out_dir or run_folder(spark, "star_project")
    built = {
        "star_dim_customers": plan.star_dim_customers(read_table(spark, root, "customers")),
        "star_dim_sellers": plan.star_dim_sellers(read_table(spark, root, "sellers")),
        "star_dim_products": _dim_products(spark, root),
        "star_dim_dates": star_dim_dates(spark, root),
        "star_fact_order_items": _fact(spark, root),
    }
    models = run_concurrently(
        {name: (lambda df=df, name=name: materialize(df, f"{out_dir}/{name}")) for name, df in built.items()}
    )
    return run_tests(models, plan.STAR_TESTS)


def monthly_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return plan.monthly_order_counts(_fact(spark, root))


def customer_rfm_values(spark: SparkSession, root: str) -> DataFrame:
    return plan.customer_rfm_values(_fact(spark, root))


def items_with_category(spark: SparkSession, root: str) -> DataFrame:
    return plan.items_with_category(_fact(spark, root), _dim_products(spark, root))


def top_categories_by_items(spark: SparkSession, root: str) -> DataFrame:
    return plan.top_categories_by_items(_fact(spark, root), _dim_products(spark, root))


def top_sellers_by_items(spark: SparkSession, root: str) -> DataFrame:
    return plan.top_sellers_by_items(_fact(spark, root), read_table(spark, root, "sellers"))


def seller_state_activity(spark: SparkSession, root: str) -> DataFrame:
    return plan.seller_state_activity(_fact(spark, root), read_table(spark, root, "sellers"))


def price_freight_sample_correlation(spark: SparkSession, root: str) -> DataFrame:
    return plan.price_freight_sample_correlation(_fact(spark, root))


def customer_freight_frame(spark: SparkSession, root: str) -> DataFrame:
    return plan.customer_freight_frame(_fact(spark, root), read_table(spark, root, "customers"))


_LENIENT_TS = (
    "CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)

STAR_FACT_ORDER_ITEMS_SQL = f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id,
       CAST({_LENIENT_TS.format(c='o.order_purchase_timestamp')} AS DATE) AS order_date_key,
       TRY_CAST(nullif(i.price, '') AS DECIMAL(27,9)) AS price,
       TRY_CAST(nullif(i.freight_value, '') AS DECIMAL(27,9)) AS freight_value,
       TRY_CAST(nullif(i.price, '') AS DECIMAL(27,9)) + TRY_CAST(nullif(i.freight_value, '') AS DECIMAL(27,9))
         AS gross_order_item_value
FROM order_items i LEFT JOIN order_headers o ON o.order_id = i.order_id
"""

_FACT = f"({STAR_FACT_ORDER_ITEMS_SQL}) f"

STAR_DIM_PRODUCTS_SQL = """
SELECT p.product_id, p.product_category_name, t.product_category_name_english,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
"""

STAR_DIM_DATES_SQL = f"""
WITH d AS (SELECT DISTINCT CAST({_LENIENT_TS.format(c='order_purchase_timestamp')} AS DATE) AS date_key
           FROM order_headers)
SELECT date_key, year(date_key) AS year, quarter(date_key) AS quarter, month(date_key) AS month,
       day(date_key) AS day, strftime(date_key, '%Y-%m') AS year_month
FROM d
"""

STAR_PROJECT_BUILD_SQL = f"""
WITH dates AS ({STAR_DIM_DATES_SQL}), prods AS ({STAR_DIM_PRODUCTS_SQL}), fact AS ({STAR_FACT_ORDER_ITEMS_SQL})
SELECT model, test_name, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
  SELECT 'star_dim_customers' AS model, 'unique' AS test_name, 'customer_id' AS column_name,
         (SELECT COUNT(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL
                                GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
  UNION ALL SELECT 'star_dim_customers', 'not_null', 'customer_id',
         (SELECT COUNT(*) FROM customers WHERE customer_id IS NULL)
  UNION ALL SELECT 'star_dim_sellers', 'unique', 'seller_id',
         (SELECT COUNT(*) FROM (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL
                                GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'star_dim_sellers', 'not_null', 'seller_id', (SELECT COUNT(*) FROM sellers WHERE seller_id IS NULL)
  UNION ALL SELECT 'star_dim_products', 'unique', 'product_id',
         (SELECT COUNT(*) FROM (SELECT product_id FROM prods WHERE product_id IS NOT NULL
                                GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'star_dim_products', 'not_null', 'product_id', (SELECT COUNT(*) FROM prods WHERE product_id IS NULL)
  UNION ALL SELECT 'star_dim_dates', 'unique', 'date_key',
         (SELECT COUNT(*) FROM (SELECT date_key FROM dates WHERE date_key IS NOT NULL
                                GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'star_dim_dates', 'not_null', 'date_key', (SELECT COUNT(*) FROM dates WHERE date_key IS NULL)
  UNION ALL SELECT 'star_fact_order_items', 'not_null', 'order_id', (SELECT COUNT(*) FROM fact WHERE order_id IS NULL)
  UNION ALL SELECT 'star_fact_order_items', 'not_null', 'order_item_id',
         (SELECT COUNT(*) FROM fact WHERE order_item_id IS NULL)
  UNION ALL SELECT 'star_fact_order_items', 'not_null', 'customer_id',
         (SELECT COUNT(*) FROM fact WHERE customer_id IS NULL)
)
"""

MONTHLY_ORDER_COUNTS_SQL = f"""
SELECT strftime(order_date_key, '%Y-%m') AS year_month, COUNT(DISTINCT order_id) AS orders
FROM {_FACT} WHERE order_date_key IS NOT NULL GROUP BY 1 ORDER BY 1
"""

CUSTOMER_RFM_VALUES_SQL = f"""
WITH f AS (SELECT * FROM {_FACT} WHERE customer_id IS NOT NULL AND order_date_key IS NOT NULL),
snap AS (SELECT MAX(order_date_key) + INTERVAL 1 DAY AS s FROM f)
SELECT customer_id, CAST(date_diff('day', MAX(order_date_key), (SELECT CAST(s AS DATE) FROM snap)) AS BIGINT)
         AS recency,
       COUNT(DISTINCT order_id) AS frequency,
       CAST(COALESCE(SUM(gross_order_item_value), 0) AS DOUBLE) AS monetary
FROM f GROUP BY customer_id
"""

ITEMS_WITH_CATEGORY_SQL = f"""
SELECT f.*, p.product_category_name, p.product_category_name_english
FROM {_FACT} LEFT JOIN ({STAR_DIM_PRODUCTS_SQL}) p ON p.product_id = f.product_id
"""

TOP_CATEGORIES_BY_ITEMS_SQL = f"""
WITH c AS (
  SELECT p.product_category_name_english, COUNT(f.order_item_id) AS item_count
  FROM {_FACT} LEFT JOIN ({STAR_DIM_PRODUCTS_SQL}) p ON p.product_id = f.product_id
  GROUP BY 1
)
SELECT product_category_name_english, item_count,
       row_number() OVER (ORDER BY item_count DESC, product_category_name_english ASC NULLS FIRST) AS rank_no
FROM c QUALIFY rank_no <= 20
"""

TOP_SELLERS_BY_ITEMS_SQL = f"""
WITH c AS (SELECT seller_id, COUNT(*) AS item_count FROM {_FACT} GROUP BY 1),
r AS (SELECT seller_id, item_count, row_number() OVER (ORDER BY item_count DESC, seller_id ASC NULLS FIRST) AS rank_no
      FROM c QUALIFY rank_no <= 100),
city AS (SELECT seller_id, MIN(seller_city) AS seller_city FROM sellers GROUP BY 1)
SELECT r.seller_id, city.seller_city, r.item_count, r.rank_no FROM r LEFT JOIN city ON city.seller_id = r.seller_id
"""

SELLER_STATE_ACTIVITY_SQL = f"""
WITH counts AS (
  SELECT seller_id, seller_state, COUNT(*) AS n FROM sellers WHERE seller_state IS NOT NULL GROUP BY 1, 2
), modal AS (
  SELECT seller_id, upper(regexp_replace(seller_state, '^\\s+|\\s+$', '', 'g')) AS seller_state
  FROM counts
  QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY n DESC, seller_state) = 1
)
SELECT m.seller_state, COUNT(f.order_item_id) AS item_count
FROM {_FACT} JOIN modal m ON m.seller_id = f.seller_id
GROUP BY 1
"""

CUSTOMER_FREIGHT_FRAME_SQL = f"""
WITH t AS (
  SELECT customer_id, CAST(SUM(gross_order_item_value) AS DOUBLE) AS total_revenue,
         CAST(SUM(freight_value) AS DOUBLE) AS total_freight
  FROM {_FACT} WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT c.customer_id, c.customer_state, TRY_CAST(nullif(trim(c.customer_zip_code_prefix), '') AS DOUBLE)
         AS customer_zip_code_prefix,
       t.total_revenue, t.total_freight
FROM customers c LEFT JOIN t ON t.customer_id = c.customer_id
WHERE c.customer_id IS NOT NULL AND c.customer_state IS NOT NULL
  AND TRY_CAST(nullif(trim(c.customer_zip_code_prefix), '') AS DOUBLE) IS NOT NULL
  AND t.total_revenue IS NOT NULL AND t.total_freight IS NOT NULL
"""
