"""Basic-project and dashboard jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlane.operators.checks import run_tests
from martlane.plans import basic
from martlane.plans import dashboard as plan
from martlane.plans.staging import pick_columns
from martlane.session import run_concurrently, run_folder
from martlane.sources.landing import read_table
from martlane.sources.tables import materialize


def basic_fct_orders(spark: SparkSession, root: str) -> DataFrame:
    return basic.basic_fct_orders(read_table(spark, root, "order_headers"), read_table(spark, root, "order_items"))


def basic_dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return basic.basic_dim_customers(read_table(spark, root, "customers"), read_table(spark, root, "order_headers"))


def basic_project_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the two basic marts and run the fifteen declared tests over staging views and marts."""
    out_dir = out_dir or run_folder(spark, "basic_project")
    models = {
        "stg_customers": pick_columns(read_table(spark, root, "customers"), basic.STG_CUSTOMERS_COLUMNS),
        "stg_orders": pick_columns(read_table(spark, root, "order_headers"), basic.STG_ORDERS_COLUMNS),
        "stg_order_items": pick_columns(read_table(spark, root, "order_items"), basic.STG_ORDER_ITEMS_COLUMNS),
    }
    marts = {"basic_fct_orders": basic_fct_orders(spark, root), "basic_dim_customers": basic_dim_customers(spark, root)}
    models.update(
        run_concurrently({n: (lambda df=df, n=n: materialize(df, f"{out_dir}/{n}")) for n, df in marts.items()})
    )
    return run_tests(models, basic.BASIC_TESTS)


def wide_fact(spark: SparkSession, root: str) -> DataFrame:
    """The wide table with its internal exact payment column."""
    t = {
        n: read_table(spark, root, n)
        for n in (
            "order_headers",
            "customers",
            "order_items",
            "products",
            "category_translation",
            "sellers",
            "order_payments",
            "order_reviews",
        )
    }
    return plan.item_wide_fact(
        t["order_headers"],
        t["customers"],
        t["order_items"],
        t["products"],
        t["category_translation"],
        t["sellers"],
        t["order_payments"],
        t["order_reviews"],
    )


LATEST_YEAR_OF_LARGEST_STATE = plan.DashboardFilter(year_min=2018, year_max=2018, states=("SP",))


def item_wide_fact(spark: SparkSession, root: str) -> DataFrame:
    return wide_fact(spark, root).select(*plan.WIDE_COLUMNS)


def interactive_dashboard_filter(
    spark: SparkSession, root: str, flt: plan.DashboardFilter | None = None
) -> DataFrame:
    """Headline KPIs of the wide table under ``flt`` (no restriction by default)."""
    return plan.filtered_kpis(wide_fact(spark, root), flt)


def stored_dashboard_slice(
    spark: SparkSession, root: str, flt: plan.DashboardFilter = LATEST_YEAR_OF_LARGEST_STATE, out_dir: str | None = None
) -> DataFrame:
    """Headline KPIs of one year and state from the stored wide table, whose other slices are not read."""
    path = f"{out_dir or run_folder(spark, 'dashboard_slices')}/items"
    wide = wide_fact(spark, root)
    plan.store_by_slice(wide, path)
    return plan.filtered_kpis(plan.read_slices(spark, path, wide.schema), flt)


def facet_defaults(spark: SparkSession, root: str) -> DataFrame:
    # Bounds, states and categories each read the table, so it is built once.
    return plan.facet_defaults(materialize(wide_fact(spark, root), run_folder(spark, "facet_defaults")))


def customers_by_state(spark: SparkSession, root: str) -> DataFrame:
    return plan.customers_by_state(wide_fact(spark, root))


def sellers_by_state(spark: SparkSession, root: str) -> DataFrame:
    return plan.sellers_by_state(wide_fact(spark, root))


def top_categories_by_orders(spark: SparkSession, root: str) -> DataFrame:
    return plan.top_categories_by_orders(wide_fact(spark, root))


def top_sellers_by_orders(spark: SparkSession, root: str) -> DataFrame:
    return plan.top_sellers_by_orders(wide_fact(spark, root))


_TS = "strptime(nullif({c}, ''), '%Y-%m-%d %H:%M:%S')"

BASIC_FCT_ORDERS_SQL = f"""
WITH o AS (SELECT order_id, customer_id, order_status, {_TS.format(c='order_purchase_timestamp')} AS ts
           FROM order_headers),
i AS (SELECT order_id, CAST(nullif(order_item_id, '') AS BIGINT) AS item_id,
             CAST(nullif(price, '') AS DECIMAL(18,2)) + CAST(nullif(freight_value, '') AS DECIMAL(18,2)) AS v
      FROM order_items)
SELECT o.order_id, o.customer_id, o.order_status, o.ts AS order_purchase_timestamp,
       CAST(SUM(i.v) AS DOUBLE) AS gross_order_value, COUNT(DISTINCT i.item_id) AS items_count
FROM o LEFT JOIN i ON i.order_id = o.order_id
GROUP BY 1, 2, 3, 4
"""

BASIC_DIM_CUSTOMERS_SQL = f"""
SELECT c.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
       COUNT(DISTINCT o.order_id) AS orders_count,
       MIN({_TS.format(c='o.order_purchase_timestamp')}) AS first_order_date,
       MAX({_TS.format(c='o.order_purchase_timestamp')}) AS last_order_date
FROM customers c LEFT JOIN order_headers o ON o.customer_id = c.customer_id
GROUP BY 1, 2, 3, 4
"""

BASIC_PROJECT_BUILD_SQL = f"""
WITH fct AS ({BASIC_FCT_ORDERS_SQL}), dimc AS ({BASIC_DIM_CUSTOMERS_SQL}),
t AS (
  SELECT 'stg_customers' AS model, 'unique' AS test_name, 'customer_id' AS column_name,
         (SELECT COUNT(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL
                                GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
  UNION ALL SELECT 'stg_customers', 'not_null', 'customer_id', (SELECT COUNT(*) FROM customers WHERE customer_id IS NULL)
  UNION ALL SELECT 'stg_orders', 'unique', 'order_id',
         (SELECT COUNT(*) FROM (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL
                                GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'stg_orders', 'not_null', 'order_id', (SELECT COUNT(*) FROM order_headers WHERE order_id IS NULL)
  UNION ALL SELECT 'stg_orders', 'not_null', 'customer_id',
         (SELECT COUNT(*) FROM order_headers WHERE customer_id IS NULL)
  UNION ALL SELECT 'stg_orders', 'relationships', 'customer_id',
         (SELECT COUNT(*) FROM order_headers o WHERE o.customer_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id))
  UNION ALL SELECT 'stg_order_items', 'not_null', 'order_id', (SELECT COUNT(*) FROM order_items WHERE order_id IS NULL)
  UNION ALL SELECT 'stg_order_items', 'unique', 'order_item_id',
         (SELECT COUNT(*) FROM (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL
                                GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'stg_order_items', 'not_null', 'order_item_id',
         (SELECT COUNT(*) FROM order_items WHERE order_item_id IS NULL)
  UNION ALL SELECT 'basic_fct_orders', 'unique', 'order_id',
         (SELECT COUNT(*) FROM (SELECT order_id FROM fct WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'basic_fct_orders', 'not_null', 'order_id', (SELECT COUNT(*) FROM fct WHERE order_id IS NULL)
  UNION ALL SELECT 'basic_fct_orders', 'not_null', 'gross_order_value',
         (SELECT COUNT(*) FROM fct WHERE gross_order_value IS NULL)
  UNION ALL SELECT 'basic_dim_customers', 'unique', 'customer_id',
         (SELECT COUNT(*) FROM (SELECT customer_id FROM dimc WHERE customer_id IS NOT NULL
                                GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'basic_dim_customers', 'not_null', 'customer_id',
         (SELECT COUNT(*) FROM dimc WHERE customer_id IS NULL)
  UNION ALL SELECT 'basic_dim_customers', 'not_null', 'orders_count',
         (SELECT COUNT(*) FROM dimc WHERE orders_count IS NULL)
)
SELECT model, test_name, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t
"""

_LENIENT_TS = (
    "CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)

WIDE_SQL = f"""
WITH pay AS (SELECT nullif(order_id, '') AS order_id,
                    SUM(TRY_CAST(nullif(payment_value, '') AS DECIMAL(18,2))) AS pay_d
             FROM order_payments GROUP BY 1),
sc AS (SELECT nullif(order_id, '') AS order_id, AVG(TRY_CAST(nullif(review_score, '') AS BIGINT)) AS review_score
       FROM order_reviews GROUP BY 1),
o AS (SELECT nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id,
             {_LENIENT_TS.format(c='order_purchase_timestamp')} AS ts FROM order_headers),
c AS (SELECT nullif(customer_id, '') AS customer_id, nullif(customer_state, '') AS customer_state,
             nullif(customer_city, '') AS customer_city FROM customers),
i AS (SELECT nullif(order_id, '') AS order_id, TRY_CAST(nullif(order_item_id, '') AS BIGINT) AS order_item_id,
             nullif(product_id, '') AS product_id, nullif(seller_id, '') AS seller_id,
             TRY_CAST(nullif(price, '') AS DOUBLE) AS price,
             TRY_CAST(nullif(freight_value, '') AS DOUBLE) AS freight_value FROM order_items),
p AS (SELECT nullif(product_id, '') AS product_id, nullif(product_category_name, '') AS product_category_name
      FROM products),
t AS (SELECT nullif(product_category_name, '') AS product_category_name,
             nullif(product_category_name_english, '') AS product_category_name_english FROM category_translation),
s AS (SELECT nullif(seller_id, '') AS seller_id, nullif(seller_state, '') AS seller_state,
             nullif(seller_city, '') AS seller_city FROM sellers)
SELECT o.order_id, o.customer_id, o.ts AS order_purchase_timestamp, c.customer_state, c.customer_city,
       i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value, p.product_category_name,
       COALESCE(t.product_category_name_english, 'Unknown') AS product_category_name_english,
       s.seller_state, s.seller_city, CAST(pay.pay_d AS DOUBLE) AS payment_value, sc.review_score,
       year(o.ts) AS order_year, strftime(o.ts, '%Y-%m') AS order_month, pay.pay_d
FROM o LEFT JOIN c ON c.customer_id = o.customer_id
LEFT JOIN i ON i.order_id = o.order_id
LEFT JOIN p ON p.product_id = i.product_id
LEFT JOIN t ON t.product_category_name = p.product_category_name
LEFT JOIN s ON s.seller_id = i.seller_id
LEFT JOIN pay ON pay.order_id = o.order_id
LEFT JOIN sc ON sc.order_id = o.order_id
"""

_W = f"({WIDE_SQL}) w"

ITEM_WIDE_FACT_SQL = f"""
SELECT order_id, customer_id, order_purchase_timestamp, customer_state, customer_city, order_item_id, product_id,
       seller_id, price, freight_value, product_category_name, product_category_name_english, seller_state,
       seller_city, payment_value, review_score, order_year, order_month FROM {_W}
"""

INTERACTIVE_DASHBOARD_FILTER_SQL = f"""
WITH per AS (SELECT order_id, COALESCE(SUM(pay_d), 0) AS s FROM {_W} GROUP BY 1)
SELECT (SELECT COUNT(*) FROM per) AS total_orders,
       (SELECT CAST(SUM(s) AS DOUBLE) FROM per) AS total_revenue,
       (SELECT CAST(SUM(s) AS DOUBLE) / COUNT(*) FROM per) AS avg_order_value,
       (SELECT AVG(review_score) FROM {_W}) AS avg_review_score
WHERE (SELECT COUNT(*) FROM per) > 0
"""

STORED_DASHBOARD_SLICE_SQL = INTERACTIVE_DASHBOARD_FILTER_SQL.replace(
    _W, f"(SELECT * FROM {_W} WHERE order_year = 2018 AND customer_state = 'SP')"
)

FACET_DEFAULTS_SQL = f"""
WITH w AS (SELECT * FROM {_W}),
b AS (SELECT MIN(order_year) AS y0, MAX(order_year) AS y1, MIN(payment_value) AS p0, MAX(payment_value) AS p1 FROM w),
cat AS (SELECT product_category_name_english AS v, COUNT(*) AS n FROM w GROUP BY 1)
SELECT 'year_min' AS facet, CAST(y0 AS VARCHAR) AS option_value, CAST(NULL AS BIGINT) AS rank_no FROM b
UNION ALL SELECT 'year_max', CAST(y1 AS VARCHAR), NULL FROM b
UNION ALL SELECT 'payment_min', CAST(round_even(p0, 1) AS VARCHAR), NULL FROM b
UNION ALL SELECT 'payment_max', CAST(round_even(p1, 1) AS VARCHAR), NULL FROM b
UNION ALL SELECT 'payment_default_max', CAST(round_even(p0 + 0.7 * (p1 - p0), 1) AS VARCHAR), NULL FROM b
UNION ALL SELECT 'state', customer_state, row_number() OVER (ORDER BY customer_state)
  FROM (SELECT DISTINCT customer_state FROM w WHERE customer_state IS NOT NULL)
UNION ALL SELECT 'category', v, rn FROM (
  SELECT v, row_number() OVER (ORDER BY n DESC, v ASC NULLS FIRST) AS rn FROM cat) WHERE rn <= 50
"""

CUSTOMERS_BY_STATE_SQL = f"""
SELECT customer_state, COUNT(DISTINCT customer_id) AS unique_customers FROM {_W}
WHERE customer_state IS NOT NULL GROUP BY 1
"""

SELLERS_BY_STATE_SQL = f"""
SELECT seller_state, COUNT(DISTINCT seller_id) AS unique_sellers FROM {_W} WHERE seller_state IS NOT NULL GROUP BY 1
"""

TOP_CATEGORIES_BY_ORDERS_SQL = f"""
WITH c AS (SELECT product_category_name_english, COUNT(DISTINCT order_id) AS order_count FROM {_W} GROUP BY 1)
SELECT product_category_name_english, order_count,
       row_number() OVER (ORDER BY order_count DESC, product_category_name_english) AS rank_no
FROM c QUALIFY rank_no <= 50
"""

TOP_SELLERS_BY_ORDERS_SQL = f"""
WITH c AS (SELECT seller_id, seller_state, seller_city, COUNT(DISTINCT order_id) AS orders FROM {_W}
           WHERE seller_id IS NOT NULL AND seller_state IS NOT NULL AND seller_city IS NOT NULL GROUP BY 1, 2, 3)
SELECT seller_id, seller_state, seller_city, orders,
       row_number() OVER (ORDER BY orders DESC, seller_id, seller_state, seller_city) AS rank_no
FROM c QUALIFY rank_no <= 100
"""
