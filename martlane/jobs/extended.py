"""Extended project jobs: dimensions, facts, person profiles, RFM buckets and delivery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.operators.checks import run_tests
from martlane.operators.refresh import RefreshedModel
from martlane.plans import extended as plan
from martlane.plans import customer_counts, routes, staging
from martlane.schemas import LOAD_STAMP
from martlane.session import run_folder
from martlane.sources.landing import read_table
from martlane.sources.tables import materialize


def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = ("order_headers", "order_items", "order_payments", "customers", "sellers")
    return {n: read_table(spark, root, n) for n in names}


def _fact_with_cents(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return plan.fact_orders_with_cents(
        r["order_headers"], r["order_items"], r["order_payments"], r["customers"], r["sellers"]
    )


def _dim_customers(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return plan.dim_customers(r["customers"], r["order_headers"], r["order_items"])


def dim_orders(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return plan.dim_orders(r["order_headers"], r["order_items"])


def order_mart(spark: SparkSession, path: str, buckets: int = 8) -> RefreshedModel:
    """The stored order dimension at ``path``, kept current by loads of order and item rows; large marts need more buckets."""
    return RefreshedModel(spark, path, "order_id", lambda t: plan.dim_orders(t["order_headers"], t["order_items"]), buckets)


def order_mart_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge one load per calendar month into the order mart; report what each added and changed."""
    mart = order_mart(spark, out_dir or run_folder(spark, "order_mart"))
    tables = {n: read_table(spark, root, n) for n in ("order_headers", "order_items")}
    month = F.date_format(LOAD_STAMP, "yyyy-MM")
    months = tables["order_headers"].select(month.alias("m")).union(tables["order_items"].select(month)).distinct()
    for m in sorted(r.m for r in months.where("m IS NOT NULL").collect()):
        mart.merge(m, {n: t.where(month == m) for n, t in tables.items()})
    return mart.merges().select(
        F.col("load").alias("load_month"),
        F.col("new_keys").alias("new_orders"),
        F.col("changed_keys").alias("changed_orders"),
        F.col("total_keys").alias("total_orders"),
        F.col("model_rows").alias("mart_rows"),
    )


def dim_order_payments(spark: SparkSession, root: str) -> DataFrame:
    return plan.dim_order_payments(read_table(spark, root, "order_payments"))


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return _dim_customers(spark, root)


def dim_sellers(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return plan.dim_sellers(r["sellers"], r["order_items"], r["order_headers"])


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return _fact_with_cents(spark, root).select(*plan.FACT_ORDERS_COLUMNS)


def person_order_profile(spark: SparkSession, root: str) -> DataFrame:
    return plan.person_order_profile(_fact_with_cents(spark, root))


def customer_rfm_buckets(spark: SparkSession, root: str) -> DataFrame:
    return plan.customer_rfm_buckets(_dim_customers(spark, root))


def fact_customer(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer record, built from the written dimensions and order fact."""
    out_dir = run_folder(spark, "fact_customer")
    return plan.build_extended_marts(_raw(spark, root), lambda df, name: materialize(df, f"{out_dir}/{name}"))["fact_customer"]


def freight_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Average freight and distance of every route from a seller state to a customer state."""
    return routes.freight_by_route(
        _fact_with_cents(spark, root), staging.stage_geolocation(read_table(spark, root, "geolocation"))
    )


def revenue_by_location(spark: SparkSession, root: str) -> DataFrame:
    return plan.revenue_by_location(_fact_with_cents(spark, root))


def distinct_customers_by_period(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Distinct customers by city, state and overall for every month, year and all time, from a stored summary."""
    out_dir = out_dir or run_folder(spark, "customer_sets")
    columns = ("order_purchase_timestamp", "customer_unique_id", *customer_counts.PLACES)
    # Read for the persons' numbers and for the sets.
    fact = materialize(_fact_with_cents(spark, root).select(*columns), f"{out_dir}/purchases")
    return customer_counts.distinct_customers_by_period(materialize(customer_counts.customer_sets(fact), f"{out_dir}/sets"))


def delivery_timeliness(spark: SparkSession, root: str) -> DataFrame:
    return plan.delivery_timeliness(_fact_with_cents(spark, root))


def delivery_days_by_state(spark: SparkSession, root: str) -> DataFrame:
    return plan.delivery_days_by_state(_fact_with_cents(spark, root))


STAGING_BUILDERS = {
    "stage_customers": (staging.stage_customers, "customers"),
    "stage_orders": (staging.stage_orders, "order_headers"),
    "stage_order_items": (staging.stage_order_items, "order_items"),
    "stage_order_payments": (staging.stage_order_payments, "order_payments"),
    "stage_order_reviews": (staging.stage_order_reviews, "order_reviews"),
    "stage_products": (staging.stage_products, "products"),
    "stage_sellers": (staging.stage_sellers, "sellers"),
    "stage_geolocation": (staging.stage_geolocation, "geolocation"),
    "stage_category_translation": (staging.stage_category_translation, "category_translation"),
}


def count_staged_rows(staged: DataFrame) -> int:
    """Rows of a staging view, with every strict cast evaluated: a plain row count would skip them."""
    values = [F.count(c).alias(f"_n{k}") for k, c in enumerate(staged.columns)]
    return staged.agg(F.count(F.lit(1)).alias("row_count"), *values).first()["row_count"]


def build_extended_project(spark: SparkSession, root: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Build all fifteen models, write the dimensions and facts, run the 53 tests.

    Returns (model sizes, test results).  The test results are also written to
    ``<out_dir>/test_results``; failing tests never stop the build.
    """
    sizes = []
    for name, (build, table) in STAGING_BUILDERS.items():
        sizes.append((name, count_staged_rows(build(read_table(spark, root, table)))))
    marts = plan.build_extended_marts(_raw(spark, root), lambda df, name: materialize(df, f"{out_dir}/{name}"))
    models = {
        "dim_orders": marts["dim_orders"].select(*plan.DIM_ORDERS_COLUMNS),
        "dim_order_payments": marts["dim_order_payments"].drop("_payment_cents"),
        "dim_customers": marts["dim_customers"].select(*plan.DIM_CUSTOMERS_COLUMNS),
        "dim_sellers": marts["dim_sellers"],
        "fact_orders": marts["fact_orders"].select(*plan.FACT_ORDERS_COLUMNS),
        "fact_customer": marts["fact_customer"],
    }
    results = materialize(run_tests(models, plan.EXTENDED_TESTS), f"{out_dir}/test_results")
    size_rows = [(n, int(c)) for n, c in sizes]
    model_counts = None
    for name in ("dim_orders", "dim_order_payments", "dim_customers", "dim_sellers", "fact_orders", "fact_customer"):
        part = models[name].agg(F.lit(name).alias("model"), F.count(F.lit(1)).alias("row_count"))
        model_counts = part if model_counts is None else model_counts.unionByName(part)
    staged_df = spark.createDataFrame(size_rows, "model string, row_count bigint")
    return staged_df.unionByName(model_counts), results


def extended_project_build(spark: SparkSession, root: str) -> DataFrame:
    """Model sizes of the extended project build (tests are written beside the models)."""
    sizes, _ = build_extended_project(spark, root, run_folder(spark, "extended_project"))
    return sizes


# ---------------------------------------------------------------------------
# The same models stated in SQL.  Money is summed as exact decimals.

_TS = "strptime(nullif({c}, ''), '%Y-%m-%d %H:%M:%S')"

_STAGED = f"""
o AS (
  SELECT order_id, customer_id,
         {_TS.format(c='order_purchase_timestamp')} AS purchased,
         {_TS.format(c='order_delivered_customer_date')} AS delivered,
         {_TS.format(c='order_estimated_delivery_date')} AS estimated
  FROM order_headers
), it AS (
  SELECT order_id, seller_id, CAST(nullif(order_item_id, '') AS BIGINT) AS order_item_id,
         CAST(nullif(price, '') AS DECIMAL(18,2)) AS price_d,
         CAST(nullif(freight_value, '') AS DECIMAL(18,2)) AS freight_d
  FROM order_items
), pay AS (
  SELECT order_id, CASE WHEN payment_type = 'not_defined' THEN 'unknown' ELSE payment_type END AS payment_type,
         CAST(nullif(payment_installments, '') AS BIGINT) AS inst,
         CAST(nullif(payment_value, '') AS DECIMAL(18,2)) AS value_d
  FROM order_payments
)"""

_DIM_ORDERS_CTE = f"""
{_STAGED},
ps AS (SELECT order_id, seller_id, SUM(price_d + freight_d) AS v FROM it GROUP BY 1, 2),
prim AS (SELECT order_id, seller_id AS primary_seller_id FROM ps
         QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY v DESC, seller_id) = 1),
ia AS (SELECT order_id, COUNT(*) AS n, SUM(price_d + freight_d) AS v, SUM(freight_d) AS fr,
              COUNT(DISTINCT seller_id) AS sc FROM it GROUP BY 1),
dim_orders AS (
  SELECT a.order_id, a.customer_id, a.purchased AS order_purchase_timestamp,
         a.delivered AS order_delivered_customer_date, a.estimated AS order_estimated_delivery_date,
         COALESCE(ia.n, 0) AS num_items, CAST(COALESCE(ia.v, 0) AS DOUBLE) AS total_order_value,
         CAST(COALESCE(ia.fr, 0) AS DOUBLE) AS total_freight, COALESCE(ia.sc, 0) AS seller_count,
         CASE WHEN ia.sc > 1 THEN 1 ELSE 0 END AS multiple_sellers, prim.primary_seller_id,
         CASE WHEN b.delivered > b.estimated THEN 1 ELSE 0 END AS late_delivery_flag,
         COALESCE(ia.v, 0) AS v_d, COALESCE(ia.fr, 0) AS fr_d
  FROM o a JOIN o b ON b.order_id = a.order_id
  LEFT JOIN ia ON ia.order_id = a.order_id LEFT JOIN prim ON prim.order_id = a.order_id
)"""

_DIM_ORDERS_COLS = """order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date,
  order_estimated_delivery_date, num_items, total_order_value, total_freight, seller_count, multiple_sellers,
  primary_seller_id, late_delivery_flag"""

DIM_ORDERS_SQL = f"WITH {_DIM_ORDERS_CTE} SELECT {_DIM_ORDERS_COLS} FROM dim_orders"

_DIM_PAYMENTS_CTE = """
dim_order_payments AS (
  SELECT order_id, CAST(COALESCE(SUM(value_d), 0) AS DOUBLE) AS total_payment,
         MAX(CASE WHEN payment_type = 'credit_card' THEN 1 ELSE 0 END) AS payment_type_credit_card,
         MAX(CASE WHEN payment_type = 'debit_card' THEN 1 ELSE 0 END) AS payment_type_debit_card,
         MAX(CASE WHEN payment_type = 'voucher' THEN 1 ELSE 0 END) AS payment_type_voucher,
         MAX(CASE WHEN payment_type = 'boleto' THEN 1 ELSE 0 END) AS payment_type_boleto,
         MAX(inst) AS installment_count,
         MAX(CASE WHEN inst > 1 THEN 1 ELSE 0 END) AS installments_used,
         COALESCE(SUM(value_d), 0) AS pay_d
  FROM pay GROUP BY order_id
)"""

DIM_ORDER_PAYMENTS_SQL = f"""
WITH {_STAGED}, {_DIM_PAYMENTS_CTE}
SELECT order_id, total_payment, payment_type_credit_card, payment_type_debit_card, payment_type_voucher,
       payment_type_boleto, installment_count, installments_used FROM dim_order_payments
"""

_DIM_CUSTOMERS_CTE = """
c AS (
  SELECT customer_id, customer_unique_id, CAST(nullif(customer_zip_code_prefix, '') AS BIGINT) AS customer_zip,
         customer_city, customer_state FROM customers
), span AS (
  SELECT customer_id, MIN(purchased) AS first_p, MAX(purchased) AS last_p, COUNT(*) AS n FROM o GROUP BY 1
), g AS (
  SELECT customer_id,
         date_diff('day', CAST(lag(purchased) OVER (PARTITION BY customer_id ORDER BY purchased) AS DATE),
                   CAST(purchased AS DATE)) AS gap
  FROM o WHERE purchased IS NOT NULL
), gs AS (
  SELECT customer_id, AVG(gap) AS avg_gap, STDDEV_POP(gap) AS sd_gap FROM g WHERE gap IS NOT NULL GROUP BY 1
), ot AS (
  SELECT o.order_id, o.customer_id, SUM(it.price_d + it.freight_d) AS total
  FROM it JOIN o ON o.order_id = it.order_id GROUP BY 1, 2
), rev AS (
  SELECT customer_id, SUM(total) AS rev_d, COUNT(total) AS n_orders FROM ot GROUP BY 1
), latest AS (SELECT CAST(MAX(purchased) AS DATE) AS d FROM o),
dim_customers AS (
  SELECT c.customer_id, c.customer_unique_id, c.customer_zip, c.customer_city, c.customer_state,
         span.first_p AS first_purchase_timestamp, span.last_p AS last_purchase_timestamp, span.n AS total_orders,
         COALESCE(gs.avg_gap, 0.0) AS avg_days_between_orders,
         COALESCE(gs.sd_gap, 0.0) AS stddev_days_between_orders,
         CAST(COALESCE(rev.rev_d, 0) AS DOUBLE) AS total_revenue,
         COALESCE(CAST(rev.rev_d AS DOUBLE) / rev.n_orders, 0.0) AS avg_order_value,
         date_diff('day', CAST(span.last_p AS DATE), (SELECT d FROM latest)) AS days_since_last_purchase
  FROM c LEFT JOIN span ON span.customer_id = c.customer_id
  LEFT JOIN gs ON gs.customer_id = c.customer_id
  LEFT JOIN rev ON rev.customer_id = c.customer_id
)"""

_DIM_CUSTOMERS_COLS = """customer_id, customer_unique_id, customer_zip, customer_city, customer_state,
  first_purchase_timestamp, last_purchase_timestamp, total_orders, avg_days_between_orders,
  stddev_days_between_orders, total_revenue, avg_order_value, days_since_last_purchase"""

DIM_CUSTOMERS_SQL = f"WITH {_STAGED}, {_DIM_CUSTOMERS_CTE} SELECT {_DIM_CUSTOMERS_COLS} FROM dim_customers"

_DIM_SELLERS_CTE = """
dim_sellers AS (
  WITH sj AS (
    SELECT s.seller_id, s.seller_zip_code_prefix AS seller_zip, s.seller_city, s.seller_state,
           it.order_id, it.price_d + it.freight_d AS v
    FROM sellers s JOIN it ON it.seller_id = s.seller_id
  ), base AS (
    SELECT seller_id, MIN(seller_zip) AS seller_zip, MIN(seller_city) AS seller_city, MIN(seller_state) AS seller_state,
           COUNT(DISTINCT order_id) AS num_orders, CAST(SUM(v) AS DOUBLE) AS total_revenue
    FROM sj GROUP BY 1
  ), late AS (
    SELECT it.seller_id,
           SUM(CASE WHEN o.delivered > o.estimated THEN 1 ELSE 0 END) AS late_rows,
           COUNT(DISTINCT o.order_id) AS matched
    FROM it LEFT JOIN o ON o.order_id = it.order_id GROUP BY 1
  )
  SELECT base.*, COALESCE(CAST(late.late_rows AS DOUBLE) / nullif(late.matched, 0), 0.0) AS late_delivery_rate
  FROM base LEFT JOIN late ON late.seller_id = base.seller_id
)"""

DIM_SELLERS_SQL = f"""
WITH {_STAGED}, {_DIM_SELLERS_CTE}
SELECT seller_id, seller_zip, seller_city, seller_state, num_orders, total_revenue, late_delivery_rate FROM dim_sellers
"""

_FACT_ORDERS_CTE = f"""
{_DIM_ORDERS_CTE}, {_DIM_PAYMENTS_CTE}, {_DIM_CUSTOMERS_CTE}, {_DIM_SELLERS_CTE},
fact_orders AS (
  SELECT d.order_id, d.customer_id, d.order_purchase_timestamp, d.order_delivered_customer_date,
         d.order_estimated_delivery_date, d.num_items, d.total_order_value, d.total_freight, d.seller_count,
         d.multiple_sellers, d.primary_seller_id, d.late_delivery_flag,
         p.total_payment, p.payment_type_credit_card, p.payment_type_debit_card, p.payment_type_voucher,
         p.payment_type_boleto, dc.customer_unique_id, dc.customer_zip, dc.customer_city, dc.customer_state,
         ds.seller_zip, ds.seller_city, ds.seller_state, ds.late_delivery_rate,
         d.v_d, d.fr_d, p.pay_d
  FROM dim_orders d
  LEFT JOIN dim_order_payments p ON p.order_id = d.order_id
  LEFT JOIN dim_customers dc ON dc.customer_id = d.customer_id
  LEFT JOIN dim_sellers ds ON ds.seller_id = d.primary_seller_id
)"""

_FACT_ORDERS_COLS = f"""{_DIM_ORDERS_COLS}, total_payment, payment_type_credit_card, payment_type_debit_card,
  payment_type_voucher, payment_type_boleto, customer_unique_id, customer_zip, customer_city, customer_state,
  seller_zip, seller_city, seller_state, late_delivery_rate"""

FACT_ORDERS_SQL = f"WITH {_FACT_ORDERS_CTE} SELECT {_FACT_ORDERS_COLS} FROM fact_orders"

_PERSON_CTE = """
person AS (
  SELECT customer_unique_id, COUNT(*) AS total_orders, CAST(SUM(v_d) AS DOUBLE) AS total_revenue,
         CAST(SUM(v_d) AS DOUBLE) / nullif(COUNT(v_d), 0) AS avg_order_value,
         AVG(num_items) AS avg_items_per_order,
         CAST(SUM(fr_d) AS DOUBLE) / nullif(COUNT(fr_d), 0) AS avg_freight_per_order,
         CAST(SUM(late_delivery_flag) AS DOUBLE) / COUNT(*) AS late_delivery_rate,
         CAST(SUM(multiple_sellers) AS DOUBLE) / COUNT(*) AS pct_multiple_sellers,
         CAST(SUM(payment_type_credit_card) AS DOUBLE) / COUNT(*) AS pct_credit_card,
         CAST(SUM(payment_type_debit_card) AS DOUBLE) / COUNT(*) AS pct_debit_card,
         CAST(SUM(payment_type_voucher) AS DOUBLE) / COUNT(*) AS pct_voucher,
         CAST(SUM(payment_type_boleto) AS DOUBLE) / COUNT(*) AS pct_boleto,
         CAST(SUM(pay_d) AS DOUBLE) / nullif(COUNT(pay_d), 0) AS avg_payment_value,
         CAST(SUM(payment_type_credit_card * pay_d) AS DOUBLE)
           / nullif(COUNT(payment_type_credit_card * pay_d), 0) AS avg_credit_card_payment,
         CASE WHEN SUM(payment_type_credit_card) > SUM(payment_type_debit_card) THEN 1 ELSE 0 END
           AS pref_credit_over_debit,
         CASE WHEN SUM(payment_type_credit_card) > SUM(payment_type_boleto) THEN 1 ELSE 0 END
           AS pref_credit_over_boleto
  FROM fact_orders GROUP BY customer_unique_id
)"""

PERSON_ORDER_PROFILE_SQL = f"WITH {_FACT_ORDERS_CTE}, {_PERSON_CTE} SELECT * FROM person"

CUSTOMER_RFM_BUCKETS_SQL = f"""
WITH {_STAGED}, {_DIM_CUSTOMERS_CTE}
SELECT customer_id, customer_unique_id,
       ntile(5) OVER (ORDER BY days_since_last_purchase ASC NULLS FIRST, customer_id) AS r_bucket,
       ntile(5) OVER (ORDER BY total_orders DESC NULLS LAST, customer_id) AS f_bucket,
       ntile(5) OVER (ORDER BY total_revenue DESC NULLS LAST, customer_id) AS m_bucket
FROM dim_customers
"""

REVENUE_BY_LOCATION_SQL = f"""
WITH {_FACT_ORDERS_CTE}
SELECT CASE GROUPING(customer_state, customer_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       customer_state, customer_city,
       COALESCE(CAST(SUM(pay_d) AS DOUBLE), 0.0) AS revenue,
       CAST(SUM(pay_d) AS DOUBLE) / nullif(COUNT(pay_d), 0) AS avg_ticket,
       COUNT(DISTINCT customer_unique_id) AS customers
FROM fact_orders GROUP BY ROLLUP (customer_state, customer_city)
"""

DISTINCT_CUSTOMERS_BY_PERIOD_SQL = f"""
WITH {_FACT_ORDERS_CTE},
p AS (SELECT customer_unique_id, customer_state, customer_city,
             unnest([strftime(order_purchase_timestamp, '%Y-%m'), strftime(order_purchase_timestamp, '%Y'), 'all']) AS period
      FROM fact_orders)
SELECT period, CASE GROUPING(customer_state, customer_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       customer_state, customer_city, COUNT(DISTINCT customer_unique_id) AS customers
FROM p WHERE period IS NOT NULL
GROUP BY GROUPING SETS ((period, customer_state, customer_city), (period, customer_state), (period))
"""

DELIVERY_TIMELINESS_SQL = f"""
WITH {_FACT_ORDERS_CTE}
SELECT COUNT(*) AS delivered_orders, COALESCE(SUM(late_delivery_flag), 0) AS late_orders,
       CAST(SUM(late_delivery_flag) AS DOUBLE) / nullif(COUNT(*), 0) AS late_rate,
       1.0 - CAST(SUM(late_delivery_flag) AS DOUBLE) / nullif(COUNT(*), 0) AS on_time_rate
FROM fact_orders WHERE order_delivered_customer_date IS NOT NULL
"""

DELIVERY_DAYS_BY_STATE_SQL = f"""
WITH {_FACT_ORDERS_CTE}
SELECT customer_state, COUNT(*) AS orders,
       AVG(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)))
         AS avg_delivery_days
FROM fact_orders
WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
  AND customer_state IS NOT NULL
GROUP BY 1
"""

EXTENDED_PROJECT_BUILD_SQL = f"""
WITH {_FACT_ORDERS_CTE}
SELECT 'stage_customers' AS model, (SELECT COUNT(*) FROM customers) AS row_count
UNION ALL SELECT 'stage_orders', (SELECT COUNT(*) FROM order_headers)
UNION ALL SELECT 'stage_order_items', (SELECT COUNT(*) FROM order_items)
UNION ALL SELECT 'stage_order_payments', (SELECT COUNT(*) FROM order_payments)
UNION ALL SELECT 'stage_order_reviews', (SELECT COUNT(*) FROM order_reviews)
UNION ALL SELECT 'stage_products', (SELECT COUNT(*) FROM products)
UNION ALL SELECT 'stage_sellers', (SELECT COUNT(*) FROM sellers)
UNION ALL SELECT 'stage_geolocation', (SELECT COUNT(*) FROM geolocation)
UNION ALL SELECT 'stage_category_translation', (SELECT COUNT(*) FROM category_translation)
UNION ALL SELECT 'dim_orders', (SELECT COUNT(*) FROM dim_orders)
UNION ALL SELECT 'dim_order_payments', (SELECT COUNT(*) FROM dim_order_payments)
UNION ALL SELECT 'dim_customers', (SELECT COUNT(*) FROM dim_customers)
UNION ALL SELECT 'dim_sellers', (SELECT COUNT(*) FROM dim_sellers)
UNION ALL SELECT 'fact_orders', (SELECT COUNT(*) FROM fact_orders)
UNION ALL SELECT 'fact_customer', (SELECT COUNT(*) FROM customers)
"""

FREIGHT_BY_ROUTE_SQL = f"""
WITH {_FACT_ORDERS_CTE},
z AS (SELECT CAST(geolocation_zip_code_prefix AS BIGINT) AS zip, radians(median(CAST(geolocation_lat AS DOUBLE))) AS lat,
             radians(median(CAST(geolocation_lng AS DOUBLE))) AS lng
      FROM geolocation WHERE geolocation_zip_code_prefix <> '' GROUP BY 1),
f AS (SELECT upper(trim(f.seller_state)) AS seller_state, upper(trim(f.customer_state)) AS customer_state, f.total_freight,
             2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2
                                           + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ** 2))) AS km,
             a.zip IS NOT NULL AND b.zip IS NOT NULL AS located
      FROM fact_orders f LEFT JOIN z a ON a.zip = TRY_CAST(f.seller_zip AS BIGINT)
                         LEFT JOIN z b ON b.zip = TRY_CAST(f.customer_zip AS BIGINT))
SELECT seller_state, customer_state, COUNT(*) AS orders, COUNT(*) FILTER (WHERE located) AS located_orders,
       AVG(km) FILTER (WHERE located) AS avg_distance_km, AVG(total_freight) AS avg_freight
FROM f WHERE seller_state <> '' AND customer_state <> '' GROUP BY 1, 2
"""
