"""Staging jobs: each typed staging view over the landing folder ``root``.

Each job has a SQL statement stating the same result independently; the tests
run it on DuckDB over the same tables and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlane.plans import staging
from martlane.sources.landing import read_table


def stage_customers(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_customers(read_table(spark, root, "customers"))


def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_orders(read_table(spark, root, "order_headers"))


def stage_order_items(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_order_items(read_table(spark, root, "order_items"))


def stage_order_payments(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_order_payments(read_table(spark, root, "order_payments"))


def stage_order_reviews(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_order_reviews(read_table(spark, root, "order_reviews"))


def stage_products(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_products(read_table(spark, root, "products"))


def stage_sellers(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_sellers(read_table(spark, root, "sellers"))


def stage_geolocation(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_geolocation(read_table(spark, root, "geolocation"))


def stage_category_translation(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_category_translation(read_table(spark, root, "category_translation"))


def stage_orders_lenient(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_orders_lenient(read_table(spark, root, "order_headers"))


def stage_order_items_lenient(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_order_items_lenient(read_table(spark, root, "order_items"))


def stage_order_payments_lenient(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_order_payments_lenient(read_table(spark, root, "order_payments"))


TS = "strptime(nullif({c}, ''), '%Y-%m-%d %H:%M:%S')"

STAGED_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id,
       CAST(nullif(customer_zip_code_prefix, '') AS BIGINT) AS customer_zip,
       customer_city, customer_state
FROM customers
"""

STAGED_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
       {TS.format(c='order_purchase_timestamp')} AS order_purchase_timestamp,
       {TS.format(c='order_approved_at')} AS order_approved_at,
       {TS.format(c='order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {TS.format(c='order_delivered_customer_date')} AS order_delivered_customer_date,
       {TS.format(c='order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM order_headers
"""

STAGED_ORDER_ITEMS_SQL = f"""
SELECT order_id, CAST(nullif(order_item_id, '') AS BIGINT) AS order_item_id, product_id, seller_id,
       {TS.format(c='shipping_limit_date')} AS shipping_limit_date,
       CAST(nullif(price, '') AS DOUBLE) AS price,
       CAST(nullif(freight_value, '') AS DOUBLE) AS freight_value
FROM order_items
"""

STAGED_ORDER_PAYMENTS_SQL = """
SELECT order_id, CAST(nullif(payment_sequential, '') AS BIGINT) AS payment_sequential,
       CASE WHEN payment_type = 'not_defined' THEN 'unknown' ELSE payment_type END AS payment_type,
       CAST(nullif(payment_installments, '') AS BIGINT) AS payment_installments,
       CAST(nullif(payment_value, '') AS DOUBLE) AS payment_value
FROM order_payments
"""

LENIENT_ORDERS_SQL = STAGED_ORDERS_SQL.replace("strptime", "try_strptime")

LENIENT_ORDER_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id,
       TRY_CAST(nullif(price, '') AS DECIMAL(27,9)) AS price,
       TRY_CAST(nullif(freight_value, '') AS DECIMAL(27,9)) AS freight_value
FROM order_items
"""

LENIENT_ORDER_PAYMENTS_SQL = """
SELECT order_id, payment_sequential, payment_type,
       TRY_CAST(nullif(payment_installments, '') AS BIGINT) AS payment_installments,
       TRY_CAST(nullif(payment_value, '') AS DECIMAL(27,9)) AS payment_value
FROM order_payments
"""

STAGED_ORDER_REVIEWS_SQL = f"""
SELECT review_id, order_id, CAST(nullif(review_score, '') AS BIGINT) AS review_score,
       review_comment_title, review_comment_message,
       {TS.format(c='review_creation_date')} AS review_creation_date,
       {TS.format(c='review_answer_timestamp')} AS review_answer_timestamp
FROM order_reviews
"""

STAGED_PRODUCTS_SQL = """
SELECT product_id, product_category_name,
       product_name_lenght AS product_name_length,
       product_description_lenght AS product_description_length,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM products
"""

STAGED_SELLERS_SQL = """
SELECT seller_id, seller_zip_code_prefix AS seller_zip, seller_city, seller_state FROM sellers
"""

STAGED_GEOLOCATION_SQL = """
SELECT CAST(nullif(geolocation_zip_code_prefix, '') AS BIGINT) AS geo_zip,
       CAST(nullif(geolocation_lat, '') AS DOUBLE) AS geolocation_lat,
       CAST(nullif(geolocation_lng, '') AS DOUBLE) AS geolocation_lng,
       geolocation_city, geolocation_state
FROM geolocation
"""

STAGED_CATEGORY_TRANSLATION_SQL = """
SELECT product_category_name AS prod_cat_name, product_category_name_english AS translated
FROM category_translation
"""
