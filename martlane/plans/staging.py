"""Staging views: one typed (or renamed) projection per landing table.

Strict staging (the extended project) fails the job on a malformed non-blank
value; lenient staging (the star project) turns it into NULL.  No staging view
filters, trims or deduplicates: every landing row gives one staged row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.functions.casts import (
    lenient_decimal,
    lenient_long,
    lenient_timestamp,
    recode,
    strict_double,
    strict_long,
    strict_timestamp,
)

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def stage_customers(raw: DataFrame) -> DataFrame:
    """Zip prefix as a whole number (leading zeros are lost); other columns unchanged."""
    return raw.select(
        "customer_id",
        "customer_unique_id",
        strict_long("customer_zip_code_prefix").alias("customer_zip"),
        "customer_city",
        "customer_state",
    )


def stage_orders(raw: DataFrame) -> DataFrame:
    """The five lifecycle timestamps parsed strictly; blanks become NULL."""
    return raw.select(
        "order_id",
        "customer_id",
        "order_status",
        *[strict_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS],
    )


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Item number, shipping limit, price and freight cast strictly."""
    return raw.select(
        "order_id",
        strict_long("order_item_id").alias("order_item_id"),
        "product_id",
        "seller_id",
        strict_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        strict_double("price").alias("price"),
        strict_double("freight_value").alias("freight_value"),
    )


def stage_order_payments(raw: DataFrame) -> DataFrame:
    """Sequence, installments and value cast strictly; 'not_defined' becomes 'unknown'."""
    return raw.select(
        "order_id",
        strict_long("payment_sequential").alias("payment_sequential"),
        recode("payment_type", {"not_defined": "unknown"}).alias("payment_type"),
        strict_long("payment_installments").alias("payment_installments"),
        strict_double("payment_value").alias("payment_value"),
    )


def stage_order_reviews(raw: DataFrame) -> DataFrame:
    """Score as a whole number and the two review timestamps parsed; text untouched."""
    return raw.select(
        "review_id",
        "order_id",
        strict_long("review_score").alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        strict_timestamp("review_creation_date").alias("review_creation_date"),
        strict_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
    )


def stage_products(raw: DataFrame) -> DataFrame:
    """Fixes the misspelled length column names; nothing is cast."""
    return raw.select(
        "product_id",
        "product_category_name",
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def stage_sellers(raw: DataFrame) -> DataFrame:
    """Zip prefix renamed and kept as text, so leading zeros survive."""
    return raw.select(
        "seller_id",
        F.col("seller_zip_code_prefix").alias("seller_zip"),
        "seller_city",
        "seller_state",
    )


def stage_geolocation(raw: DataFrame) -> DataFrame:
    """Zip prefix to a whole number, coordinates to doubles; no dedupe."""
    return raw.select(
        strict_long("geolocation_zip_code_prefix").alias("geo_zip"),
        strict_double("geolocation_lat").alias("geolocation_lat"),
        strict_double("geolocation_lng").alias("geolocation_lng"),
        "geolocation_city",
        "geolocation_state",
    )


def stage_category_translation(raw: DataFrame) -> DataFrame:
    """Short column names for the category lookup."""
    return raw.select(
        F.col("product_category_name").alias("prod_cat_name"),
        F.col("product_category_name_english").alias("translated"),
    )


# Lenient staging of the star project.


def stage_orders_lenient(raw: DataFrame) -> DataFrame:
    """The five lifecycle timestamps; unparsable text becomes NULL."""
    return raw.select(
        "order_id",
        "customer_id",
        "order_status",
        *[lenient_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS],
    )


def stage_order_items_lenient(raw: DataFrame) -> DataFrame:
    """Price and freight as exact decimals; the item number stays text."""
    return raw.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        lenient_decimal("price").alias("price"),
        lenient_decimal("freight_value").alias("freight_value"),
    )


def stage_order_payments_lenient(raw: DataFrame) -> DataFrame:
    """Installments as a whole number and value as an exact decimal; no recode."""
    return raw.select(
        "order_id",
        "payment_sequential",
        "payment_type",
        lenient_long("payment_installments").alias("payment_installments"),
        lenient_decimal("payment_value").alias("payment_value"),
    )


def pick_columns(raw: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """A pass-through view that keeps the listed columns."""
    return raw.select(*columns)
