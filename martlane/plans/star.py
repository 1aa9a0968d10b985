"""The star project: lenient staging, four dimensions and an item-grain fact.

Casts are lenient (unparsable text becomes NULL) and money is an exact decimal,
so item values add up without rounding.  Reports over the item fact
pre-aggregate to seller or product grain before joining a dimension: the join
then moves one row per seller or product instead of one per item, and a seller
that holds a tenth of all items never lands in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.functions.casts import lenient_double, lenient_timestamp, normalize_code
from martlane.functions.labels import year_month
from martlane.operators.checks import DataTest, key_tests
from martlane.operators.ranking import top_k
from martlane.operators.stats import pearson
from martlane.operators.sampling import seeded_sample
from martlane.plans.staging import stage_order_items_lenient

FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "customer_id",
    "order_date_key",
    "price",
    "freight_value",
    "gross_order_item_value",
)


def star_dim_customers(customers_raw: DataFrame) -> DataFrame:
    """The five customer columns, every row."""
    return customers_raw.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    )


def star_dim_sellers(sellers_raw: DataFrame) -> DataFrame:
    """The four seller columns, every row, zip renamed ``seller_zip``."""
    return sellers_raw.select(
        "seller_id", F.col("seller_zip_code_prefix").alias("seller_zip"), "seller_city", "seller_state"
    )


def star_dim_products(products_raw: DataFrame, translation_raw: DataFrame) -> DataFrame:
    """Each product with its category, English name (exact match, else NULL) and raw size."""
    products = products_raw.select(
        "product_id",
        "product_category_name",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )
    lookup = translation_raw.select("product_category_name", "product_category_name_english")
    joined = products.join(lookup, "product_category_name", "left")
    return joined.select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def star_dim_dates(orders_raw: DataFrame) -> DataFrame:
    """One row per observed purchase date with its calendar parts."""
    dates = orders_raw.select(F.to_date(lenient_timestamp("order_purchase_timestamp")).alias("date_key")).distinct()
    return dates.select(
        "date_key",
        F.year("date_key").cast("bigint").alias("year"),
        F.quarter("date_key").cast("bigint").alias("quarter"),
        F.month("date_key").cast("bigint").alias("month"),
        F.dayofmonth("date_key").cast("bigint").alias("day"),
        year_month("date_key").alias("year_month"),
    )


def star_fact_order_items(items_raw: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """Every item with its order's customer and purchase date and its exact gross value."""
    items = stage_order_items_lenient(items_raw)
    orders = orders_raw.select(
        "order_id",
        "customer_id",
        F.to_date(lenient_timestamp("order_purchase_timestamp")).alias("order_date_key"),
    )
    joined = items.join(orders, "order_id", "left")
    return joined.select(
        *FACT_COLUMNS[:-1], (F.col("price") + F.col("freight_value")).alias("gross_order_item_value")
    )


STAR_TESTS: list[DataTest] = (
    key_tests("star_dim_customers", "customer_id")
    + key_tests("star_dim_sellers", "seller_id")
    + key_tests("star_dim_products", "product_id")
    + key_tests("star_dim_dates", "date_key")
    + [
        DataTest("star_fact_order_items", "not_null", "order_id"),
        DataTest("star_fact_order_items", "not_null", "order_item_id"),
        DataTest("star_fact_order_items", "not_null", "customer_id"),
    ]
)


def monthly_order_counts(fact: DataFrame) -> DataFrame:
    """Distinct orders per purchase month, in month order."""
    return (
        fact.where(F.col("order_date_key").isNotNull())
        .groupBy(year_month("order_date_key").alias("year_month"))
        .agg(F.countDistinct("order_id").alias("orders"))
        .orderBy("year_month")
    )


def customer_rfm_values(fact: DataFrame) -> DataFrame:
    """Recency (days to the day after the latest order), frequency and monetary value per customer."""
    dated = fact.where(F.col("customer_id").isNotNull() & F.col("order_date_key").isNotNull())
    per = dated.groupBy("customer_id").agg(
        F.max("order_date_key").alias("_last"),
        F.countDistinct("order_id").alias("frequency"),
        F.coalesce(F.sum("gross_order_item_value"), F.lit(0)).cast("double").alias("monetary"),
    )
    # The snapshot is a scalar subquery over the per-customer rows (its exchange is reused).
    snapshot = F.date_add(per.agg(F.max("_last")).scalar(), 1)
    return per.select(
        "customer_id",
        F.datediff(snapshot, F.col("_last")).cast("bigint").alias("recency"),
        "frequency",
        "monetary",
    )


def items_with_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Item fact rows with both category names of their product (left lookup; a repeated product fans out)."""
    lookup = dim_products.select("product_id", "product_category_name", "product_category_name_english")
    joined = fact.join(lookup, "product_id", "left")
    return joined.select(*fact.columns, "product_category_name", "product_category_name_english")


def top_categories_by_items(fact: DataFrame, dim_products: DataFrame, k: int = 20) -> DataFrame:
    """The k English categories (NULL included) with the most item rows."""
    per_product = fact.groupBy("product_id").agg(F.count("order_item_id").alias("_items"))
    joined = per_product.join(dim_products.select("product_id", "product_category_name_english"), "product_id", "left")
    by_cat = joined.groupBy("product_category_name_english").agg(F.sum("_items").cast("bigint").alias("item_count"))
    return top_k(
        by_cat, k, [F.col("item_count").desc(), F.col("product_category_name_english").asc_nulls_first()]
    )


def top_sellers_by_items(fact: DataFrame, sellers_raw: DataFrame, k: int = 100) -> DataFrame:
    """The k sellers with the most item rows, with their least city and rank."""
    per_seller = fact.groupBy("seller_id").agg(F.count(F.lit(1)).alias("item_count"))
    top = top_k(per_seller, k, [F.col("item_count").desc(), F.col("seller_id").asc_nulls_first()])
    cities = sellers_raw.groupBy("seller_id").agg(F.min("seller_city").alias("seller_city"))
    return top.join(cities, "seller_id", "left").select("seller_id", "seller_city", "item_count", "rank_no")


def seller_modal_state(sellers_raw: DataFrame) -> DataFrame:
    """Per seller: its most frequent raw state (ties to the least), normalised; NULL-state sellers dropped."""
    modal = sellers_raw.groupBy("seller_id").agg(F.mode("seller_state", True).alias("_state"))
    return modal.where(F.col("_state").isNotNull()).select(
        "seller_id", normalize_code("_state").alias("seller_state")
    )


def seller_state_activity(fact: DataFrame, sellers_raw: DataFrame) -> DataFrame:
    """Item rows per normalised seller state."""
    per_seller = fact.groupBy("seller_id").agg(F.count("order_item_id").alias("_items"))
    joined = per_seller.join(seller_modal_state(sellers_raw), "seller_id", "inner")
    return joined.groupBy("seller_state").agg(F.sum("_items").cast("bigint").alias("item_count"))


def price_freight_sample_correlation(fact: DataFrame, n: int = 10_000, seed: int = 42) -> DataFrame:
    """Pearson correlation of price and freight over a seeded sample of ``n`` complete items."""
    complete = fact.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull()).select(
        F.col("price").cast("double").alias("price"), F.col("freight_value").cast("double").alias("freight_value"),
        "order_id", "order_item_id", "product_id", "seller_id",
    )
    sample = seeded_sample(complete, n, seed)
    return sample.agg(
        F.count(F.lit(1)).alias("sample_rows"), pearson(F.col("price"), F.col("freight_value")).alias("correlation")
    )


def customer_freight_frame(fact: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Per customer row: state, numeric zip, gross revenue and total freight; complete rows only."""
    totals = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("gross_order_item_value").cast("double").alias("total_revenue"),
            F.sum("freight_value").cast("double").alias("total_freight"),
        )
    )
    frame = customers_raw.select(
        "customer_id", "customer_state", lenient_double("customer_zip_code_prefix").alias("customer_zip_code_prefix")
    ).join(totals, "customer_id", "left")
    return frame.dropna(how="any")
