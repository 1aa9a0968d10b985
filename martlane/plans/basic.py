"""The basic project: pass-through staging, an order mart and a customer mart.

Both marts are grouped joins in their definition.  Here the child side is
aggregated to its key first and joined to the grouped parent rows, which gives
the same sums (each child row counted once per matching parent row) while the
join moves one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.functions.casts import from_cents, to_cents
from martlane.operators.checks import DataTest, key_tests
from martlane.plans.staging import stage_order_items, stage_orders

STG_CUSTOMERS_COLUMNS = ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")
STG_ORDERS_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
STG_ORDER_ITEMS_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
)


def basic_fct_orders(orders_raw: DataFrame, items_raw: DataFrame) -> DataFrame:
    """One row per distinct (order, customer, status, purchase time) with gross item value and item count."""
    groups = (
        stage_orders(orders_raw)
        .groupBy("order_id", "customer_id", "order_status", "order_purchase_timestamp")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    items = (
        stage_order_items(items_raw)
        .groupBy("order_id")
        .agg(
            F.sum(to_cents("price") + to_cents("freight_value")).alias("_cents"),
            F.countDistinct("order_item_id").alias("_ids"),
        )
    )
    joined = groups.join(items, "order_id", "left")
    return joined.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        from_cents(F.col("_cents") * F.col("_rows")).alias("gross_order_value"),
        F.coalesce("_ids", F.lit(0)).cast("bigint").alias("items_count"),
    )


def basic_dim_customers(customers_raw: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """Per distinct customer record: distinct orders and first and last purchase times."""
    people = customers_raw.select("customer_id", "customer_unique_id", "customer_city", "customer_state").distinct()
    orders = (
        stage_orders(orders_raw)
        .groupBy("customer_id")
        .agg(
            F.countDistinct("order_id").alias("_orders"),
            F.min("order_purchase_timestamp").alias("first_order_date"),
            F.max("order_purchase_timestamp").alias("last_order_date"),
        )
    )
    joined = people.join(orders, "customer_id", "left")
    return joined.select(
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("orders_count"),
        "first_order_date",
        "last_order_date",
    )


# The fifteen declared tests of the basic project.
BASIC_TESTS: list[DataTest] = (
    key_tests("stg_customers", "customer_id")
    + key_tests("stg_orders", "order_id")
    + [
        DataTest("stg_orders", "not_null", "customer_id"),
        DataTest("stg_orders", "relationships", "customer_id", parent="stg_customers", parent_column="customer_id"),
        DataTest("stg_order_items", "not_null", "order_id"),
    ]
    + key_tests("stg_order_items", "order_item_id")
    + key_tests("basic_fct_orders", "order_id")
    + [DataTest("basic_fct_orders", "not_null", "gross_order_value")]
    + key_tests("basic_dim_customers", "customer_id")
    + [DataTest("basic_dim_customers", "not_null", "orders_count")]
)
