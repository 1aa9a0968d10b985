"""The extended project: strict staging, four dimensions and two facts.

Design notes for large inputs:

* Items are dealt by order once, then aggregated to (order, seller) and to order
  before any join; the primary seller is an ``argmax`` aggregate, not a window.
* Money is summed in whole cents: totals are exact and ties between sellers or
  customers are real ties, not rounding accidents.
* Gaps between a customer's orders are computed from their row count and their
  set of days.  Rows on the same day give gaps of 0, so only consecutive
  *distinct* days matter, and a set is bounded by the number of calendar days
  however many orders one customer places.
* Every join has a pre-aggregated, one-row-per-key side; the remaining skew
  (one seller is primary for a large share of orders) is split by adaptive
  execution's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.casts import from_cents, to_cents
from martlane.functions.ids import restore_ids, shorten_ids
from martlane.functions.labels import late_flag
from martlane.operators.checks import DataTest, key_tests
from martlane.operators.joins import salted_join
from martlane.operators.ranking import ntile_from_starts, ntile_starts
from martlane.session import run_concurrently, run_folder
from martlane.sources.tables import materialize
from martlane.plans.staging import (
    stage_customers,
    stage_order_items,
    stage_order_payments,
    stage_orders,
    stage_sellers,
)

DIM_ORDERS_COLUMNS = (
    "order_id",
    "customer_id",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "num_items",
    "total_order_value",
    "total_freight",
    "seller_count",
    "multiple_sellers",
    "primary_seller_id",
    "late_delivery_flag",
)

FACT_ORDERS_COLUMNS = DIM_ORDERS_COLUMNS + (
    "total_payment",
    "payment_type_credit_card",
    "payment_type_debit_card",
    "payment_type_voucher",
    "payment_type_boleto",
    "customer_unique_id",
    "customer_zip",
    "customer_city",
    "customer_state",
    "seller_zip",
    "seller_city",
    "seller_state",
    "late_delivery_rate",
)

DIM_CUSTOMERS_COLUMNS = (
    "customer_id",
    "customer_unique_id",
    "customer_zip",
    "customer_city",
    "customer_state",
    "first_purchase_timestamp",
    "last_purchase_timestamp",
    "total_orders",
    "avg_days_between_orders",
    "stddev_days_between_orders",
    "total_revenue",
    "avg_order_value",
    "days_since_last_purchase",
)

# Ids that the marts' build only compares for equality while it shuffles them.
SHORT_IDS = ("order_id", "customer_id", "customer_unique_id")
SELLER_IDS = ("seller_id", "primary_seller_id")
# A number of its own for each stored customer row, which tells rows with equal ids apart.
CUSTOMER_ROW = "_customer_row"
# Amounts that follow from exact cents and are left out of shuffles.
CENTS = {"total_order_value": "_value_cents", "total_freight": "_freight_cents", "total_payment": "_payment_cents"}


def items_by_order(items: DataFrame) -> DataFrame:
    """Each item's order, seller and cents, dealt by order; seller ids are moved in their short form."""
    freight = to_cents("freight_value")
    sold = items.select("order_id", "seller_id", (to_cents("price") + freight).alias("_cents"), freight.alias("_freight"))
    return restore_ids(shorten_ids(sold, SELLER_IDS).repartition("order_id"), SELLER_IDS)


def nth_row_of_order() -> Column:
    """Number of an order's row by time among its rows of the same customer; an order counts at the first of them."""
    return F.row_number().over(Window.partitionBy("order_id", "customer_id").orderBy("order_purchase_timestamp"))


def order_item_rollup(items: DataFrame) -> DataFrame:
    """Per order over all its item rows: counts, cent totals, seller count and primary seller."""
    # Dealt by order, so that both groupings and the join to the orders need this one shuffle.
    per_seller = items_by_order(items).groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("_cents").alias("_value_cents"),
        F.sum("_freight").alias("_freight_cents"),
    )
    # The primary seller has the largest value; ties go to the smallest seller id, unknown values come last.
    primary = F.min(
        F.struct(F.col("_value_cents").isNull().alias("unknown"), (-F.col("_value_cents")).alias("neg_value"), F.col("seller_id"))
    ).getField("seller_id")
    return per_seller.groupBy("order_id").agg(
        F.sum("_rows").cast("bigint").alias("num_items"),
        F.sum("_value_cents").alias("value_cents"),
        F.sum("_freight_cents").alias("freight_cents"),
        F.count("seller_id").cast("bigint").alias("seller_count"),
        primary.alias("primary_seller_id"),
    )


def dim_orders_with_cents(orders_raw: DataFrame, items_raw: DataFrame, pair_rows: bool = True) -> DataFrame:
    """``dim_orders`` plus the exact cent totals and purchase numbers used by later aggregates.

    Its rows are the pairs (o, f) of order rows with equal ``order_id``: columns
    come from o and the late flag from f.  The pairs are produced without a
    self-join: each o row gets its order's count of late and on-time f rows
    and is repeated that many times.  With ``pair_rows=False`` each order row
    appears once, with its own late flag.  ``_nth`` is
    :func:`nth_row_of_order`, and NULL on the repeats of a row.
    """
    orders = stage_orders(orders_raw)
    rollup = order_item_rollup(stage_order_items(items_raw))
    own = late_flag("order_delivered_customer_date", "order_estimated_delivery_date")
    if pair_rows:
        # Rows without an order id equal none, so they form no pair.
        same_order = Window.partitionBy("order_id")
        versions = F.when(F.col("order_id").isNotNull(), F.count(F.lit(1)).over(same_order)).cast("int")
        counted = orders.withColumns({"_versions": versions, "_late": F.sum(own).over(same_order)})
        # After the windows by order, whose shuffle then serves this one too.
        counted = counted.withColumn("_nth", nth_row_of_order())
        # One output row per f row: positions 1.._late carry flag 1, the rest flag 0.
        expanded = counted.join(rollup, "order_id", "left").withColumn("_f", F.explode(F.sequence(F.lit(1), F.col("_versions"))))
    else:
        expanded = orders.join(rollup, "order_id", "left").withColumns({"_f": F.lit(1), "_late": own, "_nth": nth_row_of_order()})
    return expanded.select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        F.coalesce("num_items", F.lit(0)).cast("bigint").alias("num_items"),
        from_cents(F.coalesce("value_cents", F.lit(0))).alias("total_order_value"),
        from_cents(F.coalesce("freight_cents", F.lit(0))).alias("total_freight"),
        F.coalesce("seller_count", F.lit(0)).cast("bigint").alias("seller_count"),
        F.when(F.col("seller_count") > 1, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("multiple_sellers"),
        "primary_seller_id",
        F.when(F.col("_f") <= F.col("_late"), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("late_delivery_flag"),
        F.coalesce("value_cents", F.lit(0)).alias("_value_cents"),
        F.coalesce("freight_cents", F.lit(0)).alias("_freight_cents"),
        F.col("value_cents").isNotNull().alias("_valued"),
        F.when(F.col("_f") == 1, F.col("_nth")).alias("_nth"),
    )


def dim_orders(orders_raw: DataFrame, items_raw: DataFrame) -> DataFrame:
    return dim_orders_with_cents(orders_raw, items_raw).select(*DIM_ORDERS_COLUMNS)


def dim_order_payments_with_cents(payments_raw: DataFrame) -> DataFrame:
    """Per order: total paid, which flagged payment types were used and installment use."""
    p = stage_order_payments(payments_raw)

    def used(kind: str):
        return F.max(F.when(F.col("payment_type") == kind, F.lit(1)).otherwise(F.lit(0))).cast("bigint")

    return p.groupBy("order_id").agg(
        from_cents(F.coalesce(F.sum(to_cents("payment_value")), F.lit(0))).alias("total_payment"),
        used("credit_card").alias("payment_type_credit_card"),
        used("debit_card").alias("payment_type_debit_card"),
        used("voucher").alias("payment_type_voucher"),
        used("boleto").alias("payment_type_boleto"),
        F.max("payment_installments").cast("bigint").alias("installment_count"),
        F.max(F.when(F.col("payment_installments") > 1, F.lit(1)).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("installments_used"),
        F.coalesce(F.sum(to_cents("payment_value")), F.lit(0)).alias("_payment_cents"),
    )


def dim_order_payments(payments_raw: DataFrame) -> DataFrame:
    return dim_order_payments_with_cents(payments_raw).drop("_payment_cents")


def gap_stats(days: Column, rows: Column) -> dict[str, Column]:
    """Mean and population deviation of the day gaps between ``rows`` rows on the distinct ``days``.

    With d_1 < ... < d_k the days and n the rows, the gaps are n - k zeros plus
    d_{i+1} - d_i.  The variance is formed from exact integer sums.
    """
    day, gaps = F.sort_array(days), rows - F.lit(1)
    steps = F.transform(F.sequence(F.lit(2), F.size(day)), lambda i: F.datediff(F.get(day, i - 1), F.get(day, i - 2)).cast("long"))
    steps = F.when(F.size(day) > 1, steps).otherwise(F.array().cast("array<bigint>"))
    n = gaps.cast("decimal(38,0)")
    s1 = F.aggregate(steps, F.lit(0).cast("long"), lambda a, d: a + d)
    s2 = F.aggregate(steps, F.lit(0).cast("long"), lambda a, d: a + d * d)
    wide1, wide2 = s1.cast("decimal(38,0)"), s2.cast("decimal(38,0)")
    var = (n * wide2 - wide1 * wide1).cast("double") / (gaps.cast("double") * gaps.cast("double"))
    return {
        "avg_days_between_orders": F.when(gaps > 0, s1 / gaps),
        "stddev_days_between_orders": F.when(gaps > 0, F.sqrt(F.greatest(var, F.lit(0.0)))),
    }


def purchases(orders_raw: DataFrame, items_raw: DataFrame) -> DataFrame:
    """Each order row's customer and time, its order's cents, and its number among the order's rows of that customer."""
    orders = stage_orders(orders_raw).select("order_id", "customer_id", "order_purchase_timestamp")
    item_cents = (
        stage_order_items(items_raw)
        .groupBy("order_id")
        .agg(F.sum(to_cents("price") + to_cents("freight_value")).alias("_item_cents"))
    )
    worth = orders.join(item_cents, "order_id", "left").withColumn("_nth", nth_row_of_order())
    return worth.select("customer_id", "order_purchase_timestamp", "_item_cents", "_nth")


def stored_purchases(dim_orders_c: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """:func:`purchases` read from the stored order dimension, which lacks only the order rows without an id."""
    cents = F.when(F.col("_valued"), F.col("_value_cents"))
    named = dim_orders_c.where(F.col("_nth").isNotNull()).withColumn("_item_cents", cents)
    unnamed = stage_orders(orders_raw.where(F.col("order_id").isNull())).withColumns(
        {"_item_cents": F.lit(None).cast("bigint"), "_nth": F.lit(1)}
    )
    columns = ("customer_id", "order_purchase_timestamp", "_item_cents", "_nth")
    return named.select(*columns).unionByName(unnamed.select(*columns))


def dim_customers_with_cents(customers_raw: DataFrame, worth: DataFrame, latest: Column) -> DataFrame:
    """One row per customers row with purchase span, gaps, lifetime value and recency.

    ``worth`` holds the :func:`purchases`, ``latest`` is the time of the last one.
    """
    customers = stage_customers(customers_raw)
    bought = F.col("order_purchase_timestamp")
    totals = worth.groupBy("customer_id").agg(
        F.min(bought).alias("first_purchase_timestamp"),
        F.max(bought).alias("last_purchase_timestamp"),
        F.count(F.lit(1)).alias("total_orders"),
        # At most one entry per calendar day, however many orders one customer places.
        F.collect_set(F.to_date(bought)).alias("_days"),
        F.count(bought).alias("_dated"),
        F.sum("_item_cents").alias("_revenue_cents"),
        F.count_if((F.col("_nth") == 1) & F.col("_item_cents").isNotNull()).alias("_orders_with_items"),
    )
    out = customers.join(totals.withColumns(gap_stats(F.col("_days"), F.col("_dated"))).drop("_days"), "customer_id", "left")
    return out.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip",
        "customer_city",
        "customer_state",
        "first_purchase_timestamp",
        "last_purchase_timestamp",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.coalesce("avg_days_between_orders", F.lit(0.0)).alias("avg_days_between_orders"),
        F.coalesce("stddev_days_between_orders", F.lit(0.0)).alias("stddev_days_between_orders"),
        from_cents(F.coalesce("_revenue_cents", F.lit(0))).alias("total_revenue"),
        F.coalesce(
            F.try_divide(from_cents("_revenue_cents"), F.col("_orders_with_items")), F.lit(0.0)
        ).alias("avg_order_value"),
        F.datediff(F.to_date(latest), F.to_date("last_purchase_timestamp")).cast("bigint").alias("days_since_last_purchase"),
        F.coalesce("_revenue_cents", F.lit(0)).alias("_revenue_cents"),
    )


def dim_customers(customers_raw: DataFrame, orders_raw: DataFrame, items_raw: DataFrame) -> DataFrame:
    latest = stage_orders(orders_raw).agg(F.max("order_purchase_timestamp")).scalar()
    return dim_customers_with_cents(customers_raw, purchases(orders_raw, items_raw), latest).select(*DIM_CUSTOMERS_COLUMNS)


def dim_sellers(
    sellers_raw: DataFrame, items_raw: DataFrame, orders_raw: DataFrame, late_orders: bool = False
) -> DataFrame:
    """One row per seller with sales: least location values, orders, revenue and late rate.

    The late rate divides late *item rows* (times matching order rows) by the
    seller's distinct matched orders, so it can exceed 1.  With
    ``late_orders=True`` it is the share of the seller's matched orders that
    have a late row, between 0 and 1.
    """
    sellers = stage_sellers(sellers_raw)
    items = stage_order_items(items_raw)
    listing = sellers.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("_listed"),
        F.min("seller_zip").alias("seller_zip"),
        F.min("seller_city").alias("seller_city"),
        F.min("seller_state").alias("seller_state"),
    )
    order_late = (
        stage_orders(orders_raw)
        .groupBy("order_id")
        .agg(
            F.sum(late_flag("order_delivered_customer_date", "order_estimated_delivery_date")).alias("_late_rows"),
        )
    )
    # One row per seller and order, so that orders are counted without a distinct; dealt by order for the join.
    per_order = items_by_order(items).groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("_cents").alias("_cents")
    )
    late_measure = F.count_if(F.col("_late_rows") > 0) if late_orders else F.sum(F.col("_late_rows") * F.col("_items"))
    sales = per_order.join(order_late, "order_id", "left").groupBy("seller_id").agg(
        F.count("order_id").alias("num_orders"),
        F.sum("_cents").alias("_cents"),
        late_measure.alias("_late"),
        F.count("_late_rows").alias("_matched"),
    )
    joined = listing.join(sales, "seller_id", "inner")
    return joined.select(
        "seller_id",
        "seller_zip",
        "seller_city",
        "seller_state",
        F.col("num_orders").cast("bigint").alias("num_orders"),
        from_cents(F.col("_cents") * F.col("_listed")).alias("total_revenue"),
        F.coalesce(F.try_divide(F.col("_late").cast("double"), F.col("_matched")), F.lit(0.0)).alias(
            "late_delivery_rate"
        ),
    )


def orders_with_payments(dim_orders_c: DataFrame, dim_payments_c: DataFrame) -> DataFrame:
    """The order dimension with its orders' payment totals and types; both carry their exact cent columns."""
    payments = dim_payments_c.select(
        "order_id",
        "total_payment",
        "payment_type_credit_card",
        "payment_type_debit_card",
        "payment_type_voucher",
        "payment_type_boleto",
        "_payment_cents",
    )
    return dim_orders_c.join(payments, "order_id", "left")


def fact_orders_from_dims(paid_orders: DataFrame, dim_customers_df: DataFrame, dim_sellers_df: DataFrame) -> DataFrame:
    """Join :func:`orders_with_payments` to customers and the primary seller (both left joins).

    When the dimensions are written tables, the fact reads them instead of
    rebuilding them from the landing tables.
    """
    customers = dim_customers_df.select(
        "customer_id", "customer_unique_id", "customer_zip", "customer_city", "customer_state"
    )
    sellers = dim_sellers_df.select(
        F.col("seller_id").alias("primary_seller_id"), "seller_zip", "seller_city", "seller_state", "late_delivery_rate"
    )
    known = paid_orders.drop(*CENTS).join(customers, "customer_id", "left")
    # A seller that is primary for a large share of orders is spread over several tasks.  Sellers are few and
    # mostly broadcast, so they come last and are not carried through the other joins.
    joined = salted_join(known, sellers, ["primary_seller_id"], "left", key_source=paid_orders.select("primary_seller_id"))
    return joined.withColumns({c: from_cents(cents) for c, cents in CENTS.items()}).select(*FACT_ORDERS_COLUMNS, *CENTS.values())


def fact_orders_with_cents(
    orders_raw: DataFrame,
    items_raw: DataFrame,
    payments_raw: DataFrame,
    customers_raw: DataFrame,
    sellers_raw: DataFrame,
) -> DataFrame:
    """Each dim_orders row with payments, customer identity and its primary seller's profile."""
    return fact_orders_from_dims(
        orders_with_payments(dim_orders_with_cents(orders_raw, items_raw), dim_order_payments_with_cents(payments_raw)),
        dim_customers(customers_raw, orders_raw, items_raw),
        dim_sellers(sellers_raw, items_raw, orders_raw),
    )


def build_extended_marts(tables: dict[str, DataFrame], write) -> dict[str, DataFrame]:
    """Build the four dimensions and two facts in dependency order.

    ``write(df, name)`` stores a model and returns it as stored; each later model
    reads the stored ones, so no model is rebuilt from the landing tables.  The
    returned frames keep the exact cent columns and purchase numbers of the order and payment models,
    the orders' payments (joined while their rows lie together) and the customers' row numbers.  Ids are stored in full and shuffled in their short form.
    """
    names = ("order_headers", "order_items", "order_payments", "customers", "sellers")
    o, i, p, c, s = (shorten_ids(tables[n], SHORT_IDS) for n in names)
    payments = dim_order_payments_with_cents(p)

    def store(df: DataFrame, name: str) -> DataFrame:
        return write(restore_ids(df, SHORT_IDS), name)

    def orders_and_customers() -> tuple[DataFrame, DataFrame]:
        stored = store(orders_with_payments(dim_orders_with_cents(o, i), payments), "dim_orders")
        worth = stored_purchases(shorten_ids(stored, SHORT_IDS), o)
        latest = worth.agg(F.max("order_purchase_timestamp")).scalar()
        customers = dim_customers_with_cents(c, worth, latest).select(*DIM_CUSTOMERS_COLUMNS)
        return stored, store(customers.withColumn(CUSTOMER_ROW, F.monotonically_increasing_id()), "dim_customers")

    # Independent dimensions are written side by side; customers need the stored orders.
    dims = run_concurrently(
        {
            "orders": orders_and_customers,
            "dim_order_payments": lambda: store(payments, "dim_order_payments"),
            "dim_sellers": lambda: store(dim_sellers(s, i, o), "dim_sellers"),
        }
    )
    dims["dim_orders"], dims["dim_customers"] = dims.pop("orders")
    ids = SHORT_IDS + SELLER_IDS
    short = (shorten_ids(dims[n], ids) for n in ("dim_orders", "dim_customers", "dim_sellers"))
    fact = write(restore_ids(fact_orders_from_dims(*short), ids), "fact_orders")
    dims["fact_orders"] = fact
    dims["fact_customer"] = write(fact_customer(dims["dim_customers"], fact), "fact_customer")
    return dims


def fact_orders(orders_raw, items_raw, payments_raw, customers_raw, sellers_raw) -> DataFrame:
    return fact_orders_with_cents(orders_raw, items_raw, payments_raw, customers_raw, sellers_raw).select(
        *FACT_ORDERS_COLUMNS
    )


def person_order_profile(fact: DataFrame) -> DataFrame:
    """Per person (``customer_unique_id``; NULL is a group): order, payment and delivery behaviour.

    ``fact`` is :func:`fact_orders_with_cents`.
    """
    rows = F.count(F.lit(1))

    def rate(flag: str):
        return F.try_divide(F.sum(flag).cast("double"), rows)

    cc_payment = F.col("payment_type_credit_card") * F.col("_payment_cents")
    agg = fact.groupBy("customer_unique_id").agg(
        rows.cast("bigint").alias("total_orders"),
        from_cents(F.sum("_value_cents")).alias("total_revenue"),
        F.try_divide(from_cents(F.sum("_value_cents")), F.count("_value_cents")).alias("avg_order_value"),
        F.avg("num_items").alias("avg_items_per_order"),
        F.try_divide(from_cents(F.sum("_freight_cents")), F.count("_freight_cents")).alias("avg_freight_per_order"),
        rate("late_delivery_flag").alias("late_delivery_rate"),
        rate("multiple_sellers").alias("pct_multiple_sellers"),
        rate("payment_type_credit_card").alias("pct_credit_card"),
        rate("payment_type_debit_card").alias("pct_debit_card"),
        rate("payment_type_voucher").alias("pct_voucher"),
        rate("payment_type_boleto").alias("pct_boleto"),
        F.try_divide(from_cents(F.sum("_payment_cents")), F.count("_payment_cents")).alias("avg_payment_value"),
        F.try_divide(from_cents(F.sum(cc_payment)), F.count(cc_payment)).alias("avg_credit_card_payment"),
        F.sum("payment_type_credit_card").alias("_cc"),
        F.sum("payment_type_debit_card").alias("_dc"),
        F.sum("payment_type_boleto").alias("_bo"),
    )
    return agg.select(
        "customer_unique_id",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "avg_items_per_order",
        "avg_freight_per_order",
        "late_delivery_rate",
        "pct_multiple_sellers",
        "pct_credit_card",
        "pct_debit_card",
        "pct_voucher",
        "pct_boleto",
        "avg_payment_value",
        "avg_credit_card_payment",
        F.when(F.col("_cc") > F.col("_dc"), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("pref_credit_over_debit"),
        F.when(F.col("_cc") > F.col("_bo"), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("pref_credit_over_boleto"),
    )


# What each bucket is sorted by, ascending with nulls first: 1 is best, ties broken by customer id.
RFM_ORDERS = {
    "r_bucket": ["days_since_last_purchase"],
    "f_bucket": ["total_orders IS NULL", "-total_orders"],
    "m_bucket": ["total_revenue IS NULL", "-total_revenue"],
}


def rfm_buckets(dim: DataFrame, n: int = 5) -> DataFrame:
    """Add r, f and m quintile buckets over the whole frame (1 is best), ties by customer id.

    The input is written once with a row number, unless it is a stored table that has
    one.  Only the first row of each bucket is looked for, on a narrow projection and
    for the three measures side by side; a row's bucket then follows from comparing it with these.
    """
    base = dim
    if CUSTOMER_ROW not in dim.columns:
        base = materialize(dim.withColumn(CUSTOMER_ROW, F.monotonically_increasing_id()), run_folder(dim.sparkSession, "rfm_input"))
    keys = {
        b: F.struct(*[F.expr(c).alias(f"k{i}") for i, c in enumerate([*order, "customer_id", CUSTOMER_ROW])])
        for b, order in RFM_ORDERS.items()
    }
    starts = run_concurrently({b: (lambda k=k: ntile_starts(base, n, k)) for b, k in keys.items()}, max_workers=3)
    return base.withColumns({b: ntile_from_starts(starts[b], k) for b, k in keys.items()}).drop(CUSTOMER_ROW)


def customer_rfm_buckets(dim: DataFrame) -> DataFrame:
    """customer_id, customer_unique_id and the three buckets, one row per dim_customers row."""
    return rfm_buckets(
        dim.select("customer_id", "customer_unique_id", "days_since_last_purchase", "total_orders", "total_revenue")
    ).select("customer_id", "customer_unique_id", "r_bucket", "f_bucket", "m_bucket")


def fact_customer(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per customer record: its dimension columns, its person's profile and RFM buckets.

    The person profile joins many-to-one on ``customer_unique_id``; the buckets
    are computed on the customer rows themselves, so a person with k customer
    ids yields k rows, not k times k.
    """
    profile = person_order_profile(shorten_ids(fact, SHORT_IDS))
    renamed = dim.select(
        *[c for c in dim.columns if c == CUSTOMER_ROW],
        *[c for c in DIM_CUSTOMERS_COLUMNS if c not in ("total_orders", "total_revenue", "avg_order_value")],
        F.col("total_orders").alias("dim_total_orders"),
        F.col("total_revenue").alias("dim_total_revenue"),
        F.col("avg_order_value").alias("dim_avg_order_value"),
    )
    buckets_in = renamed.withColumn("total_orders", F.col("dim_total_orders")).withColumn(
        "total_revenue", F.col("dim_total_revenue")
    )
    bucketed = rfm_buckets(buckets_in).drop("total_orders", "total_revenue")
    return restore_ids(shorten_ids(bucketed, SHORT_IDS).join(profile, "customer_unique_id", "left"), SHORT_IDS)


def revenue_by_location(fact: DataFrame) -> DataFrame:
    """Revenue, average ticket and distinct persons by state and city, by state, and overall."""
    agg = fact.rollup("customer_state", "customer_city").agg(
        F.grouping_id().alias("_gid"),
        F.coalesce(from_cents(F.sum("_payment_cents")), F.lit(0.0)).alias("revenue"),
        F.try_divide(from_cents(F.sum("_payment_cents")), F.count("_payment_cents")).alias("avg_ticket"),
        F.countDistinct("customer_unique_id").alias("customers"),
    )
    level = F.when(F.col("_gid") == 0, F.lit("city")).when(F.col("_gid") == 1, F.lit("state")).otherwise(F.lit("all"))
    return agg.select(level.alias("level"), "customer_state", "customer_city", "revenue", "avg_ticket", "customers")


def delivery_timeliness(fact: DataFrame) -> DataFrame:
    """One row: delivered orders, late orders, late and on-time rates."""
    delivered = fact.where(F.col("order_delivered_customer_date").isNotNull())
    agg = delivered.agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.coalesce(F.sum("late_delivery_flag"), F.lit(0)).cast("bigint").alias("late_orders"),
    )
    late_rate = F.try_divide(F.col("late_orders").cast("double"), F.nullif(F.col("delivered_orders"), F.lit(0)))
    return agg.select("delivered_orders", "late_orders", late_rate.alias("late_rate"), (F.lit(1.0) - late_rate).alias("on_time_rate"))


def delivery_days_by_state(fact: DataFrame) -> DataFrame:
    """Mean calendar days from purchase to delivery per customer state."""
    rows = fact.where(
        F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("customer_state").isNotNull()
    )
    days = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_purchase_timestamp"))
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(days).alias("avg_delivery_days")
    )


# The 53 declared tests of the extended project.
EXTENDED_TESTS: list[DataTest] = (
    key_tests("dim_orders", "order_id")
    + [
        DataTest("dim_orders", "not_null", c)
        for c in (
            "customer_id",
            "order_purchase_timestamp",
            "order_estimated_delivery_date",
            "num_items",
            "total_order_value",
            "total_freight",
            "seller_count",
            "multiple_sellers",
            "late_delivery_flag",
        )
    ]
    + [
        DataTest("dim_orders", "relationships", "customer_id", parent="dim_customers", parent_column="customer_id"),
        DataTest("dim_orders", "accepted_values", "late_delivery_flag", values=(0, 1)),
        DataTest("dim_orders", "accepted_values", "multiple_sellers", values=(0, 1)),
    ]
    + key_tests("dim_order_payments", "order_id")
    + [
        DataTest("dim_order_payments", "not_null", c)
        for c in (
            "total_payment",
            "payment_type_credit_card",
            "payment_type_debit_card",
            "payment_type_voucher",
            "payment_type_boleto",
            "installment_count",
            "installments_used",
        )
    ]
    + key_tests("dim_customers", "customer_id")
    + [DataTest("dim_customers", "not_null", c) for c in DIM_CUSTOMERS_COLUMNS[1:]]
    + key_tests("dim_sellers", "seller_id")
    + [DataTest("dim_sellers", "not_null", c) for c in ("seller_zip", "seller_city", "seller_state")]
    + key_tests("fact_orders", "order_id")
    + [DataTest("fact_orders", "not_null", c) for c in ("customer_id", "total_order_value")]
    + [
        DataTest("fact_customer", "not_null", c)
        for c in (
            "customer_id",
            "total_orders",
            "total_revenue",
            "days_since_last_purchase",
            "r_bucket",
            "f_bucket",
            "m_bucket",
        )
    ]
)
