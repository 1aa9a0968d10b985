"""The dashboard wide table (one row per order item) and the figures the dashboard shows.

The wide table repeats each order's payment total and mean score on every item
row, so revenue and average order value filtered on it count an order's
payment once per item row; that is what the dashboard reports and is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlane.functions.casts import blank_to_null, from_cents, lenient_double, lenient_long, lenient_timestamp, to_cents
from martlane.functions.labels import year_month
from martlane.operators.joins import salted_join
from martlane.operators.ranking import top_k

WIDE_COLUMNS = (
    "order_id",
    "customer_id",
    "order_purchase_timestamp",
    "customer_state",
    "customer_city",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "product_category_name",
    "product_category_name_english",
    "seller_state",
    "seller_city",
    "payment_value",
    "review_score",
    "order_year",
    "order_month",
)


def _blank_free(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[blank_to_null(c).alias(c) for c in columns])


def item_wide_fact(
    orders_raw: DataFrame,
    customers_raw: DataFrame,
    items_raw: DataFrame,
    products_raw: DataFrame,
    translation_raw: DataFrame,
    sellers_raw: DataFrame,
    payments_raw: DataFrame,
    reviews_raw: DataFrame,
) -> DataFrame:
    """Orders left-joined to customers, items, products, translation, sellers and per-order rollups.

    Blank text is NULL and numbers parse leniently.  The per-order payment sum
    (exact, in cents) and mean score are aggregated before they are joined.
    """
    orders = orders_raw.select(
        blank_to_null("order_id").alias("order_id"),
        blank_to_null("customer_id").alias("customer_id"),
        lenient_timestamp("order_purchase_timestamp").alias("order_purchase_timestamp"),
    )
    customers = _blank_free(customers_raw, ["customer_id", "customer_state", "customer_city"])
    items = items_raw.select(
        blank_to_null("order_id").alias("order_id"),
        lenient_long("order_item_id").alias("order_item_id"),
        blank_to_null("product_id").alias("product_id"),
        blank_to_null("seller_id").alias("seller_id"),
        lenient_double("price").alias("price"),
        lenient_double("freight_value").alias("freight_value"),
    )
    products = _blank_free(products_raw, ["product_id", "product_category_name"])
    translation = _blank_free(translation_raw, ["product_category_name", "product_category_name_english"])
    sellers = _blank_free(sellers_raw, ["seller_id", "seller_state", "seller_city"])
    payments = payments_raw.groupBy(blank_to_null("order_id").alias("order_id")).agg(
        F.sum(to_cents(lenient_double("payment_value"))).alias("payment_cents")
    )
    scores = reviews_raw.groupBy(blank_to_null("order_id").alias("order_id")).agg(
        F.avg(lenient_long("review_score")).alias("review_score")
    )
    wide = (
        orders.join(payments, "order_id", "left")
        .join(scores, "order_id", "left")
        .join(items, "order_id", "left")
        .join(customers, "customer_id", "left")
    )
    # One seller holds about a tenth of all items and one product a fiftieth: the
    # product and seller lookups spread such keys over several tasks.
    wide = salted_join(wide, products, ["product_id"], "left", key_source=items.select("product_id"))
    wide = wide.join(translation, "product_category_name", "left")
    wide = salted_join(wide, sellers, ["seller_id"], "left", key_source=items.select("seller_id"))
    return wide.select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "customer_state",
        "customer_city",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "product_category_name",
        F.coalesce("product_category_name_english", F.lit("Unknown")).alias("product_category_name_english"),
        "seller_state",
        "seller_city",
        from_cents("payment_cents").alias("payment_value"),
        "review_score",
        F.year("order_purchase_timestamp").cast("bigint").alias("order_year"),
        year_month("order_purchase_timestamp").alias("order_month"),
        "payment_cents",
    )


@dataclass(frozen=True)
class DashboardFilter:
    """Dashboard restrictions; ``None`` means no restriction on that column."""

    year_min: int | None = None
    year_max: int | None = None
    states: tuple[str, ...] | None = None
    categories: tuple[str, ...] | None = None
    payment_min: float | None = None
    payment_max: float | None = None

    def condition(self):
        cond = F.lit(True)
        year = F.col("order_year")
        pay = F.col("payment_value")
        if self.year_min is not None:
            cond = cond & year.isNotNull() & (year >= self.year_min)
        if self.year_max is not None:
            cond = cond & year.isNotNull() & (year <= self.year_max)
        if self.states is not None:
            cond = cond & F.col("customer_state").isNotNull() & F.col("customer_state").isin(*self.states)
        if self.categories is not None:
            eng = F.col("product_category_name_english")
            cond = cond & eng.isNotNull() & eng.isin(*self.categories)
        if self.payment_min is not None:
            cond = cond & pay.isNotNull() & (pay >= self.payment_min)
        if self.payment_max is not None:
            cond = cond & pay.isNotNull() & (pay <= self.payment_max)
        return cond


def store_by_slice(wide: DataFrame, path: str) -> None:
    """Write the wide table with one folder per year and customer state, the restrictions that dashboards set most.

    Adaptive execution cuts large slices into files of a good size and puts small ones together.
    """
    wide.hint("rebalance", "order_year", "customer_state").write.partitionBy("order_year", "customer_state").parquet(path)


def read_slices(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table written by :func:`store_by_slice`; a restricted read opens only the folders it needs."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def filtered_kpis(wide: DataFrame, flt: DashboardFilter | None = None, each_order_once: bool = False) -> DataFrame:
    """Headline figures of the kept rows; zero rows when nothing is kept.

    An order's payment counts once per kept item row; the average order value is
    the mean over kept orders of their summed payment (0 for an order whose
    payments are all missing).  With ``each_order_once=True`` an order's payment
    counts once however many of its item rows are kept.
    """
    kept = wide.where((flt or DashboardFilter()).condition())
    order_cents = F.max("payment_cents") if each_order_once else F.sum("payment_cents")
    per_order = kept.groupBy("order_id").agg(
        F.coalesce(order_cents, F.lit(0)).alias("_order_cents"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("review_score").alias("_score_sum"),
        F.count("review_score").alias("_score_n"),
    )
    agg = per_order.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("_order_cents").alias("_cents"),
        F.sum("_score_sum").alias("_score_sum"),
        F.sum("_score_n").alias("_score_n"),
    )
    return agg.where(F.col("total_orders") > 0).select(
        F.col("total_orders").cast("bigint").alias("total_orders"),
        from_cents("_cents").alias("total_revenue"),
        (from_cents("_cents") / F.col("total_orders")).alias("avg_order_value"),
        F.try_divide(F.col("_score_sum"), F.col("_score_n")).alias("avg_review_score"),
    )


def _amount(c):
    """An amount rounded to one decimal that is written without an exponent."""
    return F.bround(c, 1).cast("decimal(38,1)")


def facet_defaults(wide: DataFrame, k: int = 50, ceiling_share: float = 0.7) -> DataFrame:
    """Filter choices: year and payment bounds, the states, and the k most frequent categories."""
    bounds = wide.agg(
        F.min("order_year").alias("y0"),
        F.max("order_year").alias("y1"),
        F.min("payment_value").alias("p0"),
        F.max("payment_value").alias("p1"),
    )
    default_max = F.col("p0") + F.lit(ceiling_share) * (F.col("p1") - F.col("p0"))
    named = [
        ("year_min", F.col("y0")),
        ("year_max", F.col("y1")),
        ("payment_min", _amount("p0")),
        ("payment_max", _amount("p1")),
        ("payment_default_max", _amount(default_max)),
    ]
    bound_rows = bounds.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("facet"), value.cast("string").alias("option_value"))
                    for name, value in named
                ]
            )
        )
    ).select("facet", "option_value", F.lit(None).cast("bigint").alias("rank_no"))
    states = wide.where(F.col("customer_state").isNotNull()).select("customer_state").distinct()
    # The window numbers the distinct states only.
    state_rows = states.select(
        F.lit("state").alias("facet"),
        F.col("customer_state").alias("option_value"),
        F.row_number().over(Window.orderBy("customer_state")).cast("bigint").alias("rank_no"),
    )
    by_cat = wide.groupBy("product_category_name_english").agg(F.count(F.lit(1)).alias("_rows"))
    cats = top_k(by_cat, k, [F.col("_rows").desc(), F.col("product_category_name_english").asc_nulls_first()])
    cat_rows = cats.select(
        F.lit("category").alias("facet"), F.col("product_category_name_english").alias("option_value"), "rank_no"
    )
    return bound_rows.unionByName(state_rows).unionByName(cat_rows)


def customers_by_state(wide: DataFrame) -> DataFrame:
    """Distinct customer ids per non-NULL customer state."""
    return (
        wide.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.countDistinct("customer_id").alias("unique_customers"))
    )


def sellers_by_state(wide: DataFrame) -> DataFrame:
    """Distinct sellers with sales per non-NULL seller state."""
    return (
        wide.where(F.col("seller_state").isNotNull())
        .groupBy("seller_state")
        .agg(F.countDistinct("seller_id").alias("unique_sellers"))
    )


def top_categories_by_orders(wide: DataFrame, k: int = 50) -> DataFrame:
    """The k English categories with the most distinct orders ('Unknown' competes)."""
    by_cat = wide.groupBy("product_category_name_english").agg(F.countDistinct("order_id").alias("order_count"))
    return top_k(by_cat, k, [F.col("order_count").desc(), F.col("product_category_name_english").asc_nulls_first()])


def top_sellers_by_orders(wide: DataFrame, k: int = 100) -> DataFrame:
    """The k (seller, state, city) entries with the most distinct orders."""
    keyed = wide.where(
        F.col("seller_id").isNotNull() & F.col("seller_state").isNotNull() & F.col("seller_city").isNotNull()
    )
    by_seller = keyed.groupBy("seller_id", "seller_state", "seller_city").agg(
        F.countDistinct("order_id").alias("orders")
    )
    return top_k(
        by_seller,
        k,
        [F.col("orders").desc(), F.col("seller_id").asc(), F.col("seller_state").asc(), F.col("seller_city").asc()],
    )
