"""The order-level sentiment fact and the executive reports built on it.

The fact has one row per order row (fanned out by repeated customer rows): the
order's summed payments and freight, its customer state, its first review score
and a sentiment label.  Payments, items and reviews are aggregated to order
grain *before* they are joined, so each join is many-to-one on ``order_id`` and
the three aggregates share one hash partitioning.  Money is summed in whole
cents, which is exact, and turned into doubles at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.casts import from_cents, lenient_double, lenient_long, lenient_timestamp, to_cents
from martlane.functions.labels import sentiment_label, year_month
from martlane.operators.ranking import top_k
from martlane.schemas import SENTIMENT_LABELS

EXPORT_COLUMNS = (
    "order_id",
    "order_purchase_timestamp",
    "payment_value",
    "freight_value",
    "customer_state",
    "review_score",
    "sentiment_label",
)


def order_payment_cents(payments_raw: DataFrame) -> DataFrame:
    """Per order: summed payment value in cents (NULL when every value is missing)."""
    return payments_raw.groupBy("order_id").agg(
        F.sum(to_cents(lenient_double("payment_value"))).alias("payment_cents")
    )


def order_freight_cents(items_raw: DataFrame) -> DataFrame:
    """Per order: summed item freight in cents."""
    return items_raw.groupBy("order_id").agg(
        F.sum(to_cents(lenient_double("freight_value"))).alias("freight_cents")
    )


def first_review_score(reviews_raw: DataFrame) -> DataFrame:
    """Per order: the score of its first review by creation time, then review id.

    A min over a struct is an ordinary aggregate, so it combines map-side and a
    heavily reviewed order never has to be sorted in one task.
    """
    first = F.min(
        F.struct(
            lenient_timestamp("review_creation_date").isNull().alias("no_date"),
            lenient_timestamp("review_creation_date").alias("created"),
            F.col("review_id"),
            lenient_long("review_score").alias("score"),
        )
    )
    return reviews_raw.groupBy("order_id").agg(first.getField("score").alias("review_score"))


def order_sentiment_fact(
    orders_raw: DataFrame,
    payments_raw: DataFrame,
    items_raw: DataFrame,
    reviews_raw: DataFrame,
    customers_raw: DataFrame,
) -> DataFrame:
    """The sentiment fact with the export columns plus exact cent totals."""
    orders = orders_raw.select(
        "order_id", "customer_id", lenient_timestamp("order_purchase_timestamp").alias("order_purchase_timestamp")
    )
    joined = (
        orders.join(order_payment_cents(payments_raw), "order_id", "left")
        .join(order_freight_cents(items_raw), "order_id", "left")
        .join(first_review_score(reviews_raw), "order_id", "left")
        .join(customers_raw.select("customer_id", "customer_state"), "customer_id", "left")
    )
    return joined.select(
        "order_id",
        "order_purchase_timestamp",
        from_cents("payment_cents").alias("payment_value"),
        from_cents("freight_cents").alias("freight_value"),
        "customer_state",
        "review_score",
        sentiment_label("review_score").alias("sentiment_label"),
        "payment_cents",
        "freight_cents",
    )


def export_view(fact: DataFrame) -> DataFrame:
    """The public columns of the fact."""
    return fact.select(*EXPORT_COLUMNS)


def executive_kpis(fact: DataFrame) -> DataFrame:
    """One row: revenue, orders, mean payment, freight and score, and the positive share."""
    return fact.agg(
        from_cents(F.sum("payment_cents")).alias("total_revenue"),
        F.countDistinct("order_id").alias("total_orders"),
        F.try_divide(from_cents(F.sum("payment_cents")), F.count("payment_cents")).alias("avg_payment_value"),
        F.try_divide(from_cents(F.sum("freight_cents")), F.count("freight_cents")).alias("avg_freight_value"),
        F.avg("review_score").alias("avg_review_score"),
        F.bround(
            F.try_divide(F.lit(100.0) * F.count_if(F.col("sentiment_label") == "positive"), F.count(F.lit(1))), 1
        ).alias("pct_positive"),
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Per purchase month: payment sum (0 when all are missing) and distinct orders."""
    return (
        fact.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(year_month("order_purchase_timestamp").alias("year_month"))
        .agg(
            F.coalesce(from_cents(F.sum("payment_cents")), F.lit(0.0)).alias("revenue"),
            F.countDistinct("order_id").alias("orders"),
        )
    )


def _label_skeleton(spark) -> DataFrame:
    return spark.createDataFrame([(lbl,) for lbl in SENTIMENT_LABELS], "sentiment_label string")


def sentiment_distribution(fact: DataFrame) -> DataFrame:
    """Every label with its row count and percentage (half-even, one decimal)."""
    counts = fact.groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("orders"))
    out = _label_skeleton(fact.sparkSession).join(counts, "sentiment_label", "left")
    orders = F.coalesce("orders", F.lit(0)).cast("bigint")
    # The total is summed over the three aggregated rows, not over the fact.
    total = F.sum(orders).over(Window.partitionBy(F.lit(1)))
    return out.select(
        "sentiment_label",
        orders.alias("orders"),
        F.bround(F.try_divide(F.lit(100.0) * orders, total), 1).alias("pct"),
    )


def revenue_by_sentiment(fact: DataFrame) -> DataFrame:
    """Per label: mean and sum of payments and the count of paid rows."""
    return fact.groupBy("sentiment_label").agg(
        F.try_divide(from_cents(F.sum("payment_cents")), F.count("payment_cents")).alias("avg_payment"),
        F.coalesce(from_cents(F.sum("payment_cents")), F.lit(0.0)).alias("total_payment"),
        F.count("payment_cents").alias("paid_orders"),
    )


def score_label_counts(fact: DataFrame) -> DataFrame:
    """Row count per (score, label) among scored rows."""
    return (
        fact.where(F.col("review_score").isNotNull())
        .groupBy("review_score", "sentiment_label")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def _share_within(fact: DataFrame, group: str, group_expr) -> DataFrame:
    counts = fact.groupBy(group_expr.alias(group), "sentiment_label").agg(F.count(F.lit(1)).alias("orders"))
    # The window runs over the aggregated rows: at most three per group.
    share = F.col("orders") / F.sum("orders").over(Window.partitionBy(group))
    return counts.select(group, "sentiment_label", "orders", share.alias("share"))


def sentiment_share_by_month(fact: DataFrame) -> DataFrame:
    """Per (month, label): row count and share of the month."""
    dated = fact.where(F.col("order_purchase_timestamp").isNotNull())
    return _share_within(dated, "year_month", year_month("order_purchase_timestamp"))


def sentiment_share_by_state(fact: DataFrame) -> DataFrame:
    """Per (state, label): row count and share of the state."""
    stated = fact.where(F.col("customer_state").isNotNull())
    return _share_within(stated, "customer_state", F.col("customer_state"))


def top_states_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k states with the highest payment sum, ties by state."""
    by_state = (
        fact.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.coalesce(F.sum("payment_cents"), F.lit(0)).alias("_cents"))
    )
    top = top_k(by_state, k, [F.col("_cents").desc(), F.col("customer_state").asc()])
    return top.select("customer_state", from_cents("_cents").alias("revenue"), "rank_no")


def review_score_distribution(fact: DataFrame) -> DataFrame:
    """Orders per score 1-5 (every score present) and the share of scored orders."""
    scored = fact.where(F.col("review_score").between(1, 5))
    counts = scored.groupBy("review_score").agg(F.count(F.lit(1)).alias("orders"))
    scores = fact.sparkSession.range(1, 6).select(F.col("id").alias("review_score"))
    out = scores.join(counts, "review_score", "left")
    orders = F.coalesce("orders", F.lit(0)).cast("bigint")
    total = F.sum(orders).over(Window.partitionBy(F.lit(1)))
    return out.select(
        "review_score",
        orders.alias("orders"),
        F.try_divide(orders.cast("double"), F.nullif(total, F.lit(0))).alias("share"),
    )
