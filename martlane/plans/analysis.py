"""Analysis frames and statistics: modelling frames, correlations, quantiles and box plots.

Correlations between integer-valued columns (delay in days against a review
score) are formed from exact integer moment sums; pairs of order rows and
review rows are never materialised, because the moments of a product set
factor into per-order sums on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.functions.casts import lenient_double
from martlane.operators.frames import drop_incomplete
from martlane.operators.ranking import top_k
from martlane.operators.stats import box_stats, correlation_matrix, describe_numeric
from martlane.plans.staging import stage_order_items, stage_order_payments, stage_order_reviews, stage_orders

ITEM_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value")
PAYMENT_COLUMNS = ("payment_sequential", "payment_type", "payment_installments", "payment_value")
CUSTOMER_COLUMNS = ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")


def item_payment_frame(
    items_raw: DataFrame, payments_raw: DataFrame, orders_raw: DataFrame, customers_raw: DataFrame
) -> DataFrame:
    """Each item with each payment of its order, its order's customer id and that customer's columns.

    An order with i items and p payments gives i x p rows; repeated rows multiply.
    """
    items = items_raw.select(*ITEM_COLUMNS)
    payments = payments_raw.select("order_id", *PAYMENT_COLUMNS)
    orders = orders_raw.select("order_id", F.col("customer_id").alias("_order_customer"))
    customers = customers_raw.select(*CUSTOMER_COLUMNS)
    joined = (
        items.join(payments, "order_id", "left")
        .join(orders, "order_id", "left")
        .join(customers, F.col("_order_customer") == customers["customer_id"], "left")
    )
    return joined.select(*ITEM_COLUMNS, *PAYMENT_COLUMNS, *CUSTOMER_COLUMNS)


def item_payment_correlations(frame: DataFrame) -> DataFrame:
    """Listwise Pearson matrix of price, freight, payment value and installments."""
    numeric = frame.select(
        *[lenient_double(c).alias(c) for c in ("price", "freight_value", "payment_value", "payment_installments")]
    )
    return correlation_matrix(numeric, ["price", "freight_value", "payment_value", "payment_installments"], listwise=True)


CUSTOMER_FEATURES = [
    "total_revenue",
    "avg_items_per_order",
    "pct_credit_card",
    "pct_voucher",
    "pct_debit_card",
    "pct_boleto",
    "pref_credit_over_debit",
    "pref_credit_over_boleto",
]


def customer_feature_correlations(fact_customer: DataFrame) -> DataFrame:
    """Pearson matrix of revenue, basket size and payment habits over customers without any missing value."""
    return correlation_matrix(drop_incomplete(fact_customer), CUSTOMER_FEATURES, listwise=True)


def sentiment_fact_correlations(fact: DataFrame) -> DataFrame:
    """Pairwise Pearson matrix of payment, freight and review score on the sentiment fact."""
    return correlation_matrix(fact, ["payment_value", "freight_value", "review_score"], listwise=False)


def sentiment_box_stats(fact: DataFrame) -> DataFrame:
    """Box-plot figures of review score and order freight per sentiment label."""
    measures = [
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in ("review_score", "freight_value")
    ]
    return box_stats(fact.select("sentiment_label", F.inline(F.array(*measures))), ["measure", "sentiment_label"], "value")


def freight_box_stats(fact: DataFrame) -> DataFrame:
    """Box-plot figures of order freight per review score."""
    rows = fact.where(F.col("review_score").isNotNull() & F.col("freight_value").isNotNull())
    return box_stats(rows, "review_score", "freight_value").select(
        "review_score", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def delay_score_correlation(orders_raw: DataFrame, reviews_raw: DataFrame) -> DataFrame:
    """Pearson correlation of delivery delay (days past the estimate) and review score.

    The pairs are every order row with every review row of the same order.  With
    per-order sums on each side (count, sum, sum of squares), the pair moments
    are n = a_n b_n, sum x = b_n a_1, sum y = a_n b_1, sum xy = a_1 b_1 and so
    on, all exact integers, so the coefficient is formed without the pairs.
    """
    orders = stage_orders(orders_raw)
    delay = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")).cast(
        "long"
    )
    a = (
        orders.select("order_id", delay.alias("x"))
        .where(F.col("x").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("an"), F.sum("x").alias("a1"), F.sum(F.col("x") * F.col("x")).alias("a2"))
    )
    reviews = stage_order_reviews(reviews_raw)
    b = (
        reviews.select("order_id", F.col("review_score").alias("y"))
        .where(F.col("y").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("bn"), F.sum("y").alias("b1"), F.sum(F.col("y") * F.col("y")).alias("b2"))
    )
    d = "decimal(38,0)"
    m = a.join(b, "order_id").select(
        (F.col("an") * F.col("bn")).cast(d).alias("n"),
        (F.col("bn") * F.col("a1")).cast(d).alias("sx"),
        (F.col("an") * F.col("b1")).cast(d).alias("sy"),
        (F.col("a1") * F.col("b1")).cast(d).alias("sxy"),
        (F.col("bn") * F.col("a2")).cast(d).alias("sxx"),
        (F.col("an") * F.col("b2")).cast(d).alias("syy"),
    )
    t = m.agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxy", "sxx", "syy")])
    cov = F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = F.col("n") * F.col("syy") - F.col("sy") * F.col("sy")
    r = F.when((F.col("n") >= 2) & (vx > 0) & (vy > 0), cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double")))
    return t.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("pairs"), r.alias("correlation"))


def numeric_column_summary(items_raw: DataFrame, payments_raw: DataFrame) -> DataFrame:
    """Moments and interpolated quartiles of the numeric item and payment columns."""
    items = describe_numeric(stage_order_items(items_raw), "order_items", ["price", "freight_value", "order_item_id"])
    payments = describe_numeric(
        stage_order_payments(payments_raw),
        "order_payments",
        ["payment_value", "payment_installments", "payment_sequential"],
    )
    return items.unionByName(payments)


# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _parses(c: str):
    return F.trim(F.col(c)).rlike(DECIMAL_TEXT)


def numeric_column_inference(df: DataFrame, threshold: float = 0.9, exclude: tuple[str, ...] = ("_loaded_at",)) -> DataFrame:
    """Per text column: rows that parse as a decimal number, their share of all rows, and the verdict.

    A column is numeric only when the share is strictly greater than ``threshold``.
    """
    cols = [c for c in df.columns if c not in exclude]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_parses(c)).alias(f"p{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"p{i}").alias("parsed_rows")) for i, c in enumerate(cols)]
    long = wide.select("_rows", F.inline(F.array(*rows)))
    share = F.coalesce(F.try_divide(F.col("parsed_rows").cast("double"), F.col("_rows")), F.lit(0.0))
    return long.select(
        "column_name",
        F.col("parsed_rows").cast("bigint").alias("parsed_rows"),
        share.alias("numeric_share"),
        (share > F.lit(threshold)).alias("is_numeric"),
    )


def coerce_numeric(df: DataFrame, numeric_columns: list[str]) -> DataFrame:
    """Cast the listed text columns to double (non-parsing values become NULL)."""
    return df.select(
        *[
            F.when(_parses(c), F.trim(F.col(c)).try_cast("double")).alias(c) if c in numeric_columns else F.col(c)
            for c in df.columns
        ]
    )


def payment_quantiles_approx(payments_raw: DataFrame, qs=(0.25, 0.5, 0.75, 0.95, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of payment value with rank error at most 1/accuracy of the row count.

    ``percentile_approx`` keeps a mergeable summary per partition, so the cost
    is one pass and a tiny shuffle however large the table is.
    """
    values = stage_order_payments(payments_raw).where(F.col("payment_value").isNotNull())
    agg = values.agg(F.percentile_approx("payment_value", list(qs), accuracy).alias("_v"))
    rows = [F.struct(F.lit(q).alias("quantile"), F.col("_v")[i].alias("payment_value")) for i, q in enumerate(qs)]
    return agg.select(F.inline(F.array(*rows)))


def distinct_persons_by_state_approx(customers_raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct persons per stored state from mergeable HyperLogLog sketches.

    With ``lg_config_k`` 14 the relative standard error is about 0.8%, so a 5%
    bound is some six standard errors away for every state at once; each sketch
    is about 16 KB however many rows it summarises.  Small sets are kept as
    lists of hashed coupons inside the sketch, so small counts come out exact.
    """
    rows = customers_raw.where(F.col("customer_state").isNotNull())
    return rows.groupBy("customer_state").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", lg_config_k)).cast("bigint").alias("persons")
    )


def top_products_by_negative_reviews(items_raw: DataFrame, reviews_raw: DataFrame, k: int = 10) -> DataFrame:
    """The k products attached to the most distinct reviews scoring 1 or 2."""
    negative = (
        stage_order_reviews(reviews_raw)
        .where(F.col("review_score").isin(1, 2))
        .select("order_id", "review_id")
        .distinct()
    )
    products = items_raw.select("order_id", "product_id").distinct()
    pairs = negative.join(products, "order_id").select("product_id", "review_id")
    counts = pairs.groupBy("product_id").agg(F.countDistinct("review_id").alias("negative_reviews"))
    return top_k(counts, k, [F.col("negative_reviews").desc(), F.col("product_id").asc_nulls_first()])
