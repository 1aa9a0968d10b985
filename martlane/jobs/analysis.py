"""Analysis jobs: modelling frames, correlations, quantiles, profiles and product reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlane.jobs.extended import fact_customer
from martlane.jobs.sentiment import SENTIMENT_FACT_SQL, sentiment_fact
from martlane.operators.frames import incomplete_rows
from martlane.plans import analysis as plan
from martlane.session import run_folder
from martlane.sources.landing import read_table


def _frame(spark: SparkSession, root: str) -> DataFrame:
    return plan.item_payment_frame(
        read_table(spark, root, "order_items"),
        read_table(spark, root, "order_payments"),
        read_table(spark, root, "order_headers"),
        read_table(spark, root, "customers"),
    )


def item_payment_frame(spark: SparkSession, root: str) -> DataFrame:
    return _frame(spark, root)


def incomplete_item_payments(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the item and payment frame that lack a value; models drop them."""
    return incomplete_rows(_frame(spark, root))


def customer_feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    return plan.customer_feature_correlations(fact_customer(spark, root))


def sentiment_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return plan.sentiment_box_stats(sentiment_fact(spark, root))


def item_payment_correlations(spark: SparkSession, root: str) -> DataFrame:
    return plan.item_payment_correlations(_frame(spark, root))


def sentiment_fact_correlations(spark: SparkSession, root: str) -> DataFrame:
    return plan.sentiment_fact_correlations(sentiment_fact(spark, root))


def freight_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return plan.freight_box_stats(sentiment_fact(spark, root))


def delay_score_correlation(spark: SparkSession, root: str) -> DataFrame:
    return plan.delay_score_correlation(read_table(spark, root, "order_headers"), read_table(spark, root, "order_reviews"))


def numeric_column_summary(spark: SparkSession, root: str) -> DataFrame:
    return plan.numeric_column_summary(read_table(spark, root, "order_items"), read_table(spark, root, "order_payments"))


def numeric_column_inference(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Decide which product columns are numeric, and write the coerced product table."""
    products = read_table(spark, root, "products")
    verdict = plan.numeric_column_inference(products)
    numeric = [r["column_name"] for r in verdict.where("is_numeric").select("column_name").collect()]
    out_dir = out_dir or run_folder(spark, "numeric_column_inference")
    plan.coerce_numeric(products, numeric).write.mode("overwrite").parquet(f"{out_dir}/products")
    return verdict


def payment_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return plan.payment_quantiles_approx(read_table(spark, root, "order_payments"))


def distinct_persons_by_state_approx(spark: SparkSession, root: str) -> DataFrame:
    return plan.distinct_persons_by_state_approx(read_table(spark, root, "customers"))


def top_products_by_negative_reviews(spark: SparkSession, root: str) -> DataFrame:
    return plan.top_products_by_negative_reviews(
        read_table(spark, root, "order_items"), read_table(spark, root, "order_reviews")
    )


ITEM_PAYMENT_FRAME_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
       p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
       c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state
FROM order_items i
LEFT JOIN order_payments p ON p.order_id = i.order_id
LEFT JOIN order_headers o ON o.order_id = i.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
"""


def _corr_sql(a: str, b: str, source: str, count_name: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    xa = f"CASE WHEN {b} IS NOT NULL THEN {a} END"
    xb = f"CASE WHEN {a} IS NOT NULL THEN {b} END"
    r = "1.0" if a == b else f"corr({xa}, {xb})"
    return (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, COUNT(*) FILTER (WHERE {both}) AS {count_name}, "
        f"CASE WHEN COUNT(*) FILTER (WHERE {both}) >= 2 AND var_pop({xa}) > 0 AND var_pop({xb}) > 0 "
        f"THEN {r} END AS correlation FROM {source}"
    )


_IPF_NUM = f"""(SELECT TRY_CAST(trim(price) AS DOUBLE) AS price, TRY_CAST(trim(freight_value) AS DOUBLE) AS freight_value,
  TRY_CAST(trim(payment_value) AS DOUBLE) AS payment_value,
  TRY_CAST(trim(payment_installments) AS DOUBLE) AS payment_installments
  FROM ({ITEM_PAYMENT_FRAME_SQL})
  WHERE TRY_CAST(trim(price) AS DOUBLE) IS NOT NULL AND TRY_CAST(trim(freight_value) AS DOUBLE) IS NOT NULL
    AND TRY_CAST(trim(payment_value) AS DOUBLE) IS NOT NULL
    AND TRY_CAST(trim(payment_installments) AS DOUBLE) IS NOT NULL) k"""

_IPF_COLS = ("price", "freight_value", "payment_value", "payment_installments")

ITEM_PAYMENT_CORRELATIONS_SQL = "SELECT col_a, col_b, correlation, kept_rows FROM (" + " UNION ALL ".join(
    _corr_sql(a, b, _IPF_NUM, "kept_rows") for a in _IPF_COLS for b in _IPF_COLS
) + ")"

_SF_COLS = ("payment_value", "freight_value", "review_score")

SENTIMENT_FACT_CORRELATIONS_SQL = " UNION ALL ".join(
    _corr_sql(a, b, f"({SENTIMENT_FACT_SQL}) f", "pairs") for a in _SF_COLS for b in _SF_COLS
)

FREIGHT_BOX_STATS_SQL = f"""
WITH f AS (SELECT review_score, freight_value FROM ({SENTIMENT_FACT_SQL}) s
           WHERE review_score IS NOT NULL AND freight_value IS NOT NULL),
q AS (SELECT review_score, COUNT(*) AS n, quantile_cont(freight_value, 0.25) AS q1,
             quantile_cont(freight_value, 0.5) AS median, quantile_cont(freight_value, 0.75) AS q3
      FROM f GROUP BY 1)
SELECT q.review_score, q.n, q.q1, q.median, q.q3,
       MIN(f.freight_value) FILTER (WHERE f.freight_value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       MAX(f.freight_value) FILTER (WHERE f.freight_value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE f.freight_value < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR f.freight_value > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN f ON f.review_score = q.review_score
GROUP BY 1, 2, 3, 4, 5
"""

_TS = "strptime(nullif({c}, ''), '%Y-%m-%d %H:%M:%S')"

DELAY_SCORE_CORRELATION_SQL = f"""
WITH p AS (
  SELECT CAST(date_diff('day', CAST({_TS.format(c='o.order_estimated_delivery_date')} AS DATE),
                        CAST({_TS.format(c='o.order_delivered_customer_date')} AS DATE)) AS DOUBLE) AS x,
         CAST(CAST(nullif(r.review_score, '') AS BIGINT) AS DOUBLE) AS y
  FROM order_headers o JOIN order_reviews r ON r.order_id = o.order_id
)
SELECT COUNT(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN y IS NOT NULL THEN x END) > 0
                 AND var_pop(CASE WHEN x IS NOT NULL THEN y END) > 0
            THEN corr(CASE WHEN y IS NOT NULL THEN x END, CASE WHEN x IS NOT NULL THEN y END) END AS correlation
FROM p
"""


def _describe_sql(table: str, column: str, expr: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(v) AS count, AVG(v) AS mean, "
        f"STDDEV_SAMP(v) AS stddev, MIN(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, "
        f"quantile_cont(v, 0.75) AS p75, MAX(v) AS max FROM (SELECT CAST({expr} AS DOUBLE) AS v FROM {table})"
    )


NUMERIC_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    [
        _describe_sql("order_items", c, f"CAST(nullif({c}, '') AS DOUBLE)")
        for c in ("price", "freight_value", "order_item_id")
    ]
    + [
        _describe_sql("order_payments", c, f"CAST(nullif({c}, '') AS DOUBLE)")
        for c in ("payment_value", "payment_installments", "payment_sequential")
    ]
)

_PRODUCT_COLS = (
    "product_id",
    "product_category_name",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
_DEC = plan.DECIMAL_TEXT.replace("\\", "\\\\")

NUMERIC_COLUMN_INFERENCE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE regexp_full_match(trim({c}), '{plan.DECIMAL_TEXT[1:-1]}')) "
    f"AS parsed_rows, COALESCE(COUNT(*) FILTER (WHERE regexp_full_match(trim({c}), '{plan.DECIMAL_TEXT[1:-1]}')) "
    f"/ nullif(COUNT(*), 0), 0.0) AS numeric_share, "
    f"COALESCE(COUNT(*) FILTER (WHERE regexp_full_match(trim({c}), '{plan.DECIMAL_TEXT[1:-1]}')) "
    f"/ nullif(COUNT(*), 0), 0.0) > 0.9 AS is_numeric FROM products"
    for c in _PRODUCT_COLS
)

TOP_PRODUCTS_BY_NEGATIVE_REVIEWS_SQL = """
WITH c AS (
  SELECT i.product_id, COUNT(DISTINCT r.review_id) AS negative_reviews
  FROM order_reviews r JOIN order_items i ON i.order_id = r.order_id
  WHERE CAST(nullif(r.review_score, '') AS BIGINT) IN (1, 2)
  GROUP BY 1
)
SELECT product_id, negative_reviews, row_number() OVER (ORDER BY negative_reviews DESC, product_id) AS rank_no
FROM c QUALIFY rank_no <= 10
"""

INCOMPLETE_ITEM_PAYMENTS_SQL = (
    f"SELECT * FROM ({ITEM_PAYMENT_FRAME_SQL}) f WHERE "
    + " OR ".join(f"f.{c} IS NULL" for c in plan.ITEM_COLUMNS + plan.PAYMENT_COLUMNS + plan.CUSTOMER_COLUMNS)
)

SENTIMENT_BOX_STATS_SQL = f"""
WITH s AS ({SENTIMENT_FACT_SQL}),
f AS (SELECT 'review_score' AS measure, sentiment_label, CAST(review_score AS DOUBLE) AS v FROM s WHERE review_score IS NOT NULL
      UNION ALL
      SELECT 'freight_value', sentiment_label, freight_value FROM s WHERE freight_value IS NOT NULL),
q AS (SELECT measure, sentiment_label, COUNT(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM f GROUP BY 1, 2)
SELECT q.*, MIN(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       MAX(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN f USING (measure, sentiment_label) GROUP BY ALL
"""
