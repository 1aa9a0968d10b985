"""Jobs over the order-level sentiment fact: the export and the executive reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martlane.plans import sentiment as plan
from martlane.session import run_folder
from martlane.sources.csv_files import write_csv, read_csv
from martlane.sources.landing import read_table


def sentiment_fact(spark: SparkSession, root: str) -> DataFrame:
    """The sentiment fact (with internal cent columns) from the landing tables."""
    return plan.order_sentiment_fact(
        read_table(spark, root, "order_headers"),
        read_table(spark, root, "order_payments"),
        read_table(spark, root, "order_items"),
        read_table(spark, root, "order_reviews"),
        read_table(spark, root, "customers"),
    )


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
        T.StructField("payment_value", T.DoubleType()),
        T.StructField("freight_value", T.DoubleType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("review_score", T.LongType()),
        T.StructField("sentiment_label", T.StringType()),
    ]
)


def order_sentiment_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the sentiment fact as one headed CSV data set and return it as read back.

    Reading the written files back proves the round trip and cuts the lineage.
    """
    return export_sentiment_fact(sentiment_fact(spark, root), out_dir or run_folder(spark, "order_sentiment_export"))


def export_sentiment_fact(fact: DataFrame, path: str) -> DataFrame:
    """Write a sentiment fact as one headed CSV data set and return it as read back."""
    write_csv(plan.export_view(fact), path)
    return read_csv(fact.sparkSession, path, EXPORT_SCHEMA)


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    return plan.executive_kpis(sentiment_fact(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return plan.monthly_revenue(sentiment_fact(spark, root))


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    return plan.sentiment_distribution(sentiment_fact(spark, root))


def revenue_by_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return plan.revenue_by_sentiment(sentiment_fact(spark, root))


def score_label_counts(spark: SparkSession, root: str) -> DataFrame:
    return plan.score_label_counts(sentiment_fact(spark, root))


def sentiment_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    return plan.sentiment_share_by_month(sentiment_fact(spark, root))


def sentiment_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    return plan.sentiment_share_by_state(sentiment_fact(spark, root))


def top_states_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return plan.top_states_by_revenue(sentiment_fact(spark, root))


def review_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    return plan.review_score_distribution(sentiment_fact(spark, root))


# The same fact stated in SQL; money is summed exactly as decimals.
SENTIMENT_FACT_SQL = """
WITH pay AS (
  SELECT order_id, SUM(CAST(nullif(payment_value, '') AS DECIMAL(18,2))) AS pay_dec
  FROM order_payments GROUP BY order_id
), frt AS (
  SELECT order_id, SUM(CAST(nullif(freight_value, '') AS DECIMAL(18,2))) AS frt_dec
  FROM order_items GROUP BY order_id
), rv AS (
  SELECT order_id, CAST(nullif(review_score, '') AS BIGINT) AS review_score,
         row_number() OVER (PARTITION BY order_id
                            ORDER BY strptime(nullif(review_creation_date, ''), '%Y-%m-%d %H:%M:%S') NULLS LAST,
                                     review_id NULLS LAST,
                                     CAST(nullif(review_score, '') AS BIGINT) NULLS FIRST) AS rn
  FROM order_reviews
)
SELECT o.order_id,
       strptime(nullif(o.order_purchase_timestamp, ''), '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
       CAST(pay.pay_dec AS DOUBLE) AS payment_value,
       CAST(frt.frt_dec AS DOUBLE) AS freight_value,
       c.customer_state,
       rv.review_score,
       CASE WHEN rv.review_score >= 4 THEN 'positive' WHEN rv.review_score = 3 THEN 'neutral'
            ELSE 'negative' END AS sentiment_label,
       pay.pay_dec, frt.frt_dec
FROM order_headers o
LEFT JOIN pay ON pay.order_id = o.order_id
LEFT JOIN frt ON frt.order_id = o.order_id
LEFT JOIN rv ON rv.order_id = o.order_id AND rv.rn = 1
LEFT JOIN customers c ON c.customer_id = o.customer_id
"""

_FACT = f"({SENTIMENT_FACT_SQL}) f"

ORDER_SENTIMENT_EXPORT_SQL = f"""
SELECT order_id, order_purchase_timestamp, payment_value, freight_value, customer_state,
       review_score, sentiment_label FROM {_FACT}
"""

EXECUTIVE_KPIS_SQL = f"""
SELECT CAST(SUM(pay_dec) AS DOUBLE) AS total_revenue,
       COUNT(DISTINCT order_id) AS total_orders,
       CAST(SUM(pay_dec) AS DOUBLE) / nullif(COUNT(pay_dec), 0) AS avg_payment_value,
       CAST(SUM(frt_dec) AS DOUBLE) / nullif(COUNT(frt_dec), 0) AS avg_freight_value,
       AVG(review_score) AS avg_review_score,
       round_even(100.0 * COUNT(*) FILTER (WHERE sentiment_label = 'positive') / nullif(COUNT(*), 0), 1)
         AS pct_positive
FROM {_FACT}
"""

MONTHLY_REVENUE_SQL = f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
       COALESCE(CAST(SUM(pay_dec) AS DOUBLE), 0.0) AS revenue,
       COUNT(DISTINCT order_id) AS orders
FROM {_FACT} WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1
"""

SENTIMENT_DISTRIBUTION_SQL = f"""
WITH labels(sentiment_label) AS (VALUES ('positive'), ('neutral'), ('negative')),
c AS (SELECT sentiment_label, COUNT(*) AS n FROM {_FACT} GROUP BY 1),
t AS (SELECT COUNT(*) AS total FROM {_FACT})
SELECT l.sentiment_label, COALESCE(c.n, 0) AS orders,
       round_even(100.0 * COALESCE(c.n, 0) / nullif(t.total, 0), 1) AS pct
FROM labels l LEFT JOIN c USING (sentiment_label), t
"""

REVENUE_BY_SENTIMENT_SQL = f"""
SELECT sentiment_label,
       CAST(SUM(pay_dec) AS DOUBLE) / nullif(COUNT(pay_dec), 0) AS avg_payment,
       COALESCE(CAST(SUM(pay_dec) AS DOUBLE), 0.0) AS total_payment,
       COUNT(pay_dec) AS paid_orders
FROM {_FACT} GROUP BY sentiment_label
"""

SCORE_LABEL_COUNTS_SQL = f"""
SELECT review_score, sentiment_label, COUNT(*) AS row_count
FROM {_FACT} WHERE review_score IS NOT NULL GROUP BY 1, 2
"""

SENTIMENT_SHARE_BY_MONTH_SQL = f"""
WITH c AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, sentiment_label, COUNT(*) AS orders
  FROM {_FACT} WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT year_month, sentiment_label, orders, orders / SUM(orders) OVER (PARTITION BY year_month) AS share FROM c
"""

SENTIMENT_SHARE_BY_STATE_SQL = f"""
WITH c AS (
  SELECT customer_state, sentiment_label, COUNT(*) AS orders
  FROM {_FACT} WHERE customer_state IS NOT NULL GROUP BY 1, 2
)
SELECT customer_state, sentiment_label, orders,
       orders / SUM(orders) OVER (PARTITION BY customer_state) AS share FROM c
"""

TOP_STATES_BY_REVENUE_SQL = f"""
WITH s AS (
  SELECT customer_state, COALESCE(SUM(pay_dec), 0) AS rev FROM {_FACT}
  WHERE customer_state IS NOT NULL GROUP BY 1
)
SELECT customer_state, CAST(rev AS DOUBLE) AS revenue,
       row_number() OVER (ORDER BY rev DESC, customer_state) AS rank_no
FROM s QUALIFY rank_no <= 10
"""

REVIEW_SCORE_DISTRIBUTION_SQL = f"""
WITH scores AS (SELECT range AS review_score FROM range(1, 6)),
c AS (SELECT review_score, COUNT(*) AS n FROM {_FACT} WHERE review_score BETWEEN 1 AND 5 GROUP BY 1)
SELECT s.review_score, COALESCE(c.n, 0) AS orders,
       COALESCE(c.n, 0) / nullif(SUM(COALESCE(c.n, 0)) OVER (), 0) AS share
FROM scores s LEFT JOIN c USING (review_score)
"""
