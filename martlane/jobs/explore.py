"""First looks at the data: spans of time, first and last orders, an analysts' extract, and SQL over staging views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.functions.casts import format_metric, parse_grouped_number
from martlane.jobs.analysis import SENTIMENT_FACT_CORRELATIONS_SQL
from martlane.jobs.sentiment import sentiment_fact
from martlane.operators.frames import column_values, date_range, preview, select_columns
from martlane.operators.stats import correlation_matrix
from martlane.plans import staging
from martlane.plans.loyalty import current_orders
from martlane.plans.sentiment import export_view
from martlane.session import run_folder
from martlane.sources.csv_files import read_csv_typed, write_csv
from martlane.sources.landing import read_table
from martlane.sources.tables import as_view

# Times that each staged table holds.
TIMES = {
    "order_headers": (staging.stage_orders, staging.ORDER_TIMESTAMPS),
    "order_items": (staging.stage_order_items, ("shipping_limit_date",)),
    "order_reviews": (staging.stage_order_reviews, ("review_creation_date", "review_answer_timestamp")),
}


def time_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest value of every time column, to see which period an extract covers."""
    out = None
    for name, (stage, columns) in TIMES.items():
        values = column_values(stage(read_table(spark, root, name)), list(columns))
        part = date_range(values, "value", ["column_name"]).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def first_and_last_orders(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` earliest and ``n`` latest purchases in their current state, to check both ends of a load."""
    orders = staging.stage_orders_lenient(current_orders(read_table(spark, root, "order_headers")))
    bought = orders.where("order_purchase_timestamp IS NOT NULL").select("order_id", "order_status", "order_purchase_timestamp")
    order = [F.col("order_purchase_timestamp"), F.col("order_id")]
    first, last = preview(bought, n, order), preview(bought, n, order, last=True)
    return first.select(F.lit("first").alias("edge"), "*").unionByName(last.select(F.lit("last").alias("edge"), "*"))


def extract_correlations(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Correlations of all numbers in the analysts' CSV extract, whose amounts carry thousands separators.

    The extract is read back as an analyst gets it, so the figures show that nothing was lost on the way.
    """
    path = f"{out_dir or run_folder(spark, 'analyst_extract')}/orders"
    amounts = ("payment_value", "freight_value")
    write_csv(export_view(sentiment_fact(spark, root)).withColumns({c: format_metric(c) for c in amounts}), path)
    extract = read_csv_typed(spark, path, timestamps=["order_purchase_timestamp"])
    parsed = extract.withColumns({c: parse_grouped_number(F.col(c).cast("string")) for c in amounts})
    numbers = select_columns(parsed, numeric_only=True)
    return correlation_matrix(numbers, numbers.columns, listwise=False)


PAYMENT_BALANCE = """
WITH due AS (
  SELECT order_id, sum(cast(round(100 * price) AS bigint) + cast(round(100 * freight_value) AS bigint)) AS cents
  FROM stg_order_items GROUP BY order_id
), paid AS (
  SELECT order_id, sum(cast(round(100 * payment_value) AS bigint)) AS cents FROM stg_order_payments GROUP BY order_id
), balance AS (
  SELECT lower(trim(order_status)) AS order_status, coalesce(due.cents, 0) AS due, coalesce(paid.cents, 0) AS paid
  FROM stg_orders LEFT JOIN due USING (order_id) LEFT JOIN paid USING (order_id)
)
SELECT order_status, count(*) AS orders, sum(due) / 100D AS due, sum(paid) / 100D AS paid,
       count_if(paid < due) AS underpaid_orders, count_if(paid > due) AS overpaid_orders
FROM balance GROUP BY order_status
"""


def payment_balance_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Amounts due and paid per order status, in SQL over staging views that stay registered for further questions.

    Repeated item and payment rows count once, and orders in their current state.
    """
    as_view(staging.stage_orders_lenient(current_orders(read_table(spark, root, "order_headers"))), "stg_orders")
    as_view(staging.stage_order_items(read_table(spark, root, "order_items").distinct()), "stg_order_items")
    as_view(staging.stage_order_payments(read_table(spark, root, "order_payments").distinct()), "stg_order_payments")
    return spark.sql(PAYMENT_BALANCE)


def _time(column: str) -> str:
    return f"try_strptime(nullif({column}, ''), '%Y-%m-%d %H:%M:%S')"


TIME_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, MIN({_time(c)}) AS earliest, MAX({_time(c)}) AS latest FROM {t}"
    for t, (_, columns) in TIMES.items()
    for c in columns
)

_CURRENT_SQL = """(SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC NULLS LAST,
  COALESCE(order_status, '') DESC, COALESCE(order_delivered_customer_date, '') DESC, order_purchase_timestamp DESC NULLS LAST) = 1)"""

FIRST_AND_LAST_ORDERS_SQL = f"""
WITH o AS (SELECT order_id, order_status, {_time("order_purchase_timestamp")} AS t FROM {_CURRENT_SQL} WHERE t IS NOT NULL)
SELECT 'first' AS edge, * FROM (FROM o ORDER BY t, order_id LIMIT 10)
UNION ALL SELECT 'last', * FROM (FROM o ORDER BY t DESC, order_id DESC LIMIT 10)
"""

# The extract must give the figures of the table that it was written from.
EXTRACT_CORRELATIONS_SQL = SENTIMENT_FACT_CORRELATIONS_SQL

PAYMENT_BALANCE_BY_STATUS_SQL = f"""
WITH d AS (SELECT order_id, SUM(CAST(price AS DECIMAL(18, 2)) + CAST(freight_value AS DECIMAL(18, 2))) AS due
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
p AS (SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18, 2))) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
b AS (SELECT lower(trim(order_status)) AS order_status, COALESCE(due, 0) AS due, COALESCE(paid, 0) AS paid
      FROM {_CURRENT_SQL} LEFT JOIN d USING (order_id) LEFT JOIN p USING (order_id))
SELECT order_status, COUNT(*) AS orders, CAST(SUM(due) AS DOUBLE) AS due, CAST(SUM(paid) AS DOUBLE) AS paid,
       COUNT(*) FILTER (paid < due) AS underpaid_orders, COUNT(*) FILTER (paid > due) AS overpaid_orders
FROM b GROUP BY 1
"""
