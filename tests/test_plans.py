"""Plan shape: no row-at-a-time Python, and no global window over unaggregated rows."""

from __future__ import annotations

import pytest

from landing_data import data_dir
from martlane.jobs import dashboard, extended, sentiment, star


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "fact_orders": extended.fact_orders,
    "dim_customers": extended.dim_customers,
    "person_order_profile": extended.person_order_profile,
    "item_wide_fact": dashboard.item_wide_fact,
    "monthly_revenue": sentiment.monthly_revenue,
    "star_fact_order_items": star.star_fact_order_items,
    "customer_rfm_values": star.customer_rfm_values,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_udf_and_no_single_partition_exchange(spark, name):
    text = plan_text(JOBS[name](spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "SinglePartition" not in text or "HashAggregate" in text.split("SinglePartition")[1][:400]


def test_scan_reads_only_needed_columns(spark):
    df = sentiment.monthly_revenue(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    # The review text columns are never read for monthly revenue.
    assert "review_comment_message" not in text
