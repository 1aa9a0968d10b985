"""Mart results on the hand-written fixture, compared with values worked out by hand."""

from __future__ import annotations

import math

import pytest

from fixtures import write_landing
from martlane.jobs import dashboard, extended, sentiment


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_landing(spark, str(tmp_path_factory.mktemp("fixture")))


def by(rows, key):
    return {r[key]: r for r in rows}


def test_dim_orders_totals_ties_and_lateness(spark, root):
    rows = by(extended.dim_orders(spark, root).collect(), "order_id")
    assert rows["o1"]["total_order_value"] == 330.0
    assert rows["o1"]["primary_seller_id"] == "s1"  # s1 and s2 tie at 165; the smaller id wins
    assert rows["o1"]["late_delivery_flag"] == 1
    assert [rows[o]["late_delivery_flag"] for o in ("o2", "o3", "o4")] == [0, 0, 0]
    assert rows["o4"]["num_items"] == 0 and rows["o4"]["total_order_value"] == 0.0
    assert rows["o4"]["primary_seller_id"] is None
    assert rows["o1"]["seller_count"] == 2 and rows["o1"]["multiple_sellers"] == 1


def test_dim_customers_gaps_revenue_and_recency(spark, root):
    rows = by(extended.dim_customers(spark, root).collect(), "customer_id")
    c1, c2, c3 = rows["c1"], rows["c2"], rows["c3"]
    assert c1["total_orders"] == 3
    assert c1["avg_days_between_orders"] == 20.0
    assert math.isclose(c1["stddev_days_between_orders"], 10.0)
    assert c1["total_revenue"] == 400.0 and c1["days_since_last_purchase"] == 0
    assert c1["customer_zip"] == 1037
    assert c2["total_revenue"] == 0.0 and c2["days_since_last_purchase"] == 9
    assert c3["total_orders"] is None and c3["days_since_last_purchase"] is None
    assert c3["avg_days_between_orders"] == 0.0


def test_dim_sellers_late_rate_counts_items_over_orders(spark, root):
    rows = by(extended.dim_sellers(spark, root).collect(), "seller_id")
    assert rows["s1"]["late_delivery_rate"] == 2.0
    assert math.isclose(rows["s2"]["late_delivery_rate"], 1 / 3)
    assert "s3" not in rows


def test_fact_customer_person_profile(spark, root):
    rows = extended.fact_customer(spark, root).collect()
    u1 = [r for r in rows if r["customer_unique_id"] == "u1"]
    assert len(u1) == 2  # one row per customer id of the person
    r = u1[0]
    assert r["avg_order_value"] == 100.0
    assert r["pct_credit_card"] == 0.25
    assert r["avg_credit_card_payment"] == 110.0
    u2 = [r for r in rows if r["customer_unique_id"] == "u2"]
    assert len(u2) == 1 and u2[0]["total_orders"] is None


def test_sentiment_labels_first_review_and_missing_review(spark, root):
    rows = by(sentiment.order_sentiment_export(spark, root, f"{root}/export").collect(), "order_id")
    assert [rows[o]["sentiment_label"] for o in ("o1", "o2", "o3", "o4")] == [
        "positive",
        "neutral",
        "negative",
        "negative",
    ]
    assert rows["o1"]["review_score"] == 5 and rows["o3"]["review_score"] is None


def test_monthly_revenue(spark, root):
    rows = by(sentiment.monthly_revenue(spark, root).collect(), "year_month")
    assert (rows["2018-01"]["revenue"], rows["2018-01"]["orders"]) == (354.0, 2)
    assert (rows["2018-02"]["revenue"], rows["2018-02"]["orders"]) == (46.0, 2)


def test_wide_table_repeats_payment_per_item(spark, root):
    wide = dashboard.item_wide_fact(spark, root).collect()
    assert len(wide) == 6
    o1 = [r for r in wide if r["order_id"] == "o1"]
    assert all(r["review_score"] == 3.5 for r in o1)
    kpis = dashboard.interactive_dashboard_filter(spark, root).collect()[0]
    assert kpis["total_revenue"] == 1060.0 and kpis["total_orders"] == 4


def test_untranslated_category_reads_unknown(spark, root):
    wide = dashboard.item_wide_fact(spark, root).collect()
    p3 = [r for r in wide if r["product_id"] == "p3"]
    assert p3 and all(r["product_category_name_english"] == "Unknown" for r in p3)


def test_filter_with_no_rows_kept_gives_no_row(spark, root):
    from martlane.plans.dashboard import DashboardFilter

    flt = DashboardFilter(year_min=2030)
    assert dashboard.interactive_dashboard_filter(spark, root, flt).count() == 0
    some = dashboard.interactive_dashboard_filter(spark, root, DashboardFilter(states=("SP",), payment_min=25.0))
    row = some.collect()[0]
    assert row["total_orders"] == 2  # o1 (330) and o3 (46); o2 pays 24


def test_corrected_options(spark, root):
    from fixtures import landing_frames
    from martlane.functions.labels import sentiment_label
    from martlane.plans import dashboard as dash
    from martlane.plans import extended as ext

    t = landing_frames(spark)
    # A repeated order row: pairs give 4 rows for o1, one row per order row gives 2.
    orders = t["order_headers"].unionByName(t["order_headers"].where("order_id = 'o1'"))
    pairs = ext.dim_orders(orders, t["order_items"]).where("order_id = 'o1'").count()
    single = ext.dim_orders_with_cents(orders, t["order_items"], pair_rows=False).where("order_id = 'o1'").count()
    assert (pairs, single) == (4, 2)
    rates = {
        r["seller_id"]: r["late_delivery_rate"]
        for r in ext.dim_sellers(t["sellers"], t["order_items"], t["order_headers"], late_orders=True).collect()
    }
    assert rates["s1"] == 1.0 and abs(rates["s2"] - 1 / 3) < 1e-12
    labels = spark.createDataFrame([(5,), (None,)], "s long").select(sentiment_label("s", False).alias("l"))
    assert [r["l"] for r in labels.collect()] == ["positive", None]
    wide = dashboard.wide_fact(spark, root)
    once = dash.filtered_kpis(wide, each_order_once=True).collect()[0]
    assert once["total_revenue"] == 400.0
