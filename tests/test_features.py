"""Monthly customer features know nothing of later events; place names agree whatever their spelling."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from landing_data import data_dir
from martlane.plans.features import customer_features_by_month
from martlane.plans.locations import location_dimension, normalize_name
from martlane.sources.landing import read_table

FEATURES = ["customer_unique_id", "month", "orders", "revenue", "days_since_last_order", "late_orders", "avg_review_score"]


def test_later_events_change_no_earlier_month(spark):
    names = ("order_headers", "order_items", "order_reviews", "customers")
    orders, items, reviews, customers = (read_table(spark, data_dir("sf0.001"), n) for n in names)
    full = customer_features_by_month(orders, items, reviews, customers)
    known = customer_features_by_month(
        orders.where("order_purchase_timestamp < '2018-01-01'"),
        items,
        reviews.where("review_answer_timestamp < '2018-01-01'"),
        customers,
    )
    # Deliveries after the cut are still in the rows; they must not count before their month.
    early = full.where("month < '2018-01'").select(FEATURES)
    assert early.count() == known.count() > 0
    assert early.exceptAll(known.select(FEATURES)).isEmpty()


def test_months_without_events_are_filled_in_without_a_shuffle(spark):
    names = ("order_headers", "order_items", "order_reviews", "customers")
    with redirect_stdout(io.StringIO()) as plan:
        customer_features_by_month(*(read_table(spark, data_dir("sf0.001"), n) for n in names)).explain()
    top = plan.getvalue().split("Exchange")[0]
    assert "Generate" in top and "hashpartitioning(customer_unique_id" in plan.getvalue().split("Exchange")[1]


def test_names_agree_whatever_their_spelling(spark):
    # Spellings made up for this test.
    rows = spark.createDataFrame([("  SÃO  Paulo ",), ("são paulo",), ("Sao  Paulo",), (" ",), (None,)], "name string")
    assert [r[0] for r in rows.select(normalize_name("name")).collect()] == ["sao paulo"] * 3 + [None, None]


def test_location_ties_blanks_and_unknown_places(spark):
    rows = spark.createDataFrame(
        [
            (1, 1.0, 4.0, "B", "rj"),
            (1, 2.0, None, "a", " RJ"),
            (1, 9.0, 6.0, "", None),
            (1, 4.0, None, None, ""),
            (2, None, None, " ", None),
            (None, 5.0, 5.0, "c", "SP"),
        ],
        "geo_zip long, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string",
    )
    got = [tuple(r) for r in location_dimension(rows).orderBy("geo_zip").collect()]
    assert got == [(1, 3.0, 5.0, "a", "RJ", 4), (2, None, None, None, None, 1)]
    assert location_dimension(rows.where(F.lit(False))).isEmpty()
