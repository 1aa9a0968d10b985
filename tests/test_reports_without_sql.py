"""Reports that SQL cannot state exactly, checked against brute force or their own laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from landing_data import data_dir
from martlane.jobs import analysis, extended, star


def test_sampled_correlation_is_close_to_the_full_coefficient(spark):
    root = data_dir("sf0.1")
    row = star.price_freight_sample_correlation(spark, root).collect()[0]
    fact = star.star_fact_order_items(spark, root).where("price IS NOT NULL AND freight_value IS NOT NULL")
    full = fact.agg(F.corr(F.col("price").cast("double"), F.col("freight_value").cast("double"))).collect()[0][0]
    assert row["sample_rows"] == 10_000
    assert abs(row["correlation"] - full) <= 0.03
    again = star.price_freight_sample_correlation(spark, root).collect()[0]
    assert again["correlation"] == row["correlation"]


def test_small_table_uses_every_complete_row(spark):
    root = data_dir("sf0.001")
    row = star.price_freight_sample_correlation(spark, root).collect()[0]
    fact = star.star_fact_order_items(spark, root).where("price IS NOT NULL AND freight_value IS NOT NULL")
    assert row["sample_rows"] == fact.count()


def test_customer_features_correlate_as_in_pandas(spark):
    root = data_dir("sf0.001")
    fact = extended.fact_customer(spark, root).toPandas().dropna()
    for r in analysis.customer_feature_correlations(spark, root).collect():
        assert r["kept_rows"] == len(fact)
        a, b = fact[r["col_a"]].astype(float), fact[r["col_b"]].astype(float)
        if r["correlation"] is None:
            assert a.nunique() < 2 or b.nunique() < 2
        else:
            assert abs(r["correlation"] - a.corr(b)) < 1e-9


def test_few_different_customers_are_segments_of_their_own(spark):
    from martlane.plans.segments import customer_segments

    rows = [("a", 1, 1, 5.0), ("b", 1, 1, 5.0), ("c", 9, 1, 5.0)]
    df = spark.createDataFrame(rows, "customer_id string, recency bigint, frequency bigint, monetary double")
    segment = {r["customer_id"]: r["segment"] for r in customer_segments(df).collect()}
    assert segment["a"] == segment["b"] != segment["c"]
