"""What the steps of the marts and reports read: stored tables instead of the landing tables."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from fixtures import landing_frames
from martlane.plans import extended
from martlane.sources.tables import materialize


def test_order_fact_joins_no_payments_again_and_keeps_full_ids(spark, scratch):
    read = {}

    def write(df, name):
        read[name] = df.inputFiles()
        return materialize(df, f"{scratch}/{name}")

    marts = extended.build_extended_marts(landing_frames(spark), write)
    models = {path.split("/")[-2] for path in read["fact_orders"]}
    assert models == {"dim_orders", "dim_customers", "dim_sellers"}
    rows = {r["order_id"]: r for r in marts["fact_orders"].collect()}
    assert (rows["o1"]["customer_unique_id"], rows["o1"]["total_payment"], rows["o4"]["total_payment"]) == ("u1", 330.0, None)


def exchanged(df):
    """The columns of every shuffle in the plan of ``df``."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return [set(re.findall(r"(\w+)#", m)) for m in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)]


def test_customers_are_built_from_the_stored_orders(spark, scratch):
    tables, read = landing_frames(spark), {}
    orders = tables["order_headers"]
    # Order rows that repeat, change customer or lack an id.
    unnamed = orders.where("order_id = 'o1'").withColumn("order_id", F.lit(None).cast("string"))
    moved = orders.where("order_id = 'o2'").withColumn("customer_id", F.lit("c2"))
    tables["order_headers"] = orders.unionByName(orders.where("order_id = 'o1'")).unionByName(unnamed).unionByName(moved)

    def write(df, name):
        read[name] = df.inputFiles()
        return materialize(df, f"{scratch}/{name}")

    built = extended.build_extended_marts(tables, write)["dim_customers"].select(*extended.DIM_CUSTOMERS_COLUMNS)
    assert {path.split("/")[-2] for path in read["dim_customers"]} == {"dim_orders"}
    alone = extended.dim_customers(tables["customers"], tables["order_headers"], tables["order_items"])
    assert sorted(map(str, built.collect())) == sorted(map(str, alone.collect()))


def test_amounts_are_shuffled_as_cents_only(spark):
    t = landing_frames(spark)
    names = ("order_headers", "order_items", "order_payments", "customers", "sellers")
    for df in (extended.dim_sellers(t["sellers"], t["order_items"], t["order_headers"]), extended.fact_orders(*(t[n] for n in names))):
        moved = set().union(*exchanged(df))
        assert moved and not moved & {"price", "freight_value", "total_order_value", "total_freight", "total_payment"}
