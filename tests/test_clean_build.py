"""Marts from cleaned tables, against the marts' SQL on tables that DuckDB cleaned."""

from __future__ import annotations

import pytest

from landing_data import data_dir, duck
from martlane.jobs import extended, landing, loyalty
from martlane.sources.landing import read_table

SQL = {
    "dim_orders": extended.DIM_ORDERS_SQL,
    "dim_order_payments": extended.DIM_ORDER_PAYMENTS_SQL,
    "dim_customers": extended.DIM_CUSTOMERS_SQL,
    "dim_sellers": extended.DIM_SELLERS_SQL,
    "fact_orders": extended.FACT_ORDERS_SQL,
}


def cleaned(root):
    con = duck(root)
    columns = "* EXCLUDE (versions)"
    con.execute(f"CREATE TABLE c_order_headers AS SELECT {columns} FROM ({landing.ORDER_CURRENT_STATE_SQL})")
    for name in ("order_items", "order_payments"):
        con.execute(f"CREATE TABLE c_{name} AS SELECT DISTINCT * FROM {name}")
    for name, key in (("customers", "customer_id"), ("sellers", "seller_id")):
        latest = f"_loaded_at IS NOT DISTINCT FROM MAX(_loaded_at) OVER (PARTITION BY {key})"
        con.execute(f"CREATE TABLE c_{name} AS SELECT * FROM (SELECT DISTINCT * FROM {name}) QUALIFY {latest}")
    for name in ("order_headers", "order_items", "order_payments", "customers", "sellers"):
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM c_{name}")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rows_and_amounts_of_both_sides(spark, scratch, scale):
    root = data_dir(scale)
    found = {r.model: r for r in loyalty.clean_project_build(spark, root, scratch).collect()}
    assert set(found) == set(loyalty.AMOUNTS)
    for side, con in (("raw", duck(root)), ("clean", cleaned(root))):
        for model, sql in SQL.items():
            n, amount = con.execute(f"SELECT COUNT(*), COALESCE(SUM({loyalty.AMOUNTS[model]}), 0) FROM ({sql})").fetchone()
            assert (found[model][f"{side}_rows"], found[model][f"{side}_amount"]) == (n, pytest.approx(amount, abs=0.01)), (model, side)
    assert all(r.clean_rows <= r.raw_rows for r in found.values())
    orders = read_table(spark, root, "order_headers").select("order_id").distinct().count()
    assert found["dim_orders"].clean_rows == orders
