"""A restricted dashboard opens only the stored slices that it needs."""

from __future__ import annotations

import pytest

from landing_data import data_dir
from martlane.jobs.dashboard import wide_fact
from martlane.plans.dashboard import DashboardFilter, filtered_kpis, read_slices, store_by_slice


def test_other_slices_are_not_read(spark, scratch):
    wide, path = wide_fact(spark, data_dir("sf0.001")), f"{scratch}/items"
    store_by_slice(wide, path)
    stored = read_slices(spark, path, wide.schema)
    one = DashboardFilter(year_min=2018, year_max=2018, states=("SP",))
    want = [tuple(r) for r in filtered_kpis(wide, one).collect()]
    assert filtered_kpis(stored, None).collect() == filtered_kpis(wide, None).collect()
    # A file that nobody can read, made up for the test, in another year's slice.
    with open(f"{path}/order_year=2017/customer_state=SP/part-broken.parquet", "w") as f:
        f.write("not a table")
    stored = read_slices(spark, path, wide.schema)
    assert [tuple(r) for r in filtered_kpis(stored, one).collect()] == want
    with pytest.raises(Exception, match="(?i)parquet"):
        filtered_kpis(stored, None).collect()
