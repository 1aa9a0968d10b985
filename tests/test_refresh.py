"""The order mart merged load by load against building it from all rows."""

from __future__ import annotations

import io
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from landing_data import data_dir
from martlane.jobs.extended import order_mart
from martlane.plans.extended import dim_orders


@pytest.fixture(scope="module")
def loads(spark):
    """Order and item rows with nulls and repeated keys, in three loads by their stamp."""
    tables = {n: spark.read.parquet(f"{data_dir('odd')}/{n}.parquet") for n in ("order_headers", "order_items")}
    stamp = F.coalesce(F.date_format("_loaded_at", "yyyy-MM"), F.lit("9999"))
    cuts = [stamp < "2017-10", (stamp >= "2017-10") & (stamp < "2018-04"), stamp >= "2018-04"]
    return {f"load {k}": {n: t.where(cut) for n, t in tables.items()} for k, cut in enumerate(cuts)}


def rows(model):
    return Counter(map(tuple, model.collect()))


def by_order(model):
    out = {}
    for r, n in rows(model).items():
        out.setdefault(r[0], []).append((n, str(r)))
    return {k: sorted(v) for k, v in out.items()}


def read_files(mart):
    return {r[0] for r in mart.read().select(F.input_file_name()).distinct().collect()}


def built(loads, names):
    parts = [loads[n] for n in names]
    whole = [parts[0][t] for t in ("order_headers", "order_items")]
    for p in parts[1:]:
        whole = [w.unionByName(p[t]) for w, t in zip(whole, ("order_headers", "order_items"))]
    return dim_orders(*whole)


def test_every_load_leaves_the_model_of_all_rows_so_far(spark, scratch, loads):
    mart, before = order_mart(spark, scratch), {}
    for k, name in enumerate(loads):
        mart.merge(name, loads[name])
        after = by_order(built(loads, list(loads)[: k + 1]))
        assert by_order(mart.read()) == after
        m = mart.merges().where(F.col("load") == name).first()
        assert m.new_keys == len(after.keys() - before.keys()) and m.total_keys == len(after)
        assert m.changed_keys == sum(before[i] != after[i] for i in before.keys() & after.keys())
        assert m.model_rows == mart.read().count()
        before = after


def test_other_order_repeated_and_broken_off_loads(spark, scratch, loads, monkeypatch):
    mart = order_mart(spark, scratch)
    first, second, third = loads
    mart.merge(third, loads[third])

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(mart, "_append", stopped)
        mart.merge(first, loads[first])
    assert rows(mart.read()) == rows(built(loads, [third]))
    for name in (first, second, first):
        mart.merge(name, loads[name])
    assert rows(mart.read()) == rows(built(loads, loads))
    again = max(mart.merges().collect(), key=lambda m: m.version)
    assert (again.load, again.new_keys, again.changed_keys) == (first, 0, 0)


def test_untouched_buckets_keep_their_files(spark, scratch, loads):
    mart = order_mart(spark, scratch)
    mart.merge("all", loads["load 2"])
    files = read_files(mart)
    order = loads["load 2"]["order_headers"].where("order_id IS NOT NULL").agg(F.min("order_id")).first()[0]
    mart.merge("late", {n: t.where(F.col("order_id") == order) for n, t in loads["load 2"].items()})
    now = read_files(mart)
    assert len(files - now) == len(now - files) == 1


def test_stored_rows_are_not_shuffled_by_a_later_load(spark, scratch, loads, monkeypatch):
    mart, plans = order_mart(spark, scratch), []
    first, second, _ = loads
    mart.merge(first, loads[first])
    build = mart.build

    def watched(tables):
        with redirect_stdout(io.StringIO()) as text:
            tables["order_headers"].explain()
        plans.append(text.getvalue())
        return build(tables)

    monkeypatch.setattr(mart, "build", watched)
    mart.merge(second, loads[second])
    assert "Scan parquet" in plans[0] and "Exchange" not in plans[0]
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("refreshed_")]
