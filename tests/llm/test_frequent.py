"""Rows meet the totals of their groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import functions as F

from martlane.llm.frequent import join_totals


def test_frequent_and_rare_groups_keep_every_row_once(spark):
    keys = ["hot"] * 3000 + [f"k{i % 1500}" for i in range(3000)] + [None]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, k string")
    totals = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    found = join_totals(rows, totals, "k", "n", len(keys)).collect()
    assert sorted((r["id"], r["n"]) for r in found) == [(i, 3000 if i < 3000 else 2) for i in range(6000)]
    assert join_totals(rows.limit(0), totals.limit(0), "k", "n", 0).count() == 0
