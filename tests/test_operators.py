"""Operator tests: casts, exact quantile buckets, sampling, checks and correlations."""

from __future__ import annotations

import io
import math
import random
from contextlib import redirect_stdout

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martlane.functions.casts import lenient_timestamp, parse_grouped_number, strict_double, strict_long, strict_timestamp
from martlane.operators.checks import DataTest, run_tests
from martlane.operators.ranking import exact_ntile
from martlane.operators.sampling import seeded_sample
from martlane.operators.stats import box_stats, correlation_matrix
from martlane.plans.extended import rfm_buckets


def test_strict_casts_fail_on_malformed_text(spark):
    # Made-up malformed values.
    df = spark.createDataFrame([("12.5x",)], "v string")
    with pytest.raises(Exception):
        df.select(strict_double("v")).collect()
    with pytest.raises(Exception):
        df.select(strict_long("v")).collect()
    bad_ts = spark.createDataFrame([("2018-02-30 10:00:00",)], "v string")
    with pytest.raises(Exception):
        bad_ts.select(strict_timestamp("v")).collect()


def test_blank_and_null_are_missing_and_zip_loses_zeros(spark):
    df = spark.createDataFrame([("",), (None,), ("01037",)], "v string")
    assert [r[0] for r in df.select(strict_long("v")).collect()] == [None, None, 1037]


def test_lenient_timestamp_is_zone_free(spark):
    df = spark.createDataFrame([("2018-10-14 23:30:00",), ("garbage",), ("2018-02-30 00:00:00",)], "v string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = [r[0] for r in df.select(lenient_timestamp("v").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2018-10-14 23:30:00", None, None]


def test_grouped_number(spark):
    df = spark.createDataFrame([("1,234.50",), ("",)], "v string")
    assert [r[0] for r in df.select(parse_grouped_number("v")).collect()] == [1234.5, None]


@pytest.mark.parametrize("n_rows,parts", [(0, 3), (1, 3), (4, 2), (17, 5), (103, 7), (250, 1)])
def test_exact_ntile_equals_window_ntile(spark, n_rows, parts):
    rnd = random.Random(n_rows)
    rows = [(f"id{i:04d}", rnd.choice([None, 1, 2, 2, 3])) for i in range(n_rows)]
    df = spark.createDataFrame(rows, "k string, m int")
    order = [F.col("m").desc_nulls_last(), F.col("k").asc()]
    ours = {r["k"]: r["b"] for r in exact_ntile(df, 5, order, "b", partitions=parts).collect()}
    ref = {r["k"]: r["b"] for r in df.select("k", F.ntile(5).over(Window.orderBy(*order)).alias("b")).collect()}
    assert ours == ref


def test_seeded_sample_is_exact_and_deterministic(spark):
    df = spark.range(0, 5000).withColumn("v", F.col("id") % 97)
    a = seeded_sample(df, 300, 42)
    b = seeded_sample(df.repartition(7), 300, 42)
    ids_a = sorted(r["id"] for r in a.collect())
    assert len(ids_a) == 300 and ids_a == sorted(r["id"] for r in b.collect())
    # Brute force: the 300 rows with the smallest seeded hashes.
    keyed = df.withColumn("h", F.xxhash64(F.lit(42), "id", "v")).orderBy("h", "id", "v").limit(300)
    assert ids_a == sorted(r["id"] for r in keyed.collect())
    assert seeded_sample(df, 10_000, 42).count() == 5000


def test_checks_pass_fail_boundary_null_and_empty(spark):
    df = spark.createDataFrame([(1, "a", 0), (2, "a", 1), (None, "b", 1)], "k int, v string, flag int")
    empty = df.limit(0)
    parent = spark.createDataFrame([("a",)], "v string")
    tests = [
        DataTest("t", "not_null", "k"),
        DataTest("t", "unique", "v"),
        DataTest("t", "accepted_values", "flag", values=(0, 1)),
        DataTest("t", "relationships", "v", parent="p", parent_column="v"),
        DataTest("e", "not_null", "k"),
        DataTest("e", "unique", "k"),
    ]
    rows = {
        (r["model"], r["test_name"], r["column_name"]): (r["failures"], r["status"])
        for r in run_tests({"t": df, "p": parent, "e": empty}, tests).collect()
    }
    assert rows[("t", "not_null", "k")] == (1, "fail")
    assert rows[("t", "unique", "v")] == (1, "fail")
    assert rows[("t", "accepted_values", "flag")] == (0, "pass")
    assert rows[("t", "relationships", "v")] == (1, "fail")
    assert rows[("e", "not_null", "k")] == (0, "pass")
    assert rows[("e", "unique", "k")] == (0, "pass")


def test_correlation_constant_column_is_null_and_pairwise_counts(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (None, 8.0, 5.0)], "a double, b double, c double")
    rows = {(r["col_a"], r["col_b"]): r for r in correlation_matrix(df, ["a", "b", "c"], listwise=False).collect()}
    assert rows[("a", "b")]["pairs"] == 2 and math.isclose(rows[("a", "b")]["correlation"], 1.0)
    assert rows[("a", "c")]["correlation"] is None and rows[("c", "c")]["correlation"] is None
    assert rows[("a", "a")]["correlation"] == 1.0


def test_box_stats_against_brute_force(spark):
    import numpy as np

    rnd = random.Random(3)
    vals = [(g, float(rnd.choice([1, 2, 3, 5, 8, 13, 100]))) for g in (1, 2) for _ in range(40)]
    df = spark.createDataFrame(vals, "g int, v double")
    got = {r["g"]: r for r in box_stats(df, "g", "v").collect()}
    for g in (1, 2):
        xs = np.array([v for gg, v in vals if gg == g])
        q1, med, q3 = np.quantile(xs, [0.25, 0.5, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[g]
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
        assert r["lower_whisker"] == xs[xs >= lo].min() and r["upper_whisker"] == xs[xs <= hi].max()
        assert r["outliers"] == int(((xs < lo) | (xs > hi)).sum())


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    from martlane.operators.joins import salted_join

    # One made-up seller holds most item rows; one seller is listed twice.
    items = [(i, "hot" if i % 3 else f"s{i % 7}") for i in range(600)] + [(999, None), (1000, "nobody")]
    sellers = [("hot", "SP"), ("hot", "sp "), ("s0", "RJ"), ("s1", "MG"), ("s3", None)]
    big = spark.createDataFrame(items, "item int, seller_id string")
    small = spark.createDataFrame(sellers, "seller_id string, state string")
    for how in ("left", "inner"):
        plain = sorted(map(tuple, big.join(small, "seller_id", how).select("item", "seller_id", "state").collect()), key=str)
        salted = sorted(
            map(tuple, salted_join(big, small, ["seller_id"], how, hot_share=0.1, salts=8, force=True).select("item", "seller_id", "state").collect()),
            key=str,
        )
        assert salted == plain
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        unforced = salted_join(big, small, ["seller_id"], "left", hot_share=0.1, salts=8)
        assert "_salt" in unforced._jdf.queryExecution().analyzed().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def test_quantiles_of_a_column_without_repeats_are_exact(spark):
    import numpy as np

    from martlane.operators.stats import interpolated_quantiles, ranked_counts

    rnd = random.Random(5)
    values = [rnd.uniform(-1e3, 1e3) for _ in range(5001)]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 7.0), ("b", None)], "g string, v double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
    got = {r["g"]: r for r in interpolated_quantiles(ranked_counts(df, ["g"], "v"), ["g"], "v", qs).collect()}
    assert got["a"]["_q"] == pytest.approx(list(np.quantile(values, qs)))
    assert (got["b"]["_rows"], got["b"]["_q"]) == (1, [7.0] * len(qs))


def test_customer_buckets_equal_ntile_and_move_no_wide_rows(spark):
    # Repeated ids and missing measures, so that ties and nulls lie on bucket borders.
    dim = spark.range(103).selectExpr(
        "concat('c', id % 60) AS customer_id",
        "nullif(id % 7, 3) AS days_since_last_purchase",
        "nullif(id % 3, 1) AS total_orders",
        "CAST(nullif(id % 11, 5) AS double) AS total_revenue",
        "id",
    )
    found = rfm_buckets(dim)
    with redirect_stdout(io.StringIO()) as plan:
        found.explain()
    assert "Exchange" not in plan.getvalue()
    orders = {
        "r_bucket": "days_since_last_purchase ASC NULLS FIRST",
        "f_bucket": "total_orders DESC NULLS LAST",
        "m_bucket": "total_revenue DESC NULLS LAST",
    }
    for bucket, order in orders.items():
        expected = dim.selectExpr("*", f"ntile(5) OVER (ORDER BY {order}, customer_id) AS b")
        measure = order.split()[0]
        count = lambda rows, b: sorted(map(str, rows.groupBy(measure, "customer_id", b).count().collect()))
        assert count(found.withColumnRenamed(bucket, "b"), "b") == count(expected, "b")


def test_bucket_starts_of_a_large_table_sort_few_rows_and_are_exact(spark, monkeypatch):
    from martlane.operators import ranking

    monkeypatch.setattr(ranking, "CHOSEN_KEYS", 2_000)
    monkeypatch.setattr(ranking, "KEYS_AROUND", 150)
    sorted_rows = []
    sort = ranking._positioned
    monkeypatch.setattr(ranking, "_positioned", lambda df, *a: sorted_rows.append(df.count()) or sort(df, *a))
    # Most rows tie on the measure, and some have none.
    df = spark.range(20_003).selectExpr("nullif(id % 50 DIV 40, 1) AS v", "hash(id) AS h", "id")
    key = F.struct("v", "h", "id")
    found = df.withColumn("b", ranking.ntile_from_starts(ranking.ntile_starts(df, 5, key), key))
    assert max(sorted_rows) < 15_000
    expected = F.expr("ntile(5) OVER (ORDER BY v NULLS FIRST, h, id)")
    assert found.withColumn("expected", expected).where("b <> expected").count() == 0


def test_short_ids_come_back_and_keep_ids_apart(spark):
    from martlane.functions.ids import restore_ids, shorten_ids

    digest = "00ff" * 8
    ids = [digest, digest.upper(), digest[:-1], digest[:-1] + "g", digest + "\n", "-" * 17 + "a", "-" * 16, "ção", "a\0", "0" * 16, "", None]
    short = shorten_ids(spark.createDataFrame([(i,) for i in ids], "id string"), ("id", "other"))
    assert short.distinct().count() == len(ids)
    assert len(short.first()["id"]) == 16
    assert [r["id"] for r in restore_ids(short, ("id",)).collect()] == ids
