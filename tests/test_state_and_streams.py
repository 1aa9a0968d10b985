"""Merge laws of the current-state table, streaming restarts, CSV round trips and approximate answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from landing_data import data_dir
from martlane.jobs.landing import order_state_table
from martlane.plans.customer_counts import count_customers, customer_sets
from martlane.plans.analysis import distinct_persons_by_state_approx, payment_quantiles_approx
from martlane.plans.staging import stage_order_payments
from martlane.streaming import orders as stream


def _orders(spark):
    return spark.read.parquet(f"{data_dir('odd')}/order_headers.parquet")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_merge_by_day_in_any_order_equals_merge_all_and_is_idempotent(spark, tmp_path):
    orders = _orders(spark)
    all_at_once = order_state_table(spark, str(tmp_path / "once")).merge(orders)
    days = [r[0] for r in orders.select(F.to_date("_loaded_at").alias("d")).distinct().collect()]
    # Two batches by load day, merged newest first, then the first batch again.
    cut = sorted(d for d in days if d is not None)[len(days) // 2]
    early = orders.where(F.to_date("_loaded_at") < F.lit(cut))
    late = orders.where((F.to_date("_loaded_at") >= F.lit(cut)) | F.col("_loaded_at").isNull())
    table = order_state_table(spark, str(tmp_path / "batches"))
    table.merge(late)
    table.merge(early)
    again = table.merge(early)
    assert _rows(again) == _rows(all_at_once)
    assert again.count() == orders.select("order_id").distinct().count()


def test_small_batch_leaves_other_buckets_as_they_were(spark, tmp_path):
    orders = _orders(spark)
    table = order_state_table(spark, str(tmp_path / "state"))
    assert table.merge(orders.limit(0)).isEmpty()
    table.merge(orders)
    before = table.bucket_folders()
    # One order sent again with a later stamp and a made-up status.
    changed = orders.orderBy("order_id").limit(1).withColumns({"order_status": F.lit("zz"), "_loaded_at": F.lit("2030-01-01").cast("timestamp")})
    changed = changed.withColumn("_loaded_at", F.col("_loaded_at").cast(orders.schema["_loaded_at"].dataType))
    after_rows = table.merge(changed)
    after = table.bucket_folders()
    assert len(before) > 1 and sum(after[b] != before[b] for b in after) == 1
    assert [r.order_id for r in after_rows.where("order_status = 'zz'").collect()] == [changed.first().order_id]
    assert _rows(after_rows) == _rows(order_state_table(spark, str(tmp_path / "once")).merge(orders.unionByName(changed)))
    # Merged again, it changes nothing and writes no bucket.
    table.merge(changed)
    assert table.bucket_folders() == after


def test_stream_restart_neither_loses_nor_repeats_rows(spark, tmp_path):
    orders = _orders(spark)
    src, land, ckpt, state, ckpt2 = (str(tmp_path / n) for n in ("in", "land", "ckpt", "state", "ckpt2"))
    stamps = sorted({r[0] for r in orders.select("_loaded_at").where("_loaded_at IS NOT NULL").distinct().collect()})
    cuts = [stamps[len(stamps) // 3], stamps[2 * len(stamps) // 3]]
    parts = [
        orders.where(F.col("_loaded_at") <= F.lit(cuts[0])),
        orders.where((F.col("_loaded_at") > F.lit(cuts[0])) & (F.col("_loaded_at") <= F.lit(cuts[1]))),
        orders.where((F.col("_loaded_at") > F.lit(cuts[1])) | F.col("_loaded_at").isNull()),
    ]
    for part in parts:
        part.repartition(3).write.mode("append").parquet(src)
        stream.ingest_order_files(spark, src, land, ckpt, files_per_batch=1)
        stream.update_daily_orders(spark, src, state, ckpt2, files_per_batch=2)
    stream.ingest_order_files(spark, src, land, ckpt)
    stream.update_daily_orders(spark, src, state, ckpt2)
    assert _rows(spark.read.parquet(land)) == _rows(orders)
    expected = (
        orders.select(
            "order_id",
            "_loaded_at",
            F.to_date(F.col("order_purchase_timestamp").try_cast("timestamp_ntz")).alias("purchase_date"),
        )
        .where("purchase_date IS NOT NULL")
        .groupBy("purchase_date")
        .agg(F.countDistinct("order_id").alias("orders"), F.max("_loaded_at").alias("last_loaded_at"))
    )
    assert _rows(stream.daily_orders(spark, state)) == _rows(expected)


def test_approximate_quantiles_and_distinct_counts_meet_their_bounds(spark):
    payments = spark.read.parquet(f"{data_dir('sf0.01')}/order_payments.parquet")
    values = sorted(r[0] for r in stage_order_payments(payments).select("payment_value").collect() if r[0] is not None)
    n = len(values)
    got = payment_quantiles_approx(payments).collect()
    prev = None
    for r in got:
        q, v = r["quantile"], r["payment_value"]
        assert v in values
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert below <= (q + 0.001) * n and at_or_below >= (q - 0.001) * n
        assert prev is None or v >= prev
        prev = v
    customers = spark.read.parquet(f"{data_dir('odd')}/customers.parquet")
    exact = {
        r[0]: r[1]
        for r in customers.where("customer_state IS NOT NULL")
        .groupBy("customer_state")
        .agg(F.countDistinct("customer_unique_id"))
        .collect()
    }
    approx = {r[0]: r[1] for r in distinct_persons_by_state_approx(customers).collect()}
    assert approx.keys() == exact.keys()
    for state, true in exact.items():
        if true < 100:
            assert approx[state] == true
        else:
            assert abs(approx[state] - true) <= 0.05 * true


def test_order_gaps_in_any_arrival_order(spark, tmp_path):
    """Newest orders first, over a restart, gives what all rows at once give."""
    orders = _orders(spark)
    want = stream.order_gaps(orders)
    cut = orders.agg(F.percentile_approx("_loaded_at", 0.5)).first()[0]
    late = (F.col("_loaded_at") > F.lit(cut)) | F.col("_loaded_at").isNull()
    source, state, checkpoint = (str(tmp_path / n) for n in ("in", "state", "checkpoint"))
    for part in (orders.where(late), orders.where(~late), orders.where(late).limit(50)):
        part.coalesce(1).write.mode("append").parquet(source)
        stream.update_order_gaps(spark, source, state, checkpoint)
    got = stream.order_gap_model(spark, state).read()
    assert got.count() > 100 and _rows(got.select(want.columns)) == _rows(want)


def test_customer_sets_answer_any_months_and_places(spark):
    """Persons of a made-up set of months and states, counted from the summary and from the rows."""
    rows = [(f"2018-{1 + k % 9:02d}-03 10:00:00", f"person {k * k % 700}" if k % 11 else None, "SPRJMG"[2 * (k % 3) :][:2], f"city {k % 17}") for k in range(3000)]
    fact = spark.createDataFrame(rows, "t string, customer_unique_id string, customer_state string, customer_city string")
    fact = fact.withColumn("order_purchase_timestamp", F.col("t").cast("timestamp_ntz")).repartition(5)
    sets = customer_sets(fact)
    wanted = sets.where("month IN ('2018-02', '2018-07') AND customer_state <> 'MG'")
    assert count_customers(wanted, []).first()[0] == len({p for t, p, s, _ in rows if p and t[:7] in {"2018-02", "2018-07"} and s != "MG"})
    by_city = {r[0]: r[1] for r in count_customers(wanted, ["customer_city"]).collect()}
    assert by_city["city 3"] == len({p for t, p, s, c in rows if p and t[:7] in {"2018-02", "2018-07"} and s != "MG" and c == "city 3"})
