"""Small frame operators: completeness filters, column picks, previews, counts and text profiles."""

from __future__ import annotations

from pyspark.sql import functions as F

from martlane.functions.casts import format_metric
from martlane.operators.frames import (
    date_range,
    describe_text,
    distinct_values,
    drop_incomplete,
    incomplete_rows,
    preview,
    select_columns,
    table_row_counts,
)


def test_completeness_and_column_picks(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, 3.0), (3, "c", 4.0)], "k int, s string, x double")
    assert sorted(r["k"] for r in drop_incomplete(df).collect()) == [3]
    assert sorted(r["k"] for r in drop_incomplete(df, ["s"]).collect()) == [1, 3]
    assert sorted(r["k"] for r in incomplete_rows(df).collect()) == [1, 2]
    assert select_columns(df, keep=["x", "k", "zz"]).columns == ["k", "x"]
    assert select_columns(df, drop=["s"]).columns == ["k", "x"]
    assert select_columns(df, numeric_only=True).columns == ["k", "x"]


def test_preview_counts_distinct_and_range(spark):
    df = spark.range(10).withColumn("d", F.date_add(F.lit("2018-01-01").cast("date"), F.col("id").cast("int")))
    assert [r["id"] for r in preview(df, 3, [F.col("id")]).collect()] == [0, 1, 2]
    assert [r["id"] for r in preview(df, 2, [F.col("id")], last=True).collect()] == [9, 8]
    counts = {r["table_name"]: r["total_rows"] for r in table_row_counts({"a": df, "b": df.limit(4)}).collect()}
    assert counts == {"a": 10, "b": 4}
    with_null = spark.createDataFrame([("x",), (None,), ("x",)], "v string")
    assert {r["v"] for r in distinct_values(with_null, "v").collect()} == {None, "x"}
    row = date_range(df, "d").collect()[0]
    assert (str(row["earliest"]), str(row["latest"])) == ("2018-01-01", "2018-01-10")


def test_describe_text_top_value_ties_to_least(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("c",)], "v string")
    row = describe_text(df, ["v"]).collect()[0]
    assert (row["count"], row["unique"], row["top"], row["freq"]) == (5, 3, "a", 2)


def test_format_metric(spark):
    df = spark.createDataFrame([(1234567.125, 70.25)], "v double, p double")
    row = df.select(format_metric("v", 2).alias("v"), format_metric("p", 1, percent=True).alias("p")).collect()[0]
    assert row["v"] == "1,234,567.12" and row["p"] == "70.2%"
