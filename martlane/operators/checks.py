"""Declared data tests over model tables.

Each test yields one row ``(model, test_name, column_name, failures, status)``.
Tests of one model that only need a scan (not-null, accepted values) are fused
into a single aggregate; unique and relationship tests each need one shuffle.
A failing test never stops the others: results are rows, not exceptions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEST_RESULT_COLUMNS = ("model", "test_name", "column_name", "failures", "status")


@dataclass(frozen=True)
class DataTest:
    """A declared test: ``kind`` is not_null, unique, accepted_values or relationships."""

    model: str
    kind: str
    column: str
    values: tuple = ()
    parent: str = ""
    parent_column: str = ""


def _result(model: str, test_name: str, column: str, failures_df: DataFrame) -> DataFrame:
    return failures_df.select(
        F.lit(model).alias("model"),
        F.lit(test_name).alias("test_name"),
        F.lit(column).alias("column_name"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def _scan_tests(df: DataFrame, model: str, tests: list[DataTest]) -> DataFrame:
    """Not-null and accepted-values tests of one model in one aggregate."""
    aggs = []
    for i, t in enumerate(tests):
        c = F.col(t.column)
        if t.kind == "not_null":
            aggs.append(F.count_if(c.isNull()).alias(f"f{i}"))
        else:
            aggs.append(F.count_if(c.isNotNull() & ~c.isin(*t.values)).alias(f"f{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(t.kind).alias("test_name"), F.lit(t.column).alias("column_name"), F.col(f"f{i}").alias("failures")
        )
        for i, t in enumerate(tests)
    ]
    return wide.select(F.inline(F.array(*rows))).select(
        F.lit(model).alias("model"), "test_name", "column_name", F.col("failures").cast("bigint").alias("failures")
    )


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of distinct non-NULL values occurring more than once."""
    repeated = df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("failures"))


def relationship_failures(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: child rows whose non-NULL value is absent from the parent column."""
    keys = parent.select(F.col(parent_column).alias("_parent_key"))
    orphans = child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )
    return orphans.agg(F.count(F.lit(1)).alias("failures"))


def run_tests(models: dict[str, DataFrame], tests: list[DataTest]) -> DataFrame:
    """Evaluate every test and return one result row per test."""
    parts: list[DataFrame] = []
    scan_by_model: dict[str, list[DataTest]] = {}
    for t in tests:
        if t.kind in ("not_null", "accepted_values"):
            scan_by_model.setdefault(t.model, []).append(t)
        elif t.kind == "unique":
            parts.append(_result(t.model, "unique", t.column, unique_failures(models[t.model], t.column)))
        elif t.kind == "relationships":
            failures = relationship_failures(models[t.model], t.column, models[t.parent], t.parent_column)
            parts.append(_result(t.model, "relationships", t.column, failures))
        else:
            raise ValueError(f"unknown test kind {t.kind!r}")
    for model, model_tests in scan_by_model.items():
        parts.append(_scan_tests(models[model], model, model_tests))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def key_tests(model: str, column: str) -> list[DataTest]:
    """A declared key: unique and not NULL (two tests)."""
    return [DataTest(model, "unique", column), DataTest(model, "not_null", column)]
