"""Writing model tables and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the written table.

    Reading the table back cuts the lineage: later steps start from the files,
    so a lost executor never recomputes the model from the landing tables.  Ids fill
    most of a model, and zstd stores them in little more than half the space of snappy.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session view named ``name`` (replacing any earlier one) and return it."""
    df.createOrReplaceTempView(name)
    return df
