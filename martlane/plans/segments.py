"""Behavioural customer segments by recency, frequency and monetary value."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["recency", "frequency", "monetary"]


def customer_segments(values: DataFrame, k: int = 5, seed: int = 42, tries: int = 10) -> DataFrame:
    """Add ``segment`` (1 to k) to customers with recency, frequency and monetary value.

    The three values are standardised, and k-means groups the distinct triples,
    weighted by their customers, so that equal customers share a segment.  A run
    that leaves a segment empty is repeated with another seed; with at most k
    triples, each is a segment.  ``values`` is read several times and should be a
    written table.
    """
    moments = values.agg(*[F.struct(F.avg(m), F.stddev_pop(m)).alias(m) for m in MEASURES]).collect()[0]
    scaled = []
    for m in MEASURES:
        mean, deviation = moments[m]
        scaled.append(((F.col(m) - mean) / deviation if deviation else F.lit(0.0)).alias(f"_{m}"))
    triples = values.groupBy(*MEASURES).agg(F.count(F.lit(1)).cast("double").alias("_customers"))
    distinct = triples.limit(k + 1).count()
    if distinct <= k:
        numbered = triples.withColumn("segment", F.row_number().over(Window.orderBy(*MEASURES)).cast("bigint"))
        return values.join(numbered.drop("_customers"), MEASURES).select(*values.columns, "segment")
    assembler = VectorAssembler(inputCols=[f"_{m}" for m in MEASURES], outputCol="features")
    points = assembler.transform(triples.select("*", *scaled))
    for attempt in range(tries):
        model = KMeans(k=k, seed=seed + attempt, maxIter=100, weightCol="_customers").fit(points)
        if len(model.clusterCenters()) == k and min(model.summary.clusterSizes) > 0:
            break
    else:
        raise ValueError(f"no grouping into {k} segments found in {tries} runs")
    scored = model.transform(assembler.transform(values.select("*", *scaled)))
    return scored.select(*values.columns, (F.col("prediction") + 1).cast("bigint").alias("segment"))
