"""Connected components of an edge table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.session import run_folder
from martlane.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``, the component being its smallest node.

    Alternates two steps until nothing changes: every node ties its larger neighbours to
    the smallest node it sees, then its smaller neighbours.  Long chains shrink by a
    constant factor each time, and each round's edges are written to the shared folder, so
    neither the plan nor the work after a lost executor grows with the rounds.
    """
    spark = edges.sparkSession

    def tie(pairs: DataFrame, larger: bool) -> DataFrame:
        """Pairs (node, neighbour) become ties between neighbours and the smallest node around ``node``."""
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        kept = pairs.where(F.col("b") > F.col("a")) if larger else pairs
        ties = kept.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            ties = ties.unionByName(least.select("a", F.col("m").alias("b")))
        return ties.where("a <> b").distinct()

    def keep(ties: DataFrame) -> tuple[DataFrame, tuple]:
        ties = materialize(ties, run_folder(spark, "components"))
        return ties, tuple(ties.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # Every pair points from the larger to the smaller node.
    ties, state = keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        both = ties.unionByName(ties.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ties, now = keep(tie(tie(both, larger=True), larger=False))
        if now == state:
            break
        state = now
    roots = ties.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return ties.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
