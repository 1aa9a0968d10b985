"""Seeded sampling of an exact number of rows.

Every row gets a 64-bit hash of the seed and its own values, which does not
depend on partitioning or task order, so the sample is the same on every run.
The sample is the ``n`` rows with the smallest hashes.  To find them without a
global sort, rows are first filtered to those whose hash falls below a cut that
keeps a little more than ``n`` rows in expectation; only that small candidate
set is sorted.  If the cut ever keeps fewer than ``n`` rows, all rows are
candidates, so the result is always exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seeded_sample(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows without replacement (all rows when there are no more than ``n``)."""
    cols = [F.col(c) for c in df.columns]
    keyed = df.withColumn("_sample_key", F.xxhash64(F.lit(seed), *cols))
    total = keyed.count()
    if total <= n:
        return df
    fraction = min(1.0, (n + 10 * math.sqrt(n) + 100) / total)
    candidates = keyed
    if fraction < 1.0:
        cut = -(2**63) + int(fraction * 2**64)
        candidates = keyed.where(F.col("_sample_key") < F.lit(cut))
        if candidates.count() < n:
            candidates = keyed
    return candidates.orderBy("_sample_key", *df.columns).limit(n).drop("_sample_key")
