"""Token totals per source, language and tokenizer version, kept up to date by changes.

A change is an inserted document (+1), a deleted one (-1), or a revised count, which is a
deletion of the old count and an insertion of the new one.  Totals are sums, so a batch of
changes is summed on its own and only these few rows are stored; documents counted before
are never read again.

Every batch has an id.  Its sums are written to a fresh folder, which counts once an entry in a
list of published batches names it.  A batch that breaks off is never seen; one that is
committed again, after a crash or by a repeated delivery, takes the place of its former
sums, which readers may still be using.

Defined results for odd input: missing sources, languages and versions are groups of their
own; a null count is 0; an empty batch changes nothing; repeated rows in one batch count as often as
they stand there; before the first batch there are no totals.
"""

from __future__ import annotations

import time
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.llm.byte_tokens import byte_encoder, read_vocabulary

KEYS = ["source", "lang", "tokenizer"]
PUBLISHED = "batch string, folder string, published_at long"
SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(spark, text: Column, tokenizer: str) -> Column:
    """Number of tokens of a whole text by a byte-level vocabulary file; 0 for null."""
    shared = spark.sparkContext.broadcast(read_vocabulary(tokenizer))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = byte_encoder(shared.value)
        return pa.array(np.array([len(encode(t.as_py() or "")) for t in texts], np.int64))

    return count(text)


class TokenTotals:
    """Totals in the shared folder ``path``: the sums of each batch, and the list of published ones."""

    def __init__(self, spark, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._publish(None, None)  # the list exists from the start

    def _publish(self, batch: str | None, folder: str | None) -> None:
        entry = self.spark.createDataFrame([(batch, folder, time.time_ns())], PUBLISHED)
        entry.coalesce(1).write.parquet(f"{self.path}/published/{uuid.uuid4().hex}")

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Add a batch of ``changes``: source, lang, tokenizer, n_tokens and sign (+1 or -1)."""
        sign = F.col("sign").cast("long")
        sums = changes.groupBy(*KEYS).agg(
            F.sum(sign).alias("documents"), F.sum(sign * F.coalesce("n_tokens", F.lit(0))).cast("long").alias("tokens")
        )
        folder = uuid.uuid4().hex
        sums.where("documents <> 0 OR tokens <> 0").write.parquet(f"{self.path}/sums/{folder}")
        self._publish(batch, folder)

    def read(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer version; groups without documents are gone."""
        published = self.spark.read.schema(PUBLISHED).parquet(f"{self.path}/published/*").where("batch IS NOT NULL")
        latest = published.groupBy("batch").agg(F.max_by("folder", "published_at").alias("folder")).collect()
        folders = [f"{self.path}/sums/{r.folder}" for r in latest]
        stored = self.spark.read.schema(SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], SCHEMA)
        totals = stored.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return totals.where("documents <> 0 OR tokens <> 0")
