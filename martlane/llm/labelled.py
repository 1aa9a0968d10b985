"""Bounded training samples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.session import run_folder
from martlane.sources.tables import materialize


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, allowed: Column | None = None) -> DataFrame:
    """Up to ``rows`` labelled documents as (text, label), picked by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` has doc_id and the column ``label``; rows
    without an id or label are left out, and so are ids for which ``allowed``, a condition on
    doc_id, is false.  Only the picked ids are broadcast, so the texts stay where they are;
    the sample is written once and can be read again cheaply.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if allowed is not None:
        usable = usable.where(allowed)
    picked = usable.select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
    return materialize(sample.select("text", "label"), run_folder(docs.sparkSession, "labelled_sample"))


def id_remainder(doc_id: str, modulus: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``modulus``: a split that needs no stored state."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus
