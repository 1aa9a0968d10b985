"""Preparation of a training corpus: from raw documents to packed token sequences.

Each stage reads what its predecessor kept, so rejected documents cost nothing later:
documents of low quality and toxic ones go, one document stays of every text and of every
group of near copies, and the rest is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.llm import exact_copies, jobs, near_copies, packing, quality, toxicity
from martlane.llm.labelled import labelled_sample
from martlane.session import run_folder
from martlane.sources.tables import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    labels = jobs.read(spark, sf_dir, "labels")
    sample = labelled_sample(jobs.read(spark, sf_dir, "documents"), labels, "quality", quality.TRAINING_DOCUMENTS)
    scored = quality.quality(quality.fit_quality(sample), docs, score="_quality")
    return scored.where("_quality >= 0.5").drop("_quality")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without significant toxic passages."""
    labels = jobs.read(spark, sf_dir, "labels")
    sample = labelled_sample(jobs.read(spark, sf_dir, "documents"), labels, "toxic", toxicity.TRAINING_DOCUMENTS)
    judged = toxicity.toxicity(spark, toxicity.fit_toxicity(sample), F.col("text"))
    return docs.withColumn("_toxicity", judged["score"]).where("_toxicity < 0.5").drop("_toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every text, letter case aside."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies: the one with the smallest id, a missing id ranking last.

    Ids may repeat or be missing, so rows are told apart by their texts, which differ once exact copies are gone.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    row = F.struct(F.isnull("doc_id").alias("missing"), F.coalesce("doc_id", F.lit(0)).alias("id"), digest.alias("digest"))
    keyed = docs.withColumn("_row", row)
    groups = near_copies.near_copy_groups(keyed, doc_id="_row")
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row"))
    return keyed.join(dropped, "_row", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs, jobs.vocabulary_file(jobs.BYTE_VOCABULARY), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing what each one keeps."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), run_folder(spark, f"corpus/{name.replace(' ', '_')}"))
    return docs
