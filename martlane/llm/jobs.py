"""Jobs on the text tables: each takes the session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.llm import exact_copies, language, near_copies, order_minhash, packing, quality, sharding, toxicity, url_filter, word_tokens
from martlane.llm.labelled import id_remainder, labelled_sample

# Which addresses a crawl may keep: (host, path, verdict).
URL_LIST = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 1024
SHARDS = 40


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def vocabulary_file(name: str) -> str:
    """A vocabulary file's path in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding list entry and verdict of every page's address."""
    entries = spark.createDataFrame(URL_LIST, "host string, path string, verdict string")
    judged = url_filter.judge_urls(read(spark, root, "pages").select("page_id", "url"), entries)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents' token pieces with their places in training sequences."""
    return packing.pack_documents(read(spark, root, "documents"), vocabulary_file(BYTE_VOCABULARY), SEQUENCE_TOKENS)


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every text and of its edited form, whose last third comes from the next document.

    The next document is the one with the next smaller id; the largest follows the smallest.
    """
    docs = read(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumns({"n_chars": F.length("text").cast("long"), "fingerprint": order_minhash.fingerprint(F.col("text"))})
    pairs = order_minhash.with_next(docs, ["text", "fingerprint"])
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third), F.substring("next_text", F.lit(1), third)
    )
    signed = pairs.withColumn("edited", edited).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        order_minhash.fingerprint(F.col("edited")).alias("edited_fingerprint"),
        "next_fingerprint",
    )
    near = {
        "near_edited": order_minhash.likeness(F.col("fingerprint"), F.col("edited_fingerprint")),
        "near_next": order_minhash.likeness(F.col("fingerprint"), F.col("next_fingerprint")),
    }
    return signed.withColumns(near).drop("next_fingerprint")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = vocabulary_file(WORD_VOCABULARY)
    coded = word_tokens.encode_and_decode(spark, F.col("text"), path)
    return read(spark, root, "documents").select("doc_id", coded.alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def marked_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which document of its text stays."""
    return exact_copies.mark_copies(read(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of the ids."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    sample = labelled_sample(docs, labels, "quality", quality.TRAINING_DOCUMENTS, id_remainder("doc_id", 3) != 1)
    scored = quality.quality(quality.fit_quality(sample), docs.select("doc_id", "text"))
    held_out = (id_remainder("doc_id", 3) == 1).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a similarity of at least 0.85 on four-word shingles."""
    return near_copies.near_copy_groups(read(spark, root, "documents"), shingle_words=4, percent=85)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document and its toxic passages, learned from the labels of four fifths of the ids."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    sample = labelled_sample(docs, labels, "toxic", toxicity.TRAINING_DOCUMENTS, id_remainder("doc_id", 5) != 0)
    judged = toxicity.toxicity(spark, toxicity.fit_toxicity(sample), F.col("text"))
    scored = docs.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), judged.alias("t"))
    predicted = (F.col("t.score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "t.score", predicted, "t.passages")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the ids."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    learned = id_remainder("doc_id", 4) != 2
    sample = labelled_sample(docs, docs.select("doc_id", "lang"), "lang", language.TRAINING_DOCUMENTS, learned)
    found = language.language(spark, language.fit_languages(sample), F.col("text")).alias("l")
    return docs.select("doc_id", (~learned).alias("held_out"), found).select("doc_id", "held_out", "l.*")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in shards of nearly equal bytes, equal texts together."""
    placed = sharding.shard_documents(read(spark, root, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
