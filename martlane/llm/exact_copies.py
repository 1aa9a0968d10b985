"""Exact deduplication that moves only texts which may occur more than once.

Two texts are equal when they are identical after lower-casing A-Z.  A first pass
puts every text's fingerprint into a Bloom filter whose bits note whether they were
hit once or more often.  A second pass asks the filter about every row: rows that hit
any bit alone are unique and pass straight through, all others are shuffled by their
full SHA-256 and grouped exactly.  The filter only decides what moves, never what is
a copy: a false positive costs one shuffled row.

The filter has about ``BITS_PER_ROW`` bits a row up to ``MAX_FILTER_BITS``, so what is
broadcast never exceeds 64 MB.  Beyond some 30 million rows it fills up and more unique
rows are shuffled; results stay the same.

Defined results for odd input: a null text counts as empty, and all empty texts are
equal; a null id ranks below every other; an empty table gives an empty result; other
columns are carried along unchanged whatever their names.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.llm.frequent import join_totals
from martlane.session import run_folder
from martlane.sources.tables import materialize

BITS_PER_ROW = 16
MIN_FILTER_BITS = 1 << 16
MAX_FILTER_BITS = 1 << 29
# The filter is merged in pieces of this many bytes.
PIECE_BYTES = 1 << 13

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text: Column) -> Column:
    """The form in which texts are compared: A-Z lower-cased, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text as lower-case hex."""
    return F.sha2(normalised(text), 256)


def _bits(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two filter positions for each 64-bit hash."""
    h = hashes.view(np.uint64)
    return (h & np.uint64(size - 1)).astype(np.int64), ((h >> np.uint64(32)) & np.uint64(size - 1)).astype(np.int64)


def repeated_hash_filter(hashes: DataFrame, rows: int) -> np.ndarray:
    """Bits hit more than once by the rows of the one 64-bit column ``hashes``, packed into bytes.

    Each task fills two bitmaps, "hit" and "hit again", and hands on their non-empty
    pieces; merging notes a bit as hit again when two tasks hit it.
    """
    size = MIN_FILTER_BITS
    while size < min(rows * BITS_PER_ROW, MAX_FILTER_BITS):
        size *= 2

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = [np.zeros(0, np.int64)]
        for batch in batches:
            one, two = _bits(batch.column(0).to_numpy(zero_copy_only=False), size)
            places += [one, two[two != one]]  # both positions of a row may be the same: that is one hit
        places, counts = np.unique(np.concatenate(places), return_counts=True)
        piece = places // (PIECE_BYTES * 8)
        for part in np.split(np.arange(len(places)), np.flatnonzero(np.diff(piece)) + 1):
            if len(part):
                own = places[part] % (PIECE_BYTES * 8)
                packed = []
                for chosen in (own, own[counts[part] > 1]):
                    bits = np.zeros(PIECE_BYTES * 8, np.uint8)
                    bits[chosen] = 1
                    packed.append(pa.array([zlib.compress(np.packbits(bits).tobytes(), 1)], pa.binary()))
                yield pa.RecordBatch.from_arrays([pa.array([piece[part[0]]], pa.int64()), *packed], ["piece", "hit", "again"])

    def merge(pieces: pa.Table) -> pa.Table:
        hit, again = np.zeros(PIECE_BYTES, np.uint8), np.zeros(PIECE_BYTES, np.uint8)
        for h, a in zip(pieces["hit"], pieces["again"]):
            more = np.frombuffer(zlib.decompress(h.as_py()), np.uint8)
            again |= np.frombuffer(zlib.decompress(a.as_py()), np.uint8) | (hit & more)
            hit |= more
        return pa.table({"piece": pieces["piece"][:1], "again": pa.array([again.tobytes()], pa.binary())})

    filled = hashes.mapInArrow(fill, "piece long, hit binary, again binary")
    merged = filled.groupBy("piece").applyInArrow(merge, "piece long, again binary")
    result = np.zeros((size // 8 // PIECE_BYTES, PIECE_BYTES), np.uint8)
    for piece, again in merged.toLocalIterator():
        result[piece] = np.frombuffer(again, np.uint8)
    return result.reshape(-1)


def maybe_repeated(spark, bits: np.ndarray, hashes: Column) -> Column:
    """Whether a 64-bit hash may occur more than once, by the filter ``bits``."""
    shared = spark.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def ask(column: pa.Array) -> pa.Array:
        packed = shared.value
        one, two = _bits(column.to_numpy(zero_copy_only=False), len(packed) * 8)
        found = [packed[p >> 3] >> (7 - (p & 7)).astype(np.uint8) & 1 for p in (one, two)]
        return pa.array((found[0] & found[1]).astype(bool))

    return ask(hashes)


def mark_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest id stays.  Rows that repeat both the id and
    the text of the row that stays are all marked as kept.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias("text_sha256"))
    keyed = materialize(keyed, run_folder(spark, "text_digests"))
    key = F.xxhash64("text_sha256")
    rows = keyed.count()
    bits = repeated_hash_filter(keyed.select(key.alias("h")), rows)
    asked = keyed.withColumn("maybe", maybe_repeated(spark, bits, key))
    moved = asked.where("maybe").drop("maybe")
    groups = moved.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    columns = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"]
    alone = asked.where(~F.col("maybe")).withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    found = join_totals(moved, groups, "text_sha256", "group_size", rows)
    return found.select(*columns).unionByName(alone.select(*columns))


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each text: the one with the largest id, whole, with all its columns.

    Rows that may be copies are reduced to one per text and task before they are
    shuffled, so a text that fills a third of the table doesn't load one task.
    """
    spark = docs.sparkSession
    digest = text_digest(F.col(text))
    hashes = docs.select(F.xxhash64(digest).alias("h"))
    hashes = materialize(hashes, run_folder(spark, "text_hashes"))
    bits = repeated_hash_filter(hashes, hashes.count())
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    asked = docs.select(row.alias("row"), F.struct(F.col(doc_id)).alias("rank"), digest.alias("digest")).withColumn(
        "maybe", maybe_repeated(spark, bits, F.xxhash64("digest"))
    )
    moved = asked.where("maybe").groupBy("digest").agg(F.max_by("row", "rank").alias("row"))
    return asked.where(~F.col("maybe")).select("row.*").unionByName(moved.select("row.*"))
