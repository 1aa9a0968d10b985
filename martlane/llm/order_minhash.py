"""Document fingerprints that follow edit distance: order MinHash.

A text's k-mers are its runs of k characters, each numbered by how often it occurred before,
so that repeated passages count as often as they appear.  For each of many hash functions
the few k-mers with the least values are picked, put back into the order in which the text
has them, and hashed as a tuple.  Two texts agree on a tuple only if they share the k-mers
*and* their order, which moved or rewritten parts break.

Every function chooses among all k-mers of the text, however long it is.

Defined results for odd input: a null text counts as empty; a text shorter than k has itself
as its one k-mer; equal texts have equal fingerprints and likeness 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.llm.words import mix

K = 6
FUNCTIONS = 64
PICKED = 2
# K-mers whose values are held at once, for all functions.
SLICE = 4096
# Hexadecimal digits of each tuple's hash in a fingerprint.
DIGITS = 4


def _text_kmers(text: str) -> np.ndarray:
    """Hashes of a text's k-mers in text order."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    n, joined = max(len(points) - K + 1, 1), np.zeros(1, np.uint64)
    if len(points) < K:
        for p in points:
            joined = mix(joined ^ p, 3)
        return mix(joined, 4)
    # A polynomial over the window, then scrambled.
    value = np.zeros(n, np.uint64)
    for k in range(K):
        value = value * np.uint64(0x100000001B3) + points[k : k + n]
    return mix(value, 5)


def _occurrences(values: np.ndarray) -> np.ndarray:
    """How often each value occurred before."""
    order = np.argsort(values, kind="stable")
    first = np.concatenate(([True], np.diff(values[order].view(np.int64)) != 0))
    places = np.arange(len(values))
    out = np.empty(len(values), np.uint64)
    out[order] = places - np.maximum.accumulate(np.where(first, places, 0))
    return out


def _least(numbered: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """For each function, the places of the ``PICKED`` k-mers with the least values, in text order."""
    points = numbered.astype(np.uint32)
    factors, shifts = (seeds.astype(np.uint32) | np.uint32(1))[:, None], (seeds >> np.uint64(32)).astype(np.uint32)[:, None]
    rows, values, places = np.arange(len(seeds)), [], []
    for begin in range(0, len(points), SLICE):
        own = points[None, begin : begin + SLICE] * factors
        own += shifts
        for _ in range(min(PICKED, own.shape[1])):
            at = own.argmin(axis=1)
            values.append(own[rows, at].astype(np.uint64))
            places.append(at + begin)
            own[rows, at] = np.iinfo(np.uint32).max
    # The least of all are among the least of the slices.
    order = np.argsort(np.stack(values, axis=1), axis=1, kind="stable")[:, :PICKED]
    return np.sort(np.take_along_axis(np.stack(places, axis=1), order, axis=1), axis=1)


def sketch(text: str) -> np.ndarray:
    """The text's ``FUNCTIONS`` tuple hashes."""
    kmers = _text_kmers(text)
    numbered = mix(kmers ^ mix(_occurrences(kmers), 6), 7)
    seeds = mix(np.arange(FUNCTIONS), 8)
    tuples = np.zeros(FUNCTIONS, np.uint64)
    for column in _least(numbered, seeds).T:
        tuples = mix(tuples ^ numbered[column], 9)
    return mix(tuples ^ seeds, 10) >> np.uint64(64 - 4 * DIGITS)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text as a string of ``FUNCTIONS * DIGITS`` hexadecimal digits."""

    @F.arrow_udf("string")
    def sign(texts: pa.Array) -> pa.Array:
        return pa.array([sketch(t.as_py() or "").astype(">u2").tobytes().hex() for t in texts], pa.string())

    return sign(text)


def likeness(one: Column, two: Column) -> Column:
    """Estimated share (0 to 1) of two texts that both have, in the same order; 1 for equal texts.

    The share of agreeing tuples estimates a power of the k-mers' Jaccard similarity j, and
    2j / (1 + j) is what the shared k-mers make of the two texts' mean length.
    """

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        signs = [np.array([bytes.fromhex(x.as_py()) for x in c], f"S{FUNCTIONS * 2}") for c in (a, b)]
        rows = [np.frombuffer(s.tobytes(), ">u2").reshape(-1, FUNCTIONS) for s in signs]
        jaccard = (rows[0] == rows[1]).mean(axis=1) ** (1 / PICKED) if len(a) else np.zeros(0)
        return pa.array(2 * jaccard / (1 + jaccard))

    return compare(one, two)


def with_next(docs: DataFrame, columns: list[str], doc_id: str = "doc_id") -> DataFrame:
    """Add ``next_<column>``: each column's value in the row with the next smaller id.

    The row with the smallest id is followed by the one with the largest.  Ids are cut into
    ranges at values that occur, and each range also receives the first row of the range
    below, so no task sees more than its range.  Rows without an id come last, spread over ranges of their own;
    rows with the same id follow each other in any order.  Existing columns of the new names are replaced, and an
    empty table stays empty.
    """
    spark = docs.sparkSession
    key = F.col(doc_id)
    # Only rows without an id need another column's value for their place.
    if not docs.where(key.isNull()).isEmpty():
        key = F.coalesce(key, F.lit(-(2**63)) + F.pmod(F.xxhash64(columns[0]), F.lit(2**53)))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges + 1)]
    near = docs.agg(F.percentile_approx(key, shares, 100 * ranges)).first()[0] or []
    # Quantiles are computed in doubles, which large ids don't fit: each gives way to the largest id up to it.
    real = docs.agg(F.max(key), *[F.max(F.when(key <= t, key)) for t in sorted(set(near))]).first()
    # The largest id of each range, ascending: the last one is the largest of all.
    tops = sorted(set(real) - {None})
    if not tops:
        return docs.withColumns({f"next_{c}": F.col(c) for c in columns})
    cuts = F.array(*[F.lit(t) for t in tops])
    own = F.size(F.filter(cuts, lambda t: t < key))
    # The largest id of a range also follows the range above, and that of the last range closes the circle.
    copies = F.array_compact(
        F.array(
            F.struct(own.alias("range"), F.lit(0).alias("guest")),
            F.when(F.array_contains(cuts, key), F.struct(((own + 1) % len(tops)).alias("range"), F.lit(1).alias("guest"))),
        )
    )
    placed = docs.withColumns({"_key": key, "_place": F.explode(copies)})
    order = Window.partitionBy("_place.range").orderBy(F.col("_place.guest"), F.col("_key").desc())
    found = placed.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return found.where("_place.guest = 0").drop("_key", "_place")
