"""Hard negatives: rows of another label that score almost as high as a positive.

An anchor's positives are the rows of its label with the highest scores (inner products).
For each positive, the negatives are searched in a window of scores below the positive's:
close enough to be hard, and far enough not to be unlabelled positives.

The windows of an anchor overlap, but one search answers them all.  Their upper limits cut
the scores into disjoint slots.  Every task keeps the best rows of each slot, and so does
each later step, whatever the number of rows.  A window's answer is the best of its own
slot and all lower ones, merged from the highest score down, as far as its lower limit.

Anchors are compared with all rows, one bounded block of anchors after another.

Components are scaled and rounded down to whole numbers, so scores are exact integers and
ties are real (below 2^53, where doubles hold every integer).

Defined results for odd input: rows without an id, a label or a vector, or with a component that is
null or not finite, take no part; of vectors of different length, the missing components
count as 0; rows with the anchor's id are the anchor itself; other repeated rows count as
often as they stand there; an anchor without positives or negatives has no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.session import run_folder
from martlane.sources.tables import materialize

# Anchors handed to all tasks at once; more take further passes over the rows.
ANCHOR_BLOCK = 1 << 16
# Anchors and rows whose scores are held at once.
ANCHOR_TILE, ROW_TILE = 512, 2048
FOUND = "anchor_id long, slot int, score long, vec_id long"


def usable_vectors(rows: DataFrame, scale: float, vector: str, label: str, vec_id: str) -> DataFrame:
    """Rows that can take part: vec_id, label and the components as scaled whole numbers in doubles."""
    x = F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * scale).cast("double"))
    finite = F.forall(F.col(vector), lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    some = rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    return some.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), x.alias("vector"))


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of a matrix, filled up with zeros or cut to ``width``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    width = int(lengths.max(initial=0)) if width is None else width
    out = np.zeros((len(vectors), width))
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(vectors)), lengths)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row[place < width], place[place < width]] = flat[place < width]
    return out


def _best(scores: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Along the last axis, the ``keep`` highest scores and their ids, smaller ids first among equals."""
    order = np.lexsort((ids, -scores), axis=-1)[..., :keep]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


class SlotBest:
    """The best rows so far of every slot of a block of anchors.

    ``limits`` holds each anchor's upper limits in descending order, filled up with -inf: slot
    k takes the scores from its own limit down to the next, which it excludes.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, limits: np.ndarray, same_label: bool, keep: int):
        self.vectors, self.ids, self.labels, self.same_label = vectors, ids, labels, same_label
        self.upper = limits
        self.lower = np.concatenate([limits[:, 1:], np.full((len(ids), 1), -np.inf)], axis=1)
        self.scores = np.full((*limits.shape, keep), -np.inf)
        self.found = np.zeros((*limits.shape, keep), np.int64)

    def add(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        """Offer rows to all anchors."""
        # Among equal scores the first maximum is the smallest id.
        order = np.argsort(ids, kind="stable")
        vectors, ids, labels = vectors[order], ids[order], labels[order]
        for a in range(0, len(self.ids), ANCHOR_TILE):
            own = slice(a, a + ANCHOR_TILE)
            scores = self.vectors[own] @ vectors.T
            fits = (self.labels[own, None] == labels) == self.same_label
            fits &= self.ids[own, None] != ids
            scores[~fits] = -np.inf
            rows = np.arange(len(scores))
            for slot in range(self.upper.shape[1]):
                upper, lower = self.upper[own, slot, None], self.lower[own, slot, None]
                # Only what beats the worst row kept so far can matter.
                worst = np.maximum(lower, np.nextafter(self.scores[own, slot, -1:], -np.inf))
                inside = np.where((scores <= upper) & (scores > worst), scores, -np.inf)
                for _ in range(min(self.scores.shape[2], len(ids))):
                    at = inside.argmax(axis=1)
                    best = inside[rows, at]
                    if best.max(initial=-np.inf) == -np.inf:
                        break
                    inside[rows, at] = -np.inf
                    both = np.column_stack([self.scores[own, slot], best]), np.column_stack([self.found[own, slot], ids[at]])
                    self.scores[own, slot], self.found[own, slot] = _best(*both, self.scores.shape[2])

    def rows(self) -> pa.RecordBatch:
        anchor, slot, place = np.nonzero(self.scores > -np.inf)
        columns = self.ids[anchor], slot.astype(np.int32), self.scores[anchor, slot, place].astype(np.int64), self.found[anchor, slot, place]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "score", "vec_id"])


def best_by_slot(rows: DataFrame, anchors: DataFrame, same_label: bool, keep: int) -> DataFrame:
    """For every anchor and slot the ``keep`` best rows of the anchor's label, or of all others.

    ``anchors`` is a written table with anchor_id, label, vector, the descending upper ``limits``
    of its slots, and ``block``, a number from 0 for each ``ANCHOR_BLOCK`` anchors.
    """
    spark = rows.sparkSession
    slots = anchors.agg(F.max(F.size("limits"))).first()[0] or 0
    found = spark.createDataFrame([], FOUND)
    for block in range((anchors.agg(F.max("block")).first()[0] or 0) + 1 if slots else 0):
        table = anchors.where(F.col("block") == block).select("anchor_id", "label", "vector", "limits").toArrow()
        columns = {c: table[c].combine_chunks() for c in table.column_names}
        limits = _matrix(columns["limits"], slots)
        limits[np.arange(slots) >= np.diff(columns["limits"].offsets.to_numpy())[:, None]] = -np.inf
        shared = spark.sparkContext.broadcast(
            (_matrix(columns["vector"]), columns["anchor_id"].to_numpy(), columns["label"].to_numpy(), limits)
        )

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best = SlotBest(*shared.value, same_label, keep)
            for batch in batches:
                for k in range(0, len(batch), ROW_TILE):
                    part = batch.slice(k, ROW_TILE)
                    vectors = _matrix(part["vector"], shared.value[0].shape[1])
                    best.add(vectors, part["vec_id"].to_numpy(), part["label"].to_numpy())
            yield best.rows()

        found = found.unionByName(rows.mapInArrow(search, FOUND))
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep).drop("place")


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: float = 256,
    vector: str = "embedding",
    label: str = "label",
    vec_id: str = "vec_id",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score, ranks starting at 1.

    ``is_anchor`` is a condition on vec_id.  ``window`` holds the least and greatest score of a negative in
    hundredths of its positive's.  Of anchors with the same id, one counts.
    """
    spark = rows.sparkSession
    lowest, highest = window
    usable = materialize(usable_vectors(rows, scale, vector, label, vec_id), run_folder(spark, "usable_vectors"))
    asked = usable.where(is_anchor).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("a"))
    size = asked.count()
    block = F.pmod(F.xxhash64("anchor_id"), F.lit(-(-size // ANCHOR_BLOCK) or 1)).cast("int").alias("block")
    asked = materialize(asked.select("anchor_id", "a.*", block), run_folder(spark, "anchors"))

    everything = F.array(F.lit(float("inf")))
    best = best_by_slot(usable, asked.withColumn("limits", everything), same_label=True, keep=positives)
    # No score lies between the limits of a negative number, so such positives have no window.
    best = best.where("score >= 0").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    best = materialize(best, run_folder(spark, "positives"))

    upper = F.floor(F.col("positive_score") * highest / 100).cast("double")
    limits = best.groupBy("anchor_id").agg(F.sort_array(F.collect_set(upper), asc=False).alias("limits"))
    limited = materialize(asked.join(limits, "anchor_id"), run_folder(spark, "limited_anchors"))
    slots = best_by_slot(usable, limited, same_label=False, keep=negatives)

    # All slots from the highest score down: a window begins at its upper limit and takes what follows.
    descending = F.sort_array(F.collect_list(F.struct("score", (-F.col("vec_id")).alias("minus_id"))), asc=False)
    merged = slots.groupBy("anchor_id").agg(descending.alias("merged"))
    below = F.filter("merged", lambda n: n["score"] * 100 <= F.col("positive_score") * highest)
    hard = F.filter(F.slice(below, 1, negatives), lambda n: n["score"] * 100 >= F.col("positive_score") * lowest)
    return best.join(merged, "anchor_id").select("*", F.posexplode(hard).alias("place", "n")).select(
        "anchor_id",
        "positive_id",
        (F.col("place") + 1).alias("rank"),
        (-F.col("n.minus_id")).alias("negative_id"),
        "positive_score",
        F.col("n.score").alias("negative_score"),
    )
