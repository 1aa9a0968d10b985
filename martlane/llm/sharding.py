"""Cutting a corpus into shards of nearly equal size that never separate equal texts.

Texts are put in the order of a hash, and all rows of one text form a group that stays
whole.  The shards are contiguous runs of groups.  Their capacity is the smallest for which
the runs suffice, found by binary search: a capacity is checked greedily, filling one shard
after the other.  Within that capacity, the cuts lie where they share the rest most evenly.
A group larger than a mean shard has a shard of its own, and the others share what remains.

The search never sees single groups, of which there may be billions.  It works on a bounded
number of pieces of the hash order and knows for every capacity whether the true groups

* fit for certain, because whole pieces do, or
* cannot fit, even if pieces could be cut anywhere.

Only the pieces between these answers are read again in finer steps, until both agree.

Defined results for odd input: a null text counts as empty; repeated rows and ids are rows
of their own; with fewer groups than shards some shards stay empty; an empty table gives an
empty result.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlane.session import run_folder
from martlane.sources.tables import materialize

# Bytes that every row takes beside its text.
ROW_BYTES = 16
# Pieces of the hash order that the search looks at, at least.  About 180 shards get the smallest
# capacity; with more, it may exceed the smallest by the size of one piece.
PIECES = 1 << 15
_KEYS = 1 << 63


class Piece(NamedTuple):
    """Neighbouring groups: the hashes of the first and the last, and their total size."""

    first: int
    last: int
    size: int

    @property
    def whole(self) -> bool:
        """Whether it is a single group, which no cut may divide."""
        return self.first == self.last


def fill(ends: list[int], pieces: list[Piece], capacity: int, shards: int, divide: bool) -> list[int]:
    """Greedy check: how far so many shards of this capacity reach, one after the other.

    ``ends`` are the running totals of the pieces' sizes, from 0.  With ``divide``, pieces of
    several groups can be cut anywhere.  The capacity suffices if the last number is the total.
    """
    at, reached = 0, [0]
    for _ in range(shards):
        k = bisect_right(ends, at + capacity) - 1
        at = at + capacity if k < len(pieces) and divide and not pieces[k].whole else ends[k]
        reached.append(at)
    return reached


def smallest_capacity(ends: list[int], pieces: list[Piece], shards: int, divide: bool) -> int:
    """Binary search for the least capacity that suffices."""
    return bisect_left(range(ends[-1]), True, key=lambda c: fill(ends, pieces, c, shards, divide)[-1] == ends[-1])


def even_cuts(ends: list[int], capacity: int, shards: int) -> list[int]:
    """Where shards 1, 2, ... begin (positions in ``ends``): each takes its share of the rest as nearly as it can.

    No shard exceeds ``capacity``, which must suffice.
    """
    # The earliest beginnings from which the remaining shards still hold everything.
    earliest = [len(ends) - 1]
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, at = [], 0
    for left, least in zip(range(shards, 1, -1), reversed(earliest[1:])):
        share = ends[at] + (ends[-1] - ends[at]) / left
        k = bisect_left(ends, share)
        if k > at and share - ends[k - 1] < ends[min(k, len(ends) - 1)] - share:
            k -= 1
        at = min(max(k, least), bisect_right(ends, ends[at] + capacity) - 1)
        cuts.append(at)
    return cuts


def _read_pieces(rows: DataFrame, ranges: list[tuple[int, int]], pieces: int) -> list[Piece]:
    """The groups whose hashes lie in ``ranges``, summed over equally wide pieces."""
    steps, begin, wanted = max(2, pieces // len(ranges)), F.lit(None).cast("long"), F.lit(False)
    for first, last in ranges:
        width = (last - first) // steps + 1
        inside = F.col("key").between(first, last)
        begin = F.when(inside, F.expr(f"{first} + (key - {first}) div {width} * {width}")).otherwise(begin)
        wanted = wanted | inside
    totals = rows.where(wanted).groupBy(begin.alias("begin")).agg(F.min("key"), F.max("key"), F.sum("size"))
    return [Piece(*r[1:]) for r in totals.collect()]


def _joined(pieces: list[Piece], places: list[int]) -> list[tuple[int, int]]:
    """Hash ranges that cover the pieces at these ascending places, neighbours in one range."""
    ranges: list[tuple[int, int]] = []
    for before, k in zip([-2, *places], places):
        if k == before + 1:
            ranges[-1] = ranges[-1][0], pieces[k].last
        else:
            ranges.append((pieces[k].first, pieces[k].last))
    return ranges


def _doubtful(ends: list[int], pieces: list[Piece], shards: int, capacity: int) -> list[int]:
    """Places of the pieces that must be known more finely to be sure of the smallest capacity; none if it is ``capacity``."""
    if heavy := [k for k, p in enumerate(pieces) if not p.whole and p.size * shards > ends[-1]]:
        return heavy
    least = smallest_capacity(ends, pieces, shards, divide=True)
    if least == capacity:
        return []
    # Every true cut lies between that of the smaller capacity over whole pieces and that of the larger over divided ones.
    early, late = fill(ends, pieces, least, shards, divide=False), fill(ends, pieces, capacity, shards, divide=True)
    near: set[int] = set()
    for a, b in zip(early, late):
        near.update(range(max(bisect_right(ends, a) - 1, 0), bisect_left(ends, b) + 1))
    near &= set(range(len(pieces)))
    return [] if all(pieces[k].whole for k in near) else sorted(near)


def balanced_runs(rows: DataFrame, shards: int) -> list[tuple[int, int]]:
    """Runs of the hash order of ``rows(key, size)``: the hash at which each begins, and its shard."""
    wanted = max(PIECES, 64 * shards)
    pieces = _read_pieces(rows, [(0, _KEYS - 1)], wanted)
    while True:
        pieces.sort()
        # Groups beyond a mean share stay alone; the others are dealt to the remaining shards.
        alone: dict[Piece, int] = {}
        shared, total = pieces, sum(p.size for p in pieces)
        while large := [p for p in shared if p.whole and p.size * (shards - len(alone)) > total and len(shared) > 1]:
            alone |= {p: shards - 1 - len(alone) - n for n, p in enumerate(large)}
            shared = [p for p in shared if p not in alone]
            total = sum(p.size for p in shared)
        rest = shards - len(alone)
        ends = list(accumulate((p.size for p in shared), initial=0))
        capacity = smallest_capacity(ends, shared, rest, divide=False)
        places = _doubtful(ends, shared, rest, capacity)
        if not places or 2 * len(places) > wanted:
            break
        finer = _joined(shared, places)
        replaced = {shared[k] for k in places}
        pieces = [p for p in pieces if p not in replaced] + _read_pieces(rows, finer, wanted)
    begins = {shared[k].first: n for n, k in enumerate(even_cuts(ends, capacity, rest), 1) if k < len(shared)}
    runs, current = [(0, 0)], 0
    for p in pieces:
        current = begins.get(p.first, current)
        owner = alone.get(p, current)
        if owner != runs[-1][1]:
            runs.append((p.first, owner))
    return runs


def shard_documents(docs: DataFrame, shards: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The place of every row: doc_id, size, text_crc32, shard (from 0) and slot (from 0 in each shard, without gaps).

    ``size`` is the text's length in UTF-8 plus ``ROW_BYTES``, and text_crc32 its checksum.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    measured = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(whole) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(whole), 1).alias("key"),
    )
    # In each written file, the rows of a run follow each other.
    rows = materialize(measured.sortWithinPartitions("key"), run_folder(docs.sparkSession, "shard_sizes"))
    begins, owners = zip(*balanced_runs(rows, shards))
    run = F.size(F.filter(F.lit(list(begins)), lambda b: b <= F.col("key")))
    placed = rows.select(
        "doc_id",
        "size",
        "text_crc32",
        run.alias("run"),
        F.element_at(F.lit(list(owners)), run).alias("shard"),
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    # Slots are counted per run of each file, so no task has to number a whole shard.
    spans = placed.groupBy("shard", "run", "file").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("run", "file")) - F.col("n")
    spans = spans.select("run", "file", (before - F.col("first")).alias("shift"))
    slot = (F.col("row") + F.col("shift")).alias("slot")
    return placed.join(spans, ["run", "file"]).select("doc_id", "size", "text_crc32", "shard", slot)
