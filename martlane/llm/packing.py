"""Packing documents into as few fixed-length training sequences as possible.

Token counts lie between 1 and the sequence capacity, so a packing problem of any size
is fully described by how many pieces there are of each length.  The job therefore runs
in three steps:

1. every document is tokenized and cut into pieces (a Spark job over all texts);
2. the counts per length, at most ``capacity`` numbers, are packed on the driver into
   *patterns*: "fill n sequences with pieces of lengths a, b, c";
3. every piece looks up its place from its rank among the pieces of its length.

Step 2 first applies the Martello-Toth dominance reduction: it looks for small sets of
pieces that provably belong together in some optimal packing, fixes them for good and
shrinks the instance.  Best-fit decreasing packs what remains.  Both work on counts, so
their cost depends on the capacity, not on the number of documents.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlane.llm.byte_tokens import byte_encoder, read_vocabulary
from martlane.session import run_folder
from martlane.sources.tables import materialize

# Ranks are counted within groups of about this many pieces.
RANK_GROUP_ROWS = 1 << 17

Pattern = tuple[tuple[int, ...], int]


def _largest(sizes: list[int], room: int, left: Counter, used: tuple[int, ...] = ()) -> int:
    """The largest length of at most ``room`` still available after ``used``; 0 if none."""
    k = bisect_left(sizes, room + 1) - 1
    while k >= 0 and left[sizes[k]] <= used.count(sizes[k]):
        k -= 1
    return sizes[k] if k >= 0 else 0


def _smallest(sizes: list[int], n: int, left: Counter, used: int, above: int = 0) -> int | None:
    """Total of the ``n`` shortest pieces longer than ``above``, one piece of length ``used`` set aside."""
    total = 0
    for s in sizes[bisect_left(sizes, above + 1) :]:
        take = min(n, left[s] - (s == used))
        total, n = total + take * s, n - take
        if n == 0:
            return total
    return None


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> tuple[list[Pattern], dict[int, int]]:
    """Fix sets of one to three pieces that dominate every other set with the same longest piece.

    A set dominates another if the other's pieces can be dealt to the set's pieces so that
    none is exceeded; exchanging the two then never costs a sequence.  For a longest piece
    with ``room`` left beside it:

    * nothing fits: it stays alone;
    * one piece fills the room exactly, or no two pieces fit together: the largest that
      fits joins it;
    * no three fit together: the largest that fits and the largest beside that one join it,
      provided that no pair exceeds the smaller of them in both places.

    Returns the fixed patterns and the counts that remain.
    """
    left = Counter({s: n for s, n in counts.items() if n > 0})
    sizes = sorted(left)
    fixed: list[Pattern] = []
    for longest in sorted(sizes, reverse=True):
        while left[longest] > 0:
            room = capacity - longest
            first = _largest(sizes, room, left, (longest,))
            if first == 0:
                members: tuple[int, ...] = (longest,)
            elif first == room or (two := _smallest(sizes, 2, left, longest)) is None or two > room:
                members = (longest, first)
            else:
                three = _smallest(sizes, 3, left, longest)
                second = _largest(sizes, room - first, left, (longest, first))
                pair = _smallest(sizes, 2, left, longest, above=second) if second else 0
                if not second or (three is not None and three <= room) or (pair is not None and pair <= room):
                    break
                members = (longest, first, second)
            need = Counter(members)
            times = min(left[s] // n for s, n in need.items())
            fixed.append((members, times))
            for s, n in need.items():
                left[s] -= n * times
    return fixed, {s: n for s, n in left.items() if n > 0}


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Best-fit decreasing on counts: the packing that placing pieces one by one would give."""
    bins: dict[int, list[Pattern]] = {}
    rooms: list[int] = []  # rooms for which there are bins, ascending

    def put(room: int, pattern: tuple[int, ...], times: int) -> None:
        if room not in bins:
            bins[room] = []
            insort(rooms, room)
        bins[room].append((pattern, times))

    for size in sorted(counts, reverse=True):
        n = counts[size]
        while n > 0:
            k = bisect_left(rooms, size)
            if k < len(rooms):
                room = rooms[k]
                pattern, times = bins[room].pop()
                if not bins[room]:
                    del bins[room], rooms[k]
            else:
                room, pattern, times = capacity, (), n
            # The tightest bin stays the tightest while the next piece of this length fits.
            each = room // size
            full = min(times, n // each)
            if full:
                put(room - each * size, pattern + (size,) * each, full)
                n -= full * each
            if full < times and 0 < n < each:
                put(room - n * size, pattern + (size,) * n, 1)
                full, n = full + 1, 0
            if full < times and pattern:
                put(room, pattern, times - full)
    return [p for room in rooms for p in bins[room]]


def pack_lengths(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns (lengths of one sequence, number of such sequences) that hold every piece once."""
    fixed, rest = reduce_by_dominance(counts, capacity)
    return fixed + best_fit(rest, capacity)


def cut_into_pieces(docs: DataFrame, tokenizer: str, capacity: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Tokenize whole texts, end each with the id 2 and cut those longer than ``capacity``.

    All pieces of a cut document but the first hold exactly ``capacity`` tokens.  Returns
    doc_id, piece, start, length and ids_crc32 (of the ids as little-endian unsigned 32-bit
    numbers).  A null text counts as empty: its document is the end mark alone.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    @F.arrow_udf("array<struct<start: long, length: long, ids_crc32: long>>")
    def cut(texts: pa.Array) -> pa.Array:
        encode = byte_encoder(model.value)
        owned, starts, lengths, sums = [0], [], [], []
        for text in texts:
            ids = np.append(encode(text.as_py() or ""), np.uint32(2)).astype("<u4")
            at, end = 0, (len(ids) - 1) % capacity + 1
            while at < len(ids):
                starts.append(at)
                lengths.append(end - at)
                sums.append(zlib.crc32(ids[at:end].tobytes()))
                at, end = end, end + capacity
            owned.append(len(starts))
        pieces = pa.StructArray.from_arrays(
            [pa.array(x, pa.int64()) for x in (starts, lengths, sums)], ["start", "length", "ids_crc32"]
        )
        return pa.ListArray.from_arrays(pa.array(owned, pa.int32()), pieces)

    return docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(cut(F.col(text))).alias("piece", "p")).select(
        "doc_id", "piece", "p.*"
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Every piece of every document with its sequence: ``cut_into_pieces`` plus sequence_id and offset.

    ``tokenizer`` is the path of a byte-level BPE file.  Pieces lie in their sequence without
    gaps from offset 0.  Repeated rows and ids are packed like any others; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    pieces = materialize(cut_into_pieces(docs, tokenizer, capacity, text, doc_id), run_folder(spark, "pieces"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}

    # For each length, the places of its pieces: (first rank, first sequence, offset), in rank order.
    places, ranks, sequence = [], Counter(), 0
    for members, times in pack_lengths(counts, capacity):
        at = 0
        for size in members:
            places.append((size, ranks[size], ranks[size] + times, sequence, at))
            ranks[size] += times
            at += size
        sequence += times
    if not places:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    table = np.array(sorted(places), np.int64)

    # Ranks from 0 within each length: a rank inside a small group plus the sizes of the groups before it.
    groups = max(1, sum(counts.values()) // RANK_GROUP_ROWS)
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = (
        grouped.groupBy("length", "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("first"))
    )
    inside = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = grouped.withColumn("inside", inside).join(before, ["length", "part"])

    shared = spark.sparkContext.broadcast(table)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        known = shared.value
        length, rank = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (length, rank))
        # Lengths and ranks as one ascending number.
        width = int(known[:, 2].max()) + 1
        row = known[np.searchsorted(known[:, 0] * width + known[:, 1], length * width + rank, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(row[:, 3] + rank - row[:, 1]), pa.array(row[:, 4])], ["sequence_id", "offset"])

    placed = ranked.withColumn("place", place(F.col("length"), F.col("first") + F.col("inside")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.*")
