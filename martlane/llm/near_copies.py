"""Near-duplicate groups: an exact Jaccard join on word n-grams.

Documents whose shingle sets reach the similarity are linked, and linked documents form
groups.  The join is exact but never compares most pairs:

* **Equal sets** are joined once, as one set with many documents.
* **Blocks by position.**  A set's shingles, in hash order, are cut at fixed positions of the
  hash range into so many blocks that two similar sets must agree on a whole block.  Index
  lists are kept per block, not per shingle, so a passage that thousands of documents share
  skips the lists: it hardly ever fills a whole block in two of them alone.
* **Answers from a similar set.**  The sets of one index list are similar to the list's first
  set.  They are ordered so that the most similar ones follow each other, and a set's overlaps
  with all others are its predecessor's overlaps, corrected by the few shingles in which the
  two differ.

Large families of near copies are dealt out in tiles of bounded size, and a tile hands on
only as many links as hold its groups together, never all pairs.

Defined results for odd input: A-Z is lower-cased; a text with fewer words than a shingle
has its whole word sequence as its one shingle; a null text or one without words has an
empty set and no links; repeated rows belong to one group; a document without an id links
only through others with the same set; an empty table gives an empty result.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlane.llm.components import connected_components
from martlane.llm.membership import build_filter, maybe_listed
from martlane.llm.words import byte_runs, hash_words, mix, shingle_sets
from martlane.session import run_folder
from martlane.sources.tables import materialize

# Most sets on either side of a tile.
TILE_SETS = 1024
# Sets are ordered by so many of their least shingle hashes.
ORDERING_SHINGLES = 8


class SimilarityBlocks:
    """Cuts shingle sets into blocks of which two similar sets share at least one.

    Sets of a and b >= a shingles reach the similarity ``percent`` only if they differ in at
    most ``(100 - percent) / percent * a`` shingles.  Each size class has more blocks than its
    largest sets may differ in, so two similar sets agree on all of the surplus at least.
    Only blocks with some content are indexed.  That suffices as long as a set has fewer
    poor blocks than the surplus; a set that has more is indexed once more under another
    order, as is every set similar to it that has more as well.
    """

    def __init__(self, percent: int):
        if not 70 <= percent < 100:
            raise ValueError("the similarity must lie between 70 and 99 percent")
        self.percent = percent
        # Smaller sets can only link to equal ones.
        self.least = -(-percent // (100 - percent))
        self.tops = [self.least - 1]
        while self.tops[-1] < 1 << 40:
            self.tops.append(self.tops[-1] * 5 // 4 + 1)
        self.layouts: dict[int, tuple[int, int, int]] = {}

    def layout(self, size_class: int) -> tuple[int, int, int]:
        """A class's number of blocks, how many similar sets agree on, and the shingles a block needs to count.

        Blocks that need two shingles tell sets apart better.  Where the similarity is too
        low for that, one shingle has to do.
        """
        if size_class not in self.layouts:
            differing = (100 - self.percent) * self.tops[size_class] // self.percent
            smallest = self.tops[size_class - 1] + 1
            for needed, most in ((2, 3 * differing // 2 + 4), (1, 4 * differing + 8)):
                for blocks in range(differing + 2, most, max(1, differing // 50)):
                    mean = smallest / blocks
                    poor = blocks * math.exp(-mean) * (1 + mean if needed == 2 else 1)
                    if blocks - differing > poor + 2 * math.sqrt(poor):
                        break
                else:
                    continue
                break
            self.layouts[size_class] = blocks, blocks - differing, needed
        return self.layouts[size_class]

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """The index keys of a sorted set of 64-bit shingle hashes."""
        n, out = len(shingles), [np.zeros(0, np.uint64)]
        lowest = int(np.searchsorted(self.tops, -(-self.percent * n // 100)))
        for size_class in range(max(lowest, 1), int(np.searchsorted(self.tops, n)) + 1):
            blocks, agreeing, needed = self.layout(size_class)
            for order in itertools.count():
                h = shingles if order == 0 else np.sort(mix(shingles, order))
                block = (h >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
                first = np.concatenate(([0], np.flatnonzero(block[1:] != block[:-1]) + 1))
                full = np.diff(np.append(first, n)) >= needed
                content = np.add.reduceat(mix(h, 7), first)
                place = block[first] + np.uint64((size_class << 40) + (order << 32))
                out.append(mix(content ^ mix(place, 8))[full])
                if blocks - int(full.sum()) < agreeing:
                    break
        return np.concatenate(out)


def _set_key(shingles: np.ndarray) -> int:
    """A 64-bit name for a whole set."""
    return int(mix(np.add.reduce(mix(shingles, 5), keepdims=True) ^ np.uint64(len(shingles)), 6).view(np.int64)[0])


def _sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    for data, offsets in byte_runs(texts):
        yield from shingle_sets(hash_words(data, offsets), shingle_words)


def similar_order(sets: list[np.ndarray], names: np.ndarray) -> np.ndarray:
    """An order in which similar sets follow each other: by their least shingle hashes, then by name."""
    least = np.array([np.resize(s, ORDERING_SHINGLES) for s in sets], np.uint64).reshape(-1, ORDERING_SHINGLES)
    return np.lexsort((names, *least.T[::-1]))


def linked_sets(sizes: np.ndarray, sets: list[np.ndarray], mine: np.ndarray, yours: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that hold together the groups among ``mine`` x ``yours`` (positions in ``sets``).

    The overlaps of one set with all of ``yours`` are carried over to the next set and
    corrected by the shingles in which the two differ.
    """
    universe, codes = np.unique(np.concatenate([sets[k] for k in yours]), return_inverse=True)
    # For every shingle, which of ``yours`` hold it: ``holders[begins[c]:begins[c + 1]]``.
    owner = np.repeat(np.arange(len(yours)), [len(sets[k]) for k in yours])
    holders = owner[np.argsort(codes, kind="stable")]
    begins = np.concatenate(([0], np.cumsum(np.bincount(codes, minlength=len(universe)))))

    def holding(shingles: np.ndarray) -> np.ndarray:
        """How many of ``shingles`` each of ``yours`` holds."""
        at = np.searchsorted(universe, shingles)
        at = at[(at < len(universe)) & (universe[np.minimum(at, len(universe) - 1)] == shingles)]
        spans = [holders[begins[c] : begins[c + 1]] for c in at]
        return np.bincount(np.concatenate(spans), minlength=len(yours)) if spans else np.zeros(len(yours), np.int64)

    group = np.arange(len(sets))
    links: list[tuple[int, int]] = []
    last, overlap = np.zeros(0, np.uint64), np.zeros(len(yours), np.int64)
    for k in mine:
        own = sets[k]
        overlap = overlap + holding(np.setdiff1d(own, last, assume_unique=True)) - holding(np.setdiff1d(last, own, assume_unique=True))
        last = own
        similar = yours[100 * overlap >= percent * (sizes[k] + sizes[yours] - overlap)]
        others, first = np.unique(group[similar], return_index=True)
        for g, at in zip(others, first):
            if g != group[k]:
                links.append((int(k), int(similar[at])))
                group[group == g] = group[k]
    return links


def near_copy_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Documents link when the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is at least ``percent`` hundredths; component_id is the smallest id that links
    lead to, the document itself included.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    blocks = SimilarityBlocks(percent)

    @F.arrow_udf("struct<n_shingles: long, set_key: long>")
    def measure(texts: pa.Array) -> pa.Array:
        sets = [(len(s), _set_key(s)) for s in _sets(texts, shingle_words)]
        sizes, keys = zip(*sets) if sets else ((), ())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["n_shingles", "set_key"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies met by one task are indexed once
        for batch in batches:
            names, keys = [], []
            for shingles in _sets(batch.column(0), shingle_words):
                if len(shingles) >= blocks.least and (name := _set_key(shingles)) not in seen:
                    seen.add(name)
                    keys.append(blocks.keys(shingles).view(np.int64))
                    names.append(np.full(len(keys[-1]), name, np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(names))], ["key", "set_key"])

    measured = docs.select("doc_id", measure("text").alias("m")).select("doc_id", "m.*")
    measured = materialize(measured, run_folder(spark, "shingle_sets"))
    sets = measured.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))

    # Every set of an index list is paired with the list's first set, its pivot.
    postings = docs.select("text").mapInArrow(index, "key long, set_key long")
    pivot = F.min("set_key").over(Window.partitionBy("key"))
    families = postings.select("set_key", pivot.alias("pivot")).where("set_key <> pivot").distinct()
    families = materialize(families, run_folder(spark, "families"))
    pivots = families.select("pivot").distinct().withColumn("set_key", F.col("pivot"))
    members = families.select("pivot", "set_key").unionByName(pivots)

    # The shingles of the sets that have a family, from one document each.
    involved = members.select("set_key").distinct().join(sets, "set_key")
    involved = materialize(involved, run_folder(spark, "family_sets"))
    listed = build_filter(involved, "first_id", involved.count())

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shingles in _sets(batch.column(0), shingle_words):
                if len(shingles) >= blocks.least:
                    found = pa.array([shingles.view(np.int64)], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([pa.array([_set_key(shingles)]), found], ["set_key", "shingles"])

    texts = maybe_listed(docs, F.col("doc_id"), listed).select("text")
    shingled = texts.mapInArrow(shingle, "set_key long, shingles array<long>").dropDuplicates(["set_key"])

    # Families in tiles: chunk i against chunk j >= i.
    counted = members.join(members.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / TILE_SETS).alias("chunks")), "pivot")
    chunk = F.pmod(F.xxhash64("set_key"), F.col("chunks"))
    dealt = counted.withColumn("chunk", chunk).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    dealt = dealt.select(
        "pivot", "set_key", "chunk", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j")
    )

    def link(tile: pa.Table) -> pa.Table:
        own = [np.asarray(s.values).view(np.uint64) for s in tile["shingles"].combine_chunks()] if len(tile) else []
        order = similar_order(own, tile["set_key"].to_numpy())
        own = [own[k] for k in order]
        chunk, names = tile["chunk"].to_numpy()[order], tile["set_key"].to_numpy()[order]
        sizes = np.array([len(s) for s in own], np.int64)
        mine, yours = np.flatnonzero(chunk == tile["i"][0].as_py()), np.flatnonzero(chunk == tile["j"][0].as_py())
        links = linked_sets(sizes, own, mine, yours, percent) if len(mine) and len(yours) else []
        a, b = (np.array([names[x[k]] for x in links], np.int64) for k in (0, 1))
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    links = dealt.join(shingled, "set_key").groupBy("pivot", "i", "j").applyInArrow(link, "a long, b long").distinct()

    # Links between sets become links between their first documents.
    first = involved.select("set_key", "first_id")
    edges = links.join(first.toDF("a", "x"), "a").join(first.toDF("b", "y"), "b")
    groups = connected_components(edges.select(F.col("x").alias("a"), F.col("y").alias("b")))
    named = sets.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component")
    )
    filled = measured.where("n_shingles > 0").join(named, "set_key")
    result = filled.select("doc_id", "n_shingles", F.col("component").alias("component_id"))
    empty = measured.where("n_shingles = 0")
    return result.unionByName(empty.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
