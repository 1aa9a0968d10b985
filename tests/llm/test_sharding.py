"""Shards against an exhaustive search for the smallest capacity."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martlane.llm import sharding
from martlane.llm.sharding import ROW_BYTES, balanced_runs, shard_documents


def smallest(sizes, shards):
    """Least capacity for contiguous shards, by trying all: a plain greedy fill for every capacity."""
    for capacity in range(max(sizes), sum(sizes) + 1):
        used, room = 1, capacity
        for s in sizes:
            if s > room:
                used, room = used + 1, capacity
            room -= s
        if used <= shards:
            return capacity


@pytest.mark.parametrize("pieces", [8, 64, 1 << 15])
@pytest.mark.parametrize("shards", [1, 3, 7])
def test_capacity_is_the_smallest(spark, monkeypatch, pieces, shards):
    monkeypatch.setattr(sharding, "PIECES", pieces)
    rng = random.Random(pieces + shards)
    groups = {rng.getrandbits(63): rng.randint(1, 40) for _ in range(300)}
    rows = spark.createDataFrame([(k, s) for k, s in groups.items()], "key long, size long")
    runs = balanced_runs(rows, shards)
    totals = defaultdict(int)
    for key, size in groups.items():
        totals[[owner for begin, owner in runs if begin <= key][-1]] += size
    assert max(totals.values()) == smallest([groups[k] for k in sorted(groups)], shards)
    assert set(totals) == set(range(shards))


def test_search_reads_few_ranges(spark, monkeypatch):
    """Single groups lie between the larger pieces; they must not tear the ranges apart that are read again."""
    asked, read = [], sharding._read_pieces
    monkeypatch.setattr(sharding, "_read_pieces", lambda rows, ranges, n: asked.append(len(ranges)) or read(rows, ranges, n))
    rng = random.Random(5)
    rows = spark.createDataFrame([(rng.getrandbits(63), rng.randint(16, 900)) for _ in range(60_000)], "key long, size long")
    balanced_runs(rows, 40)
    assert len(asked) > 1 and max(asked) <= 41


def test_every_row_has_one_place(documents, odd_rows, prose):
    rows = odd_rows + [(100 + k, prose(k % 150, 20 + k % 90)) for k in range(400)] + [(900 + k, "copied text " * 9) for k in range(700)]
    got = shard_documents(documents(rows), 10).collect()
    size = {i: len((t or "").encode()) + ROW_BYTES for i, t in rows if i is not None and i >= 100}
    assert len(got) == len(rows) and all(r["size"] == size[r.doc_id] for r in got if r.doc_id in size)
    assert sorted(r.text_crc32 for r in got) == sorted(zlib.crc32((t or "").encode()) for _, t in rows)
    slots, of_text, total = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        of_text[r.text_crc32].add(r.shard)
        total[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())
    # The text with 700 copies exceeds a mean share: it has a shard of its own, and the others are nearly equal.
    copies = total.pop(next(r.shard for r in got if r.doc_id == 900))
    assert copies == 700 * size[900]
    assert len(total) == 9 and max(total.values()) - min(total.values()) <= 2 * max(s for i, s in size.items() if i < 900) + 15000


def test_few_or_no_groups(documents):
    assert shard_documents(documents([]), 4).count() == 0
    got = shard_documents(documents([(1, None), (2, ""), (None, "a")]), 4).collect()
    assert {r.doc_id: r["size"] for r in got} == {1: 16, 2: 16, None: 17}
    assert len({r.shard for r in got}) == 2


def test_checksum_is_unsigned(documents):
    found = shard_documents(documents([(k, str(k)) for k in range(50)]), 3).agg(F.min("text_crc32"), F.max("text_crc32")).first()
    assert found[0] >= 0 and found[1] > 2**31
