"""Hard negatives against a search that looks at every row for every window."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from martlane.llm import hard_negatives
from martlane.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


def plain_search(rows, is_anchor):
    usable = []
    for i, v, label, _ in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable.append((i, label, [math.floor(256 * x) for x in v]))
    out = []
    for i, label, v in usable:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, k) for j, k, w in usable if j != i)
        for s, j, _ in [x for x in scored if x[2] == label][:5]:
            near = [(n, m) for n, m, k in scored if k != label and 50 * -s <= 100 * -n <= 95 * -s]
            out += [(i, j, r, m, -s, -n) for r, (n, m) in enumerate(near[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, tile", [(1 << 16, 2048), (3, 7)])
def test_equals_a_plain_search(spark, monkeypatch, block, tile):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ROW_TILE", tile)
    monkeypatch.setattr(hard_negatives, "ANCHOR_TILE", tile)
    rng = random.Random(block)
    # Coarse components make many ties; one label holds a third of all rows.
    rows = [(k, [rng.choice([-0.5, 0.0, 0.25, 0.5]) + 0.001 for _ in range(6)], rng.choice([0, 0, 1, 2, 3]), 0.0) for k in range(400)]
    rows += [(1000, None, 1, 0.0), (1010, [0.5] * 6, None, 0.0), (1020, [], 1, 0.0), (1030, [0.5, 0.5], 1, 0.0), (None, [0.5] * 6, 1, 0.0)]
    rows += [(1040, [0.5, None] * 3, 1, 0.0), (1050, [math.inf] * 6, 1, 0.0), (1060, [math.nan] * 6, 2, 0.0), (1070, [-0.5] * 6, 9, 0.0)]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_search(rows, lambda i: i % 10 == 0)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0], 0, 0.0)] * 2 + [(1, [1.0, 0.0], 0, 0.0)] + [(2, [0.9, 0.0], 1, 0.0)] * 2
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r.positive_id, r["rank"], r.negative_id) for r in sorted(got)] == [(1, 1, 2), (1, 2, 2)]
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 5).count() == 0
