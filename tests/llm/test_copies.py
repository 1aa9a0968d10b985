"""Exact and near copies against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from martlane.llm.exact_copies import drop_copies, mark_copies
from martlane.llm.near_copies import near_copy_groups, similar_order


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_marks_and_drops_exact_copies(documents, odd_rows, prose):
    rows = odd_rows + [(100 + k, prose(k % 40, 30)) for k in range(300)]
    groups = defaultdict(list)
    for i, t in rows:
        groups[lowered(t)].append(i)
    best = {t: max((i for i in own if i is not None), default=None) for t, own in groups.items()}
    got = mark_copies(documents(rows)).collect()
    want = sorted((i is None, i or 0, best[lowered(t)], len(groups[lowered(t)]), i == best[lowered(t)]) for i, t in rows)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in got) == want

    docs = documents(rows)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, lowered(r.text)) for r in kept.collect()) == sorted((i, t) for t, i in best.items())


def test_empty_tables(documents):
    none = documents([])
    assert mark_copies(none).count() == drop_copies(none).count() == near_copy_groups(none).count() == 0


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_near_copy_groups_equal_brute_force(documents, odd_rows, prose, size, percent):
    rng, rows = random.Random(size), [(i, t) for i, t in odd_rows if i is not None]
    shared = prose(999, 60)
    for base in range(12):
        words = prose(base, rng.choice([5, 9, 25, 120, 400])).split()
        for _ in range(12):
            copy = [w if rng.random() > 0.02 * (base % 4) else "new" + str(rng.random()) for w in words]
            text = " ".join(copy[: len(copy) - rng.randint(0, len(copy) // 8)])
            rows.append((100 + len(rows), text + (" " + shared if base % 3 == 0 else "")))

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()

    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root(i) != root(j):
                group[max(root(i), root(j))] = min(root(i), root(j))
    got = near_copy_groups(documents(rows), size, percent).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(s), root(i)) for i, s in sets)


def test_similar_sets_follow_each_other():
    rng = np.random.default_rng(3)
    bases = [rng.integers(0, 2**63, 400).astype(np.uint64) for _ in range(5)]
    sets = [np.sort(bases[k % 5][rng.random(400) > 0.01]) for k in range(100)]
    order = similar_order(sets, rng.permutation(100))

    def differing(places):
        return sum(len(np.setxor1d(sets[a], sets[b])) for a, b in zip(places, places[1:]))

    assert differing(order) < differing(range(100)) / 10
