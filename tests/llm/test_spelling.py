"""Spelling groups against comparisons of all words with all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from martlane.llm import spelling
from martlane.llm.spelling import count_words, group_spellings, near_pairs, near_words


def one_edit(a, b):
    """Whether two words differ by exactly one edit."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


@pytest.fixture
def vocabulary():
    """Words of few letters, so that many are near each other."""
    rng = random.Random(2)
    return sorted({"".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(900)})


def test_composition_finds_every_pair_once(vocabulary):
    found = [frozenset(p) for p in near_pairs(vocabulary)]
    want = {frozenset((a, b)) for k, a in enumerate(vocabulary) for b in vocabulary[:k] if one_edit(a, b)}
    assert len(found) == len(set(found)) and set(found) == want


def test_partitions_lose_and_repeat_nothing(spark, vocabulary):
    found = sorted(map(tuple, near_words(spark.createDataFrame([(w,) for w in vocabulary], "word string").repartition(4)).collect()))
    assert found == sorted((a, b) for a in vocabulary for b in vocabulary if one_edit(a, b))


def test_very_long_words():
    long = "ab" * 100_000

    assert {frozenset(p) for p in near_pairs(sorted([long, long + "a", "c" + long]))} == {frozenset((long, long + "a")), frozenset((long, "c" + long))}


def test_counts_all_words(documents, odd_rows, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 3)
    rows = odd_rows + [(50, "Été ÉTÉ naïve x÷y"), (51, "été")]
    want = Counter(w for _, t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    assert {r.word: r.n for r in count_words(documents(rows)).collect()} == want


def test_groups_equal_brute_force(documents):
    rng = random.Random(7)
    words = {"".join(rng.choices("abc", k=rng.randint(6, 8))): rng.choice([1, 5, 6, 30, 160, 900]) for _ in range(150)}
    words |= {"abcabcabc": 5, "abcabcabx": 25, "abcabcaxx": 125, "abcabcxxx": 625, "abcabyxxx": 3125, "short": 90}
    bag = [w for w, n in words.items() for _ in range(n)]
    rng.shuffle(bag)
    got = group_spellings(documents([(k, " ".join(bag[k::200])) for k in range(200)])).collect()

    known = {w: n for w, n in words.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-known[v], v), default=None)
        form[w] = best if best and known[best] >= 5 * known[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = [(w, form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()]
    assert sorted(map(tuple, got)) == sorted(want)
    assert root("abcabcabc") == "abcabyxxx"


def test_empty_table(documents):
    assert group_spellings(documents([])).count() == group_spellings(documents([(1, None)])).count() == 0
