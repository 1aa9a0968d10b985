"""URL lists, fingerprints and the text classifiers on small made-up rows."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martlane.llm.language import fit_languages, language
from martlane.llm.order_minhash import fingerprint, likeness, with_next
from martlane.llm.quality import fit_quality, quality
from martlane.llm.toxicity import fit_toxicity, maximal_segments, toxicity
from martlane.llm.url_filter import judge_urls


def test_urls_equal_a_plain_reading_of_the_list(spark):
    entries = [("org", "/", "allow"), ("b.org", "/en/1", "block"), ("com", "", "block"), ("a.com", "/x", "allow"), ("a.com", "/x", "block")]
    urls = [f"{s}{h}{p}" for s, h, p in itertools.product(("http://", "x", ""), ("B.org", "a.b.org", "cb.org", "a.com", "com", "", "org:80"), ("", "/", "/en/12?q", "/x#y", "?/x"))]
    pages = spark.createDataFrame([(k, u, "old") for k, u in enumerate([*urls, *urls[:9], None])], "page_id long, url string, host string")
    for r in judge_urls(pages, spark.createDataFrame(entries, "host string, path string, verdict string")).collect():
        found = re.search("://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h + p), v == "block", h + p, v) for h, p, v in entries if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fits)[2:] if fits else (None, "allow")))
    assert {r.verdict for r in judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string")).collect()} == {"allow"}


def test_long_url_lists_and_clashing_columns(spark):
    """Two thousand path lengths make one expression, and the pages' own columns survive."""
    entries = [("a.org", "/" + "x" * k, "block") for k in range(0, 4000, 2)]
    pages = [("http://a.org/" + "x" * k, k, "mine", "own") for k in (0, 3, 3998, 5000)] + [("no host", -1, "mine", "own")] * 50
    pages = spark.createDataFrame(pages, "url string, page_id long, entry string, form string")
    found = judge_urls(pages, spark.createDataFrame(entries, "host string, path string, verdict string")).collect()
    assert len(found) == 54 and {(r.entry, r.form) for r in found} == {("mine", "own")}
    assert {r.page_id: r.rule and len(r.rule) - 6 for r in found} == {0: 0, 3: 2, 3998: 3998, 5000: 3998, -1: None}


def test_fingerprints_follow_order(spark, prose):
    text = prose(1, 400)
    words = text.split()
    rng = random.Random(5)
    near = " ".join(w if rng.random() > 0.05 else "other" for w in words)
    moved = " ".join(w for k in rng.sample(range(100), 100) for w in words[4 * k : 4 * k + 4])
    rows = spark.createDataFrame([(text, text), (text, near), (text, moved), (text, prose(2, 400)), ("", None), ("ab", "ab")], "a string, b string")
    same, edited, shuffled, other, empty, short = [r[0] for r in rows.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    assert same == empty == short == 1.0
    assert 1 > edited > shuffled > other


def test_fingerprints_cover_long_texts_with_repeated_passages(spark, prose):
    repeated = [(prose(k + 200, 3) + " ") * 600 for k in range(12)]
    pairs = [(r + prose(k, 1600), r + prose(k + 100, 1600)) for k, r in enumerate(repeated)]
    rows = spark.createDataFrame(pairs, "a string, b string")
    found = [r[0] for r in rows.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    shares = []
    for pair in pairs:
        a, b = (Counter(t[k : k + 6] for k in range(len(t) - 5)) for t in pair)
        shares.append(2 * (a & b).total() / (a.total() + b.total()))
    assert all(abs(x - share) < 0.2 for x, share in zip(found, shares))
    # Each estimate scatters; their mean must not.
    assert abs(sum(found) - sum(shares)) / len(pairs) < 0.06


def test_next_row_in_descending_order(spark):
    ids = random.Random(6).sample(range(10_000), 300)
    found = with_next(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string").repartition(5), ["text"])
    order = sorted(ids, reverse=True)
    assert {r.doc_id: int(r.next_text) for r in found.collect()} == dict(zip(order, order[1:] + order[:1]))
    assert with_next(found.limit(0).select("doc_id", "text"), ["text"]).count() == 0


def test_next_row_of_large_and_missing_ids(spark):
    rng = random.Random(8)
    ids = sorted({rng.randint(2**53, 2**63 - 1) for _ in range(200)} | {2**63 - 1 - k for k in range(50)} | {-5, 0}, reverse=True)
    rows = [(i, str(i)) for i in ids] + [(None, f"none {k}") for k in range(100)]
    rng.shuffle(rows)
    found = {r.text: r.next_text for r in with_next(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), ["text"]).collect()}
    assert [found[str(i)] for i in ids[:-1]] == [str(i) for i in ids[1:]]
    # Following the circle from the largest id meets every row once, those without an id last.
    circle = [str(ids[0])]
    while (after := found[circle[-1]]) != circle[0]:
        circle.append(after)
    assert len(circle) == len(rows) and all(t.startswith("none") for t in circle[len(ids) :])


def test_segments_equal_their_definition():
    rng = random.Random(7)
    for _ in range(300):
        scores = [rng.randint(-5, 5) for _ in range(rng.randint(0, 9))]

        def split(a, b):
            """The run with the highest total, shortest first, then the same on both of its sides."""
            runs = [(sum(scores[i:j]), i - j, -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            if not runs or max(runs)[0] <= 0:
                return []
            total, _, _, i, j = max(runs)
            return [*split(a, i), (i, j, total), *split(j, b)]

        assert sorted(t for _, _, t in maximal_segments(scores)) == sorted(t for _, _, t in split(0, len(scores)))


def test_segments_take_linear_time():
    compared = []

    class Counted(float):
        def __radd__(self, other):
            return Counted(float(other) + float(self))

        def __ge__(self, other):
            compared.append(1)
            return float(self) >= float(other)

    scores = [Counted(x) for x in [1, -2] * 1000]
    assert len(maximal_segments(scores)) == 1000
    assert len(compared) < 5 * len(scores)


def test_toxic_passages(spark, documents, odd_rows, prose):
    # The insults are invented words.
    rows = [(prose(k, 80) + (" grobble snarfed you zark " if k % 4 == 0 else " ") + prose(k + 999, 40), int(k % 4 == 0)) for k in range(400)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    docs = documents([*odd_rows, (500, prose(7000, 90) + " You snarfer, zark! " + prose(7001, 90)), (501, prose(7002, 90))])
    found = {r.doc_id: r.t for r in docs.select("doc_id", toxicity(spark, model, F.col("text")).alias("t")).collect()}
    assert found[500].score >= 0.5 and "snarfer, zark" in found[500].passages[0].text
    assert all(t.score < 0.5 for i, t in found.items() if i != 500)
    untrained = fit_toxicity(spark.createDataFrame([], "text string, label int"))
    assert docs.select(toxicity(spark, untrained, F.col("text"))["score"].alias("s")).where("s > 0.001").count() == 0


def test_quality_rules(spark, documents, odd_rows, prose):
    rows = [(prose(k, 60) if k % 3 else prose(k, 60).upper().replace(" ", "$$$ "), int(k % 3 > 0)) for k in range(300)]
    model = fit_quality(spark.createDataFrame(rows, "text string, label int"))
    assert 0 < len(model.rules) < 100
    docs = documents([*odd_rows, (500, prose(8000, 70)), (501, prose(8001, 70).upper().replace(" ", "$$$ "))])
    scored = quality(model, docs)
    assert scored.columns == docs.columns and scored.where("score BETWEEN 0 AND 1").count() == docs.count()
    scores = {r.doc_id: r.score for r in scored.collect()}
    assert scores[500] >= 0.5 > scores[501]
    assert quality(fit_quality(spark.createDataFrame([], "text string, label int")), docs).where("score = 0.5").count() == docs.count()


@pytest.mark.parametrize("known", [True, False])
def test_languages(spark, documents, odd_rows, known):
    made = {"aa": "kolo mani teru sapi", "bb": "xhuq wroft glinst drempf"}
    rng = random.Random(8)
    rows = [(" ".join(rng.choices(words.split(), k=20)), lang) for lang, words in made.items() for _ in range(20)]
    model = fit_languages(spark.createDataFrame(rows if known else [], "text string, label string"))
    docs = documents([*odd_rows, (500, "Mani kolo, sapi!"), (501, "glinst drempf xhuq")])
    found = {r.doc_id: r.p for r in docs.select("doc_id", language(spark, model, F.col("text")).alias("p")).collect()}
    assert (found[500].lang_pred, found[501].lang_pred) == (("aa", "bb") if known else ("und", "und"))
    assert [found[k].lang_pred for k in range(4)] == ["und"] * 4 and all(0 <= p.score <= 1 for p in found.values())
