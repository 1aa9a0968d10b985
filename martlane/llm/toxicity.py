"""Toxic passages by maximum-scoring segment search.

Training counts the toxic and the clean documents that hold a word.  The word's log-odds of standing in a toxic
document has a Dirichlet prior centred on the log-odds of its first letters, so that an
unseen inflection of a toxic word scores like its relatives, and a rare ordinary word stays
near zero.  Words without a clear toxic tendency cost a little.

Scoring runs once over a document's words and finds every passage whose total can't be
raised by growing or shrinking it.  How high such totals get by chance in clean text follows
an extreme-value law, whose two constants are fitted on the clean training documents; it
turns a passage's total into the number of equally high passages expected by chance.  The
document's score sums the evidence of its significant passages and is calibrated to a
probability.

Defined results for odd input: a null text counts as empty; a text without words has no
passage and gets the lowest score; without both toxic and clean training documents every
score is 0; repeated rows get equal scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.llm.words import NOT_LETTERS, byte_runs, hash_words, mix
from martlane.session import run_folder
from martlane.sources.tables import materialize

# Most labelled documents that are read for training.
TRAINING_DOCUMENTS = 30_000
# Lengths in bytes of the word beginnings that back a word up.
PREFIXES = (4, 5, 6)
# Weight of the prior, in documents.
PRIOR_DOCUMENTS = 16.0
# Log-odds under which a word counts as ordinary, and what an ordinary word costs.
LEAST_LOG_ODDS = 2.0
ORDINARY_COST = 0.25
# A passage is significant if fewer than this many are expected by chance.
MAX_EXPECTED = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of toxic words and beginnings (hashes ascending), and the calibration constants."""

    terms: np.ndarray
    scores: np.ndarray
    decay: float = 1.0
    log_rate: float = 0.0
    slope: float = 0.0
    intercept: float = -30.0


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring runs (begin, end, total) of a number sequence, in linear time.

    A run is maximal if no run inside it or around it has a higher total; the runs returned
    are disjoint and cover every positive number.
    """
    # Begin, end, sum before, sum at end, and the place of the nearest earlier run with a lower sum before.
    found: list[tuple[int, int, float, float, int]] = []
    before = 0.0
    for k, score in enumerate(scores):
        after = before + score
        if score > 0:
            begin, end, low, high, j = k, k + 1, before, after, len(found) - 1
            while True:
                while j >= 0 and found[j][2] >= low:
                    j = found[j][4]
                if j < 0 or found[j][3] >= high:
                    break
                begin, _, low, _, earlier = found[j]
                del found[j:]
                j = earlier
            found.append((begin, end, low, high, j))
        before = after
    return [(begin, end, high - low) for begin, end, low, high, _ in found]


def word_scores(model: ToxicityModel, hashes: np.ndarray) -> np.ndarray:
    """Each word's log-odds: that of the whole word if known, else of its longest known beginning."""
    out = np.full(len(hashes), -ORDINARY_COST)
    if len(model.terms):
        for column in range(hashes.shape[1]):
            own = hashes[:, column]
            at = np.minimum(np.searchsorted(model.terms, own), len(model.terms) - 1)
            known = model.terms[at] == own
            out[known] = model.scores[at[known]]
    return np.where(out >= LEAST_LOG_ODDS, out, -ORDINARY_COST)


def passages(model: ToxicityModel, texts: pa.Array) -> Iterator[tuple[int, list[tuple[str, float]]]]:
    """For every text: its number of words and its maximal passages (text, total)."""
    for data, offsets in byte_runs(texts):
        words = hash_words(data, offsets, NOT_LETTERS, PREFIXES)
        scores = word_scores(model, words.hashes.reshape(len(words.first), -1)) if len(words.first) else np.zeros(0)
        toxic = np.flatnonzero(scores > 0)
        begins = np.searchsorted(toxic, words.starts)
        for k in range(len(offsets) - 1):
            own = toxic[begins[k] : begins[k + 1]]
            found = []
            if len(own):
                # Ordinary words between two toxic ones act as one number.
                steps = np.zeros(2 * len(own) - 1)
                steps[::2] = scores[own]
                steps[1::2] = -ORDINARY_COST * (np.diff(own) - 1)
                for begin, end, total in maximal_segments(steps.tolist()):
                    first, last = words.first[own[begin // 2]], words.last[own[(end - 1) // 2]]
                    found.append((data[first : last + 1].tobytes().decode("utf-8", "replace"), total))
            yield int(words.starts[k + 1] - words.starts[k]), found


def _evidence(model: ToxicityModel, n_words: int, totals: list[float]) -> float:
    """Sum of the significant passages' negative log of the number expected by chance."""
    logs = [model.decay * t - model.log_rate - np.log(max(n_words, 1)) for t in totals]
    return float(sum(x for x in logs if x > -np.log(MAX_EXPECTED)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through labels ``y``, with a slight pull to zero."""
    features, w = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        hessian = (features * (p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (y - p) - 1e-2 * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn from ``sample(text, label)``, label 1 marking toxic documents.

    The sample is bounded by whoever draws it (``labelled_sample``), and with it the word
    table and the two numbers per document that reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            row = 0
            for data, offsets in byte_runs(batch.column(0)):
                words = hash_words(data, offsets, NOT_LETTERS, PREFIXES)
                doc = np.repeat(np.arange(row, row + len(offsets) - 1), np.diff(words.starts))
                row += len(offsets) - 1
                for level in range(words.hashes.shape[-1] if len(doc) else 0):
                    # A word counts once per document, with the beginning that backs it up.
                    once = np.unique(mix(words.hashes[:, level] ^ mix(doc)), return_index=True)[1]
                    terms, first, codes = np.unique(words.hashes[once, level], return_index=True, return_inverse=True)
                    toxic = np.bincount(codes, weights=label[doc[once]]).astype(np.int64)
                    parent = words.hashes[once[first], level - 1] if level else np.zeros(len(terms), np.uint64)
                    columns = [terms.view(np.int64), parent.view(np.int64), toxic, np.bincount(codes) - toxic]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(terms), level)), *map(pa.array, columns)], ["level", "term", "parent", "toxic", "clean"]
                    )

    schema = "level long, term long, parent long, toxic long, clean long"
    counted = sample.select("text", "label").mapInArrow(count, schema).groupBy("level", "term")
    counts = counted.agg(F.min("parent").alias("parent"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # A word of one document tells no more than its beginning.
    counts = materialize(counts.where("toxic + clean > 1"), run_folder(sample.sparkSession, "word_counts"))
    toxic, clean = counts.where("level = 0").agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    base = toxic / (toxic + clean)

    # From short beginnings to whole words, each level's shares being the next one's prior.
    share = (F.col("toxic") + PRIOR_DOCUMENTS * F.col("prior")) / (F.col("toxic") + F.col("clean") + PRIOR_DOCUMENTS)
    odds = F.log(F.col("share") / (1 - F.col("share"))) - math.log(base / (1 - base))
    level = counts.where("level = 0").withColumns({"prior": F.lit(base), "above": F.lit(0.0)})
    levels = []
    for k in range(len(PREFIXES) + 1):
        if k:
            above = levels[-1].select(F.col("term").alias("parent"), F.col("share").alias("prior"), F.col("score").alias("above"))
            level = counts.where(F.col("level") == k).join(above, "parent")
        levels.append(level.withColumn("share", share).withColumn("score", odds).select("term", "share", "score", "above"))
    # Ordinary words are left out, unless their beginning is toxic.
    clear = reduce(DataFrame.unionByName, levels).where(F.greatest("score", "above") >= LEAST_LOG_ODDS)
    table = clear.groupBy("term").agg(F.max_by("score", F.abs("score")).alias("score")).toPandas()
    terms, scores = table.term.to_numpy(np.int64).view(np.uint64), table.score.to_numpy(float)
    order = np.argsort(terms)
    model = ToxicityModel(terms[order], scores[order])
    return _calibrate(sample, model)


def _calibrate(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    shared = sample.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<n: long, totals: array<double>>")
    def totals(texts: pa.Array) -> pa.Array:
        found = [(n, [t for _, t in own]) for n, own in passages(shared.value, texts)]
        n, own = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(own, pa.list_(pa.float64()))], ["n", "totals"])

    rows = sample.select("label", totals("text").alias("t")).select("label", "t.*").toPandas()
    label, n = rows.label.to_numpy(float), np.maximum(rows.n.to_numpy(float), 1)
    best = np.array([max(t, default=0.0) for t in rows.totals])
    # Clean documents' best totals: mean and spread give the extreme-value law's constants.
    # A few mislabelled documents or endlessly repeated words would swamp the spread.
    clean = np.minimum(best[label == 0], np.quantile(best[label == 0], 0.99))
    decay = float(np.clip(np.pi / np.sqrt(6) / max(clean.std(), 1e-3), 0.2, 2.0))
    log_rate = float(np.mean(decay * clean - np.log(n[label == 0])) - 0.5772)
    fitted = ToxicityModel(model.terms, model.scores, decay, log_rate)
    x = np.log1p([_evidence(fitted, a, t) for a, t in zip(n, rows.totals)])
    slope, intercept = _logistic(x, label)
    return ToxicityModel(model.terms, model.scores, decay, log_rate, slope, intercept)


def toxicity(spark, model: ToxicityModel, text: Column) -> Column:
    """Struct of a text's ``score`` (0 to 1) and its significant ``passages`` (text, score, expected by chance)."""
    shared = spark.sparkContext.broadcast(model)
    kind = "struct<score: double, passages: array<struct<text: string, score: double, expected: double>>>"

    @F.arrow_udf(kind)
    def judge(texts: pa.Array) -> pa.Array:
        known, out = shared.value, []
        for n, found in passages(known, texts):
            x = np.log1p(_evidence(known, n, [t for _, t in found]))
            expected = [float(n * np.exp(known.log_rate - known.decay * t)) for _, t in found]
            significant = [
                {"text": s, "score": t, "expected": e} for (s, t), e in zip(found, expected) if e < MAX_EXPECTED
            ]
            score = 1 / (1 + np.exp(-(known.slope * x + known.intercept)))
            out.append({"score": float(score), "passages": significant})
        passage = pa.struct([("text", pa.string()), ("score", pa.float64()), ("expected", pa.float64())])
        return pa.array(out, pa.struct([("score", pa.float64()), ("passages", pa.list_(passage))]))

    return judge(text)
