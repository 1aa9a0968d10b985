"""Text quality by a sparse ensemble of rules.

Shallow trees over a dozen text statistics are grown on labelled documents.  Every path
from a root to a node is a rule: a conjunction of conditions such as "symbols > 0.11 and
upper <= 0.4".  A logistic model with a lasso penalty weighs all rules and drops most of
them.  What is left is a readable list of rules and one Spark column expression, which
scores any number of documents in a single pass.

Defined results for odd input: a null text counts as empty, with all statistics 0, and is
scored like any other; repeated rows get equal scores; without both good and bad training
documents every score is the share of good ones (0.5 without any).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.llm.words import byte_runs, hash_words
from martlane.session import run_folder
from martlane.sources.tables import materialize

# Most labelled documents that are read for training.
TRAINING_DOCUMENTS = 30_000
TRAINING_TASKS = 8
TREES = 20
TREE_DEPTH = 3
# Strength of the lasso penalty.
PENALTY = 0.0005

# Byte classes whose share of a text's bytes is a statistic.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:?'\"()-",
    "shouts": b"!",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "spaces": b" \t\r\v\f",
    "breaks": b"\n",
}
STATISTICS = ["log_length", *CLASSES, "word_length", "distinct_words", "top_word", "repeated_bigrams"]


def _class_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for k, members in enumerate(CLASSES.values(), start=1):
        table[np.frombuffer(members, np.uint8)] = k
    return table


def text_statistics(text: Column) -> Column:
    """Struct of the statistics of a whole text.

    log_length is ln(1 + bytes); the classes are shares of all bytes; word_length is the mean
    in bytes; distinct_words, top_word and repeated_bigrams are the shares of distinct words,
    of the most frequent word and of word pairs that occurred before.
    """

    @F.arrow_udf(f"struct<{', '.join(f'{s}: double' for s in STATISTICS)}>")
    def measure(texts: pa.Array) -> pa.Array:
        table, rows = _class_table(), []
        for data, offsets in byte_runs(texts):
            classes, words = table[data], hash_words(data, offsets)
            pairs = words.hashes[:-1] * np.uint64(3) + words.hashes[1:]
            for k in range(len(offsets) - 1):
                size = int(offsets[k + 1] - offsets[k])
                a, b = int(words.starts[k]), int(words.starts[k + 1])
                shares = np.bincount(classes[offsets[k] : offsets[k + 1]], minlength=len(CLASSES) + 1)[1:] / max(size, 1)
                if b > a:
                    counts = np.unique(words.hashes[a:b], return_counts=True)[1]
                    distinct_pairs = len(np.unique(pairs[a : b - 1]))
                    length = float((words.last[a:b] - words.first[a:b] + 1).mean())
                    repeated = 1 - distinct_pairs / (b - a - 1) if b - a > 1 else 0.0
                    more = [length, len(counts) / (b - a), counts.max() / (b - a), repeated]
                else:
                    more = [0.0] * 4
                rows.append([math.log1p(size), *shares, *more])
        columns = np.array(rows, float).reshape(-1, len(STATISTICS)).T
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], STATISTICS)

    return measure(text)


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions (statistic, is it above, threshold) and its weight."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self, statistics: str) -> Column:
        """Whether the rule holds for the struct column ``statistics``."""
        holds = F.lit(True)
        for name, above, threshold in self.conditions:
            value = F.col(f"{statistics}.{name}")
            holds = holds & ((value > threshold) if above else (value <= threshold))
        return holds

    def __str__(self) -> str:
        text = " and ".join(f"{name} {'>' if above else '<='} {t:.4g}" for name, above, t in self.conditions)
        return f"{self.weight:+.3f} if {text}"


@dataclass(frozen=True)
class QualityModel:
    """Weighted rules; the score is the logistic of the intercept plus the weights of all rules that hold."""

    rules: tuple[Rule, ...]
    intercept: float

    def column(self, statistics: str) -> Column:
        """The score (0 to 1) as an expression over the struct column ``statistics``."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.column(statistics), rule.weight).otherwise(0.0)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def tree_rules(node, path: tuple = ()) -> list[tuple]:
    """The conditions on the way to every node below a fitted tree's node."""
    if node.numDescendants() == 0:
        return []
    split, found = node.split(), []
    for above, child in ((False, node.leftChild()), (True, node.rightChild())):
        own = (*path, (STATISTICS[split.featureIndex()], above, float(split.threshold())))
        found += [own, *tree_rules(child, own)]
    return found


def fit_quality(sample: DataFrame) -> QualityModel:
    """Learn from ``sample(text, label)``, label 1 marking good documents."""
    measured = sample.select(F.col("label").cast("double").alias("label"), text_statistics(F.col("text")).alias("s"))
    # The sample is bounded, and every fitting step is a job of its own: few tasks are best.
    measured = materialize(measured.coalesce(TRAINING_TASKS), run_folder(sample.sparkSession, "quality_training"))
    good, n = measured.agg(F.sum("label"), F.count(F.lit(1))).first()
    if not n or good in (0.0, float(n)):
        share = (good + 1) / (n + 2) if n else 0.5
        return QualityModel((), math.log(share / (1 - share)))

    flat = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(measured.select("label", "s.*"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, subsamplingRate=0.7, seed=7).fit(flat)
    paths = dict.fromkeys(p for tree in forest.trees for p in tree_rules(tree._call_java("rootNode")))
    rules = [Rule(p) for p in paths]
    if not rules:
        return QualityModel((), math.log(good / (n - good)))
    held = F.array(*[r.column("s").cast("double") for r in rules])
    lasso = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=60, tol=1e-5)
    weighed = lasso.fit(measured.select("label", array_to_vector(held).alias("features")))
    weights = weighed.coefficients.toArray()
    kept = tuple(Rule(r.conditions, float(w)) for r, w in zip(rules, weights) if w)
    return QualityModel(kept, float(weighed.intercept))


def quality(model: QualityModel, docs: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``; a column of that name is replaced."""
    own = "_quality_statistics"
    return docs.withColumn(own, text_statistics(F.col(text))).withColumn(score, model.column(own)).drop(own)
