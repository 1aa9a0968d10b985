"""Rows that the tests of the text jobs share: ordinary and odd ones, all made up for the tests."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = [None, "", " \n\t", "!!!", "one", "One", "a b c", "é ß 漢字 🙂", "x" * 5000, "Σ İ ŉ", "<|endoftext|> end", "word " * 3000]


@pytest.fixture(scope="session")
def prose():
    """A function from a seed and a length to invented prose."""

    def write(seed: int, words: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 8))) for _ in range(words))

    return write


@pytest.fixture(scope="session")
def documents(spark, prose):
    """A function that makes a document table of (id, text) rows with other columns, one of a clashing name."""

    def make(rows):
        schema = "doc_id long, text string, lang string, score double, row string"
        return spark.createDataFrame([(i, t, "en", 1.0, "r") for i, t in rows], schema).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    return [(k, t) for k, t in enumerate(ODD_TEXTS)] + [(1, ""), (None, "one"), (4, "one")]
