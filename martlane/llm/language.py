"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter trigram is the product of its
letters' vectors, each rotated by its place, which makes "the" and "het" unlike.  The sum
of a text's trigram vectors is its profile, and the sum of the profiles of a language's
texts is that language's prototype.  A text gets the language whose prototype has the
highest cosine with its profile.

Profiles have a fixed length however long the text and however large the alphabet, and
prototypes are sums, so they add up over partitions like counts.

Defined results for odd input: a text that is null or has no letter is ``und`` with score
0; so is every text if no language was learned; ties go to the first language in
alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Length of all vectors.
DIMENSIONS = 1024
# Most documents with a known language that are read for training.
TRAINING_DOCUMENTS = 20_000
UNKNOWN = "und"
# Texts are profiled in runs of about this many characters and this many texts.
RUN_CHARACTERS, RUN_TEXTS = 1 << 20, 256


@lru_cache(maxsize=1 << 14)
def letter_vector(letter: int) -> np.ndarray:
    """The random vector of a code point, the same in every process; 0 stands for a gap between words."""
    return np.random.default_rng([letter, 97]).integers(0, 2, DIMENSIONS, np.int8) * np.int8(2) - np.int8(1)


def _letter_codes(text: str) -> np.ndarray:
    """Code points of the lower-cased text, everything but letters being one gap (0)."""
    words = text.translate({ord(c): " " for c in set(text) if not c.isalpha()}).lower().split()
    if not words:
        return np.zeros(0, np.uint32)
    return np.frombuffer(" ".join(["", *words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)


def profiles(texts: list[str]) -> np.ndarray:
    """One profile per text, as rows; a text without letters has zeros."""
    codes = [_letter_codes(t) for t in texts]
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    if not any(map(len, codes)):
        return out
    letters, flat = np.unique(np.concatenate(codes), return_inverse=True)
    base = len(letters)
    trigram = (flat[:-2] * base + flat[1:-1]) * base + flat[2:]
    owner = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
    inside = owner[:-2] == owner[2:]
    trigram, owner = trigram[inside], owner[:-2][inside]
    if base**3 <= 1 << 22:  # a table is quicker than sorting
        seen = np.flatnonzero(np.bincount(trigram, minlength=base**3))
        place = np.zeros(base**3, np.int64)
        place[seen] = np.arange(len(seen))
        column = place[trigram]
    else:
        seen, column = np.unique(trigram, return_inverse=True)
    vectors = np.stack([letter_vector(0 if c == 32 else int(c)) for c in letters])
    rotated = [np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors]
    for first in range(0, len(seen), 4096):
        part = seen[first : first + 4096]
        bound = rotated[0][part // base**2] * rotated[1][part // base % base] * rotated[2][part % base]
        chosen = (column >= first) & (column < first + 4096)
        cells = owner[chosen] * len(part) + column[chosen] - first
        counts = np.bincount(cells, minlength=len(texts) * len(part)).reshape(len(texts), -1)
        out += counts.astype(np.float32) @ bound.astype(np.float32)
    return out


def _runs(texts: pa.Array) -> Iterator[list[str]]:
    run, length = [], 0
    for text in texts:
        run.append(text.as_py() or "")
        length += len(run[-1])
        if length >= RUN_CHARACTERS or len(run) >= RUN_TEXTS:
            yield run
            run, length = [], 0
    if run:
        yield run


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order and their prototypes, scaled to length 1, as rows."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_languages(sample: DataFrame) -> LanguageModel:
    """Add up the prototypes of ``sample(text, label)``, whose label is the language."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            labels, row = batch.column(1).to_pylist(), 0
            for run in _runs(batch.column(0)):
                found = profiles(run)
                # Every text weighs the same, however long.
                found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
                for k, profile in enumerate(found):
                    sums[labels[row + k]] = sums.get(labels[row + k], 0) + profile.astype(np.float64)
                row += len(run)
        if sums:
            values = pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), values], ["lang", "profile"])

    parts = sample.select("text", "label").mapInArrow(bundle, "lang string, profile array<double>")
    sums = parts.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    rows = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("v")).orderBy("lang").collect()
    matrix = np.array([[x.value for x in r.v] for r in rows]).reshape(len(rows), DIMENSIONS)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True) if len(rows) else 1.0
    return LanguageModel(tuple(r.lang for r in rows), (matrix / np.maximum(norms, 1e-9)).astype(np.float32))


def language(spark, model: LanguageModel, text: Column) -> Column:
    """Struct of a whole text's language ``lang_pred`` and the cosine ``score`` (0 to 1) with its prototype."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        known, names, scores = shared.value, [], []
        for run in _runs(texts):
            found = profiles(run)
            norms = np.linalg.norm(found, axis=1)
            if not known.languages:
                norms[:] = 0
            cosines = found @ known.prototypes.T / np.maximum(norms, 1e-9)[:, None] if known.languages else np.zeros((len(run), 1))
            best = cosines.argmax(axis=1)
            names += [known.languages[b] if n > 0 else UNKNOWN for b, n in zip(best, norms)]
            scores += np.clip(np.where(norms > 0, cosines.max(axis=1), 0.0), 0.0, 1.0).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict(text)
