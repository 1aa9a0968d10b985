"""Groups of spelling variants: rare words led back to frequent ones that are one edit away.

The vocabulary is an acceptor, a finite-state machine that reads exactly the known words.
Composed with a transducer that makes one edit, and with the acceptor again, it reads all
pairs of words that differ by one inserted, deleted or replaced character.  Walking through the
composed machine finds these pairs without comparing words.

The machine is never built as a whole.  One edit leaves the first or the second half of a
word as it was, so both words of a pair reach the same state by that half, read forwards or
backwards.  All words that begin with the same half form a partition: an acceptor of
what may follow, with the shared state as its initial state.  It is minimised, so equal
endings are walked through once.

Defined results for odd input: a null text has no words; a word with several near words of
the same count belongs to the first in code-point order; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.session import run_folder
from martlane.sources.tables import materialize

# Letters of Latin-1, with the two signs that lie between them.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 1 << 18


class Acceptor:
    """A minimised acceptor of some words: states with equal endings are one state."""

    def __init__(self, words: list[str]):
        """``words`` are sorted and distinct."""
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}
        # States of the last word, whose arcs may still grow: (final, arcs).
        open_states: list[list] = [[False, {}]]
        last = ""
        for word in words:
            shared = 0
            while shared < min(len(last), len(word)) and last[shared] == word[shared]:
                shared += 1
            self._close(open_states, last, shared)
            open_states += [[False, {}] for _ in word[shared:]]
            open_states[-1][0] = True
            last = word
        self._close(open_states, last, 0)
        self.initial = self._state(*open_states[0])

    def _close(self, open_states: list[list], word: str, depth: int) -> None:
        while len(open_states) > depth + 1:
            state = self._state(*open_states.pop())
            open_states[-1][1][word[len(open_states) - 1]] = state

    def _state(self, final: bool, arcs: dict[str, int]) -> int:
        key = (final, *arcs.items())
        if key not in self._known:
            self._known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
        return self._known[key]

    def common(self, one: int, two: int, but: str = "") -> list[str]:
        """Endings that both states accept and that do not begin with the letter ``but``."""
        found, open_pairs = [], [(one, two, 0, "")]
        path: list[str] = []
        while open_pairs:
            a, b, depth, letter = open_pairs.pop()
            path[max(depth - 1, 0) :] = letter
            if self.final[a] and self.final[b]:
                found.append("".join(path))
            few, many = sorted((self.arcs[a], self.arcs[b]), key=len)
            open_pairs += [(few[c], many[c], depth + 1, c) for c in few if c in many and (depth or c != but)]
        return found

    def edits(self, state: int) -> list[tuple[str, str]]:
        """Pairs of endings from this state whose first difference is the edit; the longer one comes first.

        Deleting any letter of "ll" gives the same word.  Only the last one counts, so the rest must not begin with it.
        """
        arcs = self.arcs[state]
        found = [(a + end, end) for a, target in arcs.items() for end in self.common(target, state, but=a)]
        for (a, one), (b, two) in combinations(arcs.items(), 2):
            found += [(a + end, b + end) for end in self.common(one, two)]
        return found


def near_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """All pairs of ``words`` (sorted and distinct) that are one edit apart, each once, no longer word second."""
    machine = Acceptor(words)
    edits: dict[int, list[tuple[str, str]]] = {}
    path: list[str] = []
    open_states = [(machine.initial, 0, "")]
    while open_states:
        state, depth, letter = open_states.pop()
        path[max(depth - 1, 0) :] = letter
        if state not in edits:
            edits[state] = machine.edits(state)
        if edits[state]:
            begin = "".join(path)
            yield from ((begin + one, begin + two) for one, two in edits[state])
        open_states += [(target, depth + 1, c) for c, target in machine.arcs[state].items()]


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): every word of all texts with its number of occurrences, A-Z lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for t in batch.column(0):
                counts.update(WORD.findall((t.as_py() or "").translate(LOWER)))
                if len(counts) >= COUNTED_WORDS:
                    yield counted(counts)
                    counts.clear()
        yield counted(counts)

    def counted(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    found = docs.select(text).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for all pairs of distinct ``words(word)`` that are one edit apart, in both directions.

    Words have at least two characters.
    """
    length = F.char_length("word")

    def half(shorter: int) -> list:
        """The halves of a word in a pair whose shorter word has ``shorter`` characters less."""
        size = length - shorter
        first = F.floor(size / 2).cast("int")
        back = F.reverse("word")
        return [
            F.struct(size.alias("size"), F.lit(False).alias("back"), F.substring("word", F.lit(1), first).alias("half")),
            F.struct(size.alias("size"), F.lit(True).alias("back"), F.substring(back, F.lit(1), size - first).alias("half")),
        ]

    placed = words.select("word", F.explode(F.array(*half(0), *half(1))).alias("state"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, own, found = None, [], []
        for batch in batches:
            for *key, word in zip(*(c.to_pylist() for c in batch.columns)):
                if key != state:
                    found += pairs_of(state, own)
                    state, own = key, []
                own.append(word)
            yield both_ways(found)
            found = []
        yield both_ways(pairs_of(state, own))

    def pairs_of(state: list | None, own: list[str]) -> Iterator[tuple[str, str]]:
        if len(own) < 2:
            return
        size, back, half = state
        step = -1 if back else 1
        for one, two in near_pairs(sorted({w[::step][len(half) :] for w in own})):
            one, two = (half + one)[::step], (half + two)[::step]
            # Pairs of longer words have their own partition, and so have those that also share their first half.
            if len(two) == size and not (back and one[: size // 2] == two[: size // 2]):
                yield one, two

    def both_ways(found: list | Iterator) -> pa.RecordBatch:
        found = list(found)
        ones, twos = [a for a, _ in found], [b for _, b in found]
        return pa.RecordBatch.from_arrays([pa.array(ones + twos, pa.string()), pa.array(twos + ones, pa.string())], ["word", "near"])

    keys = ["state.size", "state.back", "state.half"]
    # A fixed number of partitions: the work lies in walking, not in the few bytes by which Spark would merge them.
    partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_states = placed.repartition(partitions, *keys).sortWithinPartitions(*keys)
    return sorted_states.select(*keys, "word").mapInArrow(pairs, "word string, near string")


def spelling_forms(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``words(word, n)`` with form, root, n_near and form_n.

    A word's form is its most frequent near word, if that occurs at least ``ratio`` (2 or more) times as
    often.  Its root is where following the forms ends; a word without a form is its own root.
    """
    spark = words.sparkSession
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    near = near_words(words).join(counts, "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    is_form = -F.col("best.minus_n") >= ratio * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.minus_n")).alias("form_n"),
    )
    formed = materialize(formed, run_folder(spark, "spelling_forms"))

    # Counts grow along the forms, so the way is short; each round doubles the steps taken.
    steps = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(further, "root", "left")
        moved = materialize(moved.select("word", F.coalesce("next", "root").alias("root"), "next"), run_folder(spark, "spelling_roots"))
        steps = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            break
    rooted = formed.join(steps, "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_spellings(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5, text: str = "text") -> DataFrame:
    """Spelling variants among the words of all texts that are long and frequent enough; see ``spelling_forms``."""
    words = count_words(docs, text).where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count))
    return spelling_forms(materialize(words, run_folder(docs.sparkSession, "vocabulary")), ratio)
