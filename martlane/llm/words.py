"""Vectorised word and byte views of Arrow text columns.

Python workers receive texts as Arrow string arrays, whose bytes already lie in one
buffer.  The functions here find and hash all words of many texts at once with
numpy, so that operators on words and shingles need no loop over single words.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are handled in runs of about this many bytes, which bounds a worker's memory
# (one longer text forms a run of its own).
RUN_BYTES = 1 << 21

# White space of the ASCII range; all its bytes are single characters in UTF-8.
SPACES = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
# Every ASCII character that is not a letter.
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class Words(NamedTuple):
    """Words of a run of texts: ``hashes`` in text order, text ``i`` owning ``[starts[i], starts[i + 1])``.

    ``first`` and ``last`` are the positions of each word's first and last byte.
    """

    hashes: np.ndarray
    starts: np.ndarray
    first: np.ndarray
    last: np.ndarray


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64) + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' UTF-8 bytes in runs: (bytes, offsets), text ``i`` of the run owning ``[offsets[i], offsets[i + 1])``."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES, prefixes: tuple[int, ...] = ()) -> Words:
    """Hash the words of one run, with A-Z lower-cased; words end at ``separators`` and at a text's end.

    With ``prefixes``, each word has a row of hashes: of its first so many bytes for each
    number, shorter words being their own prefix, and then of the whole word.
    """
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none)
    is_word = np.ones(256, bool)
    is_word[np.frombuffer(separators, np.uint8)] = False
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < n]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    ends[edges] = inside[edges]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    # Sums of byte * base^position; dividing by base^start makes a word's value independent of its place.
    powers = _powers(n, _BASE)
    sums = np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * powers)
    before = np.where(first > 0, sums[np.maximum(first, 1) - 1], np.uint64(0))
    shift = _powers(n, _BASE_INVERSE)[first]
    hashes = mix((sums[last] - before) * shift, 1)
    if prefixes:
        cut = [mix((sums[np.minimum(first + k - 1, last)] - before) * shift, 1) for k in prefixes]
        hashes = np.stack([*cut, hashes], axis=1)
    return Words(hashes, np.searchsorted(first, offsets), first, last)


_POWERS: dict[int, np.ndarray] = {}


def _powers(n: int, base: int) -> np.ndarray:
    """base^0 .. base^(n - 1) modulo 2^64, kept for reuse up to the usual run length."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, RUN_BYTES), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps)
        _POWERS[base] = known if len(known) <= 2 * RUN_BYTES else known[: 2 * RUN_BYTES].copy()
    return known[:n]


def word_hash(word: str) -> int:
    """The value ``hash_words`` gives to one word, as a signed 64-bit integer."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(hash_words(data, np.array([0, len(data)]), b"").hashes.view(np.int64)[0])


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` consecutive words, as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    h, starts = words.hashes, words.starts
    joined = np.zeros(max(len(h) - size + 1, 0), np.uint64)
    for k in range(size):
        joined = mix(joined ^ h[k : k + len(joined)], k + 2)
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= size:
            own = np.sort(joined[a : b - size + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            one = np.zeros(1, np.uint64)
            for k in range(b - a):
                one = mix(one ^ h[a + k : a + k + 1], k + 2)
            yield mix(one, 100 + int(b - a))
        else:
            yield np.zeros(0, np.uint64)
