"""Word-wise BPE encoding by traversal of a word trie, and its decoding.

In byte-pair encoding the last token of a word's beginning depends only on the beginning,
and a token may follow another exactly if the pair, merged on its own, stays these two
tokens.  So every node of a trie of words has one last token, which follows from the nodes
above it, and the encoding of a beginning that many words share is worked out once.

The words need not be stored as a tree: in sorted order, neighbouring words share their
longest common beginning, and keeping the states of the current word on a stack visits the
trie depth first.

Texts are read as the vocabulary's published tokenizer reads them: special tokens are found
first, then the text is composed (NFC), lower-cased, and cut into contractions, letters,
single digits and other signs, white space being dropped.

Defined results for odd input: a null text counts as empty, an empty text has no tokens, and
ids outside the vocabulary decode to nothing.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlane.llm.byte_tokens import byte_letters, read_vocabulary

# How this kind of vocabulary cuts a text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
# Up to this character, Python and the tokenizers library agree on letters and digits; beyond,
# the library cuts the text, since the two may know different versions of Unicode.
LATIN = "\u024f"
# Control characters that Python, but not the vocabulary's tokenizer, takes for white space.
NOT_SPACES = "\x1c\x1d\x1e\x1f"
# Most strings that a worker remembers, and about how many characters it reads at a time.
REMEMBERED = 1_000_000
RUN_CHARACTERS = 1 << 21


class WordTokens:
    """Encoder and decoder of one vocabulary file's text."""

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        model = file["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {tuple(m): k for k, m in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.names = {k: t for t, k in chain(self.ids.items(), self.special.items())}
        self.longest = max(len(t) - len(self.end) * t.endswith(self.end) for t in self.ids)
        self.letters = {b: c for c, b in byte_letters().items()}
        self.cut = regex.compile(WORD_PATTERN)
        self.spaces = regex.compile(rf"[^\S{NOT_SPACES}]+")
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.library = Tokenizer.from_str(vocabulary)
        self.known: dict[str, bytes] = {}  # ids as 32-bit numbers
        self.may_follow: dict[tuple[str, str], bool] = {}

    def _parts(self, token: str) -> list[str]:
        """A token's single characters, the last one with the word-end mark if the token has it."""
        if self.end and token.endswith(self.end) and token not in self.letters.values():
            body = token[: -len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(token)

    def _merge(self, parts: list[str]) -> list[str]:
        """Merge neighbours in rank order, as byte-pair encoding is defined."""
        while len(parts) > 1:
            rank, k = min((self.rank.get(pair, len(self.rank)), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.rank):
                break
            parts = [*parts[:k], parts[k] + parts[k + 1], *parts[k + 2 :]]
        return parts

    def _follows(self, last: str, token: str) -> bool:
        """Whether ``token`` may stand after ``last``; an empty ``last`` is the word's start."""
        both = [last, token] if last else [token]
        return self._merge([p for t in both for p in self._parts(t)]) == both

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of each distinct word (bytes written as letters), by a walk over their trie."""
        if len(self.may_follow) > REMEMBERED:
            self.may_follow.clear()
        ids, may_follow, longest = self.ids, self.may_follow, self.longest
        out: dict[str, list[int]] = {}
        lasts, before = [""], ""  # lasts[k]: last token of the current word's first k letters
        for word in sorted(words):
            size, shared = len(word), 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del lasts[min(shared, size - 1) + 1 :]
            for end in range(len(lasts), size + 1):
                # The last letter carries the word-end mark and is a leaf of its own.
                mark = self.end if end == size else ""
                for begin in range(end - 1, max(0, end - longest) - 1, -1):
                    token = word[begin:end] + mark
                    if token in ids:
                        pair = (lasts[begin], token)
                        fits = may_follow.get(pair)
                        if fits is None:
                            fits = may_follow[pair] = self._follows(*pair)
                        if fits:
                            break
                else:
                    raise ValueError("the vocabulary lacks a byte")
                lasts.append(token)
            token, at, found = lasts.pop(), size + len(self.end), []
            while at:
                found.append(ids[token])
                at -= len(token)
                token = lasts[at] if at else ""
            found.reverse()
            out[word] = found
            before = word
        return out

    def _words(self, string: str) -> list[str]:
        """The normalised words of a string without white space."""
        if string.isascii():
            plain = string.lower()
            return [plain] if plain.isalpha() else self.cut.findall(plain)
        if max(string) > LATIN:
            plain = self.library.normalizer.normalize_str(string)
            return [plain[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(plain)]
        return self.cut.findall(unicodedata.normalize("NFC", string).lower())

    def _learn(self, strings: set[str]) -> None:
        """Encode strings without white space that are not known yet, and the words in them."""
        known = self.known
        cut = {s: self._words(s) for s in strings}
        words = set(chain.from_iterable(cut.values())) - known.keys()
        letters = {w: w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.letters) for w in words}
        encoded = self.encode_words(letters.values())
        for w, form in letters.items():
            known[w] = array("i", encoded[form]).tobytes()
        for s, own in cut.items():
            if len(own) != 1 or own[0] != s:
                known[s] = b"".join([known[w] for w in own])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of whole texts."""
        cut = []
        for text in texts:
            pieces = self.specials.split(text) if self.specials and any(s in text for s in self.special) else [text]
            strings: list[str] = []
            for k, piece in enumerate(pieces):
                if k % 2:
                    strings.append(" " + piece)  # a special token; other strings hold no space
                elif any(c in piece for c in NOT_SPACES):
                    strings += [s for s in self.spaces.split(piece) if s]
                else:
                    strings += piece.split()
            cut.append(strings)
        wanted = set(chain.from_iterable(cut))
        if len(self.known) + len(wanted) > REMEMBERED:
            self.known.clear()
        self.known |= {" " + s: array("i", [k]).tobytes() for s, k in self.special.items()}
        self._learn(wanted - self.known.keys())
        return [np.frombuffer(b"".join(map(self.known.__getitem__, strings)), np.int32) for strings in cut]

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' texts, word-end marks included, joined by spaces."""
        names = self.names
        return " ".join([names[k] for k in ids if k in names])


@lru_cache(maxsize=2)
def word_tokens(vocabulary: str) -> WordTokens:
    return WordTokens(vocabulary)


def _token_lists(tokens: WordTokens, texts: pa.Array) -> pa.ListArray:
    values, sizes, run, length = [], [0], [], 0

    def finish() -> None:
        for ids in tokens.encode(run):
            values.append(ids)
            sizes.append(len(ids))
        run.clear()

    for value in texts:
        run.append(value.as_py() or "")
        length += len(run[-1])
        if length > RUN_CHARACTERS:
            finish()
            length = 0
    finish()
    flat = np.concatenate(values) if values else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(flat, pa.int32()))


def _decoded(tokens: WordTokens, lists: pa.Array) -> pa.Array:
    return pa.array([tokens.decode(x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else ()) for x in lists], pa.string())


def encode_text(spark, text: Column, tokenizer: str) -> Column:
    """Token ids of a whole text by the vocabulary file ``tokenizer``."""
    shared = spark.sparkContext.broadcast(read_vocabulary(tokenizer))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _token_lists(word_tokens(shared.value), texts)

    return encode(text)


def encode_and_decode(spark, text: Column, tokenizer: str) -> Column:
    """A struct of a whole text's token ``ids`` and the text they decode to, ``decoded``.

    Decoding the result of :func:`encode_text` would encode every text a second
    time, since Spark repeats a function inside another that takes its result.
    """
    shared = spark.sparkContext.broadcast(read_vocabulary(tokenizer))

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode_both(texts: pa.Array) -> pa.Array:
        tokens = word_tokens(shared.value)
        ids = _token_lists(tokens, texts)
        return pa.StructArray.from_arrays([ids, _decoded(tokens, ids)], ["ids", "decoded"])

    return encode_both(text)


def decode_ids(spark, ids: Column, tokenizer: str) -> Column:
    """The text that a list of token ids stands for; null ids count as none."""
    shared = spark.sparkContext.broadcast(read_vocabulary(tokenizer))

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return _decoded(word_tokens(shared.value), lists)

    return decode(ids)
