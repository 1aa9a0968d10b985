"""Byte-level BPE encoding with a published vocabulary.

The vocabulary is a tokenizer file in JSON form.  Its merge order equals its id order, so
the faster rank-based encoder gives the same ids.  Strings of special tokens that occur
in a text become their special ids.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np

# How byte-level vocabularies cut a text before merging: contractions, words, numbers,
# other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabularies use for the 256 byte values.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters
    from U+0100 on, in order.
    """
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


def read_vocabulary(path: str) -> str:
    """The tokenizer file's text, read once on the driver and handed to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def byte_encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, kept by each Python worker."""
    import tiktoken
    from tokenizers import Tokenizer

    model = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    letters = byte_letters()
    ranks = {
        bytes(letters[c] for c in token): k for token, k in model["model"]["vocab"].items() if token not in special
    }
    encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    @lru_cache(maxsize=1)
    def patient_encoder() -> Tokenizer:
        slow = Tokenizer.from_str(vocabulary)
        slow.no_truncation()
        slow.no_padding()
        return slow

    def encode(text: str) -> np.ndarray:
        try:
            ids = encoding.encode(text, allowed_special="all")
        except ValueError:
            # About a million white-space characters in a row are too many for the split pattern.
            ids = patient_encoder().encode(text, add_special_tokens=False).ids
        return np.array(ids, np.uint32)

    return encode
