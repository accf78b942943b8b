"""Token ids of whole texts, with a bounded cache over the space-separated parts.

Byte-level BPE vocabularies of this family split a text before each single space that starts
a word, so a text is encoded part by part and equal parts are encoded once.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken

#: A space inside a run of white space: there the run, not the space, decides the split.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")


#: Bytes that a cache entry takes besides its text and ids, about.
ENTRY = 150


class Known(dict):
    """Ids by text. It is emptied before it would hold more than about ``limit`` bytes."""

    def __init__(self, limit: int = 3 << 26):
        super().__init__()
        self.limit = limit
        self.held = 0

    def missing(self, texts: set[str]) -> list[str]:
        """The texts to add, so that all of ``texts`` are known."""
        size = lambda own: 5 * sum(map(len, own)) + ENTRY * len(own)
        new = [t for t in texts if t not in self]
        if self.held + size(new) > self.limit:
            self.clear()
            self.held = 0
            new = list(texts)
        self.held += size(new)
        return new


class PartEncoder:
    """Encodes texts through ``encode``, which maps a list of strings to a list of id bytes."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.first, self.later = Known(), Known()

    def _learn(self, cache: Known, parts: set[str], prefix: str) -> None:
        new = cache.missing(parts)
        cache.update(zip(new, self.encode([prefix + p for p in new])))

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [None if INNER_SPACE.search(t) else t.split(" ") for t in texts]
        later: set[str] = set()
        for parts in split:
            if parts:
                later.update(parts[1:])
        whole = {t for t, parts in zip(texts, split) if parts is None}
        self._learn(self.later, later, " ")
        self._learn(self.first, {parts[0] for parts in split if parts}, "")
        full = dict(zip(whole, self.encode(list(whole))))
        get = self.later.__getitem__
        return [full[t] if parts is None else self.first[parts[0]] + b"".join(map(get, parts[1:]))
                for t, parts in zip(texts, split)]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: How texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens of a rank file with their ranks, which are their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def rank_encoder(path: str, mark: str | None = None) -> Callable[[str], bytes]:
    """Encoder for a rank file: a text's ids as little-endian unsigned 32-bit integers.

    ``mark`` in a text becomes one id, the first behind the ranks; other strings that look like
    special tokens are ordinary text.
    """
    ranks = read_ranks(path)
    special = {mark: max(ranks.values()) + 1} if mark else {}
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special=set(special), disallowed_special=()).astype("<u4").tobytes()


def text_slices(texts: list[str], limit: int = 4_000_000):
    """(start, stop) of runs of texts with about ``limit`` characters each."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
