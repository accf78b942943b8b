"""Vectorised hashes of words and word shingles over many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

U = np.uint64
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes hashed in one pass; longer texts get a pass of their own.
PASS = 1 << 20
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, U)
    out[0] = 1
    return np.multiply.accumulate(out)


def _word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each run of bytes other than ASCII white space.

    ``starts`` are the positions where texts begin; a word never spans two texts.
    """
    solid = ~WHITE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    first[starts[starts < len(data)]] |= solid[starts[starts < len(data)]]
    begin = np.flatnonzero(first)
    size = 1 << max(20, len(data).bit_length())
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(np.where(solid, data.astype(U) + U(1), U(0)) * _powers(BASE, size)[:len(data)], out=sums[1:])
    end = np.append(begin[1:], len(data))
    return mix((sums[end] - sums[begin]) * _powers(INVERSE, size)[begin]), begin


def shingles(texts: list[bytes], width: int = 5) -> list[np.ndarray]:
    """Hashes of each text's runs of ``width`` words, in order and with repeats.

    A text of fewer words has one shingle, all its words; a text without words has none.
    """
    out: list[np.ndarray] = []
    group: list[bytes] = []
    size = 0
    for k, text in enumerate(texts):
        group.append(text)
        size += len(text)
        if size >= PASS or k == len(texts) - 1:
            out += _shingles(group, width)
            group, size = [], 0
    return out


def _shingles(texts: list[bytes], width: int) -> list[np.ndarray]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    words, begin = _word_hashes(data, np.append(0, ends[:-1]))
    cuts = np.searchsorted(begin, np.append(0, ends))
    runs = np.zeros(len(words), U)
    for k in range(width):
        runs[:len(words) - k] = runs[:len(words) - k] * U(BASE) + words[k:]
    runs = mix(runs)
    out = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b - a >= width:
            out.append(runs[a:b - width + 1])
        elif b > a:
            short = np.array([b - a], U)
            for k in range(a, b):
                short = mix(short * U(BASE) + words[k:k + 1])
            out.append(short)
        else:
            out.append(np.zeros(0, U))
    return out
