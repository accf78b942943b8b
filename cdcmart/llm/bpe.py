"""Byte-level BPE encoding and decoding over padded matrices.

Pieces of similar length lie in the rows of one matrix of token ids. In each round every row
merges its leftmost pair of least rank; all rows lose one column, and rows without a pair
left are taken out. Ranks come from a hash table over pairs of ids.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cdcmart.llm.common import read_table
from cdcmart.llm.tokens import SPLIT, Known, PartEncoder, read_ranks, text_slices, tokenizer_file

NONE = np.iinfo(np.int32).max
#: Longer pieces get a row of their own with block minima.
LONG = 512
#: Cells of one matrix at most.
CELLS = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


class PairRanks:
    """Open-addressing hash table from pairs of token ids to the rank of the merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        self.bits = max(4, int(len(rank)).bit_length() + 2)
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NONE, np.int32)
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == -1
            _, first = np.unique(slots[free], return_index=True)
            put = np.flatnonzero(free)[first]
            self.keys[slots[put]], self.ranks[slots[put]] = keys[put], rank[put]
            rest = np.ones(len(keys), bool)
            rest[put] = False
            keys, rank, slots = keys[rest], rank[rest], (slots[rest] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * MIX) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs, NONE where the pair does not merge; ids below 0 are padding."""
        keys = (left.astype(np.int64) << 32) | right
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slot(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.ranks[slots], NONE)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        slots = slots[open_]
        while len(open_):
            slots = (slots + 1) & ((1 << self.bits) - 1)
            found = self.keys[slots]
            hit = found == keys[open_]
            out[open_[hit]] = self.ranks[slots[hit]]
            on = ~hit & (found != -1)
            open_, slots = open_[on], slots[on]
        return out


class Vocabulary:
    """Ranks of a byte-level BPE vocabulary; a token's rank is its id."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        pairs = [(self.ranks[t[:i]], self.ranks[t[i:]], r) for t, r in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        self.pair_ranks = PairRanks(*np.array(pairs, np.int32).reshape(-1, 3).T)
        self.split = regex.compile(SPLIT)
        self.known = Known()

    def merge(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each piece, as little-endian unsigned 32-bit integers."""
        out = {p: int(self.ranks[p]).to_bytes(4, "little") for p in pieces if p in self.ranks}
        rest = sorted(set(pieces).difference(out), key=len)
        while rest and len(rest[-1]) > LONG:
            piece = rest.pop()
            out[piece] = self._merge_long(piece)
        start = 0
        while start < len(rest):
            # One bucket: lengths up to a quarter more than its shortest, bounded in cells.
            width = len(rest[start]) + len(rest[start]) // 4
            stop = start + 1
            most = max(1, CELLS // width)
            while stop < len(rest) and stop - start < most and len(rest[stop]) <= width:
                stop += 1
            self._merge_bucket(rest[start:stop], out)
            start = stop
        return out

    def _merge_bucket(self, pieces: list[bytes], out: dict[bytes, bytes]) -> None:
        sizes = np.array([len(p) for p in pieces])
        width = int(sizes.max())
        flat = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < sizes[:, None], self.bytes[flat], -1).astype(np.int32)
        ranks = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(pieces), -1)
        rows = np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            least = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE)
            done = least == NONE
            if done.any():
                whole = ids[done].astype("<u4").tobytes()
                step = ids.shape[1] * 4
                for k, (row, n) in enumerate(zip(rows[done].tolist(), sizes[done].tolist())):
                    out[pieces[row]] = whole[k * step:k * step + n * 4]
                ids, ranks, rows, sizes, at, least = (x[~done] for x in (ids, ranks, rows, sizes, at, least))
                if not len(rows):
                    return
            # Drop the pair's right token and the pair itself: one column less in every row.
            own = np.arange(len(rows))
            ids[own, at] = least
            keep = np.ones(ids.shape, bool)
            keep[own, at + 1] = False
            ids = ids[keep].reshape(len(rows), -1)
            keep = np.ones(ranks.shape, bool)
            keep[own, at] = False
            ranks = ranks[keep].reshape(len(rows), -1)
            sizes = sizes - 1
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self.pair_ranks(ids[left, at[left] - 1], ids[left, at[left]])
            right = np.flatnonzero(at < ranks.shape[1])
            ranks[right, at[right]] = self.pair_ranks(ids[right, at[right]], ids[right, at[right] + 1])

    def _merge_long(self, piece: bytes, block: int = 1024) -> bytes:
        """One very long piece: the same merges, with the least rank kept per block of pairs."""
        n = len(piece)
        ids = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        ranks = np.full((-(-n // block), block), NONE, np.int32)
        flat = ranks.reshape(-1)
        first = np.array(ids, np.int32)
        flat[:n - 1] = self.pair_ranks(first[:-1], first[1:])
        least = ranks.min(1)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank = lambda a, b: self.ranks.get(self.tokens[ids[a]] + self.tokens[ids[b]], NONE)
        while True:
            row = int(least.argmin())
            if least[row] == NONE:
                break
            i = row * block + int(ranks[row].argmin())
            gone = after[i]
            ids[i], after[i] = int(flat[i]), after[gone]
            flat[gone], ids[gone] = NONE, -1
            if after[i] < n:
                before[after[i]] = i
            flat[i] = rank(i, after[i]) if after[i] < n else NONE
            if before[i] >= 0:
                flat[before[i]] = rank(before[i], i)
            for b in {i // block, gone // block, max(before[i], 0) // block}:
                least[b] = ranks[b].min()
        return np.array([x for x in ids if x >= 0], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        # Letters after at most one space are a single piece.
        split = [(t,) if (t[1:] if t[:1] == " " else t).isalpha() else self.split.findall(t) for t in texts]
        new = self.known.missing(set(chain.from_iterable(split)))
        pieces = [p.encode() for p in new]
        self.known.update(zip(new, map(self.merge(pieces).__getitem__, pieces)))
        ids = self.known.__getitem__
        return [ids(own[0]) if len(own) == 1 else b"".join(map(ids, own)) for own in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> tuple[Vocabulary, PartEncoder]:
    own = Vocabulary(path)
    return own, PartEncoder(own.encode)


def encoded(text: Column, path: str) -> Column:
    """Ids of each whole text, little-endian unsigned 32-bit; a null text is empty.

    ``path`` names a rank file. No special tokens are added or recognised.
    """

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        values, encoder, out = texts.to_pylist(), vocabulary(path)[1], []
        for a, b in text_slices(values):
            out += encoder(values[a:b])
        return pa.array(out, pa.binary())

    return encode(F.coalesce(text, F.lit("")))


def decoded(ids: Column, path: str) -> Column:
    """Bytes of a column of ids; null stays null."""

    @arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        own = vocabulary(path)[0]
        return pa.array([None if x is None else own.decode(x) for x in column.to_pylist()], pa.binary())

    return decode(ids)


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    rows = read_table(spark, folder, "documents").select("doc_id", encoded(F.col("text"), path).alias("ids"))
    return (rows.withColumn("decoded", decoded(F.col("ids"), path))
            .select("doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))
