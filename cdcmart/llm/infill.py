"""Fill-in-middle training texts: a document is cut into prefix, middle and suffix and rearranged.

Cuts are counted in code points, so a cut's place in the bytes depends on all text before it.
Texts are split into chunks where a rolling hash of their content says so. Copies and shared
passages thus give equal chunks, and a chunk seen before is not counted again: a cache, keyed by
the chunk's bytes, holds what a count over any text needs to know of it. Adding up the counts
finds the chunk in which a cut lies, and only that chunk is searched.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.llm.common import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Documents in 100 that are rearranged, and of these the ones with the suffix first.
INFILL_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
#: Bytes that the rolling hash covers; a chunk ends where its top bits are zero, every 2 KiB on average.
SPAN, TOP_BITS, LONGEST = 16, 11, 1 << 14
#: Bytes hashed in one pass, and bytes of chunks that a task's cache holds.
PASS, CACHE = 1 << 22, 1 << 26
CONTINUATION = bytes(range(0x80, 0xC0))


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of ``text`` end. They depend on content alone and have 16 to 16,384 bytes,
    but for the last, which may be shorter."""
    found: list[int] = []
    for start in range(0, len(text), PASS):
        first = max(0, start - SPAN + 1)
        rolling = np.frombuffer(text, np.uint8, min(len(text), start + PASS) - first, first).astype(np.uint32) + np.uint32(1)
        factor, width = 0x9E3779B1, 1
        while width < SPAN:
            rolling = rolling[width:] + rolling[:-width] * np.uint32(factor) if len(rolling) > width else rolling[:0]
            factor, width = factor * factor % 2**32, 2 * width
        found += (np.flatnonzero(rolling >> np.uint32(32 - TOP_BITS) == 0) + first + SPAN).tolist()
    ends, last = [], 0
    for end in [*found, len(text)]:
        while end - last > LONGEST:
            last += LONGEST
            ends.append(last)
        if end - last >= SPAN or end == len(text) > last:
            ends.append(end)
            last = end
    return ends


class ChunkCounts:
    """Code points of texts, counted once per distinct chunk."""

    def __init__(self, limit: int = CACHE):
        self.limit = limit
        self.held = 0
        self.known: dict[bytes, tuple[int, int]] = {}

    def summary(self, chunk: bytes) -> tuple[int, int]:
        """The chunk's first bytes that belong to a code point begun before it, and the code points begun in it."""
        found = self.known.get(chunk)
        if found is None:
            found = len(chunk) - len(chunk.lstrip(CONTINUATION)), len(chunk.translate(None, CONTINUATION))
            if self.held > self.limit:
                self.known.clear()
                self.held = 0
            self.known[chunk] = found
            self.held += len(chunk)
        return found

    def places(self, text: bytes, cuts) -> tuple[int, list[int]]:
        """The code points of ``text``, and the byte behind the first k of them for every k that
        ``cuts``, given their number, returns."""
        ends = chunk_ends(text)
        starts = [0, *ends[:-1]]
        parts = [self.summary(text[a:b]) for a, b in zip(starts, ends)]
        totals = list(accumulate((n for _, n in parts), initial=0))
        places = []
        for k in cuts(totals[-1]):
            i = bisect_right(totals, k) - 1
            if i == len(parts):
                places.append(len(text))
            elif k == totals[i]:
                places.append(starts[i] + parts[i][0])
            else:
                chunk = np.frombuffer(text, np.uint8, ends[i] - starts[i], starts[i])
                places.append(starts[i] + int(np.flatnonzero((chunk & 0xC0) != 0x80)[k - totals[i]]))
        return totals[-1], places


def rearrange(text: bytes, doc_id: int | None, counts: ChunkCounts, seed: int) -> tuple:
    """n, form, prefix_chars, middle_chars and output of one document."""
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    h1, h2, h3, h4 = (int.from_bytes(drawn[i:i + 4], "big") for i in (0, 4, 8, 12))
    chosen: list[int] = []

    def cuts(n: int) -> list[int]:
        chosen.extend(sorted((h1 % (n + 1), h2 % (n + 1))))
        return chosen

    n, (a, b) = counts.places(text, cuts)
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    if not text or h3 % 100 >= INFILL_PERCENT or p in text or s in text or m in text:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    suffix_first = h4 % 100 < SUFFIX_FIRST_PERCENT
    output = s + suffix + p + prefix + m + middle if suffix_first else p + prefix + s + suffix + m + middle
    return n, "spm" if suffix_first else "psm", chosen[0], chosen[1] - chosen[0], output


def fill_in_middle(docs: DataFrame, seed: int = 1, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Each document's training text: doc_id, n (code points), form, prefix_chars, middle_chars, output.

    The cuts and the form follow from ``seed`` and the document's id, so repeated rows get equal
    results. ``psm`` puts the suffix between prefix and middle, ``spm`` puts it first. A null text
    counts as empty. Empty texts, texts that hold a marker and a tenth of the others stay
    ``plain``, without lengths. Only the named columns are read; an empty table gives no rows.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.binary())])

    def work(batches):
        counts = ChunkCounts()
        for batch in batches:
            out, size = [], 0
            for own, body in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                out.append((own, *rearrange(body.as_py(), own, counts, seed)))
                size += len(out[-1][-1])
                if size > PASS:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out), schema.types)), schema=schema)
                    out, size = [], 0
            if out:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out), schema.types)), schema=schema)

    found = rows.mapInArrow(work, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary")
    return found.withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The original text of a training text."""
    head = F.substring_index(output, MIDDLE, 1)
    middle = F.substring_index(output, MIDDLE, -1)
    begin = lambda marker: F.substr(F.substring_index(head, marker, 1), F.lit(4))
    return (F.when(form == "psm", F.concat(begin(SUFFIX), middle, F.substring_index(head, SUFFIX, -1)))
            .when(form == "spm", F.concat(F.substring_index(head, PREFIX, -1), middle, begin(PREFIX)))
            .otherwise(output))


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """Form and lengths of every document's fill-in-middle text, with hashes of it and of the text rebuilt from it."""
    rows = fill_in_middle(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
