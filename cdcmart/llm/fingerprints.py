"""One-permutation MinHash fingerprints with optimal densification, packed to low-order bits.

Each shingle is hashed once. The high bits choose a bin and the least hash of a bin is kept.
An empty bin takes the value of a bin that a hash of its number and the attempt points to, so
equal sets fill their gaps alike. Of each bin a few low-order bits are stored; the chance that
unequal values agree in them is taken out of the likeness.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cdcmart.llm.common import broadcast_if_small, materialise, read_table
from cdcmart.llm.hashing import mix, shingles
from cdcmart.llm.tokens import text_slices

BINS = 512
BITS = 4
U = np.uint64
SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


@lru_cache
def _donors(bins: int, attempts: int = 4096) -> np.ndarray:
    """For each attempt, the bin that each bin would borrow from."""
    own = np.arange(bins, dtype=U)
    return np.stack([(mix(own * U(0x9E3779B97F4A7C15) + U(k + 1)) % U(bins)).astype(np.int64) for k in range(attempts)])


def sketch(hashes: np.ndarray, bins: int = BINS, bits: int = BITS) -> bytes:
    """Packed fingerprint of a set of 64-bit hashes; of the empty set, no bytes."""
    if not len(hashes):
        return b""
    shift = U(64 - (bins.bit_length() - 1))
    hashes = np.sort(hashes)
    where = (hashes >> shift).astype(np.int64)
    first = np.flatnonzero(np.append(True, where[1:] != where[:-1]))
    values, full = np.zeros(bins, U), np.zeros(bins, bool)
    values[where[first]], full[where[first]] = hashes[first], True
    empty, taken = np.flatnonzero(~full), values.copy()
    for donor in _donors(bins):
        if not len(empty):
            break
        ok = full[donor[empty]]
        taken[empty[ok]] = values[donor[empty[ok]]]
        empty = empty[~ok]
    taken[empty] = hashes[0]
    low = (mix(taken) & U((1 << bits) - 1)).astype(np.uint8)
    return np.packbits(np.unpackbits(low[:, None], axis=1)[:, 8 - bits:]).tobytes()


def likeness(a: bytes, b: bytes, bits: int = BITS) -> float:
    """Estimated Jaccard similarity of two fingerprints, from 0 to 1.

    Two texts without words are alike (1); one without words is like no other (0).
    """
    if not a or not b:
        return float(a == b)
    if a == b:
        return 1.0
    differ = np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)
    agree = 1 - np.unpackbits(differ).reshape(-1, bits).any(axis=1).mean()
    chance = 2.0**-bits
    return float(min(1.0, max(0.0, (agree - chance) / (1 - chance))))


def fingerprint(text: Column) -> Column:
    """Fingerprint of each whole text as hexadecimal digits; '' for a text without words."""

    @arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([sketch(x).hex() for x in shingles([t.encode() for t in texts.to_pylist()])], pa.string())

    return of(F.coalesce(text, F.lit("")))


def with_successor(df: DataFrame, order: str, parts: int | None = None) -> DataFrame:
    """``df`` in partitions sorted by the number ``order``, each row followed by its successor.

    The table is cut into ranges of ``order``, and the first row of each range is repeated,
    marked ``borrowed``, at the end of the range before it; the last row is followed by the
    first of all. So each task sees every row's successor, and no task sorts the whole table.
    Nulls come first; rows with equal keys are ordered by a hash of the row. By default there
    are four ranges to a shuffle partition. Adds ``range`` and ``borrowed``.
    """
    spark = df.sparkSession
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.unique(df.approxQuantile(order, [k / parts for k in range(1, parts)], 0.2 / parts))

    @arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        found = np.searchsorted(bounds, keys.fill_null(0).to_numpy(zero_copy_only=False), "right") + 1
        return pa.array(np.where(keys.is_null().to_numpy(zero_copy_only=False), 0, found), pa.int32())

    keyed = df.withColumn("range", range_of(F.col(order))).withColumn("tie", F.xxhash64(*df.columns))
    # One row per range: its first row's key, and the range before it (for the first, the last).
    every = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = materialise(keyed.groupBy("range").agg(F.min(F.struct(order, "tie")).alias("first"))
                         .select(F.col("range").alias("r"), F.col(f"first.{order}").alias("key"), F.col("first.tie").alias("t"),
                                 F.coalesce(F.lag("range").over(Window.orderBy("range")), F.max("range").over(every)).alias("before")),
                         "range-starts")
    borrowed = (keyed.join(broadcast_if_small(firsts),
                           (F.col("range") == F.col("r")) & F.col(order).eqNullSafe(F.col("key")) & (F.col("tie") == F.col("t")))
                .dropDuplicates(["range"]).select(*df.columns, F.col("before").alias("range"), "tie", F.lit(True).alias("borrowed")))
    return (keyed.withColumn("borrowed", F.lit(False)).unionByName(borrowed)
            .repartition("range").sortWithinPartitions("range", "borrowed", F.col(order).asc_nulls_first(), "tie").drop("tie"))


def edited_fingerprints(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Fingerprints of each text, of an edited copy, and their likeness.

    The edited copy is the text with its last quarter replaced by the start of the next
    document. It shows how a known change moves the estimate, and the next document how
    unrelated texts compare. Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next. A null text is empty.
    """
    rows = with_successor(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")), "doc_id")

    def compare(batches):
        last = None
        for batch in batches:
            ids, texts, borrowed = (batch.column(c).to_pylist() for c in ("doc_id", "text", "borrowed"))
            for a, b in text_slices(texts):
                own = [t.encode() for t in texts[a:b]]
                prints = [sketch(x) for x in shingles(own)]
                items = list(zip(ids[a:b], texts[a:b], borrowed[a:b], prints))
                pairs = [(x, y) for x, y in zip([last] + items[:-1] if last else items[:-1], items if last else items[1:]) if not x[2]]
                last = items[-1]
                edited = []
                for (_, t, _, _), (_, after, _, _) in pairs:
                    tail = len(t) // 4
                    edited.append((t[:len(t) - tail] + after[:tail]).encode())
                changed = [sketch(x) for x in shingles(edited)]
                yield pa.RecordBatch.from_pylist([
                    {"doc_id": x[0], "n_chars": len(x[1]), "edited_sha256": sha256(e).hexdigest(), "fingerprint": x[3].hex(),
                     "edited_fingerprint": c.hex(), "near_edited": likeness(x[3], c), "near_next": likeness(x[3], y[3])}
                    for (x, y), e, c in zip(pairs, edited, changed)], schema=SCHEMA)

    return rows.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                    "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies, with likenesses."""
    return edited_fingerprints(read_table(spark, folder, "documents"))
