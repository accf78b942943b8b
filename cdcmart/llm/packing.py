"""Pack documents into fixed-length training sequences that follow a source mixture.

Each source is a queue of token chunks. In every window a queue's allowance grows by its
quantum, its share of the window, and it sends the chunks that fit; what is left over is
carried to the next window. This is deficit round-robin. A chunk ending at position e of its
queue therefore leaves in window ceil(e / quantum), so every chunk finds its window from a
running total, in any partition and without a sequential pass.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcmart.llm.common import materialise, read_table
from cdcmart.llm.tokens import rank_encoder, text_slices, tokenizer_file

SEQUENCE = 1024
#: Tokens of one window, about one optimiser step.
WINDOW = 1 << 20
END_OF_TEXT = 0
#: The vocabulary's own end mark: where a text holds it, it is one token.
END_MARK = "<|endoftext|>"


def queued_tokens(docs: DataFrame, tokenizer: str, end_id: int = END_OF_TEXT, text: str = "text",
                  doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """Each document's ids and its place in its source's queue within its own partition.

    A null text counts as empty and a null source as the source ''. Columns: part, queue,
    doc_id, ahead (tokens before it in this partition's queue), n (its ids, end id included),
    ids (little-endian unsigned 32-bit).
    """
    end = end_id.to_bytes(4, "little")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(F.col(source).cast("string"), F.lit("")).alias("queue"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))

    def encode(batches):
        encoder, part, ahead = rank_encoder(tokenizer, END_MARK), TaskContext.get().partitionId(), {}
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in text_slices(texts):
                ids = [encoder(t) + end for t in texts[a:b]]
                sizes, before = [len(x) // 4 for x in ids], []
                queues = batch.column("queue").slice(a, b - a).to_pylist()
                for q, n in zip(queues, sizes):
                    before.append(ahead.get(q, 0))
                    ahead[q] = before[-1] + n
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * (b - a), pa.int32()), pa.array(queues, pa.string()),
                     batch.column("doc_id").slice(a, b - a), pa.array(before, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                    ["part", "queue", "doc_id", "ahead", "n", "ids"])

    return rows.mapInArrow(encode, "part int, queue string, doc_id long, ahead long, n long, ids binary")


def pack(docs: DataFrame, tokenizer: str, weights: Mapping[str, float] | None = None,
         sequence: int = SEQUENCE, window: int = WINDOW, **columns) -> DataFrame:
    """Pieces of all documents, laid end to end into sequences of ``sequence`` tokens.

    ``weights`` gives each source's share of a window; without it a source's share is its
    share of all tokens, so the mixture holds to the last window. Sources missing from
    ``weights`` get the smallest weight given. When a source runs out, the others go on with
    their shares. Documents are cut at sequence ends only, or where their source's allowance
    for the window ends. Every sequence but the last is full. Repeated rows are packed as
    often as they occur; an empty table gives no pieces.

    Columns: doc_id, start, length, ids, doc_tokens, source, window, sequence_id, offset.
    """
    tokens = materialise(queued_tokens(docs, tokenizer, **columns), "queued-tokens")
    parts = tokens.groupBy("queue", "part").agg(F.sum("n").alias("tokens"))
    totals = parts.groupBy("queue").agg(F.sum("tokens").alias("total"))
    if weights is None:
        share = F.col("total").cast("double")
        scale = totals.agg(F.sum("total")).first()[0] or 1
    else:
        least = min(weights.values())
        share = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in weights.items() for x in kv]), F.col("queue")),
                           F.lit(least)).cast("double")
        scale = totals.agg(F.sum(share)).first()[0] or 1
    quanta = totals.select("queue", F.greatest(F.lit(1), F.ceil(share * window / float(scale))).cast("long").alias("quantum"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = materialise(
        parts.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).drop("tokens").join(quanta, "queue"),
        "queue-places")

    # A document's chunks that leave in the same window form one run [from, to).
    served = lambda r: (f"CASE WHEN {r} * quantum >= place + n THEN n "
                        f"ELSE greatest(0, (({r} * quantum - place) div {sequence}) * {sequence}) END")
    runs = (tokens.join(places, ["queue", "part"]).withColumn("place", F.col("base") + F.col("ahead"))
            .withColumn("window", F.explode(F.expr(
                f"array_distinct(transform(sequence(1L, (n + {sequence - 1}) div {sequence}), "
                f"k -> (place + least(k * {sequence}, n) + quantum - 1) div quantum))")))
            .withColumn("from", F.expr(served("(window - 1)"))).withColumn("to", F.expr(served("window"))))

    # Where each source's part of each window starts in the packed stream.
    shares = materialise(runs.groupBy("window", "queue").agg(
        F.min(F.col("place") + F.col("from")).alias("first"), F.sum(F.col("to") - F.col("from")).alias("tokens"))
        .withColumn("block", F.expr("window div 1024")), "window-shares")
    before = lambda w: F.coalesce(F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = (shares.groupBy("block").agg(F.sum("tokens").alias("tokens"))
              .select("block", before(Window.orderBy("block")).alias("block_start")))
    starts = materialise(shares.withColumn("within", before(Window.partitionBy("block").orderBy("window", "queue")))
                         .join(blocks, "block")
                         .select("window", "queue", "first", (F.col("block_start") + F.col("within")).alias("window_start")),
                         "window-starts")

    placed = (runs.join(starts, ["queue", "window"])
              .withColumn("at", F.expr("window_start + place + from - first"))
              .withColumn("ids", F.expr("substring(ids, cast(from * 4 + 1 as int), cast((to - from) * 4 as int))"))
              .withColumn("sequence_id", F.explode(F.expr(f"sequence(at div {sequence}, (at + to - from - 1) div {sequence})")))
              .withColumn("cut", F.expr(f"greatest(0, sequence_id * {sequence} - at)"))
              .withColumn("length", F.expr(f"least(to - from, (sequence_id + 1) * {sequence} - at) - cut")))
    return placed.select(
        "doc_id", (F.col("from") + F.col("cut")).alias("start"), "length",
        F.expr("substring(ids, cast(cut * 4 + 1 as int), cast(length * 4 as int))").alias("ids"),
        F.col("n").alias("doc_tokens"), F.col("queue").alias("source"), "window", "sequence_id",
        F.expr(f"at + cut - sequence_id * {sequence}").alias("offset"))


def sequences(pieces: DataFrame, sequence: int = SEQUENCE, pad_id: int = END_OF_TEXT) -> DataFrame:
    """Whole sequences: sequence_id, length and ids, padded to ``sequence`` ids.

    A sequence whose length is a power of two is left as it is.
    """
    joined = F.expr("aggregate(sort_array(collect_list(struct(offset, ids))), X'', (a, p) -> concat(a, p.ids))")
    rows = pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
    padded = F.expr(f"rpad(ids, {sequence * 4}, X'{pad_id.to_bytes(4, 'little').hex()}')")
    return rows.withColumn("ids", F.when(F.expr("(length & (length - 1)) = 0"), F.col("ids")).otherwise(padded))


def packed(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of ``docs`` lies in the packed training sequences.

    One row per piece: the document, the piece's start and length in its ids, a checksum of
    these ids, and its sequence and offset. The stage needs no other table of ``folder``.
    """
    pieces = pack(docs, tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "source", "window")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the corpus, packed."""
    return packed(spark, read_table(spark, folder, "documents"), folder)
