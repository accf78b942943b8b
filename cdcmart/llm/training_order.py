"""Write token sequences in a random global order, as shards of fixed-stride records.

Texts become sequences of equal length. A keyed Feistel permutation with cycle-walking maps
each sequence's number to a place in the order, so no shuffle state is kept and the same key
gives the same order. Each range of places is one shard; records have the same size, so a
reader that stopped after n records goes on at byte n times the stride.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cdcmart.llm.common import materialise, read_table, scratch_path
from cdcmart.llm.hashing import mix
from cdcmart.llm.tokens import rank_encoder, tokenizer_file

SEQUENCE = 1024
END_OF_TEXT = 0
ROUNDS = 4
#: Sequences of one input partition are numbered below this.
PER_PART = 1 << 33
U = np.uint64
PIECES = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())]))


def feistel(numbers: np.ndarray, size: int, key: int = 0) -> np.ndarray:
    """A keyed permutation of the numbers below ``size``, applied to each of ``numbers``.

    The network permutes the next power of four; results outside are permuted again until
    they fall inside, which keeps the map one-to-one.
    """
    half = U(max(1, -(-(max(size, 2) - 1).bit_length() // 2)))
    low = (U(1) << half) - U(1)
    out, rest = numbers.astype(U), np.arange(len(numbers))
    while len(rest):
        left, right = out[rest] >> half, out[rest] & low
        for k in range(ROUNDS):
            left, right = right, left ^ (mix(right + U((key * ROUNDS + k + 1) * 0x9E3779B97F4A7C15 % 2**64)) & low)
        out[rest] = (left << half) | right
        rest = rest[out[rest] >= U(size)]
    return out


def token_sequences(docs: DataFrame, tokenizer: str, length: int = SEQUENCE, end_id: int = END_OF_TEXT,
                    text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents' ids, each followed by ``end_id``, cut into sequences of ``length`` ids.

    Each input partition is one stream of ids; its last sequence is padded with ``end_id``.
    ids are little-endian unsigned 16-bit integers, so the vocabulary has 65,536 ids at most.
    Columns: number, ids, pieces (doc_id, start, length). A null text is empty.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = pa.schema([("number", pa.int64()), ("ids", pa.binary()), ("pieces", PIECES)])

    def cut(batches):
        encode, number = rank_encoder(tokenizer), TaskContext.get().partitionId() * PER_PART
        open_, pieces, room = [], [], length
        ready: list[dict] = []
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(np.frombuffer(encode(text), "<u4"), end_id).astype("<u2")
                start = 0
                while start < len(ids):
                    part = ids[start:start + room]
                    open_.append(part.tobytes())
                    pieces.append({"doc_id": doc, "start": start, "length": len(part)})
                    start, room = start + len(part), room - len(part)
                    if not room:
                        ready.append({"number": number, "ids": b"".join(open_), "pieces": pieces})
                        number, open_, pieces, room = number + 1, [], [], length
                if len(ready) >= 1000:
                    yield pa.RecordBatch.from_pylist(ready, schema)
                    ready = []
        if pieces:
            ready.append({"number": number, "ids": b"".join(open_) + np.full(room, end_id, "<u2").tobytes(), "pieces": pieces})
        if ready:
            yield pa.RecordBatch.from_pylist(ready, schema)

    return rows.mapInArrow(cut, "number long, ids binary, pieces array<struct<doc_id: long, start: long, length: long>>")


def write_in_order(sequences: DataFrame, parts: int, folder: str, shards: int, key: int = 0) -> DataFrame:
    """Write ``sequences`` (number, ids, pieces) to ``folder`` in a random order that ``key`` fixes.

    ``parts`` is the number of partitions they were numbered in. Shard files are named
    shard-00000.bin and so on. A task writes under a name of its own and renames the file when
    it is complete, so a repeated task leaves whole files. Returns where each piece lies:
    doc_id, start, length, shard, record, slot (the sequence's place in the whole order) and
    offset. An empty table writes no shard.
    """
    size = parts * PER_PART

    @arrow_udf("long")
    def place(numbers: pa.Array) -> pa.Array:
        return pa.array(feistel(numbers.to_numpy(zero_copy_only=False), size, key).astype(np.int64))

    ordered = (sequences.withColumn("place", place("number"))
               .withColumn("shard", F.expr(f"cast(place div {-(-size // shards)} as int)"))
               .repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "place"))
    schema = pa.schema([("shard", pa.int32()), ("record", pa.int64()), ("pieces", PIECES)])

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        store.create_dir(root, recursive=True)
        shard, record, out, name = None, 0, None, ""

        def close():
            if out is not None:
                out.close()
                store.move(name, f"{root}/shard-{shard:05d}.bin")

        for batch in batches:
            records = []
            for own, ids in zip(batch.column("shard").to_pylist(), batch.column("ids")):
                if own != shard:
                    close()
                    shard, record, name = own, 0, f"{root}/.{uuid.uuid4().hex}"
                    out = store.open_output_stream(name)
                out.write(ids.as_buffer())
                records.append(record)
                record += 1
            yield pa.RecordBatch.from_arrays([batch.column("shard"), pa.array(records, pa.int64()), batch.column("pieces")], schema=schema)
        close()

    written = materialise(ordered.select("shard", "ids", "pieces").mapInArrow(
        write, "shard int, record long, pieces array<struct<doc_id: long, start: long, length: long>>"), "shard-records")
    ahead = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (written.groupBy("shard").agg(F.count("*").alias("records"))
              .select("shard", F.coalesce(F.sum("records").over(ahead), F.lit(0)).alias("first")))
    before = "aggregate(slice(pieces, 1, at), 0L, (a, p) -> a + p.length)"
    return (written.join(materialise(firsts, "shard-starts"), "shard")
            .select("shard", "record", (F.col("first") + F.col("record")).alias("slot"), "pieces", F.posexplode("pieces").alias("at", "piece"))
            .select("piece.*", "shard", "record", "slot", F.expr(before).alias("offset")))


def read_shard(path: str, record: int = 0, length: int = SEQUENCE) -> np.ndarray:
    """Sequences of a shard from ``record`` on, one to a row."""
    store, name = fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
    with store.open_input_file(name) as data:
        data.seek(record * length * 2)
        return np.frombuffer(data.read(), "<u2").reshape(-1, length)


def training_order(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, out: str | None = None,
                   shards: int | None = None) -> DataFrame:
    """Write all documents as shuffled token shards; returns where every piece of each lies.

    By default there are as many shards as input partitions, so their size does not grow
    with the corpus.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    sequences = token_sequences(docs, tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    parts = docs.rdd.getNumPartitions()
    return write_in_order(sequences, parts, out or scratch_path(spark, "training-order"), shards or max(1, parts))
