"""Shuffle a table uniformly into shards of exact size.

How many rows each input partition sends to each shard follows a multivariate hypergeometric
law: it is what a uniform shuffle of all rows would give. So the counts are drawn first, each
partition deals its rows out in a random order to match them, and each shard permutes what it
received. Shard sizes are exact and each arrangement of rows is equally likely.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cdcmart.llm.common import materialise, other_columns, read_table
from cdcmart.llm.training_order import feistel

#: Partitions whose counts are drawn in one task.
PARTS_PER_DRAW = 1024
#: Rows that one task permutes after the exchange, on average.
ROWS_PER_BLOCK = 10_000


def draw(rng: np.random.Generator, room: np.ndarray, n: int) -> np.ndarray:
    """How many of ``n`` rows go to each shard with ``room`` places left."""
    out, rest = np.zeros(len(room), np.int64), int(room.sum())
    for j, places in enumerate(map(int, room)):
        rest -= places
        out[j] = hypergeometric(rng, places, rest, n)
        n -= int(out[j])
    return out


def hypergeometric(rng: np.random.Generator, places: int, others: int, n: int) -> int:
    """How many of ``n`` rows, put at random into ``places + others``, lie in ``places``.

    By inversion from the most likely count: each count's probability follows from its
    neighbour's, so tables of any size are drawn by the same exact law. Counts further than 40
    standard deviations away are less likely than the smallest floating-point number.
    """
    low, high, total = max(0, n - others), min(places, n), places + others
    if low == high:
        return low
    mode = (n + 1) * (places + 1) // (total + 2)
    share = places / total
    reach = int(40 * (n * share * (1 - share) * (total - n) / max(total - 1, 1)) ** 0.5) + 40
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    steps = np.log(places - k[:-1]) + np.log(n - k[:-1]) - np.log(k[1:]) - np.log(others - n + k[1:])
    logs = np.append(0.0, np.cumsum(steps))
    sums = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(sums, rng.random() * sums[-1], "right")])


def communication_matrix(sizes: DataFrame, shards: int, seed: int) -> DataFrame:
    """For each partition (part, rows) the running totals of its rows by shard: part, rows, cuts.

    Blocks of partitions draw their counts first; within a block each partition then draws
    from what its block received, in parallel.
    """
    spark = sizes.sparkSession
    sizes = sizes.withColumn("block", F.expr(f"part div {PARTS_PER_DRAW}"))
    blocks = sizes.groupBy("block").agg(F.sum("rows").alias("rows")).orderBy("block").collect()
    total = sum(b.rows for b in blocks)
    room = np.array([total // shards + (j < total % shards) for j in range(shards)], np.int64)
    rng, given = np.random.default_rng([seed, 0]), []
    for b in blocks:
        got = draw(rng, room, b.rows)
        room -= got
        given.append((b.block, got.tolist()))
    rooms = spark.createDataFrame(given, "block long, room array<long>")

    def deal(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        rng, room, cuts = np.random.default_rng([seed, 1, int(group["block"].iloc[0])]), np.array(group["room"].iloc[0], np.int64), []
        for n in group["rows"]:
            got = draw(rng, room, int(n))
            room = room - got
            cuts.append(np.cumsum(got))
        return group[["part", "rows"]].assign(cuts=cuts)

    return sizes.join(rooms, "block").groupBy("block").applyInPandas(deal, "part int, rows long, cuts array<long>")


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """All rows of ``df`` in random order over ``shards`` shards, with their ``shard`` and ``slot``.

    Shard sizes differ by one row at most; slots count from 0 in each shard. Every row,
    repeated or null ones included, gets a place of its own. Columns of ``df`` named shard or
    slot are replaced. The same table, layout and seed give the same result.
    """
    keep = other_columns(df, "shard", "slot")
    rows = materialise(df.select(F.struct(*keep).alias("row"), F.spark_partition_id().alias("part"),
                                 F.expr("monotonically_increasing_id() & 8589934591").alias("at")), "numbered-rows")
    matrix = materialise(communication_matrix(rows.groupBy("part").agg(F.count("*").alias("rows")), shards, seed),
                         "communication-matrix")

    @pandas_udf("int")
    def shard_of(part: pd.Series, at: pd.Series, n: pd.Series, cuts: pd.Series) -> pd.Series:
        out = np.empty(len(part), np.int32)
        for p, own in part.groupby(part).groups.items():
            own = part.index.get_indexer(own)
            key = int(np.random.default_rng([seed, 2, int(p)]).integers(1 << 60))
            place = feistel(at.to_numpy()[own], int(n.iloc[own[0]]), key)
            out[own] = np.searchsorted(cuts.iloc[own[0]], place.astype(np.int64), "right")
        return pd.Series(out)

    per_shard = (matrix.agg(F.sum("rows")).first()[0] or 0) / shards
    blocks = max(1, round(per_shard / ROWS_PER_BLOCK))
    key = F.xxhash64(F.lit(seed), F.lit(3), "part", "at")
    dealt = (rows.join(matrix, "part").withColumn("shard", shard_of("part", "at", "rows", "cuts"))
             .withColumn("key", F.shiftrightunsigned(key, 1))
             .withColumn("block", F.floor(F.col("key") / F.lit(2.0**63) * blocks)))
    ahead = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialise(dealt.groupBy("shard", "block").agg(F.count("*").alias("rows"))
                         .select("shard", "block", F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("first")), "block-starts")
    within = Window.partitionBy("shard", "block").orderBy("key", "part", "at")
    return (dealt.select("row", "part", "at", "shard", "key", "block")
            .withColumn("place", F.row_number().over(within)).join(starts, ["shard", "block"])
            .select("row.*", "shard", (F.col("first") + F.col("place") - 1).alias("slot")))


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot in a uniform shuffle into 40 shards of equal row counts.

    ``size`` is the text's bytes plus 16 for the record's header.
    """
    placed = shuffle_into_shards(read_table(spark, folder, "documents"), shards)
    text = F.coalesce(F.col("text"), F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
