"""Batch reads of the source extracts and the change log."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.specs import AISLES, DEPARTMENTS, ORDER_PRODUCTS, ORDERS, PRODUCTS, RECORD_SCHEMA, TableSpec


def read_source_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """A source extract in Parquet, cast to the declared schema, columns in source order."""
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_change_log(spark: SparkSession, path: str) -> DataFrame:
    """The change records (topic, partition, offset, timestamp, key, value) as a batch."""
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA.fields])


#: Rows that one task sorts or keeps in a hash table at a time.
ROWS_PER_TASK = 250_000


def spread(df: DataFrame, key: str | tuple[str, ...], rows: int) -> DataFrame:
    """``df`` hash-partitioned on ``key``, one column or several, with more partitions the more ``rows`` it has.

    Left to itself, Spark merges partitions until there is one per core or their compressed size
    reaches 64 MB. Narrow rows compress so well that a task then needs gigabytes to sort them.
    """
    keys = [key] if isinstance(key, str) else key
    tasks = math.ceil(rows / ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df.repartition(*keys)


def distinct_rows(df: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Drop exact repeats of rows whose copies share their key.

    Deduplicating on the key alone is equivalent when equal keys mean equal rows. The rows
    are hash-partitioned on the first key column only: that clustering satisfies the
    deduplication and is reused by the joins on that column (line items to orders) that
    follow, so the largest table is shuffled once instead of twice. Rows are counted from the
    file footers first, to bound what a task holds (see ``spread``).
    """
    keys = list(keys)
    return spread(df, keys[0], df.count()).dropDuplicates(keys)


@dataclass
class SourceTables:
    """The five source tables, line items with exact repeats removed."""

    aisles: DataFrame
    departments: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> SourceTables:
        """Load the extracts named after each spec's snapshot file in ``folder``."""
        def load(spec: TableSpec) -> DataFrame:
            return read_source_table(spark, f"{folder}/{spec.snapshot}.parquet", spec)

        return cls(
            aisles=load(AISLES),
            departments=load(DEPARTMENTS),
            products=load(PRODUCTS),
            orders=load(ORDERS),
            items=distinct_rows(load(ORDER_PRODUCTS), ORDER_PRODUCTS.keys),
        )
