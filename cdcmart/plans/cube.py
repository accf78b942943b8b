"""Sales for every combination of department, aisle, weekday and hour, with all subtotals."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.operators.joins import items_with_orders, items_with_products
from cdcmart.sources.lake import Lake, written
from cdcmart.sources.tables import SourceTables

PRODUCT_DIMENSIONS = ["department_id", "aisle_id"]
ORDER_DIMENSIONS = ["order_dow", "order_hour_of_day"]
DIMENSIONS = PRODUCT_DIMENSIONS + ORDER_DIMENSIONS
CUBE_TABLE = "gold.sales_cube"

#: Rows in which one task counts distinct ids at a time.
ROWS_PER_COUNT = 500_000


def _with_subtotals(rows: DataFrame, over: list[str]) -> DataFrame:
    """Each row once per subset of the columns ``over``, the other ones null.

    ``_dropped`` has a bit for every dimension that a row no longer distinguishes.
    """
    bits = {c: 1 << DIMENSIONS.index(c) for c in over}
    dropped = [sum(b for i, b in enumerate(bits.values()) if n >> i & 1) for n in range(1 << len(over))]

    def kept(c: str) -> Column:
        return F.when(F.col("_more").bitwiseAND(F.lit(bits[c])) == 0, F.col(c)).alias(c)

    before = F.col("_dropped") if "_dropped" in rows.columns else F.lit(0)
    others = [c for c in rows.columns if c not in over and c != "_dropped"]
    return (rows.withColumn("_more", F.explode(F.array(*[F.lit(d) for d in dropped])))
            .select(*others, *[kept(c) for c in over], (before + F.col("_more")).alias("_dropped")))


def _distinct(rows: DataFrame, entity: str, own: list[str], name: str, tasks: int) -> DataFrame:
    """Distinct ids of ``entity`` per group of the cube.

    An id has a single value in each of its ``own`` dimensions, so it is told apart only over
    the others, and their counts add up over its own ones. All rows of an id go to one task, which
    counts its ids per group, so that only counts are repeated per subtotal and shuffled.
    """
    bits = {c: 1 << i for i, c in enumerate(DIMENSIONS) if c not in own}
    subtotals = [sum(b for i, b in enumerate(bits.values()) if n >> i & 1) for n in range(1 << len(bits))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids in _distinct_rows(batches):
            for dropped in subtotals:
                kept = [c for c in DIMENSIONS if not bits.get(c, 0) & dropped]
                told_apart = ids.group_by([entity, *kept], use_threads=False).aggregate([])
                groups = told_apart.group_by(kept, use_threads=False).aggregate([([], "count_all")])
                n = groups.num_rows
                columns = [groups[c] if c in kept else pa.nulls(n, ids.schema.field(c).type) for c in DIMENSIONS]
                yield from pa.table([pa.array([dropped] * n, pa.int32()), *columns, groups["count_all"]],
                                    names=["_dropped", *DIMENSIONS, name]).to_batches()

    rows = rows.filter(F.col(entity).isNotNull()).select(entity, *DIMENSIONS)
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in DIMENSIONS)
    counts = (rows.repartition(tasks, entity).mapInArrow(count, f"_dropped int, {kinds}, {name} long")
              .groupBy("_dropped", *DIMENSIONS).agg(F.sum(name).alias(name)))
    return _with_subtotals(counts, own) if own else counts


def _distinct_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The distinct rows of all ``batches`` as one table, or none; repeats are dropped while reading."""
    held, room = [], ROWS_PER_COUNT
    for batch in batches:
        held.append(batch)
        room -= batch.num_rows
        if room < 0:
            held = _once(held).to_batches()
            room = max(ROWS_PER_COUNT, sum(b.num_rows for b in held))
    if held:
        yield _once(held)


def _once(batches: list[pa.RecordBatch]) -> pa.Table:
    rows = pa.Table.from_batches(batches)
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])


def sales_cube(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Line items, reorders and distinct orders, products and customers per group and subtotal.

    ``level`` names the columns that a row is broken down by, none for the grand total, so a
    subtotal differs from a group of unknown values. Line items of unknown products or orders
    count under null. Line items must be unique on (order_id, product_id).
    """
    facts = items_with_products(
        items_with_orders(items.select("order_id", "product_id", "reordered"), orders, ["user_id", *ORDER_DIMENSIONS]),
        products, PRODUCT_DIMENSIONS)
    facts = written(facts, "sales-facts")
    sums = facts.groupBy(*DIMENSIONS).agg(F.count("*").alias("total_items"), F.sum("reordered").alias("total_reorders"))
    measures = ["total_items", "total_reorders", "distinct_orders", "distinct_products", "unique_customers"]
    parts = _with_subtotals(sums, DIMENSIONS)
    tasks = max(facts.sparkSession.sparkContext.defaultParallelism, math.ceil(facts.count() / ROWS_PER_COUNT))
    # A product may hold a large share of all line items, so its repeats are dropped before they meet in one task.
    sold = facts.select("product_id", *DIMENSIONS).distinct()
    for part in (_distinct(facts, "order_id", ORDER_DIMENSIONS, "distinct_orders", tasks),
                 _distinct(sold, "product_id", PRODUCT_DIMENSIONS, "distinct_products", tasks),
                 _distinct(facts, "user_id", [], "unique_customers", tasks)):
        parts = parts.unionByName(part, allowMissingColumns=True)
    cube = parts.groupBy("_dropped", *DIMENSIONS).agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    level = F.concat_ws(",", *[F.when(F.col("_dropped").bitwiseAND(F.lit(1 << i)) == 0, F.lit(c)) for i, c in enumerate(DIMENSIONS)])
    counts = [m if m == "total_reorders" else F.coalesce(m, F.lit(0)).alias(m) for m in measures]
    return cube.select(level.alias("level"), *DIMENSIONS, *counts)


def sales_cube_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Compute the cube from the extracts and publish it as gold.sales_cube."""
    lake = lake or Lake.scratch(spark, "cube")
    t = SourceTables.from_folder(spark, folder)
    lake.replace(sales_cube(t.products, t.orders, t.items), CUBE_TABLE)
    return lake.read(CUBE_TABLE)


SALES_CUBE_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(department_id) = 0 THEN 'department_id' END, CASE WHEN grouping(aisle_id) = 0 THEN 'aisle_id' END,
                 CASE WHEN grouping(order_dow) = 0 THEN 'order_dow' END,
                 CASE WHEN grouping(order_hour_of_day) = 0 THEN 'order_hour_of_day' END) AS level,
       department_id, aisle_id, order_dow, order_hour_of_day, count(*) AS total_items, CAST(sum(reordered) AS BIGINT) AS total_reorders,
       count(DISTINCT order_id) AS distinct_orders, count(DISTINCT product_id) AS distinct_products, count(DISTINCT user_id) AS unique_customers
FROM (SELECT DISTINCT * FROM order_products) LEFT JOIN products USING (product_id) LEFT JOIN shop_orders USING (order_id)
GROUP BY CUBE (department_id, aisle_id, order_dow, order_hour_of_day)"""
