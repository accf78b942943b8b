"""Live views maintained by Structured Streaming from the change topics.

No query sets a watermark: the views must stay exact however late a record arrives, so
state is kept for every window or key (use the RocksDB state store for large state).
Counts per window or product replace their table with each micro-batch. Views with a row per
order, customer or change only add what a micro-batch changed. Every query is checkpointed and
resumes after a stop without counting anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdcmart.functions.columns import epoch_ms_to_timestamp, utf8_text
from cdcmart.operators.changes import decode_records, parsed_changes
from cdcmart.plans.history import _parsed_sql
from cdcmart.sources.keyed_table import KeyedTable
from cdcmart.sources.lake import Lake
from cdcmart.sources.streams import change_stream_source, foreach_batch_sink
from cdcmart.specs import DEFAULT_TOPIC_PREFIX, ORDER_PRODUCTS, ORDERS
from cdcmart.streaming.layer_jobs import run_to_end

CHANGE_LOG = "change_records.parquet"


def publish_complete(lake: Lake, table: str):
    """foreachBatch callback for complete output: each batch is the whole result."""
    def fn(batch: DataFrame, batch_id: int) -> None:
        lake.replace(batch, table)
    return fn


def publish_by_key(table: KeyedTable):
    """foreachBatch callback for update output: an emitted row replaces the one of its key.

    The micro-batch is read more than once; its state version is fixed, so the reads agree.
    """
    def fn(batch: DataFrame, batch_id: int) -> None:
        table.put(batch.withColumn("_version", F.lit(batch_id).cast("long")))
    return fn


BATCH = "_batch"


def publish_new_changes(lake: Lake, table: str):
    """foreachBatch callback that appends the changes whose best copy came with this batch.

    Each batch is a partition of its own, so a batch repeated after a failure replaces its rows
    instead of adding them again.
    """
    def fn(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(F.col("first.seen") == F.col("last_seen")).select(
            "topic", "first.partition", "first.offset", "first.timestamp", "key", "value",
            (F.col("first_seen") < F.col("last_seen")).alias("corrects"), F.lit(batch_id).cast("long").alias(BATCH))
        if new.isEmpty():
            return
        if lake.exists(table):
            lake.replace_partitions(new, table, BATCH, [batch_id])
        else:
            lake.create_partitioned(new, table, BATCH)
    return fn


def distinct_changes(lake: Lake) -> DataFrame:
    """The appended changes: topic, partition, offset, timestamp, key and value of one copy each.

    A copy with a smaller offset that came in a later batch was added as a correction, and the
    row it corrects is left out. Topics deliver their records in order, so there are few or none.
    """
    rows = lake.read(DISTINCT_CHANGES)
    change = ["topic", "key", "value"]
    best = rows.filter("corrects").groupBy(*change).agg(F.min("offset").alias("best"))
    kept = rows.join(best, change, "left").filter(F.col("best").isNull() | (F.col("offset") == F.col("best")))
    return kept.select("topic", "partition", "offset", "timestamp", "key", "value")


def orders_per_hour(records: DataFrame) -> DataFrame:
    """Changes of the orders topic counted per UTC commit hour by operation.

    Each change counts once per (order_id, lsn), so exact repeats and re-sent copies do not
    inflate the counts.
    """
    changes = parsed_changes(records, ORDERS).dropDuplicates(["order_id", "lsn"])
    hourly = changes.groupBy(F.window(epoch_ms_to_timestamp(F.col("source_ts_ms")), "1 hour").alias("w")).agg(
        F.count(F.when(F.col("op") == "c", True)).alias("created"),
        F.count(F.when(F.col("op") == "u", True)).alias("updated"),
        F.count(F.when(F.col("op") == "d", True)).alias("deleted"),
    )
    return hourly.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "created", "updated", "deleted")


def product_net_adds(records: DataFrame) -> DataFrame:
    """Line items inserted minus deleted per product, each change once per (key, lsn)."""
    changes = parsed_changes(records, ORDER_PRODUCTS).filter(F.col("op").isin("c", "d"))
    changes = changes.dropDuplicates(["key_text", "lsn"])
    g = changes.groupBy("product_id").agg(
        F.count(F.when(F.col("op") == "c", True)).alias("inserts"),
        F.count(F.when(F.col("op") == "d", True)).alias("deletes"),
    )
    return g.select("product_id", "inserts", "deletes", (F.col("inserts") - F.col("deletes")).alias("net"))


def first_copies(records: DataFrame) -> DataFrame:
    """Per distinct (topic, key, value), the copy with the smallest offset (null values dropped).

    first: offset, partition and timestamp of that copy, and when its micro-batch was ``seen``;
    first_seen and last_seen: the same for all copies. A change is new in the batch that it was
    last seen in, if that is also when its first copy was.
    """
    copy = F.struct("offset", "partition", "timestamp", F.current_timestamp().alias("seen"))
    return records.filter(F.col("value").isNotNull()).withColumn("copy", copy).groupBy("topic", "key", "value").agg(
        F.min("copy").alias("first"), F.min("copy.seen").alias("first_seen"), F.max("copy.seen").alias("last_seen"))


def throughput(records: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Records, tombstones and value bytes per topic and epoch-aligned arrival window."""
    once = records.dropDuplicates(["topic", "partition", "offset"])
    g = once.groupBy("topic", F.window("timestamp", window).alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("value").isNull(), True)).alias("tombstones"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
    )
    return g.select("topic", F.col("w.start").alias("window_start"), "records", "tombstones", "value_bytes")


def user_last_orders(records: DataFrame) -> DataFrame:
    """Per customer: orders created through the change stream and the latest creation time.

    A customer's state is the set of their created order ids, so re-sent or late inserts change
    nothing twice.
    """
    inserts = parsed_changes(records, ORDERS).filter((F.col("op") == "c") & F.col("user_id").isNotNull())
    return inserts.groupBy("user_id").agg(
        F.size(F.collect_set("order_id")).cast("long").alias("orders_created"),
        epoch_ms_to_timestamp(F.max("source_ts_ms")).alias("last_created_at"))


def order_baskets(order_records: DataFrame, item_records: DataFrame) -> DataFrame:
    """Every created order with its basket: order_id, user_id, created_at, items, last_item_at.

    Both streams meet in one state per order: the newest insert of the order itself, the set of
    its products and the time of the latest one. It doesn't matter which comes first or how much
    later the rest does. Orders of which only items are known yet are kept but not shown.
    Updates and deletes don't count.
    """
    def inserts(records: DataFrame, spec, *columns) -> DataFrame:
        rows = decode_records(records, spec).filter(F.col("env.op") == "c")
        for key in spec.keys:
            rows = rows.filter(F.col(f"env.after.{key}").isNotNull())
        return rows.select(F.col("env.after.order_id").alias("order_id"), *columns)

    created = F.col("env.source.ts_ms").try_cast("long")
    newest = F.struct(F.col("env.ts_ms").try_cast("long").alias("ts_ms"), F.col("env.source.lsn").alias("lsn"), F.col("offset"),
                      F.col("env.after.user_id").alias("user_id"), created.alias("created"))
    orders = inserts(order_records, ORDERS, newest.alias("made"))
    items = inserts(item_records, ORDER_PRODUCTS, F.col("env.after.product_id").alias("product_id"), created.alias("added"))
    known = orders.unionByName(items, allowMissingColumns=True).groupBy("order_id").agg(
        F.max("made").alias("made"), F.size(F.collect_set("product_id")).cast("long").alias("items"), F.max("added").alias("added"))
    return known.filter(F.col("made").isNotNull()).select(
        "order_id", F.col("made.user_id").alias("user_id"), epoch_ms_to_timestamp(F.col("made.created")).alias("created_at"),
        "items", epoch_ms_to_timestamp(F.col("added")).alias("last_item_at"))


DISTINCT_CHANGES = "bronze.distinct_changes"


def user_last_order_table(lake: Lake) -> KeyedTable:
    return KeyedTable(lake, "gold.live_user_last_order", ["user_id"])


def order_basket_table(lake: Lake) -> KeyedTable:
    return KeyedTable(lake, "gold.live_order_baskets", ["order_id"])


def _records(spark: SparkSession, source: str, topic: str | None, fmt: str, max_per_trigger: int | None):
    return change_stream_source(spark, source, topic, fmt, max_per_trigger)


def start_live_orders_per_hour(spark: SparkSession, source: str, lake: Lake, fmt: str = "parquet",
                               trigger: str | None = "availableNow", max_per_trigger: int | None = None,
                               prefix: str = DEFAULT_TOPIC_PREFIX) -> StreamingQuery:
    view = orders_per_hour(_records(spark, source, ORDERS.topic(prefix), fmt, max_per_trigger))
    return foreach_batch_sink(view, publish_complete(lake, "gold.live_orders_per_hour"),
                              lake.checkpoint("live_orders_per_hour"), None, trigger, "complete")


def start_live_product_net_adds(spark: SparkSession, source: str, lake: Lake, fmt: str = "parquet",
                                trigger: str | None = "availableNow", max_per_trigger: int | None = None,
                                prefix: str = DEFAULT_TOPIC_PREFIX) -> StreamingQuery:
    view = product_net_adds(_records(spark, source, ORDER_PRODUCTS.topic(prefix), fmt, max_per_trigger))
    return foreach_batch_sink(view, publish_complete(lake, "gold.live_product_net_adds"),
                              lake.checkpoint("live_product_net_adds"), None, trigger, "complete")


def start_change_stream_dedup(spark: SparkSession, source: str, lake: Lake, fmt: str = "parquet",
                              trigger: str | None = "availableNow", max_per_trigger: int | None = None) -> StreamingQuery:
    view = first_copies(_records(spark, source, None, fmt, max_per_trigger))
    return foreach_batch_sink(view, publish_new_changes(lake, DISTINCT_CHANGES), lake.checkpoint("change_stream_dedup"),
                              None, trigger, "update")


def start_topic_throughput(spark: SparkSession, source: str, lake: Lake, fmt: str = "parquet",
                           trigger: str | None = "availableNow",
                           max_per_trigger: int | None = None) -> StreamingQuery:
    view = throughput(_records(spark, source, None, fmt, max_per_trigger))
    return foreach_batch_sink(view, publish_complete(lake, "gold.topic_throughput"),
                              lake.checkpoint("topic_throughput"), None, trigger, "complete")


def start_live_user_last_order(spark: SparkSession, source: str, lake: Lake, fmt: str = "parquet",
                               trigger: str | None = "availableNow", max_per_trigger: int | None = None,
                               prefix: str = DEFAULT_TOPIC_PREFIX) -> StreamingQuery:
    view = user_last_orders(_records(spark, source, ORDERS.topic(prefix), fmt, max_per_trigger))
    return foreach_batch_sink(view, publish_by_key(user_last_order_table(lake)),
                              lake.checkpoint("live_user_last_order"), None, trigger, "update")


def start_live_order_baskets(spark: SparkSession, source: str, lake: Lake, fmt: str = "parquet",
                             trigger: str | None = "availableNow", max_per_trigger: int | None = None,
                             prefix: str = DEFAULT_TOPIC_PREFIX) -> StreamingQuery:
    orders, items = (_records(spark, source, spec.topic(prefix), fmt, max_per_trigger) for spec in (ORDERS, ORDER_PRODUCTS))
    return foreach_batch_sink(order_baskets(orders, items), publish_by_key(order_basket_table(lake)),
                              lake.checkpoint("live_order_baskets"), None, trigger, "update")


def _finished(spark: SparkSession, folder: str, start) -> Lake:
    """A fresh lake in which a live view has read the whole change log."""
    lake = Lake.scratch(spark, "live")
    lake.ensure_namespaces()
    run_to_end(start(spark, f"{folder}/{CHANGE_LOG}", lake))
    return lake


def _run(spark: SparkSession, folder: str, start, table: str) -> DataFrame:
    return _finished(spark, folder, start).read(table)


def live_orders_per_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, start_live_orders_per_hour, "gold.live_orders_per_hour")


def live_product_net_adds_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, start_live_product_net_adds, "gold.live_product_net_adds")


def change_stream_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_changes(_finished(spark, folder, start_change_stream_dedup)).select(
        "topic", "partition", "offset", "timestamp", utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"))


def topic_throughput_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, start_topic_throughput, "gold.topic_throughput")


def live_user_last_order_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_last_order_table(_finished(spark, folder, start_live_user_last_order)).read().drop("_version")


def live_order_baskets_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_basket_table(_finished(spark, folder, start_live_order_baskets)).read().drop("_version")


# ---------------------------------------------------------------------------------------
# Check SQL (DuckDB): the final result after the whole change log.

LIVE_ORDERS_PER_HOUR_SQL = f"""WITH {_parsed_sql(ORDERS)},
d AS (SELECT DISTINCT ON (order_id, lsn) * FROM parsed),
b AS (SELECT time_bucket(INTERVAL 1 HOUR, make_timestamp(source_ts_ms * 1000)) AS window_start, op FROM d)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) FILTER (WHERE op = 'c') AS created, count(*) FILTER (WHERE op = 'u') AS updated,
       count(*) FILTER (WHERE op = 'd') AS deleted
FROM b GROUP BY window_start"""

LIVE_PRODUCT_NET_ADDS_SQL = f"""WITH {_parsed_sql(ORDER_PRODUCTS)},
d AS (SELECT DISTINCT ON (key_text, lsn) * FROM parsed WHERE op IN ('c', 'd'))
SELECT product_id, count(*) FILTER (WHERE op = 'c') AS inserts, count(*) FILTER (WHERE op = 'd') AS deletes,
       count(*) FILTER (WHERE op = 'c') - count(*) FILTER (WHERE op = 'd') AS net
FROM d GROUP BY product_id"""

CHANGE_STREAM_DEDUP_SQL = """
SELECT topic, arg_min(partition, "offset") AS partition, min("offset") AS "offset",
       arg_min(timestamp, "offset") AS timestamp, decode(key) AS key, try(decode(value)) AS value
FROM change_records WHERE value IS NOT NULL GROUP BY topic, key, value"""

TOPIC_THROUGHPUT_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM change_records)
SELECT topic, time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start, count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS tombstones,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM d GROUP BY ALL"""

LIVE_USER_LAST_ORDER_SQL = f"""WITH {_parsed_sql(ORDERS)}
SELECT user_id, count(DISTINCT order_id) AS orders_created,
       make_timestamp(max(source_ts_ms) * 1000) AS last_created_at
FROM parsed WHERE op = 'c' AND user_id IS NOT NULL GROUP BY user_id"""

LIVE_ORDER_BASKETS_SQL = f"""WITH {_parsed_sql(ORDERS, "o_")}, {_parsed_sql(ORDER_PRODUCTS, "i_")},
items AS (
  SELECT order_id, count(DISTINCT product_id) AS items, max(source_ts_ms) AS last_ms
  FROM i_parsed WHERE op = 'c' AND order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id),
made AS (
  SELECT DISTINCT ON (order_id) order_id, user_id, source_ts_ms FROM o_parsed WHERE op = 'c' AND order_id IS NOT NULL
  ORDER BY order_id, ts_ms DESC NULLS LAST, lsn DESC NULLS LAST, "offset" DESC)
SELECT order_id, user_id, make_timestamp(source_ts_ms * 1000) AS created_at, coalesce(items, 0) AS items,
       make_timestamp(last_ms * 1000) AS last_item_at
FROM made LEFT JOIN items USING (order_id)"""
