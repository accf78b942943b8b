"""Erase customers from every layer, as a data-protection request demands.

The source extracts and the change log are written anew without the customers' rows. Bronze and
silver are derived from those two, so they are built again from what is left, into a lake of
their own, and their streams go on from there. Nothing old is deleted here: readers move to the
new folder and lake first, then the old ones can go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.operators.changes import decode_records, records_for_topic
from cdcmart.plans.layers import CHANGE_LOG, current_tables
from cdcmart.sources.lake import Lake, written
from cdcmart.specs import ORDER_PRODUCTS, ORDERS

LOG = CHANGE_LOG.removesuffix(".parquet")
#: Customers that a run without given ones erases.
DEFAULT_CUSTOMERS = 10


def customer_orders(orders: DataFrame, records: DataFrame, user_ids: list[int]) -> DataFrame:
    """Ids of all orders that an extract's row, or any image in the change log, links to the customers."""
    changes = decode_records(records_for_topic(records, ORDERS), ORDERS)
    images = changes.select(F.explode(F.array("env.before", "env.after")).alias("row")).select("row.order_id", "row.user_id")
    linked = orders.select("order_id", "user_id").unionByName(images)
    return linked.filter(F.col("user_id").isin(user_ids) & F.col("order_id").isNotNull()).select("order_id").distinct()


def without_orders(name: str, rows: DataFrame, erased: DataFrame) -> DataFrame:
    """``rows`` of the extract or change log ``name`` without those of the ``erased`` order ids.

    A change record belongs to the order that its key names, whatever its value holds. Other
    rows stay as they are, repeats included.
    """
    if name != LOG:
        return rows.join(erased, "order_id", "left_anti").select(rows.columns)
    topics = [spec.topic() for spec in (ORDERS, ORDER_PRODUCTS)]
    named = F.when(F.col("topic").isin(topics), F.get_json_object(F.col("key").cast("string"), "$.order_id").try_cast("long"))
    return rows.withColumn("named_order", named).join(erased, F.col("named_order") == F.col("order_id"), "left_anti").select(rows.columns)


def erase_customers(spark: SparkSession, folder: str, user_ids: list[int], lake: Lake) -> DataFrame:
    """Write ``folder``'s orders, line items and change log without the customers, and build their layers.

    The new tables lie in ``lake``'s folder ``source``, which takes the place of ``folder``; a
    second run over it with the same customers erases nothing. Returns table_name, rows_before,
    rows_erased and rows_left per table.
    """
    read = lambda name, root=folder: spark.read.parquet(f"{root}/{name}.parquet")
    target, names = source_folder(lake), (ORDERS.snapshot, ORDER_PRODUCTS.snapshot, LOG)
    erased = written(customer_orders(read(ORDERS.snapshot), read(LOG), user_ids), "erased-orders")
    report = []
    for name in names:
        without_orders(name, read(name), erased).write.parquet(f"{target}/{name}.parquet")
        before, left = read(name).count(), read(name, target).count()
        report.append((name, before, before - left, left))
    current_tables(spark, target, lake, (ORDERS, ORDER_PRODUCTS))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")


def source_folder(lake: Lake) -> str:
    return f"{lake.root}/source"


def erase_customers_job(spark: SparkSession, folder: str, user_ids: list[int] | None = None, lake: Lake | None = None) -> DataFrame:
    """Erase customers, by default those with the ten smallest ids, from the extracts, the change log and the layers."""
    if user_ids is None:
        users = spark.read.parquet(f"{folder}/{ORDERS.snapshot}.parquet").select("user_id").dropna().distinct()
        user_ids = [r.user_id for r in users.orderBy("user_id").limit(DEFAULT_CUSTOMERS).collect()]
    return erase_customers(spark, folder, user_ids, lake or Lake.scratch(spark, "erasure"))


#: Rows erased per table for the default customers.
ERASE_CUSTOMERS_SQL = """
WITH users AS (SELECT DISTINCT user_id FROM shop_orders WHERE user_id IS NOT NULL ORDER BY user_id LIMIT 10),
values_ AS (
  SELECT try(decode(value)) AS t FROM change_records WHERE topic = 'grocer.source.orders' AND value IS NOT NULL),
envelopes AS (
  SELECT CAST(t AS JSON) AS j FROM values_ WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END),
images AS (SELECT unnest([json_extract(j, '$.before'), json_extract(j, '$.after')]) AS row FROM envelopes),
linked AS (
  SELECT order_id, user_id FROM shop_orders
  UNION ALL SELECT TRY_CAST(row->>'order_id' AS BIGINT), TRY_CAST(row->>'user_id' AS BIGINT) FROM images),
gone AS (SELECT DISTINCT order_id FROM linked SEMI JOIN users USING (user_id) WHERE order_id IS NOT NULL),
counts AS (
  SELECT 'shop_orders' AS table_name, count(*) AS rows_before, count(g.order_id) AS rows_erased
  FROM shop_orders t LEFT JOIN gone g USING (order_id)
  UNION ALL SELECT 'order_products', count(*), count(g.order_id) FROM order_products t LEFT JOIN gone g USING (order_id)
  UNION ALL SELECT 'change_records', count(*), count(g.order_id) FROM change_records t LEFT JOIN gone g
    ON topic IN ('grocer.source.orders', 'grocer.source.order_products_prior')
   AND g.order_id = TRY_CAST(json_extract_string(decode(key), '$.order_id') AS BIGINT))
SELECT *, rows_before - rows_erased AS rows_left FROM counts"""
