"""Products that customers accept in place of another one from the same aisle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcmart.operators.joins import items_with_orders, items_with_products
from cdcmart.sources.lake import written
from cdcmart.sources.tables import SourceTables

#: Expected switches that must back a pair before its own past weighs as much as the substitute's buyers.
PRIOR = 20.0


def switches_between(bought: DataFrame) -> DataFrame:
    """How many customers went from ``product_id`` to ``substitute_id`` of the same aisle.

    ``bought`` has one row per user_id and product_id with its aisle_id, ``before`` and ``now``.
    A customer's dropped products meet the new ones of the same aisle, so no task sees all
    pairs of an aisle.
    """
    dropped = bought.filter("before AND NOT now").select("user_id", "aisle_id", "product_id")
    new = bought.filter("now AND NOT before").select("user_id", "aisle_id", F.col("product_id").alias("substitute_id"))
    return dropped.join(new, ["user_id", "aisle_id"]).groupBy("product_id", "substitute_id").agg(F.count("*").alias("switches"))


def product_substitutes(products: DataFrame, orders: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` substitutes per product, best first, and the customers who switched in their last order.

    The model sees no customer's last order. A substitute scores by its buyers, times how many
    more customers than chance predicts switched to it in the latest order before the last one.
    Chance is the number of buyers of both products; ``PRIOR`` keeps rare pairs close to it.
    """
    known = orders.filter(F.col("user_id").isNotNull() & F.col("order_number").isNotNull())
    lines = items_with_orders(items.select("order_id", "product_id"), known, ["user_id", "order_number"], how="inner")
    latest_first = Window.partitionBy("user_id").orderBy(F.col("order_number").desc(), F.col("order_id").desc())
    placed = items_with_products(lines.withColumn("back", F.dense_rank().over(latest_first)), products, ["aisle_id"], how="left")
    bought = written(placed.groupBy("user_id", "product_id").agg(
        F.first("aisle_id").alias("aisle_id"), F.max(F.col("back") == 1).alias("target"), F.max(F.col("back") == 2).alias("latest"),
        F.max(F.col("back") > 2).alias("earlier")), "customer-products").filter("aisle_id IS NOT NULL")

    history = bought.filter("latest OR earlier")
    buyers = written(history.groupBy("aisle_id", "product_id").agg(F.count("*").alias("buyers")), "product-buyers")
    past = written(switches_between(history.withColumnsRenamed({"earlier": "before", "latest": "now"})), "past-switches")

    # Switches per pair of buyers, if customers switched at random within an aisle.
    aisles = buyers.groupBy("aisle_id").agg(F.sum("buyers").cast("double").alias("s"), F.sum(F.col("buyers").cast("double") ** 2).alias("q"))
    pairs = aisles.agg(F.sum(F.col("s") * F.col("s") - F.col("q"))).first()[0] or 0.0
    rate = (past.agg(F.sum("switches")).first()[0] or 0) / pairs if pairs else 0.0

    # A pair without past switches scores by the substitute's buyers alone, so beside the pairs
    # with switches only the best-known k + 1 products of the aisle can be among the best k.
    well_known = Window.partitionBy("aisle_id").orderBy(F.col("buyers").desc(), "product_id")
    leaders = (buyers.withColumn("place", F.row_number().over(well_known)).filter(F.col("place") <= k + 1)
               .select("aisle_id", F.col("product_id").alias("substitute_id")))
    candidates = (buyers.select("aisle_id", "product_id").join(leaders, "aisle_id").filter("product_id != substitute_id")
                  .select("product_id", "substitute_id", F.lit(0).cast("long").alias("switches"))
                  .unionByName(past).groupBy("product_id", "substitute_id").agg(F.sum("switches").alias("seen")))
    scored = (candidates.join(buyers.select("product_id", F.col("buyers").alias("own")), "product_id")
              .join(buyers.select(F.col("product_id").alias("substitute_id"), "buyers"), "substitute_id"))
    chance = F.lit(rate) * F.col("own") * F.col("buyers")
    scored = scored.withColumn("score", F.col("buyers") * (F.col("seen") + PRIOR) / (chance + PRIOR))
    best = Window.partitionBy("product_id").orderBy(F.col("score").desc(), F.col("buyers").desc(), "substitute_id")
    top = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    # Only customers with a history can switch; the others have nothing from before.
    actual = switches_between(bought.select("user_id", "aisle_id", "product_id", (F.col("latest") | F.col("earlier")).alias("before"),
                                            F.col("target").alias("now")))
    return top.join(actual, ["product_id", "substitute_id"], "left").select(
        "product_id", "substitute_id", "rank", F.coalesce("switches", F.lit(0)).alias("switches"))


def product_substitutes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables.from_folder(spark, folder)
    return product_substitutes(t.products, t.orders, t.items)


#: Switches that the plain rule foresees: the five other products of the aisle with the most buyers.
POPULAR_SUBSTITUTES_SQL = """
WITH lines AS (
  SELECT DISTINCT user_id, order_number, order_id, product_id FROM order_products JOIN shop_orders USING (order_id)
  WHERE user_id IS NOT NULL AND order_number IS NOT NULL),
last AS (SELECT user_id, max((order_number, order_id)) AS last FROM lines GROUP BY user_id HAVING count(DISTINCT order_id) > 1),
history AS (SELECT DISTINCT user_id, product_id FROM lines JOIN last USING (user_id) WHERE (order_number, order_id) < last),
target AS (SELECT DISTINCT user_id, product_id FROM lines JOIN last USING (user_id) WHERE (order_number, order_id) = last),
known AS (SELECT product_id, aisle_id, count(*) AS buyers FROM history JOIN products USING (product_id) WHERE aisle_id IS NOT NULL GROUP BY ALL),
best AS (SELECT a.product_id, b.product_id AS substitute_id FROM known a JOIN known b ON a.aisle_id = b.aisle_id AND a.product_id != b.product_id
         QUALIFY row_number() OVER (PARTITION BY a.product_id ORDER BY b.buyers DESC, b.product_id) <= 5),
dropped AS (SELECT * FROM history ANTI JOIN target USING (user_id, product_id)),
fresh AS (SELECT * FROM target ANTI JOIN history USING (user_id, product_id)),
switched AS (SELECT d.product_id, f.product_id AS substitute_id, count(*) AS switches FROM dropped d JOIN fresh f USING (user_id) GROUP BY ALL)
SELECT product_id, substitute_id, coalesce(switches, 0) AS switches FROM best LEFT JOIN switched USING (product_id, substitute_id)"""
