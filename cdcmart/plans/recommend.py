"""Products that a customer has not bought yet but might, from what similar customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcmart.operators.joins import items_with_orders
from cdcmart.operators.ranking import dense_rank_by_measures
from cdcmart.sources.lake import written
from cdcmart.sources.tables import SourceTables

#: Random directions onto which buyer sets are projected, one per bit of a customer's hash.
DIRECTIONS = 64
#: Products that are scored per customer: the best-known ones they haven't bought.
CANDIDATES = 50
#: Weight of a customer's taste against how well known a product is.
TASTE = 0.3
#: Most products that are sent to every task for scoring.
BROADCAST_PRODUCTS = 100_000


def product_vectors(history: DataFrame) -> DataFrame:
    """Per product its ``buyers`` and a ``vector`` of its buyer set, from distinct (user_id, product_id).

    Each customer has a random sign per direction, and a product's vector adds up the signs of
    its buyers, less what a product bought at random would get. Products with the same buyers
    have the same direction, those without common taste are about at right angles. So the
    similarity of all products is learned from one sum per line item, without forming pairs.
    """
    sign = [(1 - 2 * F.shiftright(F.xxhash64("user_id"), k).bitwiseAND(1)).cast("double") for k in range(DIRECTIONS)]
    everyone = history.select("user_id").distinct().agg(F.count("*").alias("n"), F.array(*[F.sum(s) for s in sign]).alias("signs")).first()
    sums = history.groupBy("product_id").agg(F.count("*").alias("buyers"), *[F.sum(s).alias(f"s{k}") for k, s in enumerate(sign)])
    share = F.col("buyers") / F.lit(max(everyone.n, 1))
    length = F.sqrt(F.greatest(F.col("buyers") * (1 - share), F.lit(1e-9)) * DIRECTIONS)
    vector = [((F.col(f"s{k}") - share * F.lit(total or 0.0)) / length).cast("float") for k, total in enumerate(everyone.signs)]
    return sums.select("product_id", "buyers", F.array(*vector).alias("vector"))


def product_recommendations(orders: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Per customer ``k`` products missing from their history, best first, and whether their last order has them.

    The model learns from each customer's orders but the last one, which only serves to judge
    it. A product scores by the logarithm of its buyers plus ``TASTE`` times its similarity to
    the customer's products. Scored are the ``CANDIDATES`` products with the most buyers that
    the customer lacks. Customers with a single order get no rows.
    """
    known = orders.filter(F.col("user_id").isNotNull() & F.col("order_number").isNotNull())
    lines = items_with_orders(items.select("order_id", "product_id"), known, ["user_id", "order_number"], how="inner")
    place = F.struct("order_number", "order_id")
    last = lines.groupBy("user_id").agg(F.max(place).alias("last"), F.min(place).alias("first")).filter("first < last")
    bought = written(lines.join(last, "user_id").groupBy("user_id", "product_id").agg(
        F.max(place == F.col("last")).alias("target"), F.max(place < F.col("last")).alias("history")), "customer-products")

    history = bought.filter("history").select("user_id", "product_id")
    vectors = product_vectors(history).withColumn("low_id", -F.col("product_id"))
    products = written(dense_rank_by_measures(vectors, ["buyers", "low_id"], "known").drop("low_id"), "product-vectors")
    customers = written(history.join(products, "product_id").groupBy("user_id").agg(
        F.collect_list("known").alias("own"), *[F.sum(F.col("vector")[i]).alias(f"t{i}") for i in range(DIRECTIONS)])
        .select("user_id", "own", F.array(*[(F.col(f"t{i}") / F.sqrt(F.size("own"))).cast("float") for i in range(DIRECTIONS)]).alias("taste")),
        "customer-tastes")

    # Of the best-known n + CANDIDATES products, a customer with n products lacks CANDIDATES.
    reach = (customers.agg(F.max(F.size("own"))).first()[0] or 0) + max(CANDIDATES, k)
    reached = products.filter(F.col("known") <= reach)
    if reach <= BROADCAST_PRODUCTS:
        reached = F.broadcast(reached)
    lacking = F.slice(F.array_except(F.sequence(F.lit(1), F.size("own") + max(CANDIDATES, k)), F.col("own")), 1, max(CANDIDATES, k))
    similarity = F.aggregate(F.zip_with("taste", "vector", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    scored = customers.select("user_id", "taste", F.explode(lacking).alias("known")).join(reached, "known").select(
        "user_id", "product_id", "known", (F.log("buyers") + TASTE * similarity).alias("score"))
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "known")
    top = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    hits = bought.filter("target").select("user_id", "product_id", F.lit(1).alias("hit"))
    return top.join(hits, ["user_id", "product_id"], "left").select("user_id", "product_id", "rank", F.coalesce("hit", F.lit(0)).alias("hit"))


def product_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = SourceTables.from_folder(spark, folder)
    return product_recommendations(tables.orders, tables.items)


#: Hits of the plain rule: the ten products with the most buyers that a customer lacks.
POPULAR_HITS_SQL = """
WITH lines AS (
  SELECT DISTINCT user_id, order_number, order_id, product_id FROM order_products JOIN shop_orders USING (order_id)
  WHERE user_id IS NOT NULL AND order_number IS NOT NULL),
last AS (
  SELECT user_id, max((order_number, order_id)) AS last FROM lines GROUP BY user_id HAVING count(DISTINCT order_id) > 1),
history AS (SELECT DISTINCT user_id, product_id FROM lines JOIN last USING (user_id) WHERE (order_number, order_id) < last),
target AS (SELECT DISTINCT user_id, product_id FROM lines JOIN last USING (user_id) WHERE (order_number, order_id) = last),
known AS (SELECT product_id, count(*) AS buyers FROM history GROUP BY product_id),
lacking AS (SELECT user_id, k.product_id, buyers FROM last, known k ANTI JOIN history h ON h.user_id = last.user_id AND h.product_id = k.product_id),
best AS (SELECT * FROM lacking QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY buyers DESC, product_id) <= 10)
SELECT count(*) AS hits FROM best JOIN target USING (user_id, product_id)"""
