"""Basket analytics over line items: co-purchase pairs, rules, itemsets, aisle affinity,
basket sizes, cart positions, heavy hitters and co-purchase centrality.

Line items must be unique on (order_id, product_id) (deduplicated extracts or silver state).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.sources.lake import written
from cdcmart.sources.tables import SourceTables

#: Line items of whole orders that a task of the co-purchase ranking holds at a time.
LINES_PER_BLOCK = 1_000_000


def _frequent_products(items: DataFrame, min_orders: int) -> DataFrame:
    return (items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
            .filter(F.col("_orders") >= min_orders).select("product_id"))


def product_pair_counts(items: DataFrame, min_orders: int = 20) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders.

    A pair is never more frequent than either of its products, so baskets are first cut
    to products bought in ``min_orders`` orders (the Apriori bound). Pairs are formed per
    basket, whose size is bounded by a cart, and aggregated with map-side combining.
    """
    baskets = items.select("order_id", "product_id").join(
        _frequent_products(items, min_orders), "product_id", "left_semi")
    a = baskets.alias("a")
    b = baskets.alias("b")
    pairs = a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.product_id") < F.col("b.product_id")))
    counts = pairs.groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b")) \
        .agg(F.count(F.lit(1)).alias("orders"))
    return counts.filter(F.col("orders") >= min_orders)


def association_rules(items: DataFrame, min_orders: int = 20, min_confidence: float = 0.05) -> DataFrame:
    """Rules "if antecedent then consequent" over frequent product pairs.

    support = together / N, confidence = together / orders with the antecedent,
    lift = confidence / (orders with the consequent / N), N = orders with any item.
    """
    n = items.agg(F.countDistinct("order_id").cast("double")).scalar()
    pairs = product_pair_counts(items, min_orders)
    both = pairs.select(F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "orders") \
        .unionByName(pairs.select(F.col("product_b").alias("antecedent"),
                                  F.col("product_a").alias("consequent"), "orders"))
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    ante = per_product.select(F.col("product_id").alias("antecedent"), F.col("_n").alias("_na"))
    cons = per_product.select(F.col("product_id").alias("consequent"), F.col("_n").alias("_nc"))
    rules = both.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("orders") / F.col("_na")
    out = rules.select(
        "antecedent", "consequent", F.col("orders").alias("orders_together"),
        (F.col("orders") / n).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("_nc") / n)).alias("lift"),
    )
    return out.filter(F.col("confidence") >= min_confidence)


def frequent_itemsets(items: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Every product set contained in at least ceil(min_support x N) baskets.

    Uses Spark's parallel FP-growth, which counts in ceil(min_support x N) exactly.
    """
    baskets = items.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("orders"),
    )


def aisle_pair_affinity(products: DataFrame, items: DataFrame) -> DataFrame:
    """Aisle pairs shopped in the same order, with lift over independent choice.

    lift = (orders / N) / ((orders with a / N) x (orders with b / N)).
    """
    aisles = (items.select("order_id", "product_id")
              .join(products.select("product_id", "aisle_id").filter(F.col("aisle_id").isNotNull()), "product_id")
              .select("order_id", "aisle_id").distinct())
    n = aisles.agg(F.countDistinct("order_id").cast("double")).scalar()
    per_aisle = aisles.groupBy("aisle_id").agg(F.count(F.lit(1)).alias("_n"))
    a = aisles.alias("a")
    b = aisles.alias("b")
    pairs = a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.aisle_id") < F.col("b.aisle_id")))
    counts = pairs.groupBy(F.col("a.aisle_id").alias("aisle_a"), F.col("b.aisle_id").alias("aisle_b")) \
        .agg(F.count(F.lit(1)).alias("orders"))
    na = per_aisle.select(F.col("aisle_id").alias("aisle_a"), F.col("_n").alias("_na"))
    nb = per_aisle.select(F.col("aisle_id").alias("aisle_b"), F.col("_n").alias("_nb"))
    out = counts.join(na, "aisle_a").join(nb, "aisle_b")
    lift = (F.col("orders") / n) / ((F.col("_na") / n) * (F.col("_nb") / n))
    return out.select("aisle_a", "aisle_b", "orders", lift.alias("lift"))


def basket_sizes(items: DataFrame) -> DataFrame:
    """Distinct products per order (orders with items only)."""
    return items.groupBy("order_id").agg(F.countDistinct("product_id").alias("basket_size"))


def basket_size_distribution(items: DataFrame) -> DataFrame:
    """How many orders have 1, 2, 3, ... distinct products, and their share."""
    sizes = basket_sizes(items)
    total = sizes.agg(F.count(F.lit(1)).cast("double")).scalar()
    dist = sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("orders"))
    return dist.select(F.col("basket_size").cast("long"), "orders", (F.col("orders") / total).alias("share"))


def cart_position_by_product(items: DataFrame) -> DataFrame:
    """Mean cart position per product and the share of its purchases added first."""
    out = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.avg("add_to_cart_order").alias("mean_cart_position"),
        F.count(F.when(F.col("add_to_cart_order") == 1, True)).alias("_first"),
    )
    return out.select("product_id", "purchases", "mean_cart_position",
                      (F.col("_first") / F.col("purchases")).alias("first_in_cart_share"))


def approx_basket_size_quantiles(orders: DataFrame, items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile basket size per weekday and hour."""
    sizes = basket_sizes(items).join(orders.select("order_id", "order_dow", "order_hour_of_day"), "order_id", "left")
    q = F.percentile_approx("basket_size", [0.5, 0.9, 0.99], accuracy)
    out = sizes.groupBy("order_dow", "order_hour_of_day").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return out.select("order_dow", "order_hour_of_day", "orders",
                      F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"),
                      F.col("_q")[2].cast("long").alias("p99"))


def approx_heavy_hitter_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all line items, with their item counts.

    Per-product counting is a map-side-combined aggregate whose shuffle is one row per
    product and task, so the counts are exact at the cost a sketch would have.
    """
    n = items.agg(F.count(F.lit(1)).cast("double")).scalar()
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("items"))
    return per_product.filter(F.col("items") >= F.lit(share) * n)


def approx_unique_users_per_product(orders: DataFrame, items: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct buyers per product, from a HyperLogLog sketch of 2^``precision`` counters.

    The relative error is about 0.8 % at 14. A sketch grows with its buyers, so rarely
    bought products cost a few bytes each.
    """
    facts = items.select("order_id", "product_id").join(orders.select("order_id", "user_id"), "order_id", "left")
    return facts.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).cast("double").alias("unique_users"))


def copurchase_pagerank(items: DataFrame, damping: float = 0.85, tol: float = 1e-9,
                        max_iter: int = 500) -> DataFrame:
    """PageRank over the co-purchase graph, without materialising the graph's edges.

    w(a, b) = orders holding both a and b. With W(a) = sum of w(a, .) = sum over a's orders of
    (basket size - 1), the incoming mass of b is sum over b's orders o of s(o) - deg(b) r(b)/W(b),
    where s(o) = sum over o's products of r(a)/W(a). Each iteration is therefore two sums over line
    items (by order, then by product) instead of a pass over all product pairs. Whole orders stay
    together in blocks of bounded size, and only each block's products and their scores are shuffled,
    not its line items. The rank vector (one row per product) is checkpointed to the shared
    checkpoint folder after every iteration, which keeps each iteration's plan constant in
    size and lets a lost executor recompute at most one iteration.
    """
    spark = items.sparkSession
    sizes = items.groupBy("order_id").agg(F.countDistinct("product_id").alias("_size"))
    multi = written(items.select("order_id", "product_id").distinct().join(sizes.filter(F.col("_size") >= 2), "order_id"),
                    "baskets")
    nodes = multi.groupBy("product_id").agg(
        F.sum(F.col("_size") - 1).cast("double").alias("_out"), F.count(F.lit(1)).cast("double").alias("_deg"))
    nodes = nodes.persist()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "product_id long, score double")
    base = (1.0 - damping) / n
    ranks = nodes.select("product_id", "_out", "_deg", F.lit(1.0 / n).alias("score")).checkpoint()
    blocks = max(spark.sparkContext.defaultParallelism, math.ceil(multi.count() / LINES_PER_BLOCK))
    lines = (multi.select(F.pmod(F.xxhash64("order_id"), F.lit(blocks)).alias("_block"), "order_id", "product_id")
             .repartition(blocks, "_block").sortWithinPartitions("_block").persist())
    sold = lines.select(F.col("_block").alias("_sold_in"), F.col("product_id").alias("_sold")).distinct().persist()
    for _ in range(max_iter):
        share = ranks.select(F.col("product_id").alias("_sold"), (F.col("score") / F.col("_out")).alias("_share"))
        incoming = (lines.groupBy("_block").cogroup(sold.join(share, "_sold").groupBy("_sold_in"))
                    .applyInArrow(_passed_on, "product_id long, _in double").groupBy("product_id").agg(F.sum("_in").alias("_in")))
        nxt = ranks.join(incoming, "product_id", "left").select(
            "product_id", "_out", "_deg",
            (F.lit(base) + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0))
                                             - F.col("_deg") * F.col("score") / F.col("_out"))).alias("score"),
            F.col("score").alias("_prev"),
        )
        nxt = nxt.checkpoint()
        delta = nxt.agg(F.max(F.abs(F.col("score") - F.col("_prev")))).first()[0]
        ranks = nxt.drop("_prev")
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"scores still change by {delta} after {max_iter} iterations")
    for kept in (lines, sold, nodes):
        kept.unpersist()
    return ranks.select("product_id", "score")


def _passed_on(lines: pa.Table, shares: pa.Table) -> pa.Table:
    """What each product of a block of whole orders receives: the shares of all products in its orders."""
    place = pc.index_in(lines["product_id"], value_set=shares["_sold"].combine_chunks()).to_numpy()
    order = lines["order_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    per_order = np.bincount(order, weights=shares["_share"].to_numpy()[place])
    received = np.bincount(place, weights=per_order[order], minlength=shares.num_rows)
    return pa.table({"product_id": shares["_sold"], "_in": received})


def _tables(spark: SparkSession, folder: str) -> SourceTables:
    return SourceTables.from_folder(spark, folder)


def product_pair_counts_job(spark: SparkSession, folder: str, min_orders: int = 20) -> DataFrame:
    return product_pair_counts(_tables(spark, folder).items, min_orders)


def association_rules_job(spark: SparkSession, folder: str, min_orders: int = 20,
                          min_confidence: float = 0.05) -> DataFrame:
    return association_rules(_tables(spark, folder).items, min_orders, min_confidence)


def frequent_itemsets_job(spark: SparkSession, folder: str, min_support: float = 0.005) -> DataFrame:
    return frequent_itemsets(_tables(spark, folder).items, min_support)


def aisle_pair_affinity_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return aisle_pair_affinity(t.products, t.items)


def basket_size_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return basket_size_distribution(_tables(spark, folder).items)


def cart_position_by_product_job(spark: SparkSession, folder: str) -> DataFrame:
    return cart_position_by_product(_tables(spark, folder).items)


def approx_basket_size_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return approx_basket_size_quantiles(t.orders, t.items)


def approx_heavy_hitter_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_heavy_hitter_products(_tables(spark, folder).items)


def approx_unique_users_per_product_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return approx_unique_users_per_product(t.orders, t.items)


def copurchase_pagerank_job(spark: SparkSession, folder: str) -> DataFrame:
    return copurchase_pagerank(_tables(spark, folder).items)


# ---------------------------------------------------------------------------------------
# Check SQL (DuckDB).

_ITEMS = "items AS (SELECT DISTINCT * FROM order_products)"

PRODUCT_PAIR_COUNTS_SQL = f"""WITH {_ITEMS}
SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT a.order_id) AS orders
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL HAVING count(DISTINCT a.order_id) >= 20"""

ASSOCIATION_RULES_SQL = f"""WITH {_ITEMS},
n AS (SELECT count(DISTINCT order_id) AS n FROM items),
p AS (SELECT product_id, count(DISTINCT order_id) AS c FROM items GROUP BY ALL),
pr AS (SELECT a.product_id AS antecedent, b.product_id AS consequent, count(DISTINCT a.order_id) AS t
       FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
       GROUP BY ALL HAVING count(DISTINCT a.order_id) >= 20)
SELECT antecedent, consequent, t AS orders_together, t / n AS support, t / pa.c AS confidence,
       (t / pa.c) / (pc.c / n) AS lift
FROM pr, n, p pa, p pc
WHERE pa.product_id = antecedent AND pc.product_id = consequent AND t / pa.c >= 0.05"""

AISLE_PAIR_AFFINITY_SQL = f"""WITH {_ITEMS},
oa AS (SELECT DISTINCT i.order_id, p.aisle_id FROM items i JOIN products p ON i.product_id = p.product_id
       WHERE p.aisle_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM oa),
c AS (SELECT aisle_id, count(*) AS c FROM oa GROUP BY ALL),
pr AS (SELECT a.aisle_id AS aisle_a, b.aisle_id AS aisle_b, count(*) AS orders
       FROM oa a JOIN oa b ON a.order_id = b.order_id AND a.aisle_id < b.aisle_id GROUP BY ALL)
SELECT aisle_a, aisle_b, orders, (orders / n) / ((ca.c / n) * (cb.c / n)) AS lift
FROM pr, n, c ca, c cb WHERE ca.aisle_id = aisle_a AND cb.aisle_id = aisle_b"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH {_ITEMS},
s AS (SELECT order_id, count(DISTINCT product_id) AS basket_size FROM items GROUP BY ALL)
SELECT basket_size, count(*) AS orders, count(*) / (SELECT count(*) FROM s) AS share FROM s GROUP BY ALL"""

CART_POSITION_BY_PRODUCT_SQL = f"""WITH {_ITEMS}
SELECT product_id, count(*) AS purchases, avg(add_to_cart_order) AS mean_cart_position,
       count(*) FILTER (WHERE add_to_cart_order = 1) / count(*) AS first_in_cart_share
FROM items GROUP BY ALL"""
