"""Products that many customers take up one after another."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.operators.joins import items_with_orders
from cdcmart.sources.lake import written
from cdcmart.sources.tables import SourceTables


def purchase_sequences(orders: DataFrame, items: DataFrame, min_share: Fraction = Fraction(1, 10)) -> DataFrame:
    """Every sequence of two or more products that at least ``min_share`` of all customers take up in that order.

    A customer takes up a product with the first order that contains it. Products first bought
    in the same order follow no order among themselves; others may come in between.

    Sequences grow by one product per step. One can only be frequent if it is so without its
    first and without its last product, so each step joins the frequent sequences that overlap
    in all but one product and counts customers for those candidates only. Spark ML's PrefixSpan
    would also list every set of products bought together, which are far more.
    """
    known = orders.filter(F.col("user_id").isNotNull() & F.col("order_number").isNotNull())
    lines = items_with_orders(items.select("order_id", "product_id"), known, ["user_id", "order_number"], how="inner")
    taken_up = written(lines.groupBy("user_id", "product_id").agg(F.min("order_number").alias("since")), "taken-up")
    customers = taken_up.select("user_id").distinct().count()
    needed = max(1, -(-customers * min_share.numerator // min_share.denominator))

    def often(followers: DataFrame) -> DataFrame:
        counts = followers.groupBy("sequence").agg(F.count("*").alias("customers"))
        return written(counts.filter(F.col("customers") >= needed), "frequent-sequences")

    singles = often(taken_up.select(F.array("product_id").alias("sequence")))
    bought = written(taken_up.join(singles.select(F.col("sequence")[0].alias("product_id")), "product_id"), "frequent-products")
    later = bought.withColumnRenamed("since", "_next")
    # A customer's own products make fewer pairs than all frequent products do, so the first step needs no candidates.
    grown = (bought.withColumnRenamed("product_id", "_first").join(later, "user_id").filter("_next > since")
             .select("user_id", F.array("_first", "product_id").alias("sequence"), F.col("_next").alias("since")))
    found = frequent = often(grown)
    while not frequent.isEmpty():
        # Counted first and kept for frequent sequences only: most of what customers follow is rare.
        followers = written(grown.join(frequent.select("sequence"), "sequence", "left_semi"), "followers")
        heads = frequent.select("sequence", F.expr("slice(sequence, 2, size(sequence) - 1)").alias("_shared"))
        tails = frequent.select(F.expr("slice(sequence, 1, size(sequence) - 1)").alias("_shared"),
                                F.element_at("sequence", -1).alias("product_id"))
        candidates = heads.join(tails, "_shared").drop("_shared")
        grown = (followers.join(candidates, "sequence").join(later, ["user_id", "product_id"]).filter("_next > since")
                 .select("user_id", F.array_append("sequence", F.col("product_id")).alias("sequence"), F.col("_next").alias("since")))
        frequent = often(grown)
        found = found.unionByName(frequent)
    return found.select("sequence", F.size("sequence").alias("length"), "customers", (F.col("customers") / F.lit(customers)).alias("share"))


def purchase_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables.from_folder(spark, folder)
    return purchase_sequences(t.orders, t.items)
