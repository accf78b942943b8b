"""How many orders, customers and products each group of products reaches, counted exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcmart.functions.columns import null_safe_equal_columns
from cdcmart.operators.joins import items_with_orders, items_with_products


def reach_by_group(items: DataFrame, orders: DataFrame, products: DataFrame, keys: list[str]) -> DataFrame:
    """Per value of the product columns ``keys``, nulls included: total_items, total_reorders, flags
    (line items with a known reorder flag), distinct_orders, unique_customers, distinct_products.

    Counting distinct ids side by side would shuffle each line item once per counted column.
    Here an order's line items, which the join has brought together, become one row per group
    first, and then a customer's orders do. Products are counted from one row per product.
    """
    facts = items_with_products(items_with_orders(items.select("order_id", "product_id", "reordered"), orders, ["user_id"]),
                                products, keys)
    baskets = facts.groupBy("order_id", *keys).agg(
        F.min("user_id").alias("user_id"), F.count("*").alias("n"), F.sum("reordered").alias("re"), F.count("reordered").alias("known"))
    customers = baskets.groupBy("user_id", *keys).agg(
        F.count("order_id").alias("orders"), F.sum("n").alias("n"), F.sum("re").alias("re"), F.sum("known").alias("known"))
    groups = customers.groupBy(*keys).agg(
        F.sum("n").alias("total_items"), F.sum("re").cast("long").alias("total_reorders"), F.sum("known").alias("flags"),
        F.sum("orders").alias("distinct_orders"), F.count("user_id").alias("unique_customers"))
    sold = items_with_products(items.select("product_id").distinct(), products, keys)
    counts = sold.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count("product_id").alias("distinct_products"))
    same = null_safe_equal_columns([F.col(k) for k in keys], [F.col(f"_{k}") for k in keys])
    return groups.join(counts, same).drop(*[f"_{k}" for k in keys])
