"""Joins of line items to their order and product dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def product_catalog(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Products with aisle and department names; unknown or null ids give null names.

    Aisles and departments are usually small, and the planner then broadcasts them.
    """
    a = aisles.select("aisle_id", "aisle")
    d = departments.select("department_id", "department")
    return (
        products.select("product_id", "product_name", "aisle_id", "department_id")
        .join(a, "aisle_id", "left")
        .join(d, "department_id", "left")
        .select("product_id", "product_name", "aisle_id", "aisle", "department_id", "department")
    )


def items_with_orders(items: DataFrame, orders: DataFrame, order_columns: list[str],
                      how: str = "left") -> DataFrame:
    """Line items joined to their order's columns on ``order_id``.

    Orders are unbounded, so the join strategy is left to the planner (sort-merge, or a
    broadcast when the runtime size is under the session's threshold). order_id is not
    skewed: a basket holds at most a cart's worth of rows.
    """
    return items.join(orders.select("order_id", *order_columns), "order_id", how)


def items_with_products(items: DataFrame, products: DataFrame, product_columns: list[str],
                        how: str = "left") -> DataFrame:
    """Line items joined to product attributes on ``product_id``.

    product_id is heavily skewed (one product can hold a large share of all items); a
    small product table is broadcast by the planner, and a large one is split on its hot
    keys by adaptive skew-join handling.
    """
    return items.join(products.select("product_id", *product_columns), "product_id", how)
