"""Gold marts over one consistent state, and the served top-products query.

Every mart takes DataFrames (snapshot extracts or silver state) and is recomputed whole.
Line items must be unique on (order_id, product_id), as both deduplicated extracts and
silver state are; under that key a product's line items are its distinct orders, which
saves one distinct-count pass in the product ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.functions.columns import half_up_pct
from cdcmart.operators.filters import keep_equal
from cdcmart.operators.joins import items_with_orders, items_with_products, product_catalog
from cdcmart.operators.ranking import dense_rank_by_measures, dense_rank_by_value, global_dense_rank, top_k
from cdcmart.operators.reach import reach_by_group
from cdcmart.plans.inputs import silver_tables
from cdcmart.sources.lake import Lake
from cdcmart.sources.tables import SourceTables
from cdcmart.specs import AISLES, DEPARTMENTS, ORDER_PRODUCTS, ORDERS, PRODUCTS

MART_TABLES = {
    "top_products": "gold.top_products_clean",
    "top_aisles": "gold.top_aisles_clean",
    "reorder_rate_by_department": "gold.reorder_rate_by_department_clean",
    "order_demand_by_time": "gold.order_demand_by_time",
    "average_basket_size": "gold.average_basket_size_clean",
}


def _created(created_at: Column | None) -> Column:
    return (created_at if created_at is not None else F.current_timestamp()).alias("gold_created_at")


def top_products(products: DataFrame, orders: DataFrame, departments: DataFrame,
                 aisles: DataFrame, items: DataFrame, created_at: Column | None = None) -> DataFrame:
    """Every sold product ranked by purchases, distinct orders and reorders.

    Line items are aggregated per product first (partial aggregation absorbs the hot
    products) and only the aggregate is joined to the product catalogue.
    """
    facts = items_with_orders(items.select("order_id", "product_id", "reordered"), orders, ["user_id"])
    per_product = facts.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.count(F.lit(1)).alias("distinct_orders"),
        F.countDistinct("user_id").alias("unique_users"),
        F.sum("reordered").cast("long").alias("total_reorders"),
        F.count("reordered").alias("_flags"),
    )
    ranked = dense_rank_by_measures(
        per_product.withColumn("reordered_rate_pct", half_up_pct(F.col("total_reorders"), F.col("_flags"))),
        ["total_purchases", "distinct_orders", "total_reorders"], "product_rank",
    )
    catalog = product_catalog(products, aisles, departments)
    return ranked.join(catalog, "product_id", "left").select(
        "product_id", "product_name", "aisle_id", "aisle", "department_id", "department",
        "total_purchases", "distinct_orders", "unique_users", "total_reorders",
        "reordered_rate_pct", "product_rank", _created(created_at),
    )


def top_aisles(products: DataFrame, orders: DataFrame, departments: DataFrame,
               aisles: DataFrame, items: DataFrame, created_at: Column | None = None) -> DataFrame:
    """Aisle and department pairs ranked by items sold, distinct orders and customers."""
    groups = reach_by_group(items, orders, products, ["aisle_id", "department_id"]).withColumnRenamed("total_items", "total_items_sold")
    ranked = global_dense_rank(groups, ["total_items_sold", "distinct_orders", "unique_customers"], "aisle_rank")
    named = (ranked.join(aisles.select("aisle_id", "aisle"), "aisle_id", "left")
             .join(departments.select("department_id", "department"), "department_id", "left"))
    return named.select(
        "aisle_id", "aisle", "department_id", "department", "total_items_sold", "distinct_orders",
        "unique_customers", "distinct_products", "aisle_rank", _created(created_at),
    )


def reorder_rate_by_department(products: DataFrame, orders: DataFrame, departments: DataFrame,
                               aisles: DataFrame, items: DataFrame,
                               created_at: Column | None = None) -> DataFrame:
    """Reorder rate, volume and reach per department, ranked by volume (not rate).

    Aisles do not affect the result (one row per aisle id), so they are not joined.
    """
    groups = reach_by_group(items, orders, products, ["department_id"])
    ranked = global_dense_rank(
        groups.withColumn("reorder_rate_pct", half_up_pct(F.col("total_reorders"), F.col("flags"))),
        ["total_items", "distinct_orders", "total_reorders"], "department_rank",
    )
    named = ranked.join(departments.select("department_id", "department"), "department_id", "left")
    return named.select(
        "department_id", "department", "total_items", "total_reorders", "reorder_rate_pct",
        "distinct_products", "distinct_orders", "unique_customers", "department_rank",
        _created(created_at),
    )


def order_demand_by_time(orders: DataFrame, created_at: Column | None = None) -> DataFrame:
    """Orders, active customers and mean days since the prior order per weekday and hour.

    Orders are unique on order_id, so distinct orders are rows.
    """
    out = orders.groupBy("order_dow", "order_hour_of_day").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.countDistinct("user_id").alias("active_customer"),
        F.avg("days_since_prior_order").alias("avg_days_since_previous_order"),
    )
    return out.select(
        "order_dow", "order_hour_of_day", "total_orders", "active_customer",
        F.col("avg_days_since_previous_order").cast("decimal(14,4)").alias("avg_days_since_previous_order"),
        _created(created_at),
    )


def average_basket_size(products: DataFrame | None, orders: DataFrame, items: DataFrame,
                        created_at: Column | None = None) -> DataFrame:
    """Items, distinct products and their ratios to orders per weekday and hour.

    ``avg_distinct_products_per_order`` is the slot's distinct products over its orders, not
    a per-order mean. Products do not change the result, so they are not joined.
    """
    facts = items_with_orders(items.select("order_id", "product_id"), orders,
                              ["order_dow", "order_hour_of_day"])
    out = facts.groupBy("order_dow", "order_hour_of_day").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.count("product_id").alias("total_items"),
        F.countDistinct("product_id").alias("distinct_products"),
    )
    return out.select(
        "order_dow", "order_hour_of_day", "total_orders", "total_items", "distinct_products",
        F.try_divide(F.col("total_items"), F.col("total_orders")).cast("double").alias("avg_items_per_order"),
        F.try_divide(F.col("distinct_products"), F.col("total_orders")).cast("double")
        .alias("avg_distinct_products_per_order"),
        _created(created_at),
    )


def all_marts(t: SourceTables, created_at: Column | None = None) -> dict[str, DataFrame]:
    """The five marts over one set of input frames."""
    return {
        "top_products": top_products(t.products, t.orders, t.departments, t.aisles, t.items, created_at),
        "top_aisles": top_aisles(t.products, t.orders, t.departments, t.aisles, t.items, created_at),
        "reorder_rate_by_department": reorder_rate_by_department(
            t.products, t.orders, t.departments, t.aisles, t.items, created_at),
        "order_demand_by_time": order_demand_by_time(t.orders, created_at),
        "average_basket_size": average_basket_size(t.products, t.orders, t.items, created_at),
    }


TOP_PRODUCTS_COLUMNS = [
    "product_id", "product_name", "aisle", "department", "total_purchases", "distinct_orders",
    "unique_users", "total_reorders", "reorder_rate_pct", "product_rank",
]


def top_products_query(ranking: DataFrame, limit: int = 10, department: str | None = None) -> DataFrame:
    """Top ``limit`` rows of the product ranking, optionally for one department.

    The department must match exactly; ranks stay global. Rank ties at the limit are broken
    by product_id so the answer is stable. ``limit`` must be an integer from 1 to 50.
    """
    if isinstance(limit, bool) or not isinstance(limit, int) or not 1 <= limit <= 50:
        raise ValueError(f"limit must be an integer from 1 to 50, got {limit!r}")
    rows = keep_equal(ranking, "department", department).withColumnRenamed("reordered_rate_pct", "reorder_rate_pct")
    return top_k(rows, [F.col("product_rank").asc(), F.col("product_id").asc()], limit).select(TOP_PRODUCTS_COLUMNS)


def reorder_rate_by_aisle(products: DataFrame, items: DataFrame) -> DataFrame:
    """Reorder rate and volume per aisle of the product (null for unknown products).

    Line items are summed per product before the join, so hot products are not shuffled.
    """
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("reordered").alias("_reorders"), F.count("reordered").alias("_flags"))
    out = items_with_products(per_product, products, ["aisle_id"]).groupBy("aisle_id").agg(
        F.sum("_items").alias("total_items"),
        F.sum("_reorders").cast("long").alias("total_reorders"),
        F.sum("_flags").alias("_flags"),
        F.count("product_id").alias("distinct_products"),
    )
    return out.select(
        "aisle_id", "total_items", "total_reorders",
        half_up_pct(F.col("total_reorders"), F.col("_flags")).alias("reorder_rate_pct"),
        "distinct_products",
    )


def top_products_per_department(products: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Best-selling products per department; ties share a rank, so a department may
    return more than ``k`` rows."""
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("purchases"))
    facts = items_with_products(per_product, products, ["department_id"])
    ranked = dense_rank_by_value(facts, ["department_id"], "purchases", "dept_rank", max_rank=k)
    return ranked.select("department_id", "product_id", "purchases", "dept_rank")


# ---------------------------------------------------------------------------------------
# Jobs over a folder of source extracts.


def _publish(spark: SparkSession, df: DataFrame, table: str, lake: Lake) -> DataFrame:
    lake.replace(df, table)
    return lake.read(table)


def _inputs(spark: SparkSession, source_dir: str, lake: Lake | None, specs) -> tuple[SourceTables, Lake]:
    lake = lake or Lake.scratch(spark, "gold")
    return silver_tables(spark, source_dir, lake, specs), lake


_RANKING_INPUTS = (AISLES, DEPARTMENTS, PRODUCTS, ORDERS, ORDER_PRODUCTS)


def top_products_job(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """The product ranking from the silver state, published as gold.top_products_clean."""
    t, lake = _inputs(spark, source_dir, lake, _RANKING_INPUTS)
    mart = top_products(t.products, t.orders, t.departments, t.aisles, t.items)
    return _publish(spark, mart, MART_TABLES["top_products"], lake)


def top_aisles_job(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    t, lake = _inputs(spark, source_dir, lake, _RANKING_INPUTS)
    mart = top_aisles(t.products, t.orders, t.departments, t.aisles, t.items)
    return _publish(spark, mart, MART_TABLES["top_aisles"], lake)


def reorder_rate_by_department_job(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    t, lake = _inputs(spark, source_dir, lake, (DEPARTMENTS, PRODUCTS, ORDERS, ORDER_PRODUCTS))
    mart = reorder_rate_by_department(t.products, t.orders, t.departments, t.aisles, t.items)
    return _publish(spark, mart, MART_TABLES["reorder_rate_by_department"], lake)


def order_demand_by_time_job(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    t, lake = _inputs(spark, source_dir, lake, (ORDERS,))
    return _publish(spark, order_demand_by_time(t.orders), MART_TABLES["order_demand_by_time"], lake)


def average_basket_size_job(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    t, lake = _inputs(spark, source_dir, lake, (ORDERS, ORDER_PRODUCTS))
    mart = average_basket_size(t.products, t.orders, t.items)
    return _publish(spark, mart, MART_TABLES["average_basket_size"], lake)


def top_products_query_job(spark: SparkSession, source_dir: str, limit: int = 10,
                           department: str | None = None, lake: Lake | None = None) -> DataFrame:
    """The best-ranked products, from the ranking that ``lake`` has published.

    Without a published ranking it is computed from the extracts.
    """
    if lake is not None and lake.exists(MART_TABLES["top_products"]):
        return top_products_query(lake.read(MART_TABLES["top_products"]), limit, department)
    t = SourceTables.from_folder(spark, source_dir)
    ranking = top_products(t.products, t.orders, t.departments, t.aisles, t.items)
    return top_products_query(ranking, limit, department)


def product_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables.from_folder(spark, source_dir)
    return product_catalog(t.products, t.aisles, t.departments)


def reorder_rate_by_aisle_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables.from_folder(spark, source_dir)
    return reorder_rate_by_aisle(t.products, t.items)


def top_products_per_department_job(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    t = SourceTables.from_folder(spark, source_dir)
    return top_products_per_department(t.products, t.items, k)


# ---------------------------------------------------------------------------------------
# Check SQL (DuckDB dialect) over the source tables registered under their own names.
# Rates use exact integer half-up rounding; Spark's and DuckDB's round differ on ties.

_ITEMS = "items AS (SELECT DISTINCT * FROM order_products)"


def _rate_sql(s: str, n: str) -> str:
    return f"CASE WHEN {n} > 0 THEN CAST((20000 * {s} + {n}) // (2 * {n}) AS DOUBLE) / 100 END"


def top_products_sql(items: str, products: str, orders: str, departments: str, aisles: str,
                     created: bool = True) -> str:
    """The product ranking as SQL over the five named relations (ending a WITH list)."""
    stamp = ",\n       CAST(now() AS TIMESTAMP) AS gold_created_at" if created else ""
    return f"""
f AS (
  SELECT i.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department,
         i.order_id, o.user_id, i.reordered
  FROM {items} i
  LEFT JOIN {products} p ON i.product_id = p.product_id
  LEFT JOIN {orders} o ON i.order_id = o.order_id
  LEFT JOIN {departments} d ON p.department_id = d.department_id
  LEFT JOIN {aisles} a ON p.aisle_id = a.aisle_id),
g AS (
  SELECT product_id, product_name, aisle_id, aisle, department_id, department,
         count(*) AS total_purchases, count(DISTINCT order_id) AS distinct_orders,
         count(DISTINCT user_id) AS unique_users, CAST(sum(reordered) AS BIGINT) AS total_reorders,
         {_rate_sql('sum(reordered)', 'count(reordered)')} AS reordered_rate_pct
  FROM f GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (ORDER BY total_purchases DESC NULLS LAST,
       distinct_orders DESC NULLS LAST, total_reorders DESC NULLS LAST) AS INTEGER) AS product_rank{stamp}
FROM g
"""


TOP_PRODUCTS_SQL = f"""WITH {_ITEMS},{top_products_sql("items", "products", "shop_orders", "departments", "aisles")}"""

TOP_AISLES_SQL = f"""
WITH {_ITEMS},
f AS (
  SELECT p.aisle_id, a.aisle, p.department_id, d.department, i.order_id, o.user_id, i.product_id
  FROM items i
  LEFT JOIN products p ON i.product_id = p.product_id
  LEFT JOIN shop_orders o ON i.order_id = o.order_id
  LEFT JOIN departments d ON p.department_id = d.department_id
  LEFT JOIN aisles a ON p.aisle_id = a.aisle_id),
g AS (
  SELECT aisle_id, aisle, department_id, department, count(order_id) AS total_items_sold,
         count(DISTINCT order_id) AS distinct_orders, count(DISTINCT user_id) AS unique_customers,
         count(DISTINCT product_id) AS distinct_products
  FROM f GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (ORDER BY total_items_sold DESC NULLS LAST,
       distinct_orders DESC NULLS LAST, unique_customers DESC NULLS LAST) AS INTEGER) AS aisle_rank,
       CAST(now() AS TIMESTAMP) AS gold_created_at
FROM g
"""

REORDER_RATE_BY_DEPARTMENT_SQL = f"""
WITH {_ITEMS},
f AS (
  SELECT p.department_id, d.department, i.order_id, o.user_id, i.product_id, i.reordered
  FROM items i
  LEFT JOIN products p ON i.product_id = p.product_id
  LEFT JOIN shop_orders o ON i.order_id = o.order_id
  LEFT JOIN departments d ON p.department_id = d.department_id),
g AS (
  SELECT department_id, department, count(*) AS total_items,
         CAST(sum(reordered) AS BIGINT) AS total_reorders,
         {_rate_sql('sum(reordered)', 'count(reordered)')} AS reorder_rate_pct,
         count(DISTINCT product_id) AS distinct_products, count(DISTINCT order_id) AS distinct_orders,
         count(DISTINCT user_id) AS unique_customers
  FROM f GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (ORDER BY total_items DESC NULLS LAST,
       distinct_orders DESC NULLS LAST, total_reorders DESC NULLS LAST) AS INTEGER) AS department_rank,
       CAST(now() AS TIMESTAMP) AS gold_created_at
FROM g
"""

ORDER_DEMAND_BY_TIME_SQL = """
SELECT order_dow, order_hour_of_day, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT user_id) AS active_customer,
       CAST(CASE WHEN count(days_since_prior_order) > 0 THEN
         CAST((20000 * CAST(sum(days_since_prior_order) AS BIGINT) + count(days_since_prior_order))
              // (2 * count(days_since_prior_order)) AS DECIMAL(18,0)) / 10000 END AS DECIMAL(14,4))
         AS avg_days_since_previous_order,
       CAST(now() AS TIMESTAMP) AS gold_created_at
FROM shop_orders GROUP BY ALL
"""

AVERAGE_BASKET_SIZE_SQL = f"""
WITH {_ITEMS}
SELECT o.order_dow, o.order_hour_of_day, count(DISTINCT i.order_id) AS total_orders,
       count(i.product_id) AS total_items, count(DISTINCT i.product_id) AS distinct_products,
       count(i.product_id) / count(DISTINCT i.order_id) AS avg_items_per_order,
       count(DISTINCT i.product_id) / count(DISTINCT i.order_id) AS avg_distinct_products_per_order,
       CAST(now() AS TIMESTAMP) AS gold_created_at
FROM items i LEFT JOIN shop_orders o ON i.order_id = o.order_id
GROUP BY ALL
"""

TOP_PRODUCTS_QUERY_SQL = f"""
WITH ranking AS ({TOP_PRODUCTS_SQL})
SELECT product_id, product_name, aisle, department, total_purchases, distinct_orders,
       unique_users, total_reorders, reordered_rate_pct AS reorder_rate_pct, product_rank
FROM ranking ORDER BY product_rank, product_id LIMIT 10
"""

PRODUCT_CATALOG_SQL = """
SELECT p.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department
FROM products p
LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
LEFT JOIN departments d ON p.department_id = d.department_id
"""

REORDER_RATE_BY_AISLE_SQL = f"""
WITH {_ITEMS}
SELECT p.aisle_id, count(*) AS total_items, CAST(sum(i.reordered) AS BIGINT) AS total_reorders,
       {_rate_sql('sum(i.reordered)', 'count(i.reordered)')} AS reorder_rate_pct,
       count(DISTINCT i.product_id) AS distinct_products
FROM items i LEFT JOIN products p ON i.product_id = p.product_id
GROUP BY p.aisle_id
"""

TOP_PRODUCTS_PER_DEPARTMENT_SQL = f"""
WITH {_ITEMS},
g AS (SELECT p.department_id, i.product_id, count(*) AS purchases
      FROM items i LEFT JOIN products p ON i.product_id = p.product_id GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY department_id ORDER BY purchases DESC) AS INTEGER)
        AS dept_rank FROM g)
SELECT * FROM r WHERE dept_rank <= 10
"""
