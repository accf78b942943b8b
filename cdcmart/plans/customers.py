"""Customer and demand analytics: loyalty, reach, spending mix, cadence, retention and
reorder behaviour over time.

Line items must be unique on (order_id, product_id); orders unique on order_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcmart.functions.columns import half_up_pct
from cdcmart.operators.joins import items_with_orders, items_with_products
from cdcmart.sources.tables import SourceTables


def _buyer_items(items: DataFrame, orders: DataFrame, columns: list[str]) -> DataFrame:
    """Line items of existing orders with a known customer, with the order's ``columns``."""
    return items_with_orders(items, orders.filter(F.col("user_id").isNotNull()), columns, how="inner")


def product_loyalty(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Buyers per product and the share who bought it in two or more orders."""
    per_user = (_buyer_items(items.select("order_id", "product_id"), orders, ["user_id"])
                .groupBy("product_id", "user_id").agg(F.count(F.lit(1)).alias("_orders")))
    out = per_user.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("_orders") >= 2, True)).alias("repeat_buyers"),
    )
    return out.select("product_id", "buyers", "repeat_buyers",
                      (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_share"))


def department_user_penetration(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Share of shoppers who bought anything from each department."""
    facts = items_with_products(_buyer_items(items.select("order_id", "product_id"), orders, ["user_id"]),
                                products, ["department_id"])
    users = facts.select("department_id", "user_id").distinct()
    shoppers = facts.agg(F.countDistinct("user_id").cast("double")).scalar()
    out = users.groupBy("department_id").agg(F.count(F.lit(1)).alias("users"))
    return out.select("department_id", "users", (F.col("users") / shoppers).alias("penetration"))


def user_department_share(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each customer's share of items per department."""
    facts = items_with_products(_buyer_items(items.select("order_id", "product_id"), orders, ["user_id"]),
                                products, ["department_id"])
    per = facts.groupBy("user_id", "department_id").agg(F.count(F.lit(1)).alias("items"))
    total = F.sum("items").over(Window.partitionBy("user_id"))
    return per.select("user_id", "department_id", "items", (F.col("items") / total).alias("share"))


def reorder_rate_by_time(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Reorder rate per weekday and hour of the order (missing orders in the null group)."""
    facts = items_with_orders(items.select("order_id", "reordered"), orders, ["order_dow", "order_hour_of_day"])
    out = facts.groupBy("order_dow", "order_hour_of_day").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("reordered").cast("long").alias("reorders"),
        F.count("reordered").alias("_flags"),
    )
    return out.select("order_dow", "order_hour_of_day", "items", "reorders",
                      half_up_pct(F.col("reorders"), F.col("_flags")).alias("reorder_rate_pct"))


def reorder_rate_by_days_since_prior(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Reorder rate by days since the customer's previous order."""
    facts = items_with_orders(items.select("order_id", "reordered"), orders, ["days_since_prior_order"], how="inner")
    out = facts.groupBy("days_since_prior_order").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.sum("reordered").alias("_s"),
        F.count("reordered").alias("_flags"),
    )
    return out.select("days_since_prior_order", "orders", "items",
                      half_up_pct(F.col("_s"), F.col("_flags")).alias("reorder_rate_pct"))


def eval_set_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, customers and line items per evaluation set."""
    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_items"))
    facts = orders.select("order_id", "user_id", "eval_set").join(per_order, "order_id", "left")
    return facts.groupBy("eval_set").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("user_id").alias("users"),
        F.count("_items").alias("orders_with_items"),
        F.coalesce(F.sum("_items"), F.lit(0)).cast("long").alias("items"),
    )


def department_demand_by_time(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Items and orders per department, weekday and hour."""
    facts = items_with_orders(
        items_with_products(items.select("order_id", "product_id"), products, ["department_id"]),
        orders, ["order_dow", "order_hour_of_day"])
    return facts.groupBy("department_id", "order_dow", "order_hour_of_day").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("order_id").alias("orders"))


def aisle_hour_lift(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each aisle's share of an hour's items relative to its share of all items."""
    facts = items_with_orders(
        items_with_products(items.select("order_id", "product_id"),
                            products.filter(F.col("aisle_id").isNotNull()), ["aisle_id"], how="inner"),
        orders.filter(F.col("order_hour_of_day").isNotNull()), ["order_hour_of_day"], how="inner")
    cells = facts.groupBy("aisle_id", "order_hour_of_day").agg(F.count(F.lit(1)).alias("items"))
    total = cells.agg(F.sum("items").cast("double")).scalar()
    hour = F.sum("items").over(Window.partitionBy("order_hour_of_day"))
    aisle = F.sum("items").over(Window.partitionBy("aisle_id"))
    hour_share = F.col("items") / hour
    return cells.select("aisle_id", "order_hour_of_day", "items", hour_share.alias("hour_share"),
                        (hour_share / (aisle / total)).alias("lift"))


def user_order_profile(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per customer: orders, cadence, basket size and reorder ratio."""
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("reordered").alias("_reorders"),
        F.count("reordered").alias("_flags"))
    facts = orders.filter(F.col("user_id").isNotNull()).select(
        "order_id", "user_id", "eval_set", "days_since_prior_order").join(per_order, "order_id", "left")
    out = facts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("eval_set") == "prior", True)).alias("prior_orders"),
        F.avg(F.col("days_since_prior_order").cast("double")).alias("mean_days_between"),
        F.coalesce(F.sum("_items"), F.lit(0)).cast("long").alias("items"),
        F.sum("_reorders").alias("_reorders"),
        F.sum("_flags").alias("_flags"),
    )
    return out.select(
        "user_id", "orders", "prior_orders", "mean_days_between", "items",
        F.when(F.col("prior_orders") > 0, F.col("items") / F.col("prior_orders")).alias("mean_basket"),
        F.when(F.col("_flags") > 0, F.col("_reorders") / F.col("_flags")).alias("reorder_ratio"),
    )


def user_top_products(orders: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Each customer's ``k`` most often bought products (ties by product_id).

    The row-number filter lets Spark keep only each task's local top ``k`` per customer
    before the shuffle.
    """
    per = (items_with_orders(items.select("order_id", "product_id"), orders, ["user_id"], how="inner")
           .groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("purchases")))
    w = Window.partitionBy("user_id").orderBy(F.col("purchases").desc(), F.col("product_id").asc())
    ranked = per.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("position") <= k)


def product_repurchase_gap(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders between consecutive purchases of the same product by the same customer."""
    facts = items_with_orders(items.select("order_id", "product_id"),
                              orders.filter(F.col("order_number").isNotNull()), ["user_id", "order_number"],
                              how="inner")
    w = Window.partitionBy("user_id", "product_id").orderBy("order_number")
    gaps = facts.select("product_id", (F.col("order_number") - F.lag("order_number").over(w)).alias("gap"))
    out = gaps.filter(F.col("gap").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("repurchases"), F.avg("gap").alias("mean_gap"),
        F.min("gap").cast("long").alias("min_gap"))
    return out


def user_order_timeline(orders: DataFrame) -> DataFrame:
    """Day index of every order on its customer's day line (first order is day 0)."""
    rows = orders.filter(F.col("user_id").isNotNull() & F.col("order_number").isNotNull())
    w = (Window.partitionBy("user_id").orderBy("order_number")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    day = F.sum(F.coalesce(F.col("days_since_prior_order"), F.lit(0)).cast("long")).over(w)
    return rows.select("order_id", "user_id", "order_number", day.cast("long").alias("day_index"))


def user_retention_curve(orders: DataFrame) -> DataFrame:
    """Share of customers reaching their k-th order, for k = 1 .. the largest order number."""
    per_user = orders.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("order_number").alias("n"))
    total = per_user.agg(F.count(F.lit(1)).cast("double")).scalar()
    reached = per_user.filter(F.col("n") >= 1).groupBy("n").agg(F.count(F.lit(1)).alias("_users"))
    ks = per_user.agg(F.max("n").alias("_max")).select(F.explode(F.sequence(F.lit(1), F.col("_max"))).alias("k"))
    joined = ks.join(reached.withColumnRenamed("n", "k"), "k", "left").fillna(0, ["_users"])
    users = F.sum("_users").over(Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding,
                                                                                  Window.currentRow))
    return joined.select(F.col("k").cast("int"), users.cast("long").alias("users")) \
        .withColumn("share", F.col("users") / total)


def days_between_orders_distribution(orders: DataFrame) -> DataFrame:
    """Orders per (evaluation set, days since the prior order) and their share in the set."""
    per = orders.groupBy("eval_set", "days_since_prior_order").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy("eval_set"))
    return per.select("eval_set", "days_since_prior_order", "orders", (F.col("orders") / total).alias("share"))


def _tables(spark: SparkSession, folder: str) -> SourceTables:
    return SourceTables.from_folder(spark, folder)


def product_loyalty_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return product_loyalty(t.orders, t.items)


def department_user_penetration_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return department_user_penetration(t.products, t.orders, t.items)


def user_department_share_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return user_department_share(t.products, t.orders, t.items)


def reorder_rate_by_time_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reorder_rate_by_time(t.orders, t.items)


def reorder_rate_by_days_since_prior_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reorder_rate_by_days_since_prior(t.orders, t.items)


def eval_set_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return eval_set_summary(t.orders, t.items)


def department_demand_by_time_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return department_demand_by_time(t.products, t.orders, t.items)


def aisle_hour_lift_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return aisle_hour_lift(t.products, t.orders, t.items)


def user_order_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return user_order_profile(t.orders, t.items)


def user_top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return user_top_products(t.orders, t.items)


def product_repurchase_gap_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return product_repurchase_gap(t.orders, t.items)


def user_order_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_order_timeline(_tables(spark, folder).orders)


def user_retention_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_retention_curve(_tables(spark, folder).orders)


def days_between_orders_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return days_between_orders_distribution(_tables(spark, folder).orders)


# ---------------------------------------------------------------------------------------
# Check SQL (DuckDB).

_ITEMS = "items AS (SELECT DISTINCT * FROM order_products)"


def _rate_sql(s: str, n: str) -> str:
    return f"CASE WHEN {n} > 0 THEN CAST((20000 * {s} + {n}) // (2 * {n}) AS DOUBLE) / 100 END"


PRODUCT_LOYALTY_SQL = f"""WITH {_ITEMS},
u AS (SELECT i.product_id, o.user_id, count(DISTINCT i.order_id) AS n
      FROM items i JOIN shop_orders o ON i.order_id = o.order_id WHERE o.user_id IS NOT NULL GROUP BY ALL)
SELECT product_id, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_share
FROM u GROUP BY ALL"""

DEPARTMENT_USER_PENETRATION_SQL = f"""WITH {_ITEMS},
f AS (SELECT o.user_id, p.department_id FROM items i JOIN shop_orders o ON i.order_id = o.order_id
      LEFT JOIN products p ON i.product_id = p.product_id WHERE o.user_id IS NOT NULL)
SELECT department_id, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) / (SELECT count(DISTINCT user_id) FROM f) AS penetration
FROM f GROUP BY ALL"""

USER_DEPARTMENT_SHARE_SQL = f"""WITH {_ITEMS},
f AS (SELECT o.user_id, p.department_id FROM items i JOIN shop_orders o ON i.order_id = o.order_id
      LEFT JOIN products p ON i.product_id = p.product_id WHERE o.user_id IS NOT NULL),
g AS (SELECT user_id, department_id, count(*) AS items FROM f GROUP BY ALL)
SELECT *, items / sum(items) OVER (PARTITION BY user_id) AS share FROM g"""

REORDER_RATE_BY_TIME_SQL = f"""WITH {_ITEMS}
SELECT o.order_dow, o.order_hour_of_day, count(*) AS items, CAST(sum(i.reordered) AS BIGINT) AS reorders,
       {_rate_sql('sum(i.reordered)', 'count(i.reordered)')} AS reorder_rate_pct
FROM items i LEFT JOIN shop_orders o ON i.order_id = o.order_id GROUP BY ALL"""

REORDER_RATE_BY_DAYS_SINCE_PRIOR_SQL = f"""WITH {_ITEMS}
SELECT o.days_since_prior_order, count(DISTINCT i.order_id) AS orders, count(*) AS items,
       {_rate_sql('sum(i.reordered)', 'count(i.reordered)')} AS reorder_rate_pct
FROM items i JOIN shop_orders o ON i.order_id = o.order_id GROUP BY ALL"""

EVAL_SET_SUMMARY_SQL = f"""WITH {_ITEMS},
c AS (SELECT order_id, count(*) AS n FROM items GROUP BY ALL)
SELECT o.eval_set, count(*) AS orders, count(DISTINCT o.user_id) AS users, count(c.n) AS orders_with_items,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS items
FROM shop_orders o LEFT JOIN c ON o.order_id = c.order_id GROUP BY ALL"""

DEPARTMENT_DEMAND_BY_TIME_SQL = f"""WITH {_ITEMS}
SELECT p.department_id, o.order_dow, o.order_hour_of_day, count(*) AS items, count(DISTINCT i.order_id) AS orders
FROM items i LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN shop_orders o ON i.order_id = o.order_id GROUP BY ALL"""

AISLE_HOUR_LIFT_SQL = f"""WITH {_ITEMS},
f AS (SELECT p.aisle_id, o.order_hour_of_day FROM items i JOIN products p ON i.product_id = p.product_id
      JOIN shop_orders o ON i.order_id = o.order_id
      WHERE p.aisle_id IS NOT NULL AND o.order_hour_of_day IS NOT NULL),
g AS (SELECT aisle_id, order_hour_of_day, count(*) AS items FROM f GROUP BY ALL)
SELECT aisle_id, order_hour_of_day, items,
       items / sum(items) OVER (PARTITION BY order_hour_of_day) AS hour_share,
       (items / sum(items) OVER (PARTITION BY order_hour_of_day))
         / (sum(items) OVER (PARTITION BY aisle_id) / (SELECT count(*) FROM f)) AS lift
FROM g"""

USER_ORDER_PROFILE_SQL = f"""WITH {_ITEMS},
c AS (SELECT order_id, count(*) AS n, sum(reordered) AS r, count(reordered) AS f FROM items GROUP BY ALL)
SELECT o.user_id, count(*) AS orders, count(*) FILTER (WHERE o.eval_set = 'prior') AS prior_orders,
       avg(CAST(o.days_since_prior_order AS DOUBLE)) AS mean_days_between,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS items,
       CASE WHEN count(*) FILTER (WHERE o.eval_set = 'prior') > 0
            THEN coalesce(sum(c.n), 0) / count(*) FILTER (WHERE o.eval_set = 'prior') END AS mean_basket,
       CASE WHEN sum(c.f) > 0 THEN sum(c.r) / sum(c.f) END AS reorder_ratio
FROM shop_orders o LEFT JOIN c ON o.order_id = c.order_id WHERE o.user_id IS NOT NULL GROUP BY ALL"""

USER_TOP_PRODUCTS_SQL = f"""WITH {_ITEMS},
g AS (SELECT o.user_id, i.product_id, count(DISTINCT i.order_id) AS purchases
      FROM items i JOIN shop_orders o ON i.order_id = o.order_id GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY purchases DESC, product_id) AS INTEGER)
        AS position FROM g)
SELECT * FROM r WHERE position <= 10"""

PRODUCT_REPURCHASE_GAP_SQL = f"""WITH {_ITEMS},
f AS (SELECT o.user_id, i.product_id, o.order_number FROM items i JOIN shop_orders o ON i.order_id = o.order_id
      WHERE o.order_number IS NOT NULL),
g AS (SELECT product_id, order_number - lag(order_number) OVER (PARTITION BY user_id, product_id
        ORDER BY order_number) AS gap FROM f)
SELECT product_id, count(*) AS repurchases, avg(gap) AS mean_gap, CAST(min(gap) AS BIGINT) AS min_gap
FROM g WHERE gap IS NOT NULL GROUP BY ALL"""

USER_ORDER_TIMELINE_SQL = """
SELECT order_id, user_id, order_number,
       CAST(sum(coalesce(days_since_prior_order, 0)) OVER (PARTITION BY user_id ORDER BY order_number
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS day_index
FROM shop_orders WHERE user_id IS NOT NULL AND order_number IS NOT NULL"""

USER_RETENTION_CURVE_SQL = """
WITH u AS (SELECT user_id, max(order_number) AS n FROM shop_orders WHERE user_id IS NOT NULL GROUP BY ALL),
k AS (SELECT CAST(range AS INTEGER) AS k FROM range(1, (SELECT max(n) FROM u) + 1))
SELECT k, (SELECT count(*) FROM u WHERE n >= k) AS users,
       (SELECT count(*) FROM u WHERE n >= k) / (SELECT count(*) FROM u) AS share
FROM k"""

DAYS_BETWEEN_ORDERS_DISTRIBUTION_SQL = """
WITH g AS (SELECT eval_set, days_since_prior_order, count(*) AS orders FROM shop_orders GROUP BY ALL)
SELECT *, orders / sum(orders) OVER (PARTITION BY eval_set) AS share FROM g"""
