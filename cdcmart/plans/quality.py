"""Data checks on the source tables: key violations, orphans, contradictory flags, name
collisions and days-since-prior consistency; and the snapshot-to-change-log seeding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcmart.functions.names import normalize_name
from cdcmart.operators.changes import snapshot_records
from cdcmart.sources.bulk_load import key_violations
from cdcmart.sources.tables import SourceTables, read_source_table
from cdcmart.specs import AISLES, ALL_SPECS, DEPARTMENTS, PRODUCTS, SNAPSHOT_MS, TableSpec


def _raw(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return read_source_table(spark, f"{folder}/{spec.snapshot}.parquet", spec)


def source_key_violations(tables: dict[str, tuple[DataFrame, TableSpec]]) -> DataFrame:
    """Null or repeated primary keys per table; one row per offending key value."""
    parts = []
    for name, (df, spec) in tables.items():
        v = key_violations(df, spec.keys)
        second = F.col(spec.keys[1]) if len(spec.keys) > 1 else F.lit(None).cast("long")
        parts.append(v.select(F.lit(name).alias("table_name"), F.col(spec.keys[0]).alias("first_key"),
                              second.alias("second_key"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_key_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return source_key_violations({s.snapshot: (_raw(spark, folder, s), s) for s in ALL_SPECS})


def orphan_line_items(orders: DataFrame, products: DataFrame, items: DataFrame) -> DataFrame:
    """Line items naming an order or a product that does not exist."""
    known_orders = orders.select("order_id").distinct().withColumn("_o", F.lit(True))
    known_products = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    pairs = items.select("order_id", "product_id").distinct()
    flagged = pairs.join(known_orders, "order_id", "left").join(known_products, "product_id", "left")
    return flagged.select(
        "order_id", "product_id", F.col("_o").isNull().alias("missing_order"),
        F.col("_p").isNull().alias("missing_product"),
    ).filter(F.col("missing_order") | F.col("missing_product"))


def orphan_line_items_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables.from_folder(spark, folder)
    return orphan_line_items(t.orders, t.products, t.items)


def reordered_flag_check(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Line items whose reordered flag disagrees with the customer's earlier orders.

    expected is 1 when the same customer bought the product in an order with a smaller
    order number. The window runs per (customer, product): at most one row per order.
    """
    facts = items.select("order_id", "product_id", "reordered").join(
        orders.select("order_id", "user_id", "order_number"), "order_id")
    first = F.min("order_number").over(Window.partitionBy("user_id", "product_id"))
    expected = F.when(F.col("user_id").isNotNull() & (F.col("order_number") > first), 1).otherwise(0)
    checked = facts.withColumn("expected", expected.cast("int"))
    bad = checked.filter(F.col("reordered").isNull() | (F.col("reordered") != F.col("expected")))
    return bad.select("order_id", "product_id", "user_id", "order_number", "reordered", "expected")


def reordered_flag_check_job(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables.from_folder(spark, folder)
    return reordered_flag_check(t.orders, t.items)


def name_collisions(aisles: DataFrame, departments: DataFrame, products: DataFrame) -> DataFrame:
    """Names shared by two or more ids once case, blanks and Unicode form are normalised."""
    sources = [
        ("aisles", aisles, "aisle_id", "aisle"),
        ("departments", departments, "department_id", "department"),
        ("products", products, "product_id", "product_name"),
    ]
    parts = []
    for table, df, id_col, name_col in sources:
        named = df.filter(F.col(name_col).isNotNull()).select(
            F.col(id_col).alias("_id"), F.col(name_col).alias("_name"))
        norm = named.withColumn("normalized_name", normalize_name(F.col("_name")))
        g = norm.groupBy("normalized_name").agg(
            F.array_sort(F.collect_set("_id")).alias("ids"), F.countDistinct("_name").alias("variants"))
        parts.append(g.filter(F.size("ids") >= 2).select(
            F.lit(table).alias("table_name"), "normalized_name", "ids", "variants"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def name_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    return name_collisions(_raw(spark, folder, AISLES), _raw(spark, folder, DEPARTMENTS),
                           _raw(spark, folder, PRODUCTS))


def days_since_prior_check(orders: DataFrame) -> DataFrame:
    """Orders whose days since the prior order contradict their position."""
    d = F.col("days_since_prior_order")
    n = F.col("order_number")
    problem = (F.when(n.isNull(), "no_number")
               .when((n > 1) & d.isNull(), "missing")
               .when((n == 1) & d.isNotNull(), "unexpected")
               .when((d < 0) | (d > 30), "out_of_range"))
    return orders.select("order_id", "user_id", "order_number", "days_since_prior_order",
                         problem.alias("problem")).filter(F.col("problem").isNotNull())


def days_since_prior_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return days_since_prior_check(SourceTables.from_folder(spark, folder).orders)


def snapshot_to_changes(tables: list[tuple[DataFrame, TableSpec]], snapshot_ms: int = SNAPSHOT_MS) -> DataFrame:
    """Snapshot change records (op "r") for each given table, one per distinct row."""
    parts = [snapshot_records(df, spec, snapshot_ms) for df, spec in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_to_changes_job(spark: SparkSession, folder: str, tables: tuple[str, ...] | None = None,
                            snapshot_ms: int = SNAPSHOT_MS) -> DataFrame:
    """Seed records for the named source tables (all five by default)."""
    specs = [s for s in ALL_SPECS if tables is None or s.snapshot in tables or s.name in tables]
    return snapshot_to_changes([(_raw(spark, folder, s), s) for s in specs], snapshot_ms)


# ---------------------------------------------------------------------------------------
# Check SQL (DuckDB).

_ITEMS = "items AS (SELECT DISTINCT * FROM order_products)"

SOURCE_KEY_VIOLATIONS_SQL = """
SELECT 'aisles' AS table_name, aisle_id AS first_key, CAST(NULL AS BIGINT) AS second_key, count(*) AS rows
FROM aisles GROUP BY aisle_id HAVING count(*) > 1 OR aisle_id IS NULL
UNION ALL
SELECT 'departments', department_id, NULL, count(*) FROM departments GROUP BY department_id
HAVING count(*) > 1 OR department_id IS NULL
UNION ALL
SELECT 'products', product_id, NULL, count(*) FROM products GROUP BY product_id
HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'shop_orders', order_id, NULL, count(*) FROM shop_orders GROUP BY order_id
HAVING count(*) > 1 OR order_id IS NULL
UNION ALL
SELECT 'order_products', order_id, product_id, count(*) FROM order_products GROUP BY order_id, product_id
HAVING count(*) > 1 OR order_id IS NULL OR product_id IS NULL"""

ORPHAN_LINE_ITEMS_SQL = f"""WITH {_ITEMS},
p AS (SELECT DISTINCT order_id, product_id FROM items)
SELECT p.order_id, p.product_id,
       NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id) AS missing_order,
       NOT EXISTS (SELECT 1 FROM products x WHERE x.product_id = p.product_id) AS missing_product
FROM p
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id)
   OR NOT EXISTS (SELECT 1 FROM products x WHERE x.product_id = p.product_id)"""

REORDERED_FLAG_CHECK_SQL = f"""WITH {_ITEMS},
f AS (SELECT i.order_id, i.product_id, o.user_id, o.order_number, i.reordered
      FROM items i JOIN shop_orders o ON i.order_id = o.order_id),
e AS (SELECT f.*, CASE WHEN EXISTS (SELECT 1 FROM f g WHERE g.user_id = f.user_id
        AND g.product_id = f.product_id AND g.order_number < f.order_number) THEN 1 ELSE 0 END AS expected
      FROM f)
SELECT order_id, product_id, user_id, order_number, reordered, expected FROM e
WHERE reordered IS NULL OR reordered <> expected"""

DAYS_SINCE_PRIOR_CHECK_SQL = """
SELECT * FROM (
  SELECT order_id, user_id, order_number, days_since_prior_order,
         CASE WHEN order_number IS NULL THEN 'no_number'
              WHEN order_number > 1 AND days_since_prior_order IS NULL THEN 'missing'
              WHEN order_number = 1 AND days_since_prior_order IS NOT NULL THEN 'unexpected'
              WHEN days_since_prior_order < 0 OR days_since_prior_order > 30 THEN 'out_of_range' END AS problem
  FROM shop_orders) WHERE problem IS NOT NULL"""
