"""Layer jobs over a folder holding the source extracts and the change log.

Each job builds a fresh lake (bronze, silver, gold) inside the shared checkpoint folder,
runs its streams to the end of the available input and returns the resulting table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.operators.state import changes_from_bronze, latest_per_key, seed_changes
from cdcmart.plans import marts
from cdcmart.plans.history import live_state_sql
from cdcmart.sources.lake import Lake
from cdcmart.plans.inputs import run_together, silver_tables, snapshot_of
from cdcmart.sources.tables import SourceTables, spread
from cdcmart.specs import AISLES, ALL_SPECS, DEPARTMENTS, ORDER_PRODUCTS, ORDERS, PRODUCTS, TableSpec
from cdcmart.streaming.layer_jobs import (
    build_silver,
    live_rows,
    run_to_end,
    seed_silver,
    silver_rows,
    silver_view,
    start_bronze,
    start_silver,
)

CHANGE_LOG = "change_records.parquet"


def change_log_path(folder: str) -> str:
    return f"{folder}/{CHANGE_LOG}"


def bronze_job(spark: SparkSession, folder: str, spec: TableSpec, lake: Lake | None = None,
               max_per_trigger: int | None = None) -> DataFrame:
    """Stream one topic into its bronze table and return the table."""
    lake = lake or Lake.scratch(spark, "bronze")
    run_to_end(start_bronze(spark, change_log_path(folder), spec, lake, max_per_trigger=max_per_trigger))
    return lake.read(spec.bronze_table)


def bronze_aisles_job(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_job(spark, folder, AISLES)


def bronze_departments_job(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_job(spark, folder, DEPARTMENTS)


def bronze_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_job(spark, folder, PRODUCTS)


def bronze_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_job(spark, folder, ORDERS)


def bronze_order_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_job(spark, folder, ORDER_PRODUCTS)


def silver_job(spark: SparkSession, folder: str, spec: TableSpec, lake: Lake | None = None,
               guard: str = "version", buckets: int | None = None) -> DataFrame:
    """Seed one table's state from its extract, apply its change stream, return the state.

    ``buckets`` hash-partitions the state, see ``apply_changes``.
    """
    lake = lake or Lake.scratch(spark, "silver")
    state = build_silver(spark, change_log_path(folder), spec, lake, snapshot_of(spark, folder, spec), guard,
                         buckets=buckets)
    return silver_view(state, spec)


def silver_aisles_job(spark: SparkSession, folder: str) -> DataFrame:
    return silver_job(spark, folder, AISLES)


def silver_departments_job(spark: SparkSession, folder: str) -> DataFrame:
    return silver_job(spark, folder, DEPARTMENTS)


def silver_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return silver_job(spark, folder, PRODUCTS)


def silver_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return silver_job(spark, folder, ORDERS)


def silver_order_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return silver_job(spark, folder, ORDER_PRODUCTS)


def current_tables(spark: SparkSession, folder: str, lake: Lake, specs=ALL_SPECS,
                   include_deleted: bool = False) -> dict[str, DataFrame]:
    """Bronze and silver for ``specs`` in order, then one read of each silver state.

    The frames are read after every stream has finished, so marts built from them see one
    consistent state.
    """
    source = change_log_path(folder)
    bronze = [start_bronze(spark, source, spec, lake) for spec in specs]
    for q in bronze:
        run_to_end(q)
    run_together([lambda spec=spec: seed_silver(spark, spec, lake, snapshot_of(spark, folder, spec))
                  for spec in specs if not lake.exists(spec.silver_table)])
    silver = [start_silver(spark, spec, lake) for spec in specs]
    for q in silver:
        run_to_end(q)
    return {spec.name: live_rows(lake, spec, include_deleted) for spec in specs}


def demand_by_time_after_changes_job(spark: SparkSession, folder: str, lake: Lake | None = None,
                                     include_deleted: bool = False) -> DataFrame:
    """Demand per weekday and hour from the orders state after the whole change log."""
    lake = lake or Lake.scratch(spark, "demand")
    state = current_tables(spark, folder, lake, (ORDERS,), include_deleted)
    mart = marts.order_demand_by_time(state[ORDERS.name])
    lake.replace(mart, marts.MART_TABLES["order_demand_by_time"])
    return lake.read(marts.MART_TABLES["order_demand_by_time"]).drop("gold_created_at")


def top_products_after_changes_job(spark: SparkSession, folder: str, lake: Lake | None = None,
                                   include_deleted: bool = False) -> DataFrame:
    """The product ranking from the state of all five tables after the whole change log."""
    lake = lake or Lake.scratch(spark, "ranking")
    s = current_tables(spark, folder, lake, ALL_SPECS, include_deleted)
    mart = marts.top_products(s[PRODUCTS.name], s[ORDERS.name], s[DEPARTMENTS.name], s[AISLES.name],
                              s[ORDER_PRODUCTS.name])
    lake.replace(mart, marts.MART_TABLES["top_products"])
    return lake.read(marts.MART_TABLES["top_products"]).drop("gold_created_at")


def top_aisles_after_changes_job(spark: SparkSession, folder: str, lake: Lake | None = None,
                                 include_deleted: bool = False) -> DataFrame:
    """The ranking of aisle and department pairs from the state after the whole change log.

    Line items of deleted products or orders stay and count with nulls.
    """
    lake = lake or Lake.scratch(spark, "aisles")
    s = current_tables(spark, folder, lake, ALL_SPECS, include_deleted)
    mart = marts.top_aisles(s[PRODUCTS.name], s[ORDERS.name], s[DEPARTMENTS.name], s[AISLES.name],
                            s[ORDER_PRODUCTS.name])
    lake.replace(mart, marts.MART_TABLES["top_aisles"])
    return lake.read(marts.MART_TABLES["top_aisles"]).drop("gold_created_at")


def average_basket_size_after_changes_job(spark: SparkSession, folder: str, lake: Lake | None = None,
                                          include_deleted: bool = False) -> DataFrame:
    """Basket size per weekday and hour from the orders and line items after the whole change log.

    Line items of deleted orders fall in the group without a weekday and hour.
    """
    lake = lake or Lake.scratch(spark, "baskets")
    s = current_tables(spark, folder, lake, (ORDERS, ORDER_PRODUCTS), include_deleted)
    mart = marts.average_basket_size(None, s[ORDERS.name], s[ORDER_PRODUCTS.name])
    lake.replace(mart, marts.MART_TABLES["average_basket_size"])
    return lake.read(marts.MART_TABLES["average_basket_size"]).drop("gold_created_at")


def gold_refresh(spark: SparkSession, tables: SourceTables, lake: Lake) -> DataFrame:
    """Rebuild all five marts from one set of inputs and report what was written.

    The files behind a table's version never change, so all marts see the same rows. Line items
    are kept on the executors' disks, partitioned by order, so that their state is computed and
    shuffled once and not for every mart. Each mart goes
    to a new directory and its table is repointed only after the write succeeded, so a
    failing mart keeps its previous table; after all marts ran, a failure is raised with
    the report of the ones that did succeed attached.
    """
    written_at = F.current_timestamp()
    report = []
    failures = {}

    def build(name: str, df: DataFrame):
        try:
            path = lake.replace(df, marts.MART_TABLES[name])
            return name, spark.read.parquet(path).count(), None
        except Exception as err:  # the mart's old table stays registered
            return name, None, err

    items = tables.items.select("order_id", "product_id", "reordered").persist(StorageLevel.DISK_ONLY)
    try:
        items.count()  # fills the cache, whose partitioning the plans of the marts can then rely on
        mine = marts.all_marts(replace(tables, items=items), written_at)
        built = run_together([lambda n=n, d=d: build(n, d) for n, d in mine.items()])
    finally:
        items.unpersist()
    for name, rows, err in built:
        if err is None:
            report.append((name, rows))
        else:
            failures[name] = err
    out = spark.createDataFrame(report, "mart string, rows bigint").withColumn("written_at", written_at)
    if failures:
        raise GoldRefreshError(failures, out)
    return out


class GoldRefreshError(RuntimeError):
    """Some marts failed; ``report`` lists the ones that were written."""

    def __init__(self, failures: dict[str, Exception], report: DataFrame):
        super().__init__(f"marts failed: {sorted(failures)}")
        self.failures = failures
        self.report = report


def gold_refresh_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """All five marts over the silver state (seeded from the extracts), one report row per mart."""
    lake = lake or Lake.scratch(spark, "gold")
    return gold_refresh(spark, silver_tables(spark, folder, lake), lake)


def gold_refresh_after_changes_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """The production refresh: bronze and silver for all five topics to the end of the log,
    then all five marts from that one silver state (deleted rows excluded); one report row
    per mart."""
    lake = lake or Lake.scratch(spark, "refresh")
    s = current_tables(spark, folder, lake, ALL_SPECS)
    state = SourceTables(s[AISLES.name], s[DEPARTMENTS.name], s[PRODUCTS.name], s[ORDERS.name],
                         s[ORDER_PRODUCTS.name])
    return gold_refresh(spark, state, lake)


def replay_differences(spec: TableSpec, streamed: DataFrame, bronze: DataFrame, seed: DataFrame, rows: int) -> DataFrame:
    """Keys where a streamed silver table differs from the newest change per key recomputed
    in one batch from its seed and its whole bronze log.

    issue: "missing_in_stream", "missing_in_batch" or "different" (entity columns or the
    delete flag differ, nulls equal). ``rows`` is about how many rows are compared: both sides are
    shuffled by key in parts that a task can hold. Changes are cut to the newest per key before that,
    so that a key with very many of them doesn't fill a part.
    """
    changes = latest_per_key(changes_from_bronze(bronze, spec), spec.keys)
    batch = latest_per_key(spread(seed_changes(seed, spec).unionByName(changes), spec.keys, rows), spec.keys)
    cols = spec.value_columns + ["is_deleted"]
    a = spread(streamed, spec.keys, rows).select(
        *spec.keys, *[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_in_s"))
    b = batch.select(*spec.keys, *[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_in_b"))
    both = a.join(b, list(spec.keys), "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"_s_{c}").eqNullSafe(F.col(f"_b_{c}"))
    issue = (F.when(F.col("_in_s").isNull(), "missing_in_stream")
             .when(F.col("_in_b").isNull(), "missing_in_batch")
             .when(~same, "different"))
    second = F.col(spec.keys[1]) if len(spec.keys) > 1 else F.lit(None).cast("long")
    return both.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(
        F.lit(spec.name).alias("table_name"), F.col(spec.keys[0]).alias("first_key"),
        second.alias("second_key"), "issue")


def silver_replay_check_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Stream every table into silver, then list keys where the streamed state differs from
    a batch recomputation over the same seed and bronze log (an empty result is healthy)."""
    lake = lake or Lake.scratch(spark, "replay")
    current_tables(spark, folder, lake, ALL_SPECS, include_deleted=True)
    parts = [replay_differences(spec, silver_rows(lake, spec), lake.read(spec.bronze_table), snapshot_of(spark, folder, spec),
                                lake.count(spec.silver_table) + lake.count(spec.bronze_table)) for spec in ALL_SPECS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TOP_PRODUCTS_AFTER_CHANGES_SQL = "WITH " + ",".join(
    live_state_sql(spec, prefix) for spec, prefix in
    ((AISLES, "a_"), (DEPARTMENTS, "d_"), (PRODUCTS, "p_"), (ORDERS, "o_"), (ORDER_PRODUCTS, "i_"))
) + "," + marts.top_products_sql("i_live", "p_live", "o_live", "d_live", "a_live", created=False)

GOLD_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart, count(*) AS rows, CAST(now() AS TIMESTAMP) AS written_at FROM ({sql})"
    for name, sql in (
        ("top_products", marts.TOP_PRODUCTS_SQL),
        ("top_aisles", marts.TOP_AISLES_SQL),
        ("reorder_rate_by_department", marts.REORDER_RATE_BY_DEPARTMENT_SQL),
        ("order_demand_by_time", marts.ORDER_DEMAND_BY_TIME_SQL),
        ("average_basket_size", marts.AVERAGE_BASKET_SIZE_SQL),
    )
)

# The five marts over the state after the change log: the source names are shadowed by
# the replayed live rows, so each mart's own SQL runs unchanged.
GOLD_REFRESH_AFTER_CHANGES_SQL = "WITH " + ",".join(
    live_state_sql(spec, prefix) for spec, prefix in
    ((AISLES, "a_"), (DEPARTMENTS, "d_"), (PRODUCTS, "p_"), (ORDERS, "o_"), (ORDER_PRODUCTS, "i_"))
) + """,
aisles AS (SELECT * FROM a_live), departments AS (SELECT * FROM d_live), products AS (SELECT * FROM p_live),
shop_orders AS (SELECT * FROM o_live), order_products AS (SELECT * FROM i_live)
""" + GOLD_REFRESH_SQL

# The state after the change log takes the place of the source tables.
_AFTER_CHANGES = GOLD_REFRESH_AFTER_CHANGES_SQL[:-len(GOLD_REFRESH_SQL)]
TOP_AISLES_AFTER_CHANGES_SQL = f"{_AFTER_CHANGES} SELECT * EXCLUDE (gold_created_at) FROM ({marts.TOP_AISLES_SQL})"
AVERAGE_BASKET_SIZE_AFTER_CHANGES_SQL = (
    f"{_AFTER_CHANGES} SELECT * EXCLUDE (gold_created_at) FROM ({marts.AVERAGE_BASKET_SIZE_SQL})")
