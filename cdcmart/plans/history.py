"""Batch views of the change log folded into state: deletions, point-in-time tables,
version history and differences from the snapshot.

The state rule is the silver one: snapshot rows are inserts older than every record, and per
key the change with the highest (ts_ms, lsn, offset) wins, nulls lowest.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcmart.functions.columns import epoch_ms_to_timestamp
from cdcmart.operators.changes import parsed_changes, records_for_topic
from cdcmart.operators.state import changes_from_parsed, current_state, seed_changes
from cdcmart.sources.tables import distinct_rows, read_change_log, read_source_table
from cdcmart.specs import ALL_SPECS, ORDERS, PRODUCTS, SNAPSHOT_MS, TableSpec

CHANGE_LOG = "change_records.parquet"
DEFAULT_AS_OF = "2026-03-15 00:00:00"


def topic_changes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Decodable changes of one table's topic (see ``parsed_changes``)."""
    return parsed_changes(records_for_topic(records, spec), spec)


def state_after_log(snapshot: DataFrame | None, records: DataFrame, spec: TableSpec,
                    include_deleted: bool = False, until_ms: Column | None = None) -> DataFrame:
    """State per key after the change log (optionally only changes with ts_ms <= until).

    Keeps the state columns, including ``_version`` (tier, ts_ms, lsn, offset).
    """
    changes = topic_changes(records, spec)
    if until_ms is not None:
        changes = changes.filter(F.col("ts_ms") <= until_ms)
    rows = changes_from_parsed(changes, spec, ingested_at=F.col("timestamp"))
    if snapshot is not None:
        seeds = seed_changes(snapshot, spec, loaded_at=F.lit(None).cast("timestamp"))
        if until_ms is not None:
            seeds = seeds.filter(F.lit(SNAPSHOT_MS) <= until_ms)
        rows = seeds.unionByName(rows)
    return current_state(rows, spec, include_deleted)


def _load(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return distinct_rows(read_source_table(spark, f"{folder}/{spec.snapshot}.parquet", spec), spec.keys)


def deleted_keys(records: DataFrame, specs=ALL_SPECS) -> DataFrame:
    """Keys whose newest logged change is a delete, for every table."""
    parts = []
    for spec in specs:
        state = state_after_log(None, records, spec, include_deleted=True).filter(F.col("is_deleted"))
        second = F.col(spec.keys[1]) if len(spec.keys) > 1 else F.lit(None).cast("long")
        parts.append(state.select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.keys[0]).alias("first_key"),
            second.alias("second_key"),
            epoch_ms_to_timestamp(F.col("_version.ts_ms")).alias("deleted_at"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def deleted_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return deleted_keys(read_change_log(spark, f"{folder}/{CHANGE_LOG}"))


def orders_as_of(snapshot: DataFrame, records: DataFrame, moment: str = DEFAULT_AS_OF) -> DataFrame:
    """The orders table as it stood at ``moment`` (UTC), by commit time, not arrival."""
    until = F.lit(round(datetime.fromisoformat(moment).replace(tzinfo=timezone.utc).timestamp() * 1000))
    state = state_after_log(snapshot, records, ORDERS, include_deleted=False, until_ms=until)
    return state.select(*ORDERS.columns, epoch_ms_to_timestamp(F.col("_version.ts_ms")).alias("changed_at"))


def orders_as_of_job(spark: SparkSession, folder: str, moment: str = DEFAULT_AS_OF) -> DataFrame:
    return orders_as_of(_load(spark, folder, ORDERS), read_change_log(spark, f"{folder}/{CHANGE_LOG}"), moment)


def product_history(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Every version of every product with its validity interval.

    A version is a distinct (ts_ms, lsn) change; the snapshot row is version 0. Versions are
    ordered by commit position whatever their arrival order.
    """
    changes = topic_changes(records, PRODUCTS).filter(F.col("product_id").isNotNull())
    changes = changes.dropDuplicates(["product_id", "ts_ms", "lsn"])
    logged = changes.select(
        *PRODUCTS.columns, F.lit(1).alias("_tier"), "ts_ms",
        F.col("lsn").alias("change_lsn"), F.col("op").eqNullSafe("d").alias("is_deleted"),
    )
    seeded = snapshot.select(
        *PRODUCTS.columns, F.lit(0).alias("_tier"), F.lit(SNAPSHOT_MS).cast("long").alias("ts_ms"),
        F.lit(0).cast("long").alias("change_lsn"), F.lit(False).alias("is_deleted"),
    )
    versions = seeded.unionByName(logged)
    w = Window.partitionBy("product_id").orderBy("_tier", F.col("ts_ms").asc_nulls_first(),
                                                 F.col("change_lsn").asc_nulls_first())
    nxt = F.lead("ts_ms").over(w)
    return versions.select(
        "product_id", "change_lsn", "product_name", "aisle_id", "department_id", "is_deleted",
        epoch_ms_to_timestamp(F.col("ts_ms")).alias("valid_from"),
        epoch_ms_to_timestamp(nxt).alias("valid_to"),
        F.lead("_tier").over(w).isNull().alias("is_current"),
    )


def product_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_history(_load(spark, folder, PRODUCTS), read_change_log(spark, f"{folder}/{CHANGE_LOG}"))


def product_changes_since_snapshot(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Products added, removed or modified by the change log, relative to the snapshot."""
    state = state_after_log(snapshot, records, PRODUCTS, include_deleted=True)
    old = snapshot.select(
        "product_id", F.col("product_name").alias("old_name"), F.col("aisle_id").alias("old_aisle_id"),
        F.col("department_id").alias("old_department_id"), F.lit(True).alias("_in_snapshot"))
    new = state.select(
        "product_id", F.col("product_name").alias("new_name"), F.col("aisle_id").alias("new_aisle_id"),
        F.col("department_id").alias("new_department_id"), F.col("is_deleted").alias("_deleted"))
    both = old.join(new, "product_id", "full_outer")
    in_snap = F.col("_in_snapshot").isNotNull()
    alive = F.col("_deleted").isNotNull() & ~F.col("_deleted")
    same = (F.col("old_name").eqNullSafe(F.col("new_name"))
            & F.col("old_aisle_id").eqNullSafe(F.col("new_aisle_id"))
            & F.col("old_department_id").eqNullSafe(F.col("new_department_id")))
    kind = (F.when(~in_snap & alive, "added")
            .when(in_snap & ~alive, "removed")
            .when(in_snap & alive & ~same, "modified"))
    removed = kind == F.lit("removed")

    def new_col(c: str) -> Column:
        return F.when(~removed, F.col(c))

    return both.withColumn("change_kind", kind).filter(F.col("change_kind").isNotNull()).select(
        "product_id", "change_kind", "old_name", new_col("new_name").alias("new_name"),
        "old_aisle_id", new_col("new_aisle_id").alias("new_aisle_id"),
        "old_department_id", new_col("new_department_id").alias("new_department_id"),
    )


def product_changes_since_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_changes_since_snapshot(_load(spark, folder, PRODUCTS),
                                          read_change_log(spark, f"{folder}/{CHANGE_LOG}"))


def order_sequence_gaps(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Customers whose live orders are no longer numbered 1..n."""
    state = state_after_log(snapshot, records, ORDERS, include_deleted=False)
    per_user = state.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.max("order_number").alias("max_order_number"),
        F.countDistinct("order_number").alias("distinct_numbers"),
        F.count("order_number").alias("_numbered"),
    )
    bad = ((F.col("distinct_numbers") != F.col("orders"))
           | F.col("max_order_number").isNull()
           | (F.col("max_order_number") != F.col("orders"))
           | (F.col("_numbered") != F.col("orders")))
    return per_user.filter(bad).select("user_id", "orders", "max_order_number", "distinct_numbers")


def order_sequence_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_sequence_gaps(_load(spark, folder, ORDERS), read_change_log(spark, f"{folder}/{CHANGE_LOG}"))


# ---------------------------------------------------------------------------------------
# Check SQL (DuckDB) for the state rule, over change_records and the source tables.


def _parsed_sql(spec: TableSpec, prefix: str = "") -> str:
    casts = {"long": "BIGINT", "integer": "INTEGER", "string": "VARCHAR", "decimal": "DECIMAL(10,0)"}
    cols = ",\n         ".join(
        f"TRY_CAST(json_extract_string(img, '$.{f.name}') AS {casts[f.dataType.typeName()]}) AS {f.name}"
        for f in spec.schema.fields)
    p = prefix
    return f"""
{p}raw AS (
  SELECT topic, partition, "offset", timestamp, try(decode(key)) AS key_text,
         try(decode(value)) AS t
  FROM change_records WHERE topic = 'grocer.source.{spec.name}' AND value IS NOT NULL),
{p}js AS (
  SELECT *, CAST(t AS JSON) AS j FROM {p}raw
  WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END),
{p}img AS (
  SELECT *, CASE WHEN json_type(j, '$.after') = 'OBJECT' THEN json_extract(j, '$.after')
                 WHEN json_type(j, '$.before') = 'OBJECT' THEN json_extract(j, '$.before') END AS img,
         json_extract_string(j, '$.op') AS op,
         TRY_CAST(json_extract_string(j, '$.ts_ms') AS BIGINT) AS ts_ms,
         TRY_CAST(json_extract_string(j, '$.source.lsn') AS BIGINT) AS lsn,
         TRY_CAST(json_extract_string(j, '$.source.ts_ms') AS BIGINT) AS source_ts_ms
  FROM {p}js),
{p}parsed AS (
  SELECT {cols},
         op, ts_ms, lsn, source_ts_ms, topic, partition, "offset", timestamp, key_text
  FROM {p}img)"""


def _state_sql(spec: TableSpec, until: str | None = None, prefix: str = "") -> str:
    cols = ", ".join(spec.columns)
    keys = ", ".join(spec.keys)
    key_ok = " AND ".join(f"{k} IS NOT NULL" for k in spec.keys)
    cutoff = f" AND ts_ms <= {until}" if until else ""
    p = prefix
    return f"""{_parsed_sql(spec, prefix)},
{p}ch AS (
  SELECT {cols}, op, 1 AS tier, ts_ms, lsn, "offset" FROM {p}parsed WHERE {key_ok}{cutoff}
  UNION ALL
  SELECT DISTINCT {cols}, 'r' AS op, 0 AS tier, {SNAPSHOT_MS} AS ts_ms, NULL AS lsn, NULL AS "offset"
  FROM {spec.snapshot}),
{p}ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY tier DESC, ts_ms DESC NULLS LAST,
         lsn DESC NULLS LAST, "offset" DESC NULLS LAST) AS rn FROM {p}ch),
{p}state AS (SELECT * FROM {p}ranked WHERE rn = 1)"""


def live_state_sql(spec: TableSpec, prefix: str) -> str:
    """CTEs ending in ``<prefix>live``: the table's rows after the log, deletes removed."""
    return f"""{_state_sql(spec, prefix=prefix)},
{prefix}live AS (SELECT {", ".join(spec.columns)} FROM {prefix}state WHERE coalesce(op, '') <> 'd')"""


def silver_sql(spec: TableSpec) -> str:
    return f"""WITH {_state_sql(spec)}
SELECT {", ".join(spec.columns)}, make_timestamp((ts_ms // 1000) * 1000000) AS updated_at,
       CAST(now() AS TIMESTAMP) AS ingested_at, coalesce(op = 'd', false) AS is_deleted
FROM state"""


SILVER_AISLES_SQL = silver_sql(ALL_SPECS[0])
SILVER_DEPARTMENTS_SQL = silver_sql(ALL_SPECS[1])
SILVER_PRODUCTS_SQL = silver_sql(ALL_SPECS[2])
SILVER_ORDERS_SQL = silver_sql(ALL_SPECS[3])
SILVER_ORDER_PRODUCTS_SQL = silver_sql(ALL_SPECS[4])

ORDERS_AS_OF_SQL = f"""WITH {_state_sql(ORDERS, until="1773532800000")}
SELECT {", ".join(ORDERS.columns)}, make_timestamp(ts_ms * 1000) AS changed_at
FROM state WHERE coalesce(op, '') <> 'd'"""

DEMAND_BY_TIME_AFTER_CHANGES_SQL = f"""WITH {_state_sql(ORDERS)}
SELECT order_dow, order_hour_of_day, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT user_id) AS active_customer,
       CAST(CASE WHEN count(days_since_prior_order) > 0 THEN
         CAST((20000 * CAST(sum(days_since_prior_order) AS BIGINT) + count(days_since_prior_order))
              // (2 * count(days_since_prior_order)) AS DECIMAL(18,0)) / 10000 END AS DECIMAL(14,4))
         AS avg_days_since_previous_order
FROM state WHERE coalesce(op, '') <> 'd' GROUP BY ALL"""

ORDER_SEQUENCE_GAPS_SQL = f"""WITH {_state_sql(ORDERS)},
live AS (SELECT * FROM state WHERE coalesce(op, '') <> 'd' AND user_id IS NOT NULL),
g AS (SELECT user_id, count(*) AS orders, max(order_number) AS max_order_number,
             count(DISTINCT order_number) AS distinct_numbers, count(order_number) AS numbered
      FROM live GROUP BY user_id)
SELECT user_id, orders, max_order_number, distinct_numbers FROM g
WHERE distinct_numbers <> orders OR max_order_number IS NULL OR max_order_number <> orders
   OR numbered <> orders"""


def _deleted_keys_part(spec: TableSpec, prefix: str) -> str:
    keys = ", ".join(spec.keys)
    key_ok = " AND ".join(f"{k} IS NOT NULL" for k in spec.keys)
    second = spec.keys[1] if len(spec.keys) > 1 else "CAST(NULL AS BIGINT)"
    return f"""{_parsed_sql(spec, prefix)},
{prefix}w AS (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST,
         "offset" DESC NULLS LAST) AS rn FROM {prefix}parsed WHERE {key_ok}),
{prefix}del AS (
  SELECT '{spec.name}' AS table_name, {spec.keys[0]} AS first_key, {second} AS second_key,
         make_timestamp(ts_ms * 1000) AS deleted_at
  FROM {prefix}w WHERE rn = 1 AND op = 'd')"""


DELETED_KEYS_SQL = "WITH " + ",".join(
    _deleted_keys_part(spec, f"t{i}_") for i, spec in enumerate(ALL_SPECS)
) + "\n" + "\nUNION ALL\n".join(f"SELECT * FROM t{i}_del" for i in range(len(ALL_SPECS)))

PRODUCT_HISTORY_SQL = f"""WITH {_parsed_sql(PRODUCTS)},
v AS (
  SELECT product_id, product_name, aisle_id, department_id, 0 AS tier, {SNAPSHOT_MS} AS ts_ms,
         CAST(0 AS BIGINT) AS change_lsn, false AS is_deleted
  FROM (SELECT DISTINCT * FROM products)
  UNION ALL
  SELECT DISTINCT ON (product_id, ts_ms, lsn) product_id, product_name, aisle_id, department_id, 1, ts_ms,
         lsn, coalesce(op = 'd', false)
  FROM parsed WHERE product_id IS NOT NULL)
SELECT product_id, change_lsn, product_name, aisle_id, department_id, is_deleted,
       make_timestamp(ts_ms * 1000) AS valid_from,
       make_timestamp(lead(ts_ms) OVER w * 1000) AS valid_to,
       lead(tier) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY product_id ORDER BY tier, ts_ms NULLS FIRST, change_lsn NULLS FIRST)"""

PRODUCT_CHANGES_SINCE_SNAPSHOT_SQL = f"""WITH {_state_sql(PRODUCTS)},
old AS (SELECT DISTINCT * FROM products),
j AS (
  SELECT coalesce(o.product_id, s.product_id) AS product_id, o.product_id IS NOT NULL AS in_snap,
         s.product_id IS NOT NULL AND coalesce(s.op, '') <> 'd' AS alive,
         o.product_name AS old_name, s.product_name AS new_name, o.aisle_id AS old_aisle_id,
         s.aisle_id AS new_aisle_id, o.department_id AS old_department_id, s.department_id AS new_department_id
  FROM old o FULL OUTER JOIN state s ON o.product_id = s.product_id),
k AS (
  SELECT *, CASE WHEN NOT in_snap AND alive THEN 'added'
                 WHEN in_snap AND NOT alive THEN 'removed'
                 WHEN in_snap AND alive AND NOT (old_name IS NOT DISTINCT FROM new_name
                      AND old_aisle_id IS NOT DISTINCT FROM new_aisle_id
                      AND old_department_id IS NOT DISTINCT FROM new_department_id) THEN 'modified' END
           AS change_kind
  FROM j)
SELECT product_id, change_kind, old_name, CASE WHEN change_kind <> 'removed' THEN new_name END AS new_name,
       old_aisle_id, CASE WHEN change_kind <> 'removed' THEN new_aisle_id END AS new_aisle_id,
       old_department_id, CASE WHEN change_kind <> 'removed' THEN new_department_id END AS new_department_id
FROM k WHERE change_kind IS NOT NULL"""
