"""One job per building block, each applied to a folder of extracts and change records.

The layer jobs and marts compose these blocks; running a block on its own shows what it
does to real input and lets it be checked in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.functions.columns import epoch_ms_to_second, epoch_ms_to_timestamp, half_up_pct
from cdcmart.operators.changes import bronze_rows, decode_records, parsed_changes, records_for_topic, row_image
from cdcmart.operators.filters import keep_equal
from cdcmart.operators.joins import items_with_orders, items_with_products, product_catalog
from cdcmart.operators.ranking import dense_rank_by_measures, top_k
from cdcmart.operators.reach import reach_by_group
from cdcmart.operators.state import (
    changes_from_bronze,
    changes_from_parsed,
    key_present,
    latest_per_key,
    seed_changes,
)
from cdcmart.plans import marts
from cdcmart.plans.inputs import snapshot_of
from cdcmart.sources.lake import Lake
from cdcmart.sources.streams import (
    append_table_sink,
    change_stream_source,
    foreach_batch_sink,
    split_records,
    table_stream_source,
)
from cdcmart.sources.tables import SourceTables, read_change_log
from cdcmart.specs import ALL_SPECS, ORDERS, SOURCE_SCHEMA
from cdcmart.streaming.layer_jobs import apply_changes, run_to_end, silver_rows, silver_view, start_bronze, start_silver

CHANGE_LOG = "change_records.parquet"


def _log(folder: str) -> str:
    return f"{folder}/{CHANGE_LOG}"


def _orders_records(spark: SparkSession, folder: str) -> DataFrame:
    return records_for_topic(read_change_log(spark, _log(folder)), ORDERS)


def _orders_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_rows(_orders_records(spark, folder), ORDERS)


# ---------------------------------------------------------------------------------------
# Sources and sinks.


def change_stream_source_job(spark: SparkSession, folder: str) -> DataFrame:
    """The orders topic read as a stream from the earliest record, appended as raw records."""
    lake = Lake.scratch(spark, "records")
    lake.ensure_namespaces()
    stream = change_stream_source(spark, _log(folder), ORDERS.topic())
    run_to_end(append_table_sink(stream, "bronze.orders_records", lake.table_dir("bronze.orders_records"),
                                 lake.checkpoint("orders_records"), "orders_records_" + lake.root[-12:]))
    return lake.read("bronze.orders_records")


def rate_limited_source_job(spark: SparkSession, folder: str, max_records: int | None = None) -> DataFrame:
    """The change log streamed in micro-batches of at most ``max_records`` records, by default a
    fifth of the log; one row per micro-batch with the records it read (all topics) and the
    orders rows the table holds."""
    lake = Lake.scratch(spark, "capped")
    lake.ensure_namespaces()
    if max_records is None:
        max_records = -(-spark.read.parquet(_log(folder)).count() // 5) or 1
    source = split_records(spark, _log(folder), f"{lake.root}/records", max_records)
    run_to_end(start_bronze(spark, source, ORDERS, lake, max_per_trigger=1))
    counts = lake.table_dir("gold.batch_sizes")

    def record(batch: DataFrame, batch_id: int) -> None:
        size = batch.agg(F.count(F.lit(1)).alias("input_rows"))
        size.select(F.lit(batch_id).cast("long").alias("batch_id"), "input_rows").write.mode("overwrite").parquet(f"{counts}/batch-{batch_id}")

    run_to_end(foreach_batch_sink(change_stream_source(spark, source, max_per_trigger=1), record,
                                  lake.checkpoint("batch_sizes"), None))
    total = lake.read(ORDERS.bronze_table).agg(F.count(F.lit(1))).scalar()
    return spark.read.parquet(f"{counts}/batch-*").filter("input_rows > 0").withColumn("table_rows", total)


def append_table_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every orders change record appended, decoded, to the registered table bronze.orders."""
    lake = Lake.scratch(spark, "append")
    run_to_end(start_bronze(spark, _log(folder), ORDERS, lake))
    return lake.read(ORDERS.bronze_table)


def table_stream_source_job(spark: SparkSession, folder: str) -> DataFrame:
    """bronze.orders read back as a stream (existing rows, then new ones) into a copy."""
    lake = Lake.scratch(spark, "tablestream")
    run_to_end(start_bronze(spark, _log(folder), ORDERS, lake))
    stream = table_stream_source(spark, ORDERS.bronze_table)
    run_to_end(append_table_sink(stream, "bronze.orders_copy", lake.table_dir("bronze.orders_copy"),
                                 lake.checkpoint("orders_copy"), "orders_copy_" + lake.root[-12:]))
    return lake.read("bronze.orders_copy")


def foreach_batch_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    """bronze.orders streamed through a micro-batch callback; one row per batch and op."""
    lake = Lake.scratch(spark, "foreach")
    run_to_end(start_bronze(spark, _log(folder), ORDERS, lake))

    def record(batch: DataFrame, batch_id: int) -> None:
        summary = batch.groupBy("_op").agg(F.count(F.lit(1)).alias("rows")).withColumn("batch_id", F.lit(batch_id))
        path = f"{lake.table_dir('gold.batch_summary')}/batch-{batch_id}"
        summary.write.mode("overwrite").parquet(path)

    run_to_end(foreach_batch_sink(table_stream_source(spark, ORDERS.bronze_table), record,
                                  lake.checkpoint("batch_summary"), None))
    return spark.read.parquet(f"{lake.table_dir('gold.batch_summary')}/batch-*")


def table_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current rows of silver.orders_clean, read after the stream repointed it."""
    lake = Lake.scratch(spark, "scan")
    run_to_end(start_bronze(spark, _log(folder), ORDERS, lake))
    run_to_end(start_silver(spark, ORDERS, lake))
    return silver_view(silver_rows(lake, ORDERS), ORDERS)


def overwrite_table_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    """gold.order_demand_by_time written twice; the table holds the second write only."""
    lake = Lake.scratch(spark, "overwrite")
    orders = snapshot_of(spark, folder, ORDERS)
    lake.replace(marts.order_demand_by_time(orders.filter(F.col("eval_set") == "prior")),
                 marts.MART_TABLES["order_demand_by_time"])
    lake.replace(marts.order_demand_by_time(orders), marts.MART_TABLES["order_demand_by_time"])
    return lake.read(marts.MART_TABLES["order_demand_by_time"])


def layer_namespaces_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three layer databases created, one table of orders data in each, listed with rows."""
    lake = Lake.scratch(spark, "namespaces")
    lake.ensure_namespaces()
    run_to_end(start_bronze(spark, _log(folder), ORDERS, lake))
    apply_changes(lake, ORDERS, seed_changes(snapshot_of(spark, folder, ORDERS), ORDERS))
    demand = marts.order_demand_by_time(snapshot_of(spark, folder, ORDERS))
    lake.replace(demand, marts.MART_TABLES["order_demand_by_time"])
    parts = [lake.read(t).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(t.split(".")[0]).alias("database"), F.lit(t.split(".")[1]).alias("table"), "rows")
        for t in (ORDERS.bronze_table, ORDERS.silver_table, marts.MART_TABLES["order_demand_by_time"])]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------------------------------
# Projections, filters and scalar functions.


def record_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Change records with key and value as text and the record's log position."""
    decoded = decode_records(read_change_log(spark, _log(folder)), ORDERS)
    return decoded.select("key_text", "value_text", "topic", "partition", "offset", "timestamp")


def envelope_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    """The orders envelope parsed with its declared schema; undecodable values flagged."""
    decoded = decode_records(_orders_records(spark, folder), ORDERS)
    return decoded.select("offset", "corrupt", F.col("env.op").alias("op"), F.col("env.ts_ms").alias("ts_ms"),
                          F.col("env.source.lsn").alias("lsn"), F.col("env.after").alias("after"),
                          F.col("env.before").alias("before"))


def row_image_job(spark: SparkSession, folder: str, image: str = "whole") -> DataFrame:
    """Entity columns of each orders record: the after image, else the before image."""
    decoded = decode_records(_orders_records(spark, folder), ORDERS)
    return decoded.select("offset", *row_image(ORDERS, image))


def image_to_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed before and after images re-serialised as JSON text."""
    return _orders_bronze(spark, folder).select("_offset", "before_json", "after_json")


def metadata_flatten_job(spark: SparkSession, folder: str) -> DataFrame:
    """Source position, operation, connector times and record fields as flat columns."""
    cols = [f"_source_{f.name}" for f in SOURCE_SCHEMA.fields] + [
        "_op", "_connector_ts_ms", "_connector_ts_us", "_connector_ts_ns",
        "_kafka_timestamp", "_topic", "_partition", "_offset"]
    return _orders_bronze(spark, folder).select(cols)


def typed_projection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows cast to state changes: entity columns, change second, delete flag."""
    return changes_from_bronze(_orders_bronze(spark, folder), ORDERS).drop("_version")


def null_key_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Line-item bronze rows whose key is complete (tombstones and bad values drop out)."""
    spec = ALL_SPECS[4]
    rows = bronze_rows(records_for_topic(read_change_log(spark, _log(folder)), spec), spec)
    return rows.filter(key_present(spec)).select(*spec.columns, "_op", "_offset")


def soft_delete_flag_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per orders record: its operation and the delete flag (true only for op d)."""
    return _orders_bronze(spark, folder).select(
        "order_id", "_op", "_offset", F.col("_op").eqNullSafe("d").alias("is_deleted"))


def column_projection_job(spark: SparkSession, folder: str) -> DataFrame:
    """The published silver columns of the orders state, helper columns dropped."""
    changes = seed_changes(snapshot_of(spark, folder, ORDERS), ORDERS).unionByName(
        changes_from_bronze(_orders_bronze(spark, folder), ORDERS))
    return silver_view(latest_per_key(changes, ORDERS.keys), ORDERS)


def optional_equality_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """The product ranking for the department of its best product, and the whole ranking, as an
    empty value gives it; ``wanted`` names the value."""
    t = SourceTables.from_folder(spark, folder)
    ranking = marts.top_products(t.products, t.orders, t.departments, t.aisles, t.items)
    best = ranking.filter(F.col("department").isNotNull()).orderBy("product_rank", "product_id") \
        .select("department").limit(1).scalar()
    value = spark.range(1).select(best.alias("value")).first()[0]
    return keep_equal(ranking, "department", value).withColumn("wanted", F.lit(value).cast("string")).unionByName(
        keep_equal(ranking, "department", None).withColumn("wanted", F.lit(None).cast("string")))


def epoch_ms_to_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    """Change times as the state's whole-second ``updated_at`` and as millisecond timestamps."""
    changes = parsed_changes(_orders_records(spark, folder), ORDERS)
    return changes.select("offset", "ts_ms", epoch_ms_to_second(F.col("ts_ms")).alias("updated_at"),
                          epoch_ms_to_timestamp(F.col("ts_ms")).alias("changed_at"))


def audit_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    """A mart stamped with its run time (one value for every row of the run)."""
    return marts.order_demand_by_time(snapshot_of(spark, folder, ORDERS))


def measure_ratio_job(spark: SparkSession, folder: str) -> DataFrame:
    """Items and distinct products over orders per weekday and hour, unrounded."""
    t = SourceTables.from_folder(spark, folder)
    return marts.average_basket_size(t.products, t.orders, t.items).select(
        "order_dow", "order_hour_of_day", "avg_items_per_order", "avg_distinct_products_per_order")


# ---------------------------------------------------------------------------------------
# Joins, aggregates, ranks and top-k over line items.


def line_item_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Line items left-joined to their product and order; orphans keep null attributes."""
    t = SourceTables.from_folder(spark, folder)
    return items_with_orders(items_with_products(t.items, t.products, ["product_name", "aisle_id", "department_id"]),
                             t.orders, ["user_id", "order_dow", "order_hour_of_day"])


def snowflake_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Line items with product, order, aisle and department attributes."""
    t = SourceTables.from_folder(spark, folder)
    catalog = product_catalog(t.products, t.aisles, t.departments)
    return items_with_orders(t.items.join(catalog, "product_id", "left"), t.orders, ["user_id"])


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables.from_folder(spark, folder)
    return items_with_products(items_with_orders(t.items, t.orders, ["user_id"]), t.products,
                               ["aisle_id", "department_id"])


def count_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Line items per department of the product; unknown products form the null group."""
    return _facts(spark, folder).groupBy("department_id").agg(F.count(F.lit(1)).alias("rows"))


def count_non_null_job(spark: SparkSession, folder: str) -> DataFrame:
    """Line items with a known customer per aisle (null customers not counted)."""
    return _facts(spark, folder).groupBy("aisle_id").agg(F.count("user_id").alias("with_customer"))


def count_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct orders, customers and products per department."""
    t = SourceTables.from_folder(spark, folder)
    return reach_by_group(t.items, t.orders, t.products, ["department_id"]).select(
        "department_id", F.col("distinct_orders").alias("orders"), F.col("unique_customers").alias("customers"),
        F.col("distinct_products").alias("products"))


def sum_flag_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reorders per product (null when every flag is null)."""
    return _facts(spark, folder).groupBy("product_id").agg(F.sum("reordered").cast("long").alias("reorders"))


def rate_pct_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reorder rate per product in percent, rounded half up to two decimals."""
    return _facts(spark, folder).groupBy("product_id").agg(
        half_up_pct(F.sum("reordered"), F.count("reordered")).alias("reorder_rate_pct"))


def avg_decimal_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days since the prior order per weekday and hour, as decimal(14,4)."""
    orders = snapshot_of(spark, folder, ORDERS)
    return orders.groupBy("order_dow", "order_hour_of_day").agg(
        F.avg("days_since_prior_order").alias("avg_days"))


def latest_per_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """The newest logged change per order, however late or often it arrived."""
    changes = changes_from_parsed(parsed_changes(_orders_records(spark, folder), ORDERS), ORDERS)
    return latest_per_key(changes, ORDERS.keys).drop("ingested_at")


def global_dense_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked by purchases, distinct orders and reorders; ties share a rank."""
    t = SourceTables.from_folder(spark, folder)
    per = t.items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.countDistinct("order_id").alias("orders"),
        F.sum("reordered").alias("reorders"))
    return dense_rank_by_measures(per, ["purchases", "orders", "reorders"], "rank")


def top_k_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The first ``k`` products by rank, ties broken by product id."""
    t = SourceTables.from_folder(spark, folder)
    ranking = marts.top_products(t.products, t.orders, t.departments, t.aisles, t.items)
    return top_k(ranking, [F.col("product_rank"), F.col("product_id")], k)


# ---------------------------------------------------------------------------------------
# Micro-batch state steps.


def _orders_changes(spark: SparkSession, folder: str) -> DataFrame:
    return changes_from_bronze(_orders_bronze(spark, folder), ORDERS)


def skip_empty_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """An empty batch (changes before the epoch) then the real one; one report row per step."""
    lake = Lake.scratch(spark, "empty")
    lake.ensure_namespaces()
    changes = _orders_changes(spark, folder)
    steps = []
    for step, batch in (("empty", changes.filter(F.col("_version.ts_ms") < 0)), ("changes", changes)):
        wrote = apply_changes(lake, ORDERS, batch)
        steps.append((step, wrote, lake.exists(ORDERS.silver_table)))
    report = spark.createDataFrame(steps, "step string, wrote boolean, table_exists boolean")
    return report.withColumn("table_rows", silver_rows(lake, ORDERS).agg(F.count(F.lit(1))).scalar())


def bootstrap_target_job(spark: SparkSession, folder: str) -> DataFrame:
    """A missing state table created from the first batch alone, delete rows included."""
    lake = Lake.scratch(spark, "bootstrap")
    lake.ensure_namespaces()
    apply_changes(lake, ORDERS, _orders_changes(spark, folder))
    return silver_view(silver_rows(lake, ORDERS), ORDERS)


def conditional_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot state with the change log upserted: newer changes replace rows, new
    keys are inserted, other rows pass through."""
    lake = Lake.scratch(spark, "upsert")
    lake.ensure_namespaces()
    apply_changes(lake, ORDERS, seed_changes(snapshot_of(spark, folder, ORDERS), ORDERS))
    apply_changes(lake, ORDERS, _orders_changes(spark, folder))
    return silver_view(silver_rows(lake, ORDERS), ORDERS)


def soft_delete_apply_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose newest change is a delete, kept as flagged rows."""
    return conditional_upsert_job(spark, folder).filter(F.col("is_deleted"))


def late_change_guard_job(spark: SparkSession, folder: str) -> DataFrame:
    """The change log applied newest half first, then the older half: the older changes
    must not overwrite, so the state equals applying the log in order."""
    lake = Lake.scratch(spark, "late")
    lake.ensure_namespaces()
    changes = _orders_changes(spark, folder)
    middle = changes.agg(F.percentile_approx(F.col("_version.ts_ms"), 0.5)).scalar()
    apply_changes(lake, ORDERS, seed_changes(snapshot_of(spark, folder, ORDERS), ORDERS))
    newer = F.coalesce(F.col("_version.ts_ms") > middle, F.lit(False))
    apply_changes(lake, ORDERS, changes.filter(newer))
    apply_changes(lake, ORDERS, changes.filter(~newer))
    return silver_view(silver_rows(lake, ORDERS), ORDERS)


def checkpoint_resume_job(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze stream started twice on the same checkpoint: the second run resumes after
    the first and appends nothing; one row per run with the table's rows."""
    lake = Lake.scratch(spark, "resume")
    counts = []
    for run in (1, 2):
        run_to_end(start_bronze(spark, _log(folder), ORDERS, lake))
        counts.append(lake.read(ORDERS.bronze_table).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(run).alias("run"), "rows"))
    return counts[0].unionByName(counts[1])
