"""Bronze and silver streams, and the batch state views, against check SQL."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cdcmart.plans import history, layers
from cdcmart.sources import tables
from cdcmart.sources.lake import Lake
from cdcmart.sources.tables import SourceTables, read_change_log
from cdcmart.specs import AISLES, ALL_SPECS, ORDERS, bronze_columns
from tests.oracle import assert_same, duck

SILVER_SQL = {
    "aisles": history.SILVER_AISLES_SQL,
    "departments": history.SILVER_DEPARTMENTS_SQL,
    "products": history.SILVER_PRODUCTS_SQL,
    "orders": history.SILVER_ORDERS_SQL,
    "order_products_prior": history.SILVER_ORDER_PRODUCTS_SQL,
}


@pytest.mark.parametrize("spec", ALL_SPECS, ids=[s.name for s in ALL_SPECS])
def test_bronze_keeps_every_record(spark, odd_dir, spec):
    bronze = layers.bronze_job(spark, odd_dir, spec)
    assert bronze.columns == bronze_columns(spec)
    con = duck(odd_dir)
    topic = spec.topic()
    expected = con.execute(f"SELECT count(*), count(value) FROM change_records WHERE topic = '{topic}'").fetchone()
    assert bronze.count() == expected[0]
    assert bronze.filter(F.col("_op").isNotNull() | F.col("_corrupt_record").isNotNull()).count() == expected[1]
    corrupt = con.execute(
        f"SELECT count(*) FROM change_records WHERE topic = '{topic}' AND value IS NOT NULL "
        "AND NOT CASE WHEN json_valid(try(decode(value))) THEN json_type(try(decode(value))) = 'OBJECT' "
        "ELSE false END"
    ).fetchone()[0]
    assert bronze.filter(F.col("_corrupt_record").isNotNull()).count() == corrupt


@pytest.mark.parametrize("folder_name", ["sf01", "odd_dir"])
@pytest.mark.parametrize("spec", ALL_SPECS, ids=[s.name for s in ALL_SPECS])
def test_silver_matches_newest_change(spark, request, folder_name, spec):
    folder = request.getfixturevalue(folder_name)
    silver = layers.silver_job(spark, folder, spec)
    assert assert_same(silver, SILVER_SQL[spec.name], folder) > 0


@pytest.mark.parametrize("folder_name", ["sf01", "odd_dir"])
def test_state_views_match_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same(history.orders_as_of_job(spark, folder), history.ORDERS_AS_OF_SQL, folder)
    assert_same(history.order_sequence_gaps_job(spark, folder), history.ORDER_SEQUENCE_GAPS_SQL, folder)


def test_demand_after_changes(spark, odd_dir):
    df = layers.demand_by_time_after_changes_job(spark, odd_dir)
    assert_same(df, history.DEMAND_BY_TIME_AFTER_CHANGES_SQL, odd_dir)


def test_deleted_keys_are_newest_deletes(spark, odd_dir):
    records = read_change_log(spark, f"{odd_dir}/change_records.parquet")
    deleted = history.deleted_keys(records)
    state = history.state_after_log(None, records, ORDERS, include_deleted=True)
    expected = {r.order_id for r in state.filter("is_deleted").collect()}
    got = {r.first_key for r in deleted.filter(F.col("table_name") == "orders").collect()}
    assert got == expected and len(got) > 0


def test_bucketed_silver_job_matches_whole_table(spark, odd_dir):
    spec = ALL_SPECS[3]
    bucketed = layers.silver_job(spark, odd_dir, spec, buckets=8)
    assert_same(bucketed, SILVER_SQL[spec.name], odd_dir)


def test_streamed_silver_equals_batch_replay(spark, odd_dir):
    assert layers.silver_replay_check_job(spark, odd_dir).count() == 0


def test_replay_is_compared_by_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    aisle = F.col("id").alias("aisle_id")
    seed = spark.range(2000).select(aisle, F.lit("old").alias("aisle"))
    bronze = spark.range(1900, 2100).select(
        aisle, F.lit("new").alias("aisle"), F.lit("2").alias("_connector_ts_ms"), F.current_timestamp().alias("_ingested_at"),
        F.lit("u").alias("_op"), F.lit(1).cast("long").alias("_source_lsn"), F.col("id").alias("_offset"))
    streamed = spark.range(1890, 1910).select(aisle, F.lit("old").alias("aisle"), F.lit(False).alias("is_deleted"))
    per_task = layers.replay_differences(AISLES, streamed, bronze, seed, 2200).rdd.glom().collect()
    issues = {r.first_key: r.issue for part in per_task for r in part}
    assert issues == {k: "different" if 1900 <= k < 1910 else "missing_in_stream" for k in range(2100) if not 1890 <= k < 1900}
    assert max(map(len, per_task)) < 250


def test_refresh_after_changes_excludes_deleted(spark, odd_dir):
    report = {r.mart: r.rows for r in layers.gold_refresh_after_changes_job(spark, odd_dir).collect()}
    assert len(report) == 5
    demand = spark.table("gold.order_demand_by_time").drop("gold_created_at")
    assert_same(demand, history.DEMAND_BY_TIME_AFTER_CHANGES_SQL, odd_dir)


@pytest.mark.parametrize("folder_name", ["sf01", "odd_dir"])
def test_ranking_after_changes_matches_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same(layers.top_products_after_changes_job(spark, folder), layers.TOP_PRODUCTS_AFTER_CHANGES_SQL, folder)
    assert_same(layers.top_aisles_after_changes_job(spark, folder), layers.TOP_AISLES_AFTER_CHANGES_SQL, folder)
    assert_same(layers.average_basket_size_after_changes_job(spark, folder), layers.AVERAGE_BASKET_SIZE_AFTER_CHANGES_SQL,
                folder)


@pytest.mark.parametrize("folder_name", ["sf01", "odd_dir"])
def test_history_views_match_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same(history.deleted_keys_job(spark, folder), history.DELETED_KEYS_SQL, folder)
    assert_same(history.product_history_job(spark, folder), history.PRODUCT_HISTORY_SQL, folder)
    assert_same(history.product_changes_since_snapshot_job(spark, folder),
                history.PRODUCT_CHANGES_SINCE_SNAPSHOT_SQL, folder)


@pytest.mark.parametrize("spec", ALL_SPECS, ids=[s.name for s in ALL_SPECS])
def test_snapshot_records_round_trip(spark, odd_dir, spec):
    from cdcmart.operators.changes import bronze_rows
    from cdcmart.plans import quality
    from cdcmart.sources.tables import read_source_table

    rows = read_source_table(spark, f"{odd_dir}/{spec.snapshot}.parquet", spec)
    records = quality.snapshot_to_changes([(rows, spec)])
    assert records.select("topic", "key").distinct().count() == records.count() == rows.distinct().count()
    as_binary = records.select(
        "topic", "partition", F.lit(0).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    decoded = bronze_rows(as_binary, spec)
    assert decoded.filter(F.col("_op") != "r").count() == 0
    assert decoded.filter(F.col("_corrupt_record").isNotNull()).count() == 0
    back = sorted(map(tuple, decoded.select(spec.columns).collect()), key=repr)
    assert back == sorted(map(tuple, rows.distinct().collect()), key=repr)
    first = records.first()
    envelope = json.loads(first.value)
    assert envelope["before"] is None and envelope["ts_ms"] == 1772323200000
    assert envelope["source"]["snapshot"] == "true" and envelope["source"]["table"] == spec.name
    assert json.loads(first.key) == {k: envelope["after"][k] for k in spec.keys}
    assert list(json.loads(first.key)) == list(spec.keys)


@pytest.mark.parametrize("folder_name", ["sf01", "odd_dir"])
def test_refresh_after_changes_matches_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same(layers.gold_refresh_after_changes_job(spark, folder), layers.GOLD_REFRESH_AFTER_CHANGES_SQL,
                folder, ignore=("written_at",))


def test_refresh_computes_line_items_once(spark, odd_dir, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    t = SourceTables.from_folder(spark, odd_dir)
    items = t.items.select("order_id", "product_id", "reordered")
    watched = SourceTables(t.aisles, t.departments, t.products, t.orders, items.mapInPandas(counted, items.schema))
    assert layers.gold_refresh(spark, watched, Lake(spark, str(tmp_path / "lake"))).count() == 5
    assert seen.value == items.count()
