"""Each building block on its own, over the smallest sample, with exact checks where the
block's effect can be stated."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from cdcmart.plans import building_blocks as bb
from cdcmart.plans import history
from cdcmart.specs import ORDERS
from tests.oracle import assert_same

JOBS = [name for name, fn in inspect.getmembers(bb, inspect.isfunction)
        if name.endswith("_job") and fn.__module__ == bb.__name__]


@pytest.mark.parametrize("name", JOBS)
def test_block_runs_over_the_sample(spark, sf001, name):
    df = getattr(bb, name)(spark, sf001)
    assert df.count() > 0


def test_state_blocks_agree(spark, sf01):
    upserted = sorted(map(tuple, bb.conditional_upsert_job(spark, sf01).drop("ingested_at").collect()), key=repr)
    late = sorted(map(tuple, bb.late_change_guard_job(spark, sf01).drop("ingested_at").collect()), key=repr)
    assert upserted == late
    assert_same(bb.conditional_upsert_job(spark, sf01), history.SILVER_ORDERS_SQL, sf01)
    deleted = bb.soft_delete_apply_job(spark, sf01)
    assert deleted.count() > 0 and deleted.filter(~F.col("is_deleted")).count() == 0


def test_stream_blocks_count_every_record(spark, sf001):
    records = spark.read.parquet(f"{sf001}/change_records.parquet").filter(F.col("topic") == ORDERS.topic()).count()
    runs = {r.run: r.rows for r in bb.checkpoint_resume_job(spark, sf001).collect()}
    assert runs == {1: records, 2: records}
    capped = bb.rate_limited_source_job(spark, sf001).collect()
    all_records = spark.read.parquet(f"{sf001}/change_records.parquet").count()
    assert sum(r.input_rows for r in capped) == all_records
    assert capped[0].table_rows == records
    steps = {r.step: (r.wrote, r.table_exists) for r in bb.skip_empty_batch_job(spark, sf001).collect()}
    assert steps == {"empty": (False, False), "changes": (True, True)}
    assert bb.change_stream_source_job(spark, sf001).count() == records
    assert bb.table_stream_source_job(spark, sf001).count() == records
    per_batch = bb.foreach_batch_sink_job(spark, sf001).agg(F.sum("rows")).first()[0]
    assert per_batch == records


def test_one_file_is_read_in_capped_batches(spark, sf001):
    batches = bb.rate_limited_source_job(spark, sf001, max_records=1000)
    sizes = [r.input_rows for r in batches.collect()]
    assert max(sizes) <= 1000 and sum(sizes) == spark.read.parquet(f"{sf001}/change_records.parquet").count()


def test_distinct_counts_are_exact(spark, sf01):
    assert_same(bb.count_distinct_job(spark, sf01), """
        SELECT department_id, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS customers, count(DISTINCT product_id) AS products
        FROM order_products LEFT JOIN shop_orders USING (order_id) LEFT JOIN products USING (product_id) GROUP BY department_id""", sf01)


def test_overwrite_keeps_only_the_last_write(spark, sf001):
    from cdcmart.plans import marts
    from cdcmart.plans.inputs import snapshot_of

    last = marts.order_demand_by_time(snapshot_of(spark, sf001, ORDERS)).drop("gold_created_at")
    got = bb.overwrite_table_sink_job(spark, sf001).drop("gold_created_at")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, last.collect()), key=repr)
