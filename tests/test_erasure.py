"""Erasing customers: what goes, what stays, and that nothing is left for a second run."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cdcmart.plans import erasure
from cdcmart.sources.lake import Lake
from cdcmart.specs import ORDER_PRODUCTS, ORDERS
from cdcmart.streaming.layer_jobs import silver_rows
from tests.oracle import assert_same

TABLES = ("shop_orders", "order_products", "change_records")


def _rows(df):
    return Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect())


def test_erased_rows_match_sql(spark, sf01):
    assert_same(erasure.erase_customers_job(spark, sf01), erasure.ERASE_CUSTOMERS_SQL, sf01)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_every_layer_loses_the_orders_and_nothing_else(spark, data_dir, tmp_path, size):
    folder = f"{data_dir}/{size}"
    read = lambda name, root: spark.read.parquet(f"{root}/{name}.parquet")
    users = [r.user_id for r in read("shop_orders", folder).select("user_id").dropna().distinct().orderBy("user_id").limit(3).collect()]
    orders = {r.order_id for r in erasure.customer_orders(read("shop_orders", folder), read("change_records", folder), users).collect()}
    lake = Lake(spark, str(tmp_path / "lake"))
    report = {r.table_name: r for r in erasure.erase_customers_job(spark, folder, users, lake).collect()}
    assert set(report) == set(TABLES) and report["shop_orders"].rows_erased > 0 and orders
    left = erasure.source_folder(lake)
    for name in TABLES:
        before, after = _rows(read(name, folder)), _rows(read(name, left))
        assert after <= before and sum((before - after).values()) == report[name].rows_erased
        if name != "change_records":
            at = read(name, folder).columns.index("order_id")
            assert all(row[at] in orders for row in before - after) and not any(row[at] in orders for row in after)
    for spec in (ORDERS, ORDER_PRODUCTS):
        for rows in (lake.read(spec.bronze_table), silver_rows(lake, spec)):
            assert rows.count() > 0 and rows.filter(F.col("order_id").isin(list(orders))).count() == 0
    again = erasure.erase_customers_job(spark, left, users, Lake(spark, str(tmp_path / "second")))
    assert {r.table_name: r.rows_erased for r in again.collect()} == dict.fromkeys(TABLES, 0)
