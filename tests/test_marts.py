"""Gold marts and the served query against check SQL, on the sample and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cdcmart.plans import marts
from cdcmart.sources.tables import SourceTables
from tests.oracle import assert_same

MART_CASES = [
    ("top_products", marts.TOP_PRODUCTS_SQL),
    ("top_aisles", marts.TOP_AISLES_SQL),
    ("reorder_rate_by_department", marts.REORDER_RATE_BY_DEPARTMENT_SQL),
    ("order_demand_by_time", marts.ORDER_DEMAND_BY_TIME_SQL),
    ("average_basket_size", marts.AVERAGE_BASKET_SIZE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf01", "odd_dir"])
@pytest.mark.parametrize("name,sql", MART_CASES)
def test_mart_matches_sql(spark, request, folder_name, name, sql):
    folder = request.getfixturevalue(folder_name)
    t = SourceTables.from_folder(spark, folder)
    df = marts.all_marts(t)[name]
    assert assert_same(df, sql, folder) > 0


@pytest.mark.parametrize("folder_name", ["sf01", "odd_dir"])
def test_small_marts_match_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    t = SourceTables.from_folder(spark, folder)
    assert_same(marts.product_catalog_job(spark, folder), marts.PRODUCT_CATALOG_SQL, folder)
    assert_same(marts.reorder_rate_by_aisle(t.products, t.items), marts.REORDER_RATE_BY_AISLE_SQL, folder)
    assert_same(marts.top_products_per_department(t.products, t.items),
                marts.TOP_PRODUCTS_PER_DEPARTMENT_SQL, folder)
    assert_same(marts.top_products_query_job(spark, folder), marts.TOP_PRODUCTS_QUERY_SQL, folder)


def _golden(spark):
    """The small hand-made tables: order 5 and products 998, 999 are missing on purpose,
    product 104 is never sold and order 4 is empty."""
    aisles = spark.createDataFrame([(1, "fresh fruit"), (2, "yogurt")], "aisle_id long, aisle string")
    departments = spark.createDataFrame([(10, "produce"), (20, "dairy")], "department_id long, department string")
    products = spark.createDataFrame(
        [(100, "banana", 1, 10), (101, "apple", 1, 10), (102, "plain yogurt", 2, 20),
         (103, "kefir", 2, 20), (104, "quince", 1, 10)],
        "product_id long, product_name string, aisle_id long, department_id long")
    orders = spark.createDataFrame(
        [(1, 7, "prior", 1, 0, 9, None), (2, 7, "prior", 2, 0, 9, 7), (3, 8, "prior", 1, 3, 18, None),
         (4, 8, "train", 2, 0, 9, 30)],
        "order_id long, user_id long, eval_set string, order_number int, order_dow int, "
        "order_hour_of_day int, days_since_prior_order int",
    ).withColumn("days_since_prior_order", F.col("days_since_prior_order").cast("decimal(10,0)"))
    items = spark.createDataFrame(
        [(1, 100, 1, 0), (1, 101, 2, 0), (2, 100, 1, 1), (2, 102, 2, 0), (3, 100, 1, 0),
         (3, 103, 2, None), (3, 999, 3, 1), (5, 101, 1, 1), (5, 998, 2, 1)],
        "order_id long, product_id long, add_to_cart_order long, reordered int")
    return SourceTables(aisles, departments, products, orders, items)


def test_golden_marts(spark):
    t = _golden(spark)
    m = marts.all_marts(t)
    g1 = {r.product_id: r for r in m["top_products"].collect()}
    assert tuple(g1[100])[:12] == (100, "banana", 1, "fresh fruit", 10, "produce", 3, 3, 2, 1, 33.33, 1)
    assert tuple(g1[101])[:12] == (101, "apple", 1, "fresh fruit", 10, "produce", 2, 2, 1, 1, 50.0, 2)
    assert tuple(g1[998])[6:12] == (1, 1, 0, 1, 100.0, 3)
    assert tuple(g1[999])[6:12] == (1, 1, 1, 1, 100.0, 3)
    assert tuple(g1[102])[6:12] == (1, 1, 1, 0, 0.0, 4)
    assert tuple(g1[103])[6:12] == (1, 1, 1, None, None, 5)
    assert 104 not in g1
    g2 = {(r.aisle_id, r.department_id): tuple(r)[4:9] for r in m["top_aisles"].collect()}
    assert g2 == {(1, 10): (5, 4, 2, 2, 1), (2, 20): (2, 2, 2, 2, 2), (None, None): (2, 2, 1, 2, 3)}
    g3 = {r.department_id: tuple(r)[2:9] for r in m["reorder_rate_by_department"].collect()}
    assert g3 == {10: (5, 2, 40.0, 2, 4, 2, 1), None: (2, 2, 100.0, 2, 2, 1, 2), 20: (2, 0, 0.0, 2, 2, 2, 3)}
    g4 = {(r.order_dow, r.order_hour_of_day): (r.total_orders, r.active_customer,
                                               None if r.avg_days_since_previous_order is None
                                               else float(r.avg_days_since_previous_order))
          for r in m["order_demand_by_time"].collect()}
    assert g4 == {(0, 9): (3, 2, 18.5), (3, 18): (1, 1, None)}
    g5 = {(r.order_dow, r.order_hour_of_day): tuple(r)[2:7] for r in m["average_basket_size"].collect()}
    assert g5 == {(0, 9): (2, 4, 3, 2.0, 1.5), (3, 18): (1, 3, 3, 3.0, 3.0), (None, None): (1, 2, 2, 2.0, 2.0)}


def test_golden_query(spark):
    t = _golden(spark)
    ranking = marts.top_products(t.products, t.orders, t.departments, t.aisles, t.items)
    assert [r.product_id for r in marts.top_products_query(ranking, 3).collect()] == [100, 101, 998]
    dairy = marts.top_products_query(ranking, 10, "dairy").collect()
    assert [(r.product_id, r.product_rank) for r in dairy] == [(102, 4), (103, 5)]
    assert marts.top_products_query(ranking, 10, "Dairy").count() == 0
    for bad in (0, 51, "10", 2.5, True):
        with pytest.raises(ValueError):
            marts.top_products_query(ranking, bad)


JOB_CASES = [
    (marts.top_products_job, marts.TOP_PRODUCTS_SQL, "gold.top_products_clean"),
    (marts.top_aisles_job, marts.TOP_AISLES_SQL, "gold.top_aisles_clean"),
    (marts.reorder_rate_by_department_job, marts.REORDER_RATE_BY_DEPARTMENT_SQL,
     "gold.reorder_rate_by_department_clean"),
    (marts.order_demand_by_time_job, marts.ORDER_DEMAND_BY_TIME_SQL, "gold.order_demand_by_time"),
    (marts.average_basket_size_job, marts.AVERAGE_BASKET_SIZE_SQL, "gold.average_basket_size_clean"),
]


@pytest.mark.parametrize("job,sql,table", JOB_CASES, ids=[c[2] for c in JOB_CASES])
def test_mart_jobs_read_silver_and_publish(spark, odd_dir, job, sql, table):
    df = job(spark, odd_dir)
    assert spark.catalog.tableExists(table)
    assert spark.catalog.tableExists("silver.orders_clean")
    assert_same(df, sql, odd_dir)


def test_gold_refresh_reports_each_mart(spark, odd_dir):
    from cdcmart.plans import layers

    report = {r.mart: r.rows for r in layers.gold_refresh_job(spark, odd_dir).collect()}
    assert set(report) == set(marts.MART_TABLES)
    for name, table in marts.MART_TABLES.items():
        assert spark.table(table).count() == report[name] > 0


@pytest.mark.parametrize("folder_name", ["sf01", "odd_dir"])
def test_gold_refresh_matches_sql(spark, request, folder_name):
    from cdcmart.plans import layers

    folder = request.getfixturevalue(folder_name)
    assert_same(layers.gold_refresh_job(spark, folder), layers.GOLD_REFRESH_SQL, folder, ignore=("written_at",))
