"""Reading source tables without repeats."""

from __future__ import annotations

from cdcmart.sources import tables


def test_tasks_keep_their_size_as_a_table_grows(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    for orders in (500, 2000):
        items = spark.range(orders).selectExpr("id AS order_id", "explode(array(1, 2, 2)) AS product_id")
        once = tables.distinct_rows(items, ["order_id", "product_id"])
        per_task = once.rdd.glom().map(len).collect()
        assert sum(per_task) == 2 * orders
        assert max(per_task) < 250
