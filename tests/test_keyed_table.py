"""Tables with one row per key: what a batch writes, what readers see and when changes are merged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cdcmart.sources import tables
from cdcmart.sources.keyed_table import KeyedTable
from cdcmart.sources.lake import Lake
from cdcmart.specs import AISLES
from cdcmart.streaming.layer_jobs import apply_changes, silver_rows


def _rows(spark, keys, version, text):
    ids = spark.range(0) if not keys else spark.createDataFrame([(k,) for k in keys], "id long")
    return ids.select("id", F.lit(text).alias("text"), F.lit(version).cast("long").alias("_version"))


def test_a_batch_writes_its_own_rows_only(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.ensure_namespaces()
    table = KeyedTable(lake, "gold.keyed", ["id"])
    assert not table.put(_rows(spark, [], 1, "none")) and not lake.exists("gold.keyed")
    table.put(spark.range(50_000).select("id", F.lit("old").alias("text"), F.lit(1).cast("long").alias("_version")))
    main = lake.location("gold.keyed")
    changed = [k * 47 for k in range(1000)] + [99_999]
    for _ in range(2):  # the second time as if the batch were repeated after a failure
        table.put(_rows(spark, changed, 2, "new"))
    assert lake.location("gold.keyed") == main
    assert lake.count(table.changes) == 2 * len(changed)
    table.put(_rows(spark, changed[:10], 1, "late"))
    texts = {r.id: r.text for r in table.read().collect()}
    assert len(texts) == table.read().count() == 50_001
    assert {k for k, t in texts.items() if t == "new"} == set(changed) and "late" not in texts.values()


def test_changes_are_merged_when_they_have_grown(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.ensure_namespaces()
    table = KeyedTable(lake, "gold.merged", ["id"], merge_share=0.5)
    table.put(_rows(spark, range(10), 1, "a"))
    table.put(_rows(spark, range(5), 2, "b"))
    assert (lake.count("gold.merged"), lake.count(table.changes)) == (10, 5)
    table.put(_rows(spark, [5, 10], 3, "c"))
    assert (lake.count("gold.merged"), lake.count(table.changes)) == (11, 0)
    assert sorted((r.id, r.text) for r in table.read().collect()) == [
        *((k, "b") for k in range(5)), (5, "c"), *((k, "a") for k in range(6, 10)), (10, "c")]


def test_many_changes_are_folded_in_by_small_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.ensure_namespaces()
    table = KeyedTable(lake, "gold.parts", ["id"], merge_share=1)
    table.put(_rows(spark, range(2000), 2, "old"))
    table.put(_rows(spark, range(1500, 2100), 3, "new"))
    table.put(_rows(spark, range(500), 2, "same version"))
    table.put(_rows(spark, range(1500, 1600), 1, "late"))
    per_task = table.read().rdd.glom().collect()
    texts = {r.id: r.text for part in per_task for r in part}
    assert texts == {k: "new" if k >= 1500 else "old" for k in range(2100)}
    assert sum(map(len, per_task)) == 2100 and max(map(len, per_task)) < 250


def test_another_number_of_buckets_is_refused(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.ensure_namespaces()
    version = F.struct(F.lit(1).alias("tier"), F.col("id").alias("ts_ms"), F.col("id").alias("lsn"), F.col("id").alias("offset"))
    changes = spark.range(20).select(F.col("id").alias("aisle_id"), F.lit("x").alias("aisle"), F.current_timestamp().alias("updated_at"),
                                     F.current_timestamp().alias("ingested_at"), F.lit(False).alias("is_deleted"), version.alias("_version"))
    apply_changes(lake, AISLES, changes, buckets=4)
    apply_changes(lake, AISLES, changes, buckets=4)
    with pytest.raises(ValueError, match="number of buckets"):
        apply_changes(lake, AISLES, changes, buckets=5)
    assert silver_rows(lake, AISLES).count() == 20
