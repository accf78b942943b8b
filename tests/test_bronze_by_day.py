"""Bronze tables by day: streamed, mended and compacted on made-up changes."""

from __future__ import annotations

import pytest

from cdcmart.sources.lake import Lake
from cdcmart.specs import AISLES, RECORD_SCHEMA
from cdcmart.streaming.bronze_by_day import BRONZE_LOG, append_by_day, bronze_positions, compact_bronze, repair_bronze, start_bronze_by_day
from cdcmart.streaming.layer_jobs import run_to_end


def _records(spark, offsets):
    # Made-up changes of aisles, one every six hours; offset 3 has no JSON object, offset 4 no value.
    value = "CASE offset WHEN 3 THEN 'cut {' WHEN 4 THEN NULL ELSE concat('{\"op\": \"u\", \"after\": {\"aisle_id\": ', offset, ', \"aisle\": \"tea\"}}') END"
    rows = spark.createDataFrame([(o,) for o in offsets], "offset long").selectExpr(
        f"'{AISLES.topic()}' AS topic", "0 AS partition", "offset", "timestamp_seconds(1772323200 + offset * 21600) AS timestamp",
        "CAST('{}' AS binary) AS key", f"CAST({value} AS binary) AS value")
    return spark.createDataFrame(rows.collect(), RECORD_SCHEMA)


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark, "by-day")


def _bronze(lake):
    return sorted((r._offset, r.aisle_id, r._corrupt_record) for r in lake.read(AISLES.bronze_table).collect())


def test_repair_writes_lost_and_removes_repeated_rows(spark, lake, tmp_path):
    delivered = [0, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9]
    _records(spark, [0, 0, 2, 4, 5, 5, 5, 7]).write.parquet(str(tmp_path / "log"))
    stream = spark.readStream.schema(RECORD_SCHEMA).parquet(str(tmp_path / "log"))
    run_to_end(start_bronze_by_day(stream, AISLES, lake))
    report = [tuple(r) for r in repair_bronze(lake, _records(spark, delivered)).collect()]
    assert report == [(AISLES.topic(), 0, 8, 4, 3, 9)]
    assert _bronze(lake) == [(0, 0, None), (1, 1, None), (2, 2, None), (2, 2, None), (3, None, "cut {"), (4, None, None),
                             (5, 5, None), (6, 6, None), (7, 7, None)]
    assert lake.count(BRONZE_LOG) == 9
    # Records that the topic no longer keeps are no fault.
    assert [tuple(r) for r in repair_bronze(lake, _records(spark, [7, 8])).collect()] == [(AISLES.topic(), 0, 9, 0, 0, 9)]


def test_compaction_merges_a_days_files_up_to_the_target_size(spark, lake):
    from cdcmart.operators.changes import bronze_rows

    for offset in range(8):
        append_by_day(lake, AISLES, bronze_rows(_records(spark, [offset, offset]).coalesce(1), AISLES))
    rows = _bronze(lake)
    assert [(str(r.day), r.records, r.files_before, r.files_after) for r in compact_bronze(lake, target_bytes=1).orderBy("day").collect()] == [
        ("2026-03-01", 8, 4, 4), ("2026-03-02", 8, 4, 4)]
    assert [(r.files_before, r.files_after) for r in compact_bronze(lake).collect()] == [(4, 1), (4, 1)]
    assert _bronze(lake) == rows and len(rows) == 16
    append_by_day(lake, AISLES, bronze_rows(_records(spark, [1, 9]).coalesce(1), AISLES))
    assert len(_bronze(lake)) == 18


def test_upkeep_without_bronze_tables_reports_nothing(spark, lake):
    assert bronze_positions(lake).isEmpty() and compact_bronze(lake).isEmpty() and repair_bronze(lake, _records(spark, [1])).isEmpty()
