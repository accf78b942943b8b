"""Lakes that share table names keep their own state; moments and broken values are read strictly."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from cdcmart.functions.columns import parse_envelope
from cdcmart.operators.filters import keep_equal
from cdcmart.operators.state import seed_changes
from cdcmart.plans.history import orders_as_of_job
from cdcmart.sources.lake import Lake
from cdcmart.specs import AISLES
from cdcmart.streaming.layer_jobs import apply_changes, silver_rows


def _aisles(spark, *keys):
    return seed_changes(spark.createDataFrame([(k, f"aisle {k}") for k in keys], AISLES.schema), AISLES)


def test_a_second_lake_does_not_cost_the_first_its_rows(spark):
    for buckets in (None, 4):
        first, second = (Lake.scratch(spark, f"own-{uuid.uuid4().hex[:6]}") for _ in range(2))
        apply_changes(first, AISLES, _aisles(spark, 1, 2, 3, 4, 5), buckets)
        apply_changes(second, AISLES, _aisles(spark, 9), buckets)
        apply_changes(first, AISLES, _aisles(spark, 6), buckets)
        assert {r.aisle_id for r in silver_rows(first, AISLES).collect()} == {1, 2, 3, 4, 5, 6}


def test_orders_as_of_before_the_snapshot_and_in_another_zone(spark, sf001):
    assert orders_as_of_job(spark, sf001, "2026-02-10 00:00:00").count() == 0
    utc = orders_as_of_job(spark, sf001).count()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert orders_as_of_job(spark, sf001).count() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_only_single_complete_objects_are_parsed(spark):
    # Made-up change values, most of them deliberately broken.
    good = ['{"op": "c"}', ' {"op": "c"} \n', '{"op": "c", "ts_us": "x"}', '{"op": "c", "after": 7}', '{"op": "c", "more": [{"a": 1} ]}']
    bad = ["", "  ", "junk", "1", "null", "[1]", '[{"op": "c"}]', '{"op": "c"', '{"op": "c"} junk', '{"op": "c"} junk}', '{"op": "c"}{"op": "c"}',
           '{"op": "c"},{"op": "c"}', '{"op": "c"},', '{"op": "c"}]', '{"op": "c"} ],[{}', '{"op": "c"},0]', '{"op": "c"}}', "{'op': 'c'}", None]
    rows = spark.createDataFrame([(v,) for v in good + bad], "v string")
    parsed = rows.select(parse_envelope(F.col("v"), AISLES.schema).alias("env")).collect()
    assert [r.env and r.env.op for r in parsed] == ["c"] * len(good) + [None] * len(bad)


def test_an_empty_value_filters_nothing(spark):
    rows = spark.createDataFrame([("a",), ("b",), (None,)], "c string")
    assert [keep_equal(rows, "c", v).count() for v in ("a", "", None)] == [1, 3, 3]


def _versions(lake):
    return [path for name, path, _, _ in lake._list(lake.table_dir(AISLES.silver_table)) if lake._list(path + "/_bucket=0") or
            any(n.startswith("part-") for n, *_ in lake._list(path))]


def test_replaced_versions_are_removed_after_their_grace_period(spark):
    root = Lake.scratch(spark, f"keep-{uuid.uuid4().hex[:6]}").root
    for keep, expected in ((3600, 4), (0, 1)):
        lake = Lake(spark, f"{root}-{keep}", keep_seconds=keep)
        for key in range(4):
            apply_changes(lake, AISLES, _aisles(spark, key))
        assert len(_versions(lake)) == expected
        assert silver_rows(lake, AISLES).count() == 4
    lake = Lake(spark, f"{root}-buckets", keep_seconds=0)
    for _ in range(3):
        apply_changes(lake, AISLES, _aisles(spark, *range(10)), buckets=1)
    assert len(_versions(lake)) == 1 and silver_rows(lake, AISLES).count() == 10


def test_a_whole_table_gets_buckets_with_the_first_bucketed_batch(spark):
    lake = Lake.scratch(spark, f"move-{uuid.uuid4().hex[:6]}")
    apply_changes(lake, AISLES, _aisles(spark, *range(20)))
    apply_changes(lake, AISLES, _aisles(spark, 20), buckets=4)
    apply_changes(lake, AISLES, _aisles(spark, 21), buckets=4)
    rows = silver_rows(lake, AISLES)
    assert "_bucket" in rows.columns and {r.aisle_id for r in rows.collect()} == set(range(22))
