"""Change scenarios per micro-batch, the batching property, stream restarts and plan shape.

All change records here are made up for the tests.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cdcmart.operators.changes import bronze_rows
from cdcmart.operators.state import changes_from_bronze, current_state, latest_per_key
from cdcmart.plans import marts
from cdcmart.sources.lake import Lake
from cdcmart.specs import AISLES, ORDERS, PRODUCTS, RECORD_SCHEMA
from cdcmart.streaming.layer_jobs import apply_changes, build_silver, run_to_end, silver_rows, start_bronze, start_silver

T = 1700000000000


class Log:
    """Builds change records for one table."""

    def __init__(self, spec, partition=0):
        self.spec = spec
        self.partition = partition
        self.offset = 0

    def record(self, key, op=None, after=None, before=None, ms=0, lsn=None, raw=None, offset=None):
        if offset is None:
            offset = self.offset
            self.offset += 1
        if raw is not None:
            value = raw
        elif op is None:
            value = None
        else:
            env = {"before": before, "after": after, "op": op, "ts_ms": T + ms,
                   "source": {"ts_ms": T + ms - 5, "lsn": lsn if lsn is not None else 10 + ms, "table": self.spec.name}}
            value = json.dumps(env).encode()
        return (self.spec.topic(), self.partition, offset,
                datetime.fromtimestamp((T + ms) / 1000, tz=timezone.utc).replace(tzinfo=None),
                json.dumps(key).encode(), value)


def frame(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def apply_batches(spark, tmp_path, spec, batches, guard="version", image="whole"):
    lake = Lake(spark, str(tmp_path / f"lake-{os.urandom(4).hex()}"))
    lake.ensure_namespaces()
    for batch in batches:
        bronze = bronze_rows(frame(spark, batch), spec, image)
        apply_changes(lake, spec, changes_from_bronze(bronze, spec, guard))
    return lake


def state_of(lake, spec):
    if not lake.exists(spec.silver_table):
        return None
    return {tuple(r[k] for k in spec.keys): r for r in silver_rows(lake, spec).collect()}


def one(lake, spec, key=1):
    rows = state_of(lake, spec)
    return rows[(key,)]


def test_one_batch_newest_wins(spark, tmp_path):
    log = Log(AISLES)
    lake = apply_batches(spark, tmp_path, AISLES, [[
        log.record({"aisle_id": 1}, "c", {"aisle_id": 1, "aisle": "a"}, ms=0),
        log.record({"aisle_id": 1}, "u", {"aisle_id": 1, "aisle": "b"}, ms=5000)]])
    assert one(lake, AISLES).aisle == "b"


def test_late_change_is_ignored(spark, tmp_path):
    log = Log(AISLES)
    lake = apply_batches(spark, tmp_path, AISLES, [
        [log.record({"aisle_id": 1}, "u", {"aisle_id": 1, "aisle": "new"}, ms=5000)],
        [log.record({"aisle_id": 1}, "u", {"aisle_id": 1, "aisle": "old"}, ms=0)]])
    assert one(lake, AISLES).aisle == "new"


def test_delete_revival_and_delete_first(spark, tmp_path):
    log = Log(AISLES)
    create = log.record({"aisle_id": 1}, "c", {"aisle_id": 1, "aisle": "a"}, ms=0)
    delete = log.record({"aisle_id": 1}, "d", None, {"aisle_id": 1, "aisle": None}, ms=5000)
    revive = log.record({"aisle_id": 1}, "c", {"aisle_id": 1, "aisle": "b"}, ms=9000)
    deleted = one(apply_batches(spark, tmp_path, AISLES, [[create], [delete]]), AISLES)
    assert deleted.aisle is None and deleted.is_deleted
    revived = one(apply_batches(spark, tmp_path, AISLES, [[create], [delete], [revive]]), AISLES)
    assert revived.aisle == "b" and not revived.is_deleted
    first = one(apply_batches(spark, tmp_path, AISLES, [[delete], [create]]), AISLES)
    assert first.aisle is None and first.is_deleted


def test_replayed_batch_changes_nothing(spark, tmp_path):
    log = Log(AISLES)
    b1 = [log.record({"aisle_id": 1}, "c", {"aisle_id": 1, "aisle": "a"}, ms=0),
          log.record({"aisle_id": 2}, "c", {"aisle_id": 2, "aisle": "x"}, ms=10)]
    b2 = [log.record({"aisle_id": 1}, "u", {"aisle_id": 1, "aisle": "b"}, ms=100)]
    once = state_of(apply_batches(spark, tmp_path, AISLES, [b1, b2]), AISLES)
    twice = state_of(apply_batches(spark, tmp_path, AISLES, [b1, b2, b1, b2]), AISLES)
    strip = {k: {c: v for c, v in r.asDict().items() if c != "ingested_at"} for k, r in once.items()}
    assert strip == {k: {c: v for c, v in r.asDict().items() if c != "ingested_at"} for k, r in twice.items()}


def test_empty_first_batch_creates_no_table(spark, tmp_path):
    lake = apply_batches(spark, tmp_path, AISLES, [[]])
    assert state_of(lake, AISLES) is None


def test_same_second_under_both_guards(spark, tmp_path):
    log = Log(AISLES)
    batches = [[log.record({"aisle_id": 1}, "c", {"aisle_id": 1, "aisle": "a"}, ms=100)],
               [log.record({"aisle_id": 1}, "u", {"aisle_id": 1, "aisle": "b"}, ms=900)]]
    assert one(apply_batches(spark, tmp_path, AISLES, batches), AISLES).aisle == "b"
    assert one(apply_batches(spark, tmp_path, AISLES, batches, guard="seconds"), AISLES).aisle == "a"


def test_same_millisecond_log_position_decides(spark, tmp_path):
    log = Log(AISLES)
    lake = apply_batches(spark, tmp_path, AISLES, [[
        log.record({"aisle_id": 1}, "u", {"aisle_id": 1, "aisle": "b"}, ms=0, lsn=2),
        log.record({"aisle_id": 1}, "u", {"aisle_id": 1, "aisle": "a"}, ms=0, lsn=1)]])
    assert one(lake, AISLES).aisle == "b"


def test_update_to_null_under_both_images(spark, tmp_path):
    log = Log(PRODUCTS)
    before = {"product_id": 1, "product_name": "a", "aisle_id": 3, "department_id": 4}
    after = {"product_id": 1, "product_name": None, "aisle_id": 3, "department_id": 4}
    batches = [[log.record({"product_id": 1}, "u", after, before, ms=0)]]
    assert one(apply_batches(spark, tmp_path, PRODUCTS, batches), PRODUCTS).product_name is None
    assert one(apply_batches(spark, tmp_path, PRODUCTS, batches, image="column"), PRODUCTS).product_name == "a"


def test_null_and_bad_values_stay_in_bronze_only(spark, tmp_path):
    log = Log(AISLES)
    rows = [log.record({"aisle_id": 1}),
            log.record({"aisle_id": 2}, raw=b"{oops"),
            log.record({"aisle_id": 3}, raw=b"\xffnot json"),
            log.record({"aisle_id": 4}, "c", {"aisle_id": 4, "aisle": "tea"}, ms=1)]
    bronze = bronze_rows(frame(spark, rows), AISLES).collect()
    assert len(bronze) == 4
    by_offset = {r._offset: r for r in bronze}
    assert by_offset[0]._corrupt_record is None and by_offset[0].aisle_id is None
    assert by_offset[1]._corrupt_record == "{oops" and by_offset[1]._op is None
    assert by_offset[2]._corrupt_record == "�not json"
    assert by_offset[3].aisle == "tea" and by_offset[3]._connector_ts_ms == str(T + 1)
    lake = apply_batches(spark, tmp_path, AISLES, [rows])
    assert set(state_of(lake, AISLES)) == {(4,)}


def test_product_without_aisle_and_large_ids_are_kept(spark, tmp_path):
    log = Log(PRODUCTS)
    lake = apply_batches(spark, tmp_path, PRODUCTS, [[
        log.record({"product_id": 1}, "c", {"product_id": 1, "product_name": "x", "aisle_id": None,
                                             "department_id": 2}, ms=0)]])
    assert one(lake, PRODUCTS).aisle_id is None
    olog = Log(ORDERS)
    big = 3_000_000_000
    order = {"order_id": big, "user_id": 5_000_000_000, "eval_set": "prior", "order_number": 1,
             "order_dow": 0, "order_hour_of_day": 9, "days_since_prior_order": "7"}
    lake = apply_batches(spark, tmp_path, ORDERS, [[olog.record({"order_id": big}, "c", order, ms=0)]])
    row = one(lake, ORDERS, big)
    assert row.user_id == 5_000_000_000 and int(row.days_since_prior_order) == 7


def test_deleted_order_excluded_from_demand_unless_asked(spark, tmp_path):
    log = Log(ORDERS)
    order = {"order_id": 1, "user_id": 7, "eval_set": "prior", "order_number": 1, "order_dow": 0,
             "order_hour_of_day": 9, "days_since_prior_order": None}
    lake = apply_batches(spark, tmp_path, ORDERS, [
        [log.record({"order_id": 1}, "c", order, ms=0)],
        [log.record({"order_id": 1}, "d", None, {**{k: None for k in order}, "order_id": 1}, ms=5000)]])
    silver = silver_rows(lake, ORDERS)
    assert marts.order_demand_by_time(silver.filter(~F.col("is_deleted"))).count() == 0
    assert marts.order_demand_by_time(silver).count() == 1


# ---------------------------------------------------------------------------------------
# Property: batching, reordering and replay do not change the final state.

changes = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["c", "u", "d"]), st.integers(0, 3000),
              st.sampled_from(["a", "b", None])),
    min_size=1, max_size=12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(changes=changes, cuts=st.lists(st.integers(0, 12), max_size=3), replay=st.booleans(), data=st.data())
def test_any_batching_gives_newest_change_per_key(spark, tmp_path, changes, cuts, replay, data):
    log = Log(AISLES)
    rows = []
    for i, (key, op, ms, name) in enumerate(changes):
        image = {"aisle_id": key, "aisle": name}
        if op == "d":
            rows.append(log.record({"aisle_id": key}, "d", None, {"aisle_id": key, "aisle": None}, ms=ms, lsn=i))
        else:
            rows.append(log.record({"aisle_id": key}, op, image, ms=ms, lsn=i))
    order = data.draw(st.permutations(range(len(rows))))
    shuffled = [rows[i] for i in order]
    bounds = sorted({0, len(shuffled), *[c for c in cuts if c < len(shuffled)]})
    batches = [shuffled[a:b] for a, b in zip(bounds, bounds[1:])]
    if replay:
        batches = batches + batches[:1]
    lake = apply_batches(spark, tmp_path, AISLES, batches)
    got = {k: (r.aisle, r.is_deleted, r.updated_at) for k, r in state_of(lake, AISLES).items()}
    whole = changes_from_bronze(bronze_rows(frame(spark, rows), AISLES), AISLES)
    expected = {(r.aisle_id,): (r.aisle, r.is_deleted, r.updated_at)
                for r in latest_per_key(whole, AISLES.keys).collect()}
    assert got == expected


# ---------------------------------------------------------------------------------------
# Restart: stop, add input, resume.


def test_streams_resume_without_duplicates_or_loss(spark, sf001, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    table = pq.read_table(os.path.join(sf001, "change_records.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), str(inbox / "part-0.parquet"))
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.ensure_namespaces()
    run_to_end(start_bronze(spark, str(inbox), ORDERS, lake))
    run_to_end(start_silver(spark, ORDERS, lake))
    pq.write_table(table.slice(half), str(inbox / "part-1.parquet"))
    run_to_end(start_bronze(spark, str(inbox), ORDERS, lake))
    run_to_end(start_silver(spark, ORDERS, lake))
    topic = table.filter(pa.compute.equal(table["topic"], ORDERS.topic()))
    assert lake.read(ORDERS.bronze_table).count() == topic.num_rows
    streamed = {r.order_id: (r.user_id, r.is_deleted) for r in silver_rows(lake, ORDERS).collect()}
    records = spark.read.parquet(os.path.join(sf001, "change_records.parquet"))
    batch = current_state(changes_from_bronze(bronze_rows(records.filter(F.col("topic") == ORDERS.topic()), ORDERS),
                                              ORDERS), ORDERS, include_deleted=True)
    assert streamed == {r.order_id: (r.user_id, r.is_deleted) for r in batch.collect()}


def test_silver_job_builds_from_snapshot_and_log(spark, sf001):
    lake = Lake.scratch(spark, "scenario")
    snapshot = spark.read.parquet(os.path.join(sf001, "aisles.parquet"))
    state = build_silver(spark, os.path.join(sf001, "change_records.parquet"), AISLES, lake, snapshot)
    assert state.count() >= snapshot.count()


# ---------------------------------------------------------------------------------------
# Plan shape: no Python evaluation, one partition only after aggregation.


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", list(marts.MART_TABLES))
def test_mart_plans_stay_in_the_jvm(spark, sf01, capsys, name):
    from cdcmart.sources.tables import SourceTables

    df = marts.all_marts(SourceTables.from_folder(spark, sf01))[name]
    plan = _plan(df, capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    head = plan.split("\n\n")[0]
    lines = head.splitlines()
    for i, line in enumerate(lines):
        if "Exchange" in line and "SinglePartition" in line:
            below = "\n".join(lines[i:])
            assert "HashAggregate" in below


def test_scan_prunes_columns(spark, sf01, capsys):
    from cdcmart.sources.tables import SourceTables

    t = SourceTables.from_folder(spark, sf01)
    plan = _plan(marts.order_demand_by_time(t.orders), capsys)
    assert "ReadSchema: struct<user_id:bigint,order_dow:int,order_hour_of_day:int," \
           "days_since_prior_order:decimal(10,0)>" in plan


def test_bucketed_state_rewrites_only_touched_buckets(spark, tmp_path):
    log = Log(AISLES)
    first = [log.record({"aisle_id": k}, "c", {"aisle_id": k, "aisle": f"a{k}"}, ms=k) for k in range(1, 41)]
    later = [log.record({"aisle_id": 3}, "u", {"aisle_id": 3, "aisle": "new"}, ms=1000),
             log.record({"aisle_id": 99}, "c", {"aisle_id": 99, "aisle": "added"}, ms=1001)]
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.ensure_namespaces()
    for batch in (first, later, later):
        apply_changes(lake, AISLES, changes_from_bronze(bronze_rows(frame(spark, batch), AISLES), AISLES), buckets=8)
    bucketed = {k: (r.aisle, r.is_deleted) for k, r in state_of(lake, AISLES).items()}
    partitions = {r[0] for r in spark.sql(f"SHOW PARTITIONS {AISLES.silver_table}").collect()}
    assert 1 < len(partitions) <= 8
    touched = {r._bucket for r in silver_rows(lake, AISLES).filter(F.col("aisle_id").isin(3, 99)).collect()}
    assert silver_rows(lake, AISLES).filter(F.col("_bucket").isin(sorted(touched))).count() < len(bucketed)
    plain = apply_batches(spark, tmp_path, AISLES, [first, later])
    assert bucketed == {k: (r.aisle, r.is_deleted) for k, r in state_of(plain, AISLES).items()}
    assert bucketed[(3,)] == ("new", False) and bucketed[(99,)] == ("added", False)


@pytest.mark.parametrize("buckets", [None, 4])
def test_state_survives_a_lost_catalog(spark, tmp_path, buckets):
    """A new session knows no tables: the lake re-registers its newest state and the next
    batch upserts into it instead of starting over."""
    log = Log(AISLES)
    first = [log.record({"aisle_id": k}, "c", {"aisle_id": k, "aisle": f"a{k}"}, ms=k) for k in range(1, 9)]
    second = [log.record({"aisle_id": 2}, "u", {"aisle_id": 2, "aisle": "new"}, ms=100)]
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.ensure_namespaces()
    apply_changes(lake, AISLES, changes_from_bronze(bronze_rows(frame(spark, first), AISLES), AISLES), buckets)
    apply_changes(lake, AISLES, changes_from_bronze(bronze_rows(frame(spark, second), AISLES), AISLES), buckets)
    before = {k: r.aisle for k, r in state_of(lake, AISLES).items()}
    spark.sql(f"DROP TABLE {AISLES.silver_table}")
    assert not spark.catalog.tableExists(AISLES.silver_table)
    third = [log.record({"aisle_id": 9}, "c", {"aisle_id": 9, "aisle": "a9"}, ms=200)]
    apply_changes(lake, AISLES, changes_from_bronze(bronze_rows(frame(spark, third), AISLES), AISLES), buckets)
    after = {k: r.aisle for k, r in state_of(lake, AISLES).items()}
    assert after == {**before, (9,): "a9"} and after[(2,)] == "new" and len(after) == 9
