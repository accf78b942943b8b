"""Live streaming views: final results against check SQL, and resume after a stop."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from cdcmart.sources.lake import Lake
from cdcmart.specs import ORDER_PRODUCTS, ORDERS, RECORD_SCHEMA
from cdcmart.streaming import live
from cdcmart.streaming.layer_jobs import run_to_end
from tests.oracle import assert_same

CASES = [
    ("live_orders_per_hour", live.live_orders_per_hour_job, live.LIVE_ORDERS_PER_HOUR_SQL),
    ("live_product_net_adds", live.live_product_net_adds_job, live.LIVE_PRODUCT_NET_ADDS_SQL),
    ("change_stream_dedup", live.change_stream_dedup_job, live.CHANGE_STREAM_DEDUP_SQL),
    ("topic_throughput", live.topic_throughput_job, live.TOPIC_THROUGHPUT_SQL),
    ("live_user_last_order", live.live_user_last_order_job, live.LIVE_USER_LAST_ORDER_SQL),
    ("live_order_baskets", live.live_order_baskets_job, live.LIVE_ORDER_BASKETS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_live_view_matches_sql(spark, sf01, name, job, sql):
    assert_same(job(spark, sf01), sql, sf01)


def _split_log(src: str, dest: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _table(name):
    return lambda lake: lake.read(name)


@pytest.mark.parametrize("start,read,sql", [
    (live.start_live_orders_per_hour, _table("gold.live_orders_per_hour"), live.LIVE_ORDERS_PER_HOUR_SQL),
    (live.start_live_product_net_adds, _table("gold.live_product_net_adds"), live.LIVE_PRODUCT_NET_ADDS_SQL),
    (live.start_topic_throughput, _table("gold.topic_throughput"), live.TOPIC_THROUGHPUT_SQL),
    (live.start_live_user_last_order, lambda lake: live.user_last_order_table(lake).read().drop("_version"), live.LIVE_USER_LAST_ORDER_SQL),
    (live.start_live_order_baskets, lambda lake: live.order_basket_table(lake).read().drop("_version"), live.LIVE_ORDER_BASKETS_SQL),
    (live.start_change_stream_dedup, live.distinct_changes, None),
], ids=["orders_per_hour", "product_net_adds", "throughput", "user_last_order", "order_baskets", "dedup"])
def test_live_view_resumes_after_stop(spark, sf001, tmp_path, start, read, sql):
    """Feed half the log, stop, add the rest, resume: the result equals one full run."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    parts = _split_log(os.path.join(sf001, "change_records.parquet"), str(staged), 2)
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.ensure_namespaces()
    os.rename(parts[0], inbox / "part-0.parquet")
    run_to_end(start(spark, str(inbox), lake))
    first = read(lake).count()
    os.rename(parts[1], inbox / "part-1.parquet")
    run_to_end(start(spark, str(inbox), lake))
    out = read(lake)
    assert out.count() >= first
    if sql is not None:
        assert_same(out, sql, sf001)
    else:
        full = live.change_stream_dedup_job(spark, sf001)
        assert sorted(map(tuple, out.select("topic", "partition", "offset").collect())) == \
            sorted(map(tuple, full.select("topic", "partition", "offset").collect()))


def _record(spec, offset: int, key: int, after: dict, ms: int) -> tuple:
    """A made-up insert."""
    value = {"before": None, "after": after, "source": {"ts_ms": ms, "lsn": ms}, "op": "c", "ts_ms": ms + 5}
    return (spec.topic(), 0, offset, datetime.fromtimestamp(ms / 1000, timezone.utc), json.dumps({"id": key}).encode(), json.dumps(value).encode())


def _feed(spark, inbox, lake, start, *batches):
    """Each batch arrives while the view is stopped."""
    for batch in batches:
        spark.createDataFrame(batch, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(inbox))
        run_to_end(start(spark, str(inbox), lake))


def test_baskets_wait_for_their_order_and_take_late_items(spark, tmp_path):
    order = lambda offset, ms: _record(ORDERS, offset, 7, {"order_id": 7, "user_id": 1}, ms)
    item = lambda offset, product, ms: _record(ORDER_PRODUCTS, offset, product, {"order_id": 7, "product_id": product}, ms)
    lake, seen = Lake(spark, str(tmp_path / "lake")), []
    lake.ensure_namespaces()
    for batch in ([item(1, 10, 3000)], [order(1, 2000)], [item(2, 11, 9000), item(3, 10, 3000)], [item(4, 12, 1000)]):
        _feed(spark, tmp_path / "inbox", lake, live.start_live_order_baskets, batch)
        rows = live.order_basket_table(lake).read().collect() if lake.exists("gold.live_order_baskets") else []
        seen.append([(r.order_id, r.user_id, r.items, r.last_item_at.second) for r in rows])
    assert seen == [[], [(7, 1, 1, 3)], [(7, 1, 2, 9)], [(7, 1, 3, 9)]]


def test_later_copies_of_a_change_add_no_rows(spark, tmp_path):
    change = lambda offset, key=1: _record(ORDERS, offset, key, {"order_id": key}, 1000)
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.ensure_namespaces()
    start = live.start_change_stream_dedup
    _feed(spark, tmp_path / "inbox", lake, start, [change(5), change(6)], [change(7), change(8, key=2)], [change(9), change(9)])
    assert sorted(r.offset for r in lake.read(live.DISTINCT_CHANGES).collect()) == [5, 8]
    _feed(spark, tmp_path / "inbox", lake, start, [change(2)], [change(3)])
    assert sorted(r.offset for r in lake.read(live.DISTINCT_CHANGES).collect()) == [2, 5, 8]
    assert sorted(r.offset for r in live.distinct_changes(lake).collect()) == [2, 8]
