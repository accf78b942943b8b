"""Column helpers against Python references, and the per-micro-batch input cap."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cdcmart.functions.columns import epoch_ms_to_second, half_up_pct, utc_day_of_ms, utc_hour, utc_window_start
from cdcmart.sources.lake import Lake
from cdcmart.sources.streams import as_stream_glob
from cdcmart.specs import ORDERS
from cdcmart.streaming.layer_jobs import start_bronze


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=200))
def test_half_up_pct_is_exact(spark, pairs):
    pairs = [(min(s, n), n) for s, n in pairs] + [(1, 8), (1, 200), (201, 20000), (1, 3), (2, 3)]
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r[0] for r in df.select(half_up_pct(F.col("s"), F.col("n"))).collect()]
    for (s, n), g in zip(pairs, got):
        expected = (Decimal(s) * 100 / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert g == float(expected), (s, n, g, expected)
    assert df.select(half_up_pct(F.lit(0), F.lit(0))).first()[0] is None


def test_time_helpers_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        ms = 1772323200000 + 5 * 3600_000 + 45 * 60_000 + 12_345
        row = spark.range(1).select(
            epoch_ms_to_second(F.lit(ms)).alias("s"), utc_day_of_ms(F.lit(ms)).alias("d"),
            utc_hour(F.timestamp_millis(F.lit(ms))).alias("h"),
            utc_window_start(F.timestamp_millis(F.lit(ms)), 300).alias("w"),
            F.unix_millis(utc_hour(F.timestamp_millis(F.lit(ms)))).alias("hm"),
            F.unix_millis(utc_window_start(F.timestamp_millis(F.lit(ms)), 300)).alias("wm"),
            F.unix_millis(epoch_ms_to_second(F.lit(ms))).alias("sm"),
        ).first()
        assert row.sm == ms - 345
        assert row.hm == ms - (45 * 60_000 + 12_345)
        assert row.wm == ms - 12_345
        assert str(row.d) == "2026-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_stream_glob_matches_only_the_path():
    assert as_stream_glob("/a/b/change_records.parquet") == "/a/b/change_records.parque[t]"
    assert as_stream_glob("/a/b/dir/") == "/a/b/di[r]"
    assert as_stream_glob("/a/*.parquet") == "/a/*.parquet"


def test_input_cap_splits_micro_batches(spark, sf001, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    table = pq.read_table(os.path.join(sf001, "change_records.parquet"))
    third = table.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(table.slice(i * third, third), str(inbox / f"part-{i}.parquet"))
    lake = Lake(spark, str(tmp_path / "lake"))
    q = start_bronze(spark, str(inbox), ORDERS, lake, max_per_trigger=1)
    q.awaitTermination()
    batches = [p for p in q.recentProgress if p["numInputRows"] > 0]
    assert len(batches) == 3
    expected = sum(1 for t in table.column("topic").to_pylist() if t == ORDERS.topic())
    assert lake.read(ORDERS.bronze_table).count() == expected


def test_command_line_runs_a_job(spark, sf001, tmp_path, capsys):
    from cdcmart.cli import JOBS, main

    assert main(["list"]) == 0
    assert "top_products" in capsys.readouterr().out.split()
    out = str(tmp_path / "summary")
    assert main(["run", "eval_set_summary", sf001, "--out", out]) == 0
    assert {r.eval_set for r in spark.read.parquet(out).collect()} >= {"prior"}
    assert len(JOBS) >= 79


def test_command_line_load_reports_failure(spark, tmp_path):
    from cdcmart.cli import main

    # Made-up exports: aisles are valid; the other files are missing, so the load fails.
    (tmp_path / "aisles.csv").write_text("aisle_id,aisle\n1,tea\n", encoding="utf-8")
    assert main(["load", str(tmp_path), str(tmp_path / "lake")]) == 1
    assert [tuple(r) for r in spark.table("source.aisles").collect()] == [(1, "tea")]
