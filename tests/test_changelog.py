"""Change-log health queries against check SQL and exact brute-force checks."""

from __future__ import annotations

import pytest

from cdcmart.plans import changelog
from cdcmart.sources.tables import read_change_log
from tests.oracle import assert_same, duck

CASES = [
    ("change_log_profile", changelog.change_log_profile, changelog.CHANGE_LOG_PROFILE_SQL),
    ("offset_gaps", changelog.offset_gaps, changelog.OFFSET_GAPS_SQL),
    ("capture_lag_by_hour", changelog.capture_lag_by_hour, changelog.CAPTURE_LAG_BY_HOUR_SQL),
    ("most_changed_keys", changelog.most_changed_keys, changelog.MOST_CHANGED_KEYS_SQL),
    ("replayed_records", changelog.replayed_records, changelog.REPLAYED_RECORDS_SQL),
    ("late_changes", changelog.late_changes, changelog.LATE_CHANGES_SQL),
    ("same_millisecond_changes", changelog.same_millisecond_changes, changelog.SAME_MILLISECOND_CHANGES_SQL),
    ("corrupt_change_records", changelog.corrupt_change_records, changelog.CORRUPT_CHANGE_RECORDS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf01", "odd_dir"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_changelog_matches_sql(spark, request, folder_name, name, fn, sql):
    folder = request.getfixturevalue(folder_name)
    records = read_change_log(spark, f"{folder}/change_records.parquet")
    assert_same(fn(records), sql, folder, rel=1e-9)


def test_approximate_log_statistics_are_close(spark, sf01):
    records = read_change_log(spark, f"{sf01}/change_records.parquet")
    con = duck(sf01)
    exact = dict(
        ((t, d), n) for t, d, n in con.execute(
            f"WITH {changelog._META[1:]} SELECT topic, CAST(make_timestamp(source_ts_ms * 1000) AS DATE), "
            "count(DISTINCT key) FROM meta WHERE parsed GROUP BY ALL").fetchall())
    approx = {(r.topic, r.day): r.keys for r in changelog.approx_distinct_keys_changed(records).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n
    lags = changelog.approx_capture_lag_percentiles(records).collect()
    for r in lags:
        values = sorted(x[0] for x in con.execute(
            f"WITH {changelog._META[1:]} SELECT epoch_ms(timestamp) - source_ts_ms FROM once "
            f"WHERE topic = '{r.topic}'").fetchall())
        assert r.records == len(values)
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            lo = values[max(0, int((q - 0.01) * len(values)) - 1)]
            hi = values[min(len(values) - 1, int((q + 0.01) * len(values)) + 1)]
            assert lo <= got <= hi


def test_late_changes_independent_of_block_size(spark, odd_dir):
    records = read_change_log(spark, f"{odd_dir}/change_records.parquet")
    base = sorted(map(tuple, changelog.late_changes(records).collect()))
    assert base
    for block in (1, 3, 1000):
        assert sorted(map(tuple, changelog.late_changes(records, block=block).collect())) == base


@pytest.mark.parametrize("folder_name", ["sf01", "odd_dir"])
def test_bronze_log_checks_match_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same(changelog.bronze_backlog_job(spark, folder), changelog.BRONZE_BACKLOG_SQL, folder)
    assert_same(changelog.bronze_log_audit_job(spark, folder), changelog.BRONZE_LOG_AUDIT_SQL, folder)


def test_bronze_log_checks_on_missing_and_repeated_rows(spark):
    records = spark.createDataFrame(
        [("a", 0, o, o) for o in (1, 2, 2, 3, 5, 6, 6)] + [("b", 0, 9, 9)],
        "topic string, partition int, offset long, s long").selectExpr("topic", "partition", "offset", "timestamp_seconds(s) AS timestamp")
    bronze = spark.createDataFrame([("a", 0, o) for o in (1, 1, 2, 2, 4, 5)] + [("c", 1, 7)],
                                   "_topic string, _partition int, _offset long")
    backlog = {r.topic: tuple(r)[1:5] for r in changelog.bronze_backlog(records, bronze).collect()}
    assert backlog == {"a": (0, 6, 5, 1), "b": (0, 9, None, 1), "c": (1, None, 7, 0)}
    assert sorted(map(tuple, changelog.bronze_log_audit(records, bronze).collect())) == [("a", 0, 1, 1, 2), ("a", 0, 3, 1, 0)]


def test_offset_gaps_independent_of_block_size(spark):
    records = spark.createDataFrame([("a", 0, o) for o in (2, 3, 3, 7, 8, 31)] + [("a", 1, 4)],
                                    "topic string, partition int, offset long")
    for block in (1, 3, 1000):
        assert sorted(map(tuple, changelog.offset_gaps(records, block).collect())) == [("a", 0, 4, 6, 3), ("a", 0, 9, 30, 22)]
