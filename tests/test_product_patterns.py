"""The sales cube, purchase sequences, substitutes and the fields of change records."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import pyarrow as pa
import pytest

from cdcmart.plans import cube, drift, sequences, substitutes
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_sales_cube_matches_sql(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    assert assert_same(cube.sales_cube_job(spark, folder), cube.SALES_CUBE_SQL, folder) > 16


def test_sales_cube_holds_no_repeats_of_an_id_in_memory(monkeypatch):
    monkeypatch.setattr(cube, "ROWS_PER_COUNT", 10)
    read = 0

    def batches():
        nonlocal read
        for _ in range(200):
            read += 3
            yield pa.record_batch({"user_id": [1, 1, 2], "aisle_id": [None, None, 5]})

    once = cube._once
    monkeypatch.setattr(cube, "_once", lambda held: sizes.append(sum(b.num_rows for b in held)) or once(held))
    sizes = []
    [rows] = cube._distinct_rows(batches())
    assert sorted(rows.to_pylist(), key=str) == [{"user_id": 1, "aisle_id": None}, {"user_id": 2, "aisle_id": 5}]
    assert read == 600 and max(sizes) < 20


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_schema_drift_matches_sql(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    assert assert_same(drift.schema_drift_job(spark, folder), drift.SCHEMA_DRIFT_SQL, folder) > 10


def test_schema_drift_shows_new_dropped_and_retyped_columns(spark):
    # Made-up changes of an aisle, one of them delivered twice, and one of an undeclared topic.
    values = [(0, "aisles", '{"before": null, "after": {"aisle_id": 1, "aisle": "tea"}}'),
              (1, "aisles", '{"after": {"aisle_id": "1", "Aisle": 2.0, "n": 12345678901234567890123, "e": 1e3, "l": [1], "o": {"x": 1}, "b": true}}'),
              (1, "aisles", '{"after": {"aisle_id": "1", "Aisle": 2.0, "n": 12345678901234567890123, "e": 1e3, "l": [1], "o": {"x": 1}, "b": true}}'),
              (2, "aisles", '{"before": {"aisle_id": 1, "aisle": null}, "after": "{}"}'), (3, "aisles", '{"after": {"aisle_id": 1}} x'),
              (4, "aisles", None), (5, "stores", '{"after": {"aisle": "7"}}')]
    records = spark.createDataFrame(values, "offset long, name string, value string").selectExpr(
        "concat('grocer.source.', name) AS topic", "0 AS partition", "offset", "timestamp_seconds(offset) AS timestamp", "CAST(value AS binary) AS value")
    found = {(r.topic[14:], r.field, r.json_type): (r.images, r.expected) for r in drift.schema_drift(records).collect()}
    assert found == {
        ("aisles", "aisle_id", "integer"): (2, True), ("aisles", "aisle", "string"): (1, True), ("aisles", "aisle", "null"): (1, True),
        ("aisles", "aisle_id", "string"): (1, False), ("aisles", "aisle", "missing"): (1, False), ("aisles", "Aisle", "number"): (1, False),
        ("aisles", "n", "integer"): (1, False), ("aisles", "e", "number"): (1, False), ("aisles", "l", "array"): (1, False),
        ("aisles", "o", "object"): (1, False), ("aisles", "b", "boolean"): (1, False), ("stores", "aisle", "string"): (1, False)}


def _followed(lines, share):
    """Sequences found by following each one's customers to every later product."""
    since = defaultdict(dict)
    for user, number, product in lines:
        since[user][product] = min(number, since[user].get(product, number))
    result, grown = {}, {(): list(since)}
    while grown:
        longer = defaultdict(list)
        for seq, users in grown.items():
            for user in users:
                start = since[user][seq[-1]] if seq else 0
                for product, number in since[user].items():
                    if number > start:
                        longer[(*seq, product)].append(user)
        grown = {seq: users for seq, users in longer.items() if len(users) >= share * len(since)}
        result |= {seq: len(users) for seq, users in grown.items() if len(seq) > 1}
    return result, len(since)


def test_purchase_sequences_are_complete(spark, sf001):
    folder = sf001
    lines = duck(folder).execute("SELECT user_id, order_number, product_id FROM order_products JOIN shop_orders USING (order_id) "
                                 "WHERE user_id IS NOT NULL AND order_number IS NOT NULL").fetchall()
    expected, customers = _followed(lines, Fraction(1, 10))
    rows = sequences.purchase_sequences_job(spark, folder).collect()
    assert {tuple(r.sequence): r.customers for r in rows} == expected and len(rows) == len(expected)
    assert all(r.length == len(r.sequence) and r.share == r.customers / customers for r in rows)


def test_purchase_sequences_have_any_length(spark):
    # Made-up customers: three of thirty take up seven products one by one, exactly a tenth.
    orders = [(u * 100 + n, u, n) for u in range(30) for n in range(1, 8)]
    items = [(u * 100 + n, n if u < 3 else 1000 * u + n) for u in range(30) for n in range(1, 8)] * 2
    rows = sequences.purchase_sequences(spark.createDataFrame(orders, "order_id long, user_id long, order_number int"),
                                        spark.createDataFrame(items, "order_id long, product_id long")).collect()
    assert len(rows) == 2 ** 7 - 8 and max(r.length for r in rows) == 7 and {r.customers for r in rows} == {3}
    empty = spark.createDataFrame([], "order_id long, user_id long, order_number int")
    assert sequences.purchase_sequences(empty, spark.createDataFrame([], "order_id long, product_id long")).count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_substitutes_foresee_as_many_switches_as_popular_products(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    rows = substitutes.product_substitutes_job(spark, folder).collect()
    plain = duck(folder).execute(substitutes.POPULAR_SUBSTITUTES_SQL).fetchall()
    assert sum(r.switches for r in rows) >= 0.9 * sum(s for _, _, s in plain)
    count = defaultdict(int)
    for p, _, _ in plain:
        count[p] += 1
    ranks = defaultdict(list)
    for r in rows:
        ranks[r.product_id].append(r.rank)
    assert {p: sorted(x) for p, x in ranks.items()} == {p: list(range(1, n + 1)) for p, n in count.items()}
    common = {(p, s): n for p, s, n in plain}
    assert all(common.get((r.product_id, r.substitute_id), r.switches) == r.switches for r in rows)


def test_substitutes_follow_past_switches(spark):
    # Made-up customers: whoever had product 1 goes on to 2, although 3 to 9 have more buyers.
    orders, items = [], []
    for u in range(400):
        orders += [(u * 10 + n, u, n) for n in (1, 2, 3)]
        items += [(u * 10 + 1, 1), (u * 10 + 2, 2), (u * 10 + 3, 2)] if u < 100 else [(u * 10 + n, 3 + u % 7) for n in (1, 2, 3)] + [
            (u * 10 + 1, 3 + (u + k) % 7) for k in (1, 2, 3)]
    rows = substitutes.product_substitutes(
        spark.createDataFrame([(p, 1) for p in range(1, 10)], "product_id long, aisle_id long"),
        spark.createDataFrame(orders, "order_id long, user_id long, order_number int"),
        spark.createDataFrame(items, "order_id long, product_id long")).collect()
    assert [r.substitute_id for r in rows if r.product_id == 1 and r.rank == 1] == [2]
    assert len(rows) == 45
