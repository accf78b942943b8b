"""CSV bulk load: exact round trips of awkward text, and failed loads keeping old rows."""

from __future__ import annotations

import pytest

from cdcmart.sources.bulk_load import bulk_load, key_violations, read_csv
from cdcmart.sources.lake import Lake
from cdcmart.specs import AISLES, ORDER_PRODUCTS, ORDERS, PRODUCTS


def _write(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_awkward_text_round_trips(spark, tmp_path):
    # Made-up product names covering quoting, blanks, backslashes, newlines and emoji.
    csv = _write(tmp_path / "products.csv",
                 'product_id,product_name,aisle_id,department_id\n'
                 '1,,1,1\n2,"",2,2\n3, padded  ,3,3\n4,"5"" pan, red",4,4\n5,ends with \\,5,5\n'
                 '6,"multi\nline",,6\n7,émoji 🍌,7,\n8,"""",8,8\n')
    rows = sorted(map(tuple, read_csv(spark, csv, PRODUCTS).collect()))
    assert rows == [(1, None, 1, 1), (2, "", 2, 2), (3, " padded  ", 3, 3), (4, '5" pan, red', 4, 4),
                    (5, "ends with \\", 5, 5), (6, "multi\nline", None, 6), (7, "émoji 🍌", 7, None),
                    (8, '"', 8, 8)]


def test_decimal_text_parses(spark, tmp_path):
    csv = _write(tmp_path / "orders.csv",
                 "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order\n"
                 "1,7,prior,1,0,9,\n2,7,prior,2,0,9,7\n3000000000,8,prior,1,3,18,15\n")
    rows = {r.order_id: r.days_since_prior_order for r in read_csv(spark, csv, ORDERS).collect()}
    assert rows[1] is None and int(rows[2]) == 7 and int(rows[3000000000]) == 15


def test_file_without_text_is_split_over_tasks(spark, tmp_path):
    items = [(order, product, product, order % 2) for order in range(1, 501) for product in range(1, 5)]
    csv = _write(tmp_path / "items.csv", "order_id,product_id,add_to_cart_order,reordered\n"
                 + "".join(",".join(map(str, row)) + "\n" for row in items))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_csv(spark, csv, ORDER_PRODUCTS)
        assert df.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, df.collect())) == items
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_failed_loads_keep_previous_rows(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    good = _write(tmp_path / "aisles_1.csv", "aisle_id,aisle\n1,fresh fruit\n2,yogurt\n")
    first = bulk_load(spark, {"aisles": (good, AISLES)}, lake).collect()[0]
    assert (first.rows_read, first.null_key_rows, first.duplicate_key_rows, first.loaded) == (2, 0, 0, True)
    dup = _write(tmp_path / "aisles_2.csv", "aisle_id,aisle\n1,a\n1,b\n3,c\n")
    nul = _write(tmp_path / "aisles_3.csv", "aisle_id,aisle\n,a\n4,d\n")
    bad = _write(tmp_path / "aisles_4.csv", "aisle_id,aisle\nx,a\n")
    for path, expected in ((dup, (3, 0, 2, False)), (nul, (2, 1, 0, False)), (bad, (None, None, None, False))):
        r = bulk_load(spark, {"aisles": (path, AISLES)}, lake).collect()[0]
        assert (r.rows_read, r.null_key_rows, r.duplicate_key_rows, r.loaded) == expected
        assert sorted(map(tuple, lake.read("source.aisles").collect())) == [(1, "fresh fruit"), (2, "yogurt")]
    again = _write(tmp_path / "aisles_5.csv", "aisle_id,aisle\n7,tea\n")
    assert bulk_load(spark, {"aisles": (again, AISLES)}, lake).collect()[0].loaded
    assert [tuple(r) for r in lake.read("source.aisles").collect()] == [(7, "tea")]


def test_exact_repeats_are_key_violations(spark):
    items = spark.createDataFrame([(1, 10, 1, 0), (1, 10, 1, 0), (1, 11, 2, None), (None, 12, 1, 1)],
                                  ORDER_PRODUCTS.schema)
    got = {(r.order_id, r.product_id, r.rows) for r in key_violations(items, ORDER_PRODUCTS.keys).collect()}
    assert got == {(1, 10, 2), (None, 12, 1)}


@pytest.mark.parametrize("spec", [AISLES])
def test_empty_file_loads_nothing_and_succeeds(spark, tmp_path, spec):
    lake = Lake(spark, str(tmp_path / "lake"))
    empty = _write(tmp_path / "empty.csv", "aisle_id,aisle\n")
    r = bulk_load(spark, {"aisles": (empty, spec)}, lake).collect()[0]
    assert (r.rows_read, r.loaded) == (0, True)
