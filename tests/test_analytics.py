"""Basket, customer and data-check queries against check SQL or brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cdcmart.plans import baskets, customers, quality
from cdcmart.sources.tables import SourceTables
from tests.oracle import assert_same, duck


def _t(spark, folder):
    return SourceTables.from_folder(spark, folder)


SQL_CASES = [
    ("product_pair_counts", lambda t: baskets.product_pair_counts(t.items), baskets.PRODUCT_PAIR_COUNTS_SQL),
    ("association_rules", lambda t: baskets.association_rules(t.items), baskets.ASSOCIATION_RULES_SQL),
    ("aisle_pair_affinity", lambda t: baskets.aisle_pair_affinity(t.products, t.items),
     baskets.AISLE_PAIR_AFFINITY_SQL),
    ("basket_size_distribution", lambda t: baskets.basket_size_distribution(t.items),
     baskets.BASKET_SIZE_DISTRIBUTION_SQL),
    ("cart_position_by_product", lambda t: baskets.cart_position_by_product(t.items),
     baskets.CART_POSITION_BY_PRODUCT_SQL),
    ("product_loyalty", lambda t: customers.product_loyalty(t.orders, t.items), customers.PRODUCT_LOYALTY_SQL),
    ("department_user_penetration", lambda t: customers.department_user_penetration(t.products, t.orders, t.items),
     customers.DEPARTMENT_USER_PENETRATION_SQL),
    ("user_department_share", lambda t: customers.user_department_share(t.products, t.orders, t.items),
     customers.USER_DEPARTMENT_SHARE_SQL),
    ("reorder_rate_by_time", lambda t: customers.reorder_rate_by_time(t.orders, t.items),
     customers.REORDER_RATE_BY_TIME_SQL),
    ("reorder_rate_by_days_since_prior", lambda t: customers.reorder_rate_by_days_since_prior(t.orders, t.items),
     customers.REORDER_RATE_BY_DAYS_SINCE_PRIOR_SQL),
    ("eval_set_summary", lambda t: customers.eval_set_summary(t.orders, t.items), customers.EVAL_SET_SUMMARY_SQL),
    ("department_demand_by_time", lambda t: customers.department_demand_by_time(t.products, t.orders, t.items),
     customers.DEPARTMENT_DEMAND_BY_TIME_SQL),
    ("aisle_hour_lift", lambda t: customers.aisle_hour_lift(t.products, t.orders, t.items),
     customers.AISLE_HOUR_LIFT_SQL),
    ("user_order_profile", lambda t: customers.user_order_profile(t.orders, t.items),
     customers.USER_ORDER_PROFILE_SQL),
    ("user_top_products", lambda t: customers.user_top_products(t.orders, t.items),
     customers.USER_TOP_PRODUCTS_SQL),
    ("product_repurchase_gap", lambda t: customers.product_repurchase_gap(t.orders, t.items),
     customers.PRODUCT_REPURCHASE_GAP_SQL),
    ("user_order_timeline", lambda t: customers.user_order_timeline(t.orders), customers.USER_ORDER_TIMELINE_SQL),
    ("user_retention_curve", lambda t: customers.user_retention_curve(t.orders), customers.USER_RETENTION_CURVE_SQL),
    ("days_between_orders_distribution", lambda t: customers.days_between_orders_distribution(t.orders),
     customers.DAYS_BETWEEN_ORDERS_DISTRIBUTION_SQL),
    ("orphan_line_items", lambda t: quality.orphan_line_items(t.orders, t.products, t.items),
     quality.ORPHAN_LINE_ITEMS_SQL),
    ("reordered_flag_check", lambda t: quality.reordered_flag_check(t.orders, t.items),
     quality.REORDERED_FLAG_CHECK_SQL),
    ("days_since_prior_check", lambda t: quality.days_since_prior_check(t.orders), quality.DAYS_SINCE_PRIOR_CHECK_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf01", "odd_dir"])
@pytest.mark.parametrize("name,build,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_query_matches_sql(spark, request, folder_name, name, build, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(build(_t(spark, folder)), sql, folder, rel=1e-9)


@pytest.mark.parametrize("folder_name", ["sf01", "odd_dir"])
def test_key_violations_match_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same(quality.source_key_violations_job(spark, folder), quality.SOURCE_KEY_VIOLATIONS_SQL, folder)


def _baskets(folder):
    con = duck(folder)
    rows = con.execute("SELECT DISTINCT order_id, product_id FROM order_products").fetchall()
    b = defaultdict(set)
    for o, p in rows:
        b[o].add(p)
    return b


def test_frequent_itemsets_complete(spark, sf001):
    b = _baskets(sf001)
    n = len(b)
    min_support = 0.02
    need = math.ceil(min_support * n)
    counts = Counter()
    for items in b.values():
        s = sorted(items)
        for size in range(1, len(s) + 1):
            for combo in combinations(s, size):
                counts[combo] += 1
    expected = {k: v for k, v in counts.items() if v >= need}
    got = {tuple(r.items): r.orders for r in baskets.frequent_itemsets(_t(spark, sf001).items, min_support).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, sf001):
    b = _baskets(sf001)
    w = defaultdict(float)
    nodes = set()
    for items in b.values():
        if len(items) < 2:
            continue
        nodes |= items
        for x in items:
            for y in items:
                if x != y:
                    w[(x, y)] += 1
    nodes = sorted(nodes)
    out = defaultdict(float)
    for (x, _), v in w.items():
        out[x] += v
    n = len(nodes)
    r = {x: 1.0 / n for x in nodes}
    for _ in range(1000):
        nxt = {x: 0.15 / n for x in nodes}
        for (x, y), v in w.items():
            nxt[y] += 0.85 * r[x] * v / out[x]
        delta = max(abs(nxt[x] - r[x]) for x in nodes)
        r = nxt
        if delta < 1e-12:
            break
    got = {row.product_id: row.score for row in baskets.copurchase_pagerank(_t(spark, sf001).items).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for x in nodes:
        assert abs(got[x] - r[x]) < 1e-7


def test_pagerank_is_the_same_in_many_blocks(spark, sf001, monkeypatch):
    items = _t(spark, sf001).items
    whole = {r.product_id: r.score for r in baskets.copurchase_pagerank(items).collect()}
    monkeypatch.setattr(baskets, "LINES_PER_BLOCK", 1000)
    parts = {r.product_id: r.score for r in baskets.copurchase_pagerank(items).collect()}
    assert parts.keys() == whole.keys() and all(abs(parts[p] - whole[p]) < 1e-9 for p in whole)


def test_approximate_basket_statistics(spark, sf01):
    t = _t(spark, sf01)
    con = duck(sf01)
    exact_users = dict(con.execute(
        "SELECT i.product_id, count(DISTINCT o.user_id) FROM (SELECT DISTINCT * FROM order_products) i "
        "LEFT JOIN shop_orders o ON i.order_id = o.order_id GROUP BY 1").fetchall())
    approx = {r.product_id: r.unique_users for r in baskets.approx_unique_users_per_product(t.orders, t.items).collect()}
    assert approx.keys() == exact_users.keys()
    for p, n in exact_users.items():
        assert abs(approx[p] - n) <= 0.05 * n
    n_items = con.execute("SELECT count(*) FROM (SELECT DISTINCT * FROM order_products)").fetchone()[0]
    per = dict(con.execute("SELECT product_id, count(*) FROM (SELECT DISTINCT * FROM order_products) GROUP BY 1")
               .fetchall())
    hh = {r.product_id: r.items for r in baskets.approx_heavy_hitter_products(t.items).collect()}
    for p, c in per.items():
        if c >= 0.01 * n_items:
            assert p in hh and abs(hh[p] - c) <= 0.001 * n_items
        if c < 0.009 * n_items:
            assert p not in hh
    q = baskets.approx_basket_size_quantiles(t.orders, t.items).collect()
    sizes = defaultdict(list)
    for dow, hour, s in con.execute(
            "SELECT o.order_dow, o.order_hour_of_day, count(DISTINCT i.product_id) FROM order_products i "
            "LEFT JOIN shop_orders o ON i.order_id = o.order_id GROUP BY i.order_id, 1, 2").fetchall():
        sizes[(dow, hour)].append(s)
    assert len(q) == len(sizes)
    for r in q:
        v = sorted(sizes[(r.order_dow, r.order_hour_of_day)])
        assert r.orders == len(v)
        for frac, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = v[max(0, math.ceil((frac - 0.01) * len(v)) - 1)]
            hi = v[min(len(v) - 1, math.ceil((frac + 0.01) * len(v)) - 1)]
            assert lo <= got <= hi


def test_name_collisions_on_made_up_names(spark):
    # Names made up for the test: case, blanks, composed accents, empty and null names.
    aisles = spark.createDataFrame(
        [(1, "Fresh  Fruit"), (2, " fresh fruit"), (3, "Café"), (4, "café"), (5, None), (6, None),
         (7, "n/a"), (8, "")],
        "aisle_id long, aisle string")
    departments = spark.createDataFrame([(1, "Dairy "), (2, "dairy"), (3, "")], "department_id long, department string")
    products = spark.createDataFrame([(1, "", 1, 1), (2, "", 1, 1)],
                                     "product_id long, product_name string, aisle_id long, department_id long")
    got = {(r.table_name, r.normalized_name): (r.ids, r.variants)
           for r in quality.name_collisions(aisles, departments, products).collect()}
    assert got == {
        ("aisles", "fresh fruit"): ([1, 2], 2),
        ("aisles", "café"): ([3, 4], 2),
        ("departments", "dairy"): ([1, 2], 2),
        ("products", ""): ([1, 2], 1),
    }


@pytest.mark.parametrize("folder_name", ["sf01", "odd_dir"])
def test_name_collisions_match_python(spark, request, folder_name):
    import unicodedata

    folder = request.getfixturevalue(folder_name)
    con = duck(folder)
    expected = {}
    for table, id_col, name_col in (("aisles", "aisle_id", "aisle"), ("departments", "department_id", "department"),
                                    ("products", "product_id", "product_name")):
        groups = defaultdict(lambda: (set(), set()))
        for i, name in con.execute(f"SELECT {id_col}, {name_col} FROM {table} WHERE {name_col} IS NOT NULL").fetchall():
            key = " ".join(unicodedata.normalize("NFKC", name).lower().split())
            groups[key][0].add(i)
            groups[key][1].add(name)
        for key, (ids, names) in groups.items():
            if len(ids) >= 2:
                expected[(table, key)] = (sorted(ids), len(names))
    got = {(r.table_name, r.normalized_name): (list(r.ids), r.variants)
           for r in quality.name_collisions_job(spark, folder).collect()}
    assert got == expected
