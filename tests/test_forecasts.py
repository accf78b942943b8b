"""Recommendations and demand forecasts against their plain baselines, and on made-up patterns."""

from __future__ import annotations

from collections import defaultdict

import pytest

from cdcmart.plans import forecast, recommend
from tests.oracle import duck


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_recommendations_hit_as_often_as_popular_products(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    rows = recommend.product_recommendations_job(spark, folder).collect()
    assert sum(r.hit for r in rows) >= 0.9 * duck(folder).execute(recommend.POPULAR_HITS_SQL).fetchone()[0]
    ranks = defaultdict(list)
    for r in rows:
        ranks[r.user_id].append(r.rank)
    assert all(sorted(x) == list(range(1, len(x) + 1)) for x in ranks.values())
    lacking = dict(duck(folder).execute(recommend.POPULAR_HITS_SQL[:recommend.POPULAR_HITS_SQL.index("best AS")].rstrip(", \n")
                                        + " SELECT user_id, count(*) FROM lacking GROUP BY user_id").fetchall())
    assert {u: len(x) for u, x in ranks.items()} == {u: min(10, n) for u, n in lacking.items()}


def test_recommendations_follow_taste_and_leave_out_owned_products(spark):
    # Made-up customers: even ones buy products below 40, odd ones the others. By buyers alone, half would go astray.
    orders, items = [], []
    for user in range(200):
        for number in (1, 2, 3):
            orders.append((user * 10 + number, user, number))
            items += [(user * 10 + number, 40 * (user % 2) + (user * 7 + number * 13 + k * 3) % 40) for k in range(8)]
    orders.append((9000, 900, 1))
    items.append((9000, 1))
    orders, items = spark.createDataFrame(orders, "order_id long, user_id long, order_number int"), spark.createDataFrame(items, "order_id long, product_id long")
    rows = recommend.product_recommendations(orders, items, k=5).collect()
    history, last = defaultdict(set), {}
    for r in orders.join(items, "order_id").collect():
        (history[r.user_id] if r.order_number < 3 else last.setdefault(r.user_id, set())).add(r.product_id)
    assert len(rows) == 5 * 200 and all(r.product_id not in history[r.user_id] for r in rows)
    assert all(r.hit == (r.product_id in last[r.user_id]) for r in rows)
    assert sum((r.product_id >= 40) == (r.user_id % 2) for r in rows) >= 0.9 * len(rows)
    assert recommend.product_recommendations(orders.limit(0), items).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_demand_forecast_is_no_worse_than_the_daily_mean(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    plain = {(d, day): (p, a) for d, day, p, a in duck(folder).execute(forecast.DAILY_MEAN_SQL).fetchall()}
    rows = forecast.department_demand_forecast_job(spark, folder).collect()
    assert {(r.department_id, r.day): r.actual_items for r in rows} == {k: a for k, (_, a) in plain.items()}
    error = lambda pairs: sum(abs(p - a) for p, a in pairs) / len(plain)
    assert error((r.predicted_items, r.actual_items) for r in rows) <= 1.05 * error(plain.values()) + 0.05
    assert all(r.predicted_items >= 0 for r in rows)


def test_week_factors_learn_weekdays_and_trend():
    weekly = [80, 90, 100, 100, 110, 150, 70]
    assert forecast.week_factors(weekly * 4) == pytest.approx([x / 100 for x in weekly], abs=0.02)
    assert forecast.week_factors([100 + 2 * k for k in range(28)]) == pytest.approx([(156 + 2 * k) / 127 for k in range(7)], abs=0.02)
    assert forecast.week_factors([100] * 21) == [1.0] * 7
    assert forecast.week_factors([]) == forecast.week_factors([0] * 10) == [1.0] * 7
