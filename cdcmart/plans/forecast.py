"""Daily demand per department for the coming week."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.functions.columns import utc_day_of_ms
from cdcmart.plans.history import CHANGE_LOG, _parsed_sql, topic_changes
from cdcmart.sources.tables import read_change_log, read_source_table
from cdcmart.specs import ORDER_PRODUCTS, PRODUCTS

#: First day with sales in the change log, and by default the first day to forecast.
LOG_START, FIRST_DAY = "2026-03-01", "2026-03-22"
DAYS = 7


def _beyond_chance(explained: float, freedom: int, rest: float, rest_freedom: int) -> float:
    """0 to 1: how much of an effect to believe, from the variation it explains and what is left."""
    if freedom < 1 or rest_freedom < 1 or explained <= 0:
        return 0.0
    return 1.0 if rest <= 0 else max(0.0, 1 - (rest / rest_freedom) / (explained / freedom))


def week_factors(totals: list[float], days: int = DAYS) -> list[float]:
    """For each of the ``days`` after the daily ``totals``, its demand relative to their mean.

    Demand is a straight line times a factor per weekday. Both are believed as far as they
    explain more than chance would: without a pattern every factor is 1.
    """
    y, n = np.asarray(totals, float), len(totals)
    if n < 3 or y.sum() <= 0:
        return [1.0] * days
    y, at = y / y.mean(), np.arange(n) - (n - 1) / 2
    slope = float(at @ (y - 1) / (at @ at))
    rest = y - 1 - slope * at
    slope *= _beyond_chance(slope**2 * float(at @ at), 1, float(rest @ rest), n - 2)
    rest = y - 1 - slope * at
    weekday = np.arange(n) % 7
    counts = np.bincount(weekday, minlength=7)
    means = np.bincount(weekday, rest, 7) / np.maximum(counts, 1)
    left = rest - means[weekday]
    means *= _beyond_chance(float(counts @ means**2), 6, float(left @ left), n - 7)
    ahead = np.arange(n, n + days)
    return np.maximum(0.0, 1 + slope * (ahead - (n - 1) / 2) + means[ahead % 7]).tolist()


def department_demand_forecast(products: DataFrame, records: DataFrame, first_day: str = FIRST_DAY, since: str = LOG_START) -> DataFrame:
    """Items sold per department on each of the seven days from ``first_day``: predicted and actual.

    A sale is a line item inserted into the change log, re-sent copies counted once. The model
    sees sales from ``since`` to the day before ``first_day``: a department's daily mean times the
    trend and weekday factors of all departments together. Items of unknown products, or of
    products without a department, form a department of their own (null).
    """
    start, until = date.fromisoformat(since), date.fromisoformat(first_day)
    coming = [until + timedelta(days=k) for k in range(DAYS)]
    sales = topic_changes(records, ORDER_PRODUCTS).filter(F.col("op") == "c").dropDuplicates(["key_text", "lsn"])
    per_product = (sales.withColumn("day", utc_day_of_ms(F.col("source_ts_ms"))).filter(F.col("day").between(start, coming[-1]))
                   .groupBy("product_id", "day").agg(F.count("*").alias("items")))
    daily = (per_product.join(products.select("product_id", "department_id"), "product_id", "left")
             .groupBy("department_id", "day").agg(F.sum("items").alias("items")))
    past = {r.day: r["items"] for r in daily.filter(F.col("day") < until).groupBy("day").agg(F.sum("items").alias("items")).collect()}
    length = (until - start).days
    factors = week_factors([past.get(start + timedelta(days=k), 0) for k in range(length)])
    before = F.col("day") < until
    actual = [F.coalesce(F.sum(F.when(F.col("day") == day, F.col("items"))), F.lit(0)) for day in coming]
    rows = daily.groupBy("department_id").agg(
        F.sum(F.when(before, F.col("items"))).alias("sold"),
        F.array(*[F.struct(F.lit(day).alias("day"), F.lit(factor).alias("factor"), items.cast("long").alias("actual_items"))
                  for day, factor, items in zip(coming, factors, actual)]).alias("days"))
    return rows.filter(F.col("sold").isNotNull()).select("department_id", "sold", F.inline("days")).select(
        "department_id", "day", (F.col("sold") / length * F.col("factor")).alias("predicted_items"), "actual_items")


def department_demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    products = read_source_table(spark, f"{folder}/{PRODUCTS.snapshot}.parquet", PRODUCTS)
    return department_demand_forecast(products, read_change_log(spark, f"{folder}/{CHANGE_LOG}"))


#: The same rows with each department's plain daily mean as its prediction.
DAILY_MEAN_SQL = f"""WITH {_parsed_sql(ORDER_PRODUCTS)},
sales AS (SELECT DISTINCT ON (key_text, lsn) product_id, CAST(make_timestamp(source_ts_ms * 1000) AS DATE) AS day FROM parsed WHERE op = 'c'),
placed AS (SELECT department_id, day FROM sales LEFT JOIN products USING (product_id)),
means AS (
  SELECT department_id, count(*) / date_diff('day', DATE '{LOG_START}', DATE '{FIRST_DAY}') AS predicted_items
  FROM placed WHERE day < DATE '{FIRST_DAY}' GROUP BY department_id),
week AS (SELECT CAST(unnest(generate_series(DATE '{FIRST_DAY}', DATE '{FIRST_DAY}' + {DAYS - 1}, INTERVAL 1 DAY)) AS DATE) AS day)
SELECT department_id, day, predicted_items,
       (SELECT count(*) FROM placed p WHERE p.day = w.day AND p.department_id IS NOT DISTINCT FROM m.department_id) AS actual_items
FROM means m, week w"""
