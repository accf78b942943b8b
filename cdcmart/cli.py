"""Command line: run one job over a folder of extracts and change records.

    python -m cdcmart list
    python -m cdcmart run top_products /data/grocer [--out /data/out/top_products] [--show 20]
    python -m cdcmart load /exports/csv /data/lake

The job's result is written as Parquet to ``--out`` when given, else its first rows are
printed. Spark settings come from the usual ``spark-submit`` / ``SPARK_CONF`` mechanisms;
stream checkpoints and scratch tables go to the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cdcmart.plans import (baskets, building_blocks, changelog, cube, customers, drift, erasure, forecast, history, layers,
                           marts, models, quality, recommend, sequences, substitutes)
from cdcmart.sources.bulk_load import bulk_load
from cdcmart.sources.lake import Lake
from cdcmart.specs import ALL_SPECS
from cdcmart.streaming import live

JOBS = {
    "top_products": marts.top_products_job,
    "top_aisles": marts.top_aisles_job,
    "reorder_rate_by_department": marts.reorder_rate_by_department_job,
    "order_demand_by_time": marts.order_demand_by_time_job,
    "average_basket_size": marts.average_basket_size_job,
    "top_products_query": marts.top_products_query_job,
    "product_catalog": marts.product_catalog_job,
    "reorder_rate_by_aisle": marts.reorder_rate_by_aisle_job,
    "top_products_per_department": marts.top_products_per_department_job,
    "gold_refresh": layers.gold_refresh_job,
    "gold_refresh_after_changes": layers.gold_refresh_after_changes_job,
    "silver_replay_check": layers.silver_replay_check_job,
    "bronze_aisles": layers.bronze_aisles_job,
    "bronze_departments": layers.bronze_departments_job,
    "bronze_products": layers.bronze_products_job,
    "bronze_orders": layers.bronze_orders_job,
    "bronze_order_products": layers.bronze_order_products_job,
    "silver_aisles": layers.silver_aisles_job,
    "silver_departments": layers.silver_departments_job,
    "silver_products": layers.silver_products_job,
    "silver_orders": layers.silver_orders_job,
    "silver_order_products": layers.silver_order_products_job,
    "demand_by_time_after_changes": layers.demand_by_time_after_changes_job,
    "top_products_after_changes": layers.top_products_after_changes_job,
    "top_aisles_after_changes": layers.top_aisles_after_changes_job,
    "average_basket_size_after_changes": layers.average_basket_size_after_changes_job,
    "deleted_keys": history.deleted_keys_job,
    "orders_as_of": history.orders_as_of_job,
    "product_history": history.product_history_job,
    "product_changes_since_snapshot": history.product_changes_since_snapshot_job,
    "order_sequence_gaps": history.order_sequence_gaps_job,
    "change_log_profile": changelog.change_log_profile_job,
    "offset_gaps": changelog.offset_gaps_job,
    "bronze_backlog": changelog.bronze_backlog_job,
    "bronze_log_audit": changelog.bronze_log_audit_job,
    "capture_lag_by_hour": changelog.capture_lag_by_hour_job,
    "approx_capture_lag_percentiles": changelog.approx_capture_lag_percentiles_job,
    "approx_distinct_keys_changed": changelog.approx_distinct_keys_changed_job,
    "most_changed_keys": changelog.most_changed_keys_job,
    "replayed_records": changelog.replayed_records_job,
    "late_changes": changelog.late_changes_job,
    "same_millisecond_changes": changelog.same_millisecond_changes_job,
    "corrupt_change_records": changelog.corrupt_change_records_job,
    "product_pair_counts": baskets.product_pair_counts_job,
    "association_rules": baskets.association_rules_job,
    "frequent_itemsets": baskets.frequent_itemsets_job,
    "aisle_pair_affinity": baskets.aisle_pair_affinity_job,
    "basket_size_distribution": baskets.basket_size_distribution_job,
    "cart_position_by_product": baskets.cart_position_by_product_job,
    "approx_basket_size_quantiles": baskets.approx_basket_size_quantiles_job,
    "approx_heavy_hitter_products": baskets.approx_heavy_hitter_products_job,
    "approx_unique_users_per_product": baskets.approx_unique_users_per_product_job,
    "copurchase_pagerank": baskets.copurchase_pagerank_job,
    "product_loyalty": customers.product_loyalty_job,
    "department_user_penetration": customers.department_user_penetration_job,
    "user_department_share": customers.user_department_share_job,
    "reorder_rate_by_time": customers.reorder_rate_by_time_job,
    "reorder_rate_by_days_since_prior": customers.reorder_rate_by_days_since_prior_job,
    "eval_set_summary": customers.eval_set_summary_job,
    "department_demand_by_time": customers.department_demand_by_time_job,
    "aisle_hour_lift": customers.aisle_hour_lift_job,
    "user_order_profile": customers.user_order_profile_job,
    "user_top_products": customers.user_top_products_job,
    "product_repurchase_gap": customers.product_repurchase_gap_job,
    "user_order_timeline": customers.user_order_timeline_job,
    "user_retention_curve": customers.user_retention_curve_job,
    "days_between_orders_distribution": customers.days_between_orders_distribution_job,
    "source_key_violations": quality.source_key_violations_job,
    "orphan_line_items": quality.orphan_line_items_job,
    "reordered_flag_check": quality.reordered_flag_check_job,
    "name_collisions": quality.name_collisions_job,
    "days_since_prior_check": quality.days_since_prior_check_job,
    "snapshot_to_changes": quality.snapshot_to_changes_job,
    "live_orders_per_hour": live.live_orders_per_hour_job,
    "live_product_net_adds": live.live_product_net_adds_job,
    "change_stream_dedup": live.change_stream_dedup_job,
    "topic_throughput": live.topic_throughput_job,
    "live_user_last_order": live.live_user_last_order_job,
    "live_order_baskets": live.live_order_baskets_job,
    "reorder_propensity": models.reorder_propensity_job,
    "days_to_next_order": models.days_to_next_order_job,
    "customer_segments": models.customer_segments_job,
    "product_embeddings": models.product_embeddings_job,
    "similar_products": models.similar_products_job,
    "product_recommendations": recommend.product_recommendations_job,
    "department_demand_forecast": forecast.department_demand_forecast_job,
    "erase_customers": erasure.erase_customers_job,
    "sales_cube": cube.sales_cube_job,
    "purchase_sequences": sequences.purchase_sequences_job,
    "product_substitutes": substitutes.product_substitutes_job,
    "schema_drift": drift.schema_drift_job,
    **{name[: -len("_job")]: fn for name, fn in vars(building_blocks).items()
       if name.endswith("_job") and callable(fn) and getattr(fn, "__module__", "") == building_blocks.__name__},
    "primary_key_check": quality.source_key_violations_job,
}


def describe(fn) -> str:
    """First docstring line of a job, or of the function it wraps (same name without _job)."""
    doc = fn.__doc__
    if not doc:
        module = sys.modules.get(fn.__module__)
        inner = getattr(module, fn.__name__.removesuffix("_job"), None) if module else None
        doc = getattr(inner, "__doc__", None)
    return (doc or "").strip().splitlines()[0] if doc else ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cdcmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder", help="folder holding the Parquet extracts and change_records")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    load = sub.add_parser("load", help="bulk-load source tables from <folder>/<table>.csv files")
    load.add_argument("folder", help="folder holding aisles.csv, departments.csv, products.csv, ...")
    load.add_argument("lake", help="lake root; loaded tables are registered as source.<table>")
    args = parser.parse_args(argv)
    if args.command == "list":
        width = max(map(len, JOBS))
        for name in sorted(JOBS):
            print(f"{name:<{width}}  {describe(JOBS[name])}")
        return 0
    if args.command == "load":
        spark = SparkSession.builder.appName("cdcmart-load").getOrCreate()
        files = {s.snapshot: (f"{args.folder}/{s.snapshot}.csv", s) for s in ALL_SPECS}
        report = bulk_load(spark, files, Lake(spark, args.lake))
        report.show(truncate=False)
        return 0 if all(r.loaded for r in report.collect()) else 1
    spark = SparkSession.builder.appName(f"cdcmart-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
