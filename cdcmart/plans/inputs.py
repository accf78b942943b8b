"""Inputs of the marts: the silver state of each table, seeded from the source extracts.

Gold jobs read silver, never the extracts: when a lake holds no silver table yet, the
extract is applied as the snapshot (inserts at the snapshot time), exactly as the silver
stream's bootstrap would.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession

from cdcmart.sources.lake import Lake
from cdcmart.sources.tables import SourceTables, distinct_rows, read_source_table
from cdcmart.specs import AISLES, ALL_SPECS, DEPARTMENTS, ORDER_PRODUCTS, ORDERS, PRODUCTS, TableSpec
from cdcmart.streaming.layer_jobs import live_rows, seed_silver


def snapshot_of(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """The source extract of one table, exact repeats removed."""
    return distinct_rows(read_source_table(spark, f"{folder}/{spec.snapshot}.parquet", spec), spec.keys)


def silver_state(spark: SparkSession, folder: str, lake: Lake, specs=ALL_SPECS,
                 include_deleted: bool = False) -> dict[str, DataFrame]:
    """Live rows of each table's silver state, seeding missing tables from the extracts."""
    lake.ensure_namespaces()
    missing = [spec for spec in specs if not lake.exists(spec.silver_table)]
    run_together([lambda spec=spec: seed_silver(spark, spec, lake, snapshot_of(spark, folder, spec))
                  for spec in missing])
    return {spec.name: live_rows(lake, spec, include_deleted) for spec in specs}


def run_together(tasks: list, max_workers: int = 8) -> list:
    """Run independent Spark actions from parallel threads so their jobs share the cluster.

    Results come back in task order; the first failure is raised after all tasks ended.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        wait(futures)
    return [f.result() for f in futures]


def silver_tables(spark: SparkSession, folder: str, lake: Lake, specs=ALL_SPECS) -> SourceTables:
    """The five tables for the marts, from silver; tables not in ``specs`` are left empty."""
    state = silver_state(spark, folder, lake, specs)

    def get(spec: TableSpec) -> DataFrame:
        if spec.name in state:
            return state[spec.name]
        return spark.createDataFrame([], spec.schema)

    return SourceTables(get(AISLES), get(DEPARTMENTS), get(PRODUCTS), get(ORDERS), get(ORDER_PRODUCTS))
