"""Bulk load of source tables from CSV exports, and primary-key checks.

A load parses the file once, writing it to a new directory, then validates the key from the
written columns and repoints the table only when the key is complete and unique; a file that
fails to parse or to validate leaves the table's previous rows in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.sources.lake import Lake
from cdcmart.specs import TableSpec

# Stands in for a quoted empty field while parsing: Spark's reader would otherwise turn a
# quoted empty field into null, like an unquoted one.
_QUOTED_EMPTY = "\u0000quoted-empty\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "enforceSchema": "true",
}


def read_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """A CSV export with a header, columns by position under the table's declared schema.

    Doubled quotes escape quotes, a field ending in a backslash stays as it is, an empty
    unquoted field is null and a quoted empty field is the empty string. Text fields may hold
    line breaks; the file of a table without text fields is split over tasks.
    """
    has_text = any(f.dataType.typeName() == "string" for f in spec.schema.fields)
    df = (spark.read.schema(spec.schema).options(**CSV_OPTIONS).option("multiLine", has_text)
          .option("emptyValue", _QUOTED_EMPTY).csv(path))
    return df.select([
        (F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name))
         if f.dataType.typeName() == "string" else F.col(f.name)).alias(f.name)
        for f in spec.schema.fields
    ])


def key_violations(df: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Key values held by more than one row, or with a null part; one row per key value.

    Columns: the key columns and ``rows`` (rows with that key, exact repeats included).
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter((F.col("rows") > 1) | any_null)


def key_report(df: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """One row: rows_read, null_key_rows, duplicate_key_rows (every copy of a repeated
    complete key counted)."""
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    return counts.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("long").alias("null_key_rows"),
        F.coalesce(F.sum(F.when(~F.col("_null") & (F.col("_n") > 1), F.col("_n"))), F.lit(0))
        .cast("long").alias("duplicate_key_rows"),
    )


def load_table(spark: SparkSession, path: str, spec: TableSpec, table: str, lake: Lake) -> tuple:
    """Load one CSV into ``table`` if its keys are valid; returns the report tuple
    (rows_read, null_key_rows, duplicate_key_rows, loaded)."""
    staged = f"{lake.table_dir(table)}/v-{uuid.uuid4().hex}"
    try:
        read_csv(spark, path, spec).write.mode("errorifexists").parquet(staged)
    except Exception:
        return (None, None, None, False)
    stats = key_report(spark.read.parquet(staged), spec.keys).first()
    ok = stats.null_key_rows == 0 and stats.duplicate_key_rows == 0
    if ok:
        lake.register(table, staged)
    return (stats.rows_read, stats.null_key_rows, stats.duplicate_key_rows, ok)


class BulkLoadError(RuntimeError):
    """Some tables were not loaded; ``report`` holds every table's outcome."""

    def __init__(self, failed: list[str], report: DataFrame):
        super().__init__(f"tables not loaded: {failed}")
        self.failed = failed
        self.report = report


def bulk_load(spark: SparkSession, files: dict[str, tuple[str, TableSpec]], lake: Lake,
              database: str = "source", raise_on_failure: bool = False) -> DataFrame:
    """Replace each table from its CSV file; one report row per table.

    ``files`` maps a table name to (CSV path, spec). Loaded tables are registered as
    ``<database>.<name>``. With ``raise_on_failure`` a failed table raises after all
    tables were tried, carrying the report.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{lake.root}/{database}'")
    rows = []
    for name, (path, spec) in files.items():
        rows.append((name, *load_table(spark, path, spec, f"{database}.{name}", lake)))
    report = spark.createDataFrame(
        rows, "table_name string, rows_read bigint, null_key_rows bigint, duplicate_key_rows bigint, loaded boolean")
    failed = [r[0] for r in rows if not r[4]]
    if failed and raise_on_failure:
        raise BulkLoadError(failed, report)
    return report
