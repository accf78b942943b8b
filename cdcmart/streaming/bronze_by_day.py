"""Bronze tables kept by day of arrival, so that they can be mended and compacted a day at a time.

A day is a partition with a folder of its own. Upkeep writes a day's rows to a new folder and
then points the day there: readers see it before or after, and a run that is broken off
changes nothing. Nothing else may write to a table meanwhile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdcmart.functions.columns import utc_day_of_ms
from cdcmart.operators.changes import bronze_rows, records_for_topic
from cdcmart.plans.changelog import bronze_log_audit
from cdcmart.plans.inputs import run_together
from cdcmart.sources.lake import Lake, written
from cdcmart.sources.streams import foreach_batch_sink
from cdcmart.specs import ALL_SPECS, DEFAULT_TOPIC_PREFIX, TableSpec

DAY = "_day"
BRONZE_LOG = "bronze.bronze_log"
TARGET_BYTES = 128 * 1024 * 1024


def day_number(timestamp: Column) -> Column:
    """The UTC day of a timestamp as a number such as 20260301."""
    return F.date_format(utc_day_of_ms(F.unix_millis(timestamp)), "yyyyMMdd").cast("int")


def with_day(rows: DataFrame) -> DataFrame:
    """Bronze rows with the day of arrival, or of writing where that is unknown."""
    return rows.withColumn(DAY, day_number(F.coalesce("_kafka_timestamp", "_ingested_at")))


def append_by_day(lake: Lake, spec: TableSpec, rows: DataFrame) -> None:
    """Add bronze rows to their days, creating the table when missing."""
    lake.ensure_namespaces()
    if lake.exists(spec.bronze_table):
        with_day(rows).select(lake.read(spec.bronze_table).columns).write.insertInto(spec.bronze_table)
    else:
        lake.create_partitioned(with_day(rows), spec.bronze_table, DAY)


def start_bronze_by_day(records: DataFrame, spec: TableSpec, lake: Lake, trigger: str | None = "availableNow") -> StreamingQuery:
    """Stream the change records of one topic into its bronze table by day.

    A micro-batch that stops half-way is written again on restart; ``repair_bronze`` removes the
    rows it then wrote twice.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            append_by_day(lake, spec, batch)

    return foreach_batch_sink(bronze_rows(records, spec), append, lake.checkpoint(f"bronze_by_day_{spec.name}"), None, trigger)


def _present(lake: Lake) -> list[TableSpec]:
    return [spec for spec in ALL_SPECS if lake.exists(spec.bronze_table)]


def bronze_positions(lake: Lake) -> DataFrame:
    """Where the rows of all bronze tables came from and when they were written."""
    columns = ["_topic string", "_partition int", "_offset long", "_ingested_at timestamp"]
    log = lake.spark.createDataFrame([], ", ".join(columns))
    for spec in _present(lake):
        log = log.unionByName(lake.read(spec.bronze_table).select(log.columns))
    return log


def repair_bronze(lake: Lake, records: DataFrame, prefix: str = DEFAULT_TOPIC_PREFIX) -> DataFrame:
    """Write the change records that bronze skipped, remove those it wrote too often, and report both.

    Up to the last offset written in a topic partition, each log position gets as many bronze
    rows as it has records. Later records are still to come, and rows whose records the topic no
    longer keeps stay. Only days with faults are written anew; there, the rows of a faulty
    position are replaced by its decoded records. ``bronze.bronze_log`` lists all positions
    afterwards. Returns one row per topic partition; a second run changes nothing.
    """
    lake.ensure_namespaces()
    log = ["_topic", "_partition"]
    positions = bronze_positions(lake)
    before = written(positions.groupBy(*log).agg(F.count("*").alias("rows_before")), "bronze-rows-before")
    faults = written(bronze_log_audit(records, positions), "bronze-faults")

    def mend(spec: TableSpec) -> None:
        own = faults.filter(F.col("topic") == spec.topic(prefix)).select("partition", "offset")
        lost = records_for_topic(records, spec, prefix).join(own, ["partition", "offset"], "left_semi")
        days = [r[0] for r in lost.select(day_number(F.col("timestamp"))).distinct().collect()]
        if not days:
            return
        current = lake.read(spec.bronze_table).filter(F.col(DAY).isin(days))
        right = current.join(own, (F.col("_partition") == F.col("partition")) & (F.col("_offset") == F.col("offset")), "left_anti")
        mended = right.unionByName(with_day(bronze_rows(lost, spec)))
        lake.replace_partitions(mended, spec.bronze_table, DAY, days)

    run_together([lambda spec=spec: mend(spec) for spec in _present(lake)])
    lake.replace(bronze_positions(lake), BRONZE_LOG)
    changes = faults.groupBy(F.col("topic").alias("_topic"), F.col("partition").alias("_partition")).agg(
        F.sum(F.greatest(F.col("delivered") - F.col("written"), F.lit(0))).alias("rows_written"),
        F.sum(F.greatest(F.col("written") - F.col("delivered"), F.lit(0))).alias("rows_removed"))
    after = lake.read(BRONZE_LOG).groupBy(*log).agg(F.count("*").alias("rows_after"))
    return written(before.join(changes, log, "left").join(after, log, "left").select(
        F.col("_topic").alias("topic"), F.col("_partition").alias("partition"), "rows_before",
        F.coalesce("rows_written", F.lit(0)).alias("rows_written"), F.coalesce("rows_removed", F.lit(0)).alias("rows_removed"),
        F.coalesce("rows_after", F.lit(0)).alias("rows_after")), "bronze-repair")


def _files_per_day(table: DataFrame) -> DataFrame:
    """Files, their bytes and rows per day of a table."""
    files = table.groupBy(DAY, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).agg(F.count("*").alias("n"))
    return files.groupBy(DAY).agg(F.count("*").alias("files"), F.sum("size").alias("bytes"), F.sum("n").alias("records"))


def compact_bronze(lake: Lake, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge each day's small files into files of about ``target_bytes`` and report files before and after.

    Days that already have few enough files are left alone, so a second run writes nothing.
    Rows are spread over a day's files by their log position and sorted by it.
    """
    lake.ensure_namespaces()

    def compact(spec: TableSpec) -> DataFrame:
        before = written(_files_per_day(lake.read(spec.bronze_table)), "bronze-files")
        # One row per day: few enough for the driver.
        due, first = [], 0
        for day in before.filter(F.col("files") > 1 + F.floor(F.col("bytes") / target_bytes)).orderBy(DAY).collect():
            pieces = max(1, -(-day.bytes // target_bytes))
            due.append((day[DAY], first, pieces))
            first += pieces
        if due:
            plan = F.broadcast(lake.spark.createDataFrame(due, f"{DAY} int, _first int, _pieces int"))
            rows = lake.read(spec.bronze_table).filter(F.col(DAY).isin([d[0] for d in due])).join(plan, DAY)
            piece = F.col("_first") + F.pmod(F.xxhash64("_partition", "_offset"), F.col("_pieces"))
            merged = rows.repartitionById(first, piece.cast("int")).sortWithinPartitions(DAY, "_partition", "_offset").drop("_first", "_pieces")
            lake.replace_partitions(merged, spec.bronze_table, DAY, [d[0] for d in due])
        after = _files_per_day(lake.read(spec.bronze_table)).select(DAY, F.col("files").alias("files_after"))
        return before.join(after, DAY).select(
            F.lit(spec.name).alias("table_name"), F.to_date(F.col(DAY).cast("string"), "yyyyMMdd").alias("day"), "records",
            F.col("files").alias("files_before"), "files_after")

    report = lake.spark.createDataFrame([], "table_name string, day date, records long, files_before long, files_after long")
    for part in run_together([lambda spec=spec: compact(spec) for spec in _present(lake)]):
        report = report.unionByName(part)
    return written(report, "bronze-compaction")
