"""Health of the change log itself: volumes, lost and repeated records, latency, hot keys,
late and same-millisecond changes, and a quarantine of undecodable records.

All of these read the raw records, so they find problems before any state is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcmart.functions.columns import epoch_ms_to_timestamp, utc_day_of_ms, utc_hour, utf8_text
from cdcmart.operators.changes import envelope_meta
from cdcmart.operators.ranking import dense_rank_by_value
from cdcmart.sources.lake import Lake
from cdcmart.sources.tables import read_change_log

CHANGE_LOG = "change_records.parquet"
POSITION = ["topic", "partition", "offset"]


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_change_log(spark, f"{folder}/{CHANGE_LOG}")


def _parsed_once(records: DataFrame) -> DataFrame:
    """Decodable records, one per log position (exact repeats share their position)."""
    return envelope_meta(records).filter(F.col("parsed")).dropDuplicates(POSITION)


def change_log_profile(records: DataFrame) -> DataFrame:
    """Per topic and kind (op, tombstone or corrupt): volumes, distinct keys, time ranges."""
    m = envelope_meta(records)
    out = m.groupBy("topic", "kind").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("partition", "offset").alias("distinct_records"),
        F.countDistinct("key").alias("distinct_keys"),
        F.min("ts_ms").alias("_min_ms"),
        F.max("ts_ms").alias("_max_ms"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )
    return out.select(
        "topic", "kind", "records", "distinct_records", "distinct_keys",
        epoch_ms_to_timestamp(F.col("_min_ms")).alias("first_change"),
        epoch_ms_to_timestamp(F.col("_max_ms")).alias("last_change"),
        "first_arrival", "last_arrival",
    )


#: Offsets that one task compares when looking for gaps.
OFFSET_BLOCK = 1_000_000


def offset_gaps(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Runs of offsets missing between the first and last offset seen per topic partition.

    Each offset is compared with the one before it within a block of offsets, and each
    block's first offset with the last one of the block before it. A task sorts one block,
    however long a partition's log is; the second step sees one row per block.
    """
    log = ["topic", "partition"]
    present = records.select(*POSITION).distinct().withColumn("_block", F.floor(F.col("offset") / block))
    inside = present.withColumn("_before", F.lag("offset").over(Window.partitionBy(*log, "_block").orderBy("offset")))
    blocks = present.groupBy(*log, "_block").agg(F.min("offset").alias("offset"), F.max("offset").alias("_last"))
    between = blocks.withColumn("_before", F.lag("_last").over(Window.partitionBy(*log).orderBy("_block")))
    steps = inside.select(*POSITION, "_before").unionByName(between.select(*POSITION, "_before"))
    return steps.filter(F.col("offset") - F.col("_before") > 1).select(
        *log, (F.col("_before") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("_before") - 1).alias("missing"),
    )


def bronze_backlog(records: DataFrame, bronze: DataFrame) -> DataFrame:
    """How far the bronze log is behind the change topic, per topic partition.

    ``bronze`` holds the positions (_topic, _partition, _offset) of written records, such as
    the bronze tables themselves. Records above the last written offset are pending, all of
    them where nothing was written; pending_since is the arrival of the oldest one.
    """
    written = bronze.groupBy("_topic", "_partition").agg(F.max("_offset").alias("bronze_offset"))
    same_log = F.col("topic").eqNullSafe(F.col("_topic")) & F.col("partition").eqNullSafe(F.col("_partition"))
    pending = F.col("bronze_offset").isNull() | (F.col("offset") > F.col("bronze_offset"))
    seen = (records.select(*POSITION, "timestamp").join(written, same_log, "left")
            .groupBy("topic", "partition").agg(
                F.max("offset").alias("last_offset"),
                F.countDistinct(F.when(pending, F.col("offset"))).alias("pending_records"),
                F.min(F.when(pending, F.col("timestamp"))).alias("pending_since")))
    return seen.join(written, same_log, "full_outer").select(
        F.coalesce("topic", "_topic").alias("topic"), F.coalesce("partition", "_partition").alias("partition"),
        "last_offset", "bronze_offset", F.coalesce("pending_records", F.lit(0)).alias("pending_records"), "pending_since",
    )


def bronze_log_audit(records: DataFrame, bronze: DataFrame) -> DataFrame:
    """Change records that the bronze log skipped or wrote more often than they were delivered.

    Compares the number of rows per log position up to the last offset written in each topic
    partition; later records are still to come. Without faults the result is empty.
    """
    delivered = records.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("delivered"))
    counts = bronze.groupBy("_topic", "_partition", "_offset").agg(F.count(F.lit(1)).alias("written"))
    reach = bronze.groupBy("_topic", "_partition").agg(F.max("_offset").alias("_reach"))
    same_log = F.col("topic").eqNullSafe(F.col("_topic")) & F.col("partition").eqNullSafe(F.col("_partition"))
    due = delivered.join(reach, same_log & (F.col("offset") <= F.col("_reach"))).select(*POSITION, "delivered")
    return (due.join(counts, same_log & (F.col("offset") == F.col("_offset")), "left")
            .withColumn("written", F.coalesce("written", F.lit(0)))
            .filter("delivered != written").select(*POSITION, "delivered", "written"))


def _lag_ms():
    return F.unix_millis(F.col("timestamp")) - F.col("source_ts_ms")


def capture_lag_by_hour(records: DataFrame, late_after_ms: int = 600_000) -> DataFrame:
    """Commit-to-arrival latency per topic and UTC arrival hour."""
    m = _parsed_once(records).select("topic", utc_hour(F.col("timestamp")).alias("hour"), _lag_ms().alias("lag"))
    return m.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("lag").alias("avg_lag_ms"),
        F.max("lag").alias("max_lag_ms"),
        F.count(F.when(F.col("lag") > late_after_ms, True)).alias("late_records"),
    )


def approx_capture_lag_percentiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th percentile capture latency per topic (rank error 1/accuracy)."""
    m = _parsed_once(records).select("topic", _lag_ms().alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    out = m.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
    return out.select("topic", "records", F.col("_q")[0].alias("p50_ms"),
                      F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"))


def approx_distinct_keys_changed(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys changed per topic and UTC day of commit (HyperLogLog++)."""
    m = envelope_meta(records).filter(F.col("parsed"))
    m = m.select("topic", utc_day_of_ms(F.col("source_ts_ms")).alias("day"), "key")
    return m.groupBy("topic", "day").agg(F.approx_count_distinct("key", rsd).cast("double").alias("keys"))


def most_changed_keys(records: DataFrame, top: int = 10) -> DataFrame:
    """Keys with the most distinct changes per topic; ties share a rank."""
    m = envelope_meta(records).filter(F.col("parsed")).select("topic", "key", "ts_ms", "lsn").distinct()
    per_key = m.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("changes"))
    ranked = dense_rank_by_value(per_key, ["topic"], "changes", "change_rank", max_rank=top)
    return ranked.select("topic", utf8_text(F.col("key")).alias("key"), "changes", "change_rank")


def replayed_records(records: DataFrame) -> DataFrame:
    """Records delivered more than once: repeated at one offset or re-sent under new ones."""
    groups = records.filter(F.col("value").isNotNull()).groupBy("topic", "partition", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return groups.filter(F.col("copies") > 1).select(
        "topic", "partition", "first_offset", utf8_text(F.col("key")).alias("key"),
        "last_offset", "copies", "distinct_offsets",
    )


def late_changes(records: DataFrame, block: int = 10_000) -> DataFrame:
    """Records logged after a newer change to the same key (greater ts_ms, lsn).

    The newest earlier change of a record is a prefix maximum over its key's records in
    offset order, computed in two levels so that no task holds a whole key's history: the
    maximum of each block of ``block`` offsets per key, a running maximum over a key's
    blocks (a few rows per key), and a running maximum inside each block.
    """
    m = _parsed_once(records).withColumn("_blk", F.floor(F.col("offset") / F.lit(block)))
    key = ["topic", "partition", "key"]
    version = F.struct("ts_ms", "lsn")
    blocks = m.groupBy(*key, "_blk").agg(F.max(version).alias("_bv"), F.max("ts_ms").alias("_bt"))
    earlier_blocks = Window.partitionBy(*key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*key, "_blk", F.max("_bv").over(earlier_blocks).alias("_pv"),
                           F.max("_bt").over(earlier_blocks).alias("_pt"))
    earlier = Window.partitionBy(*key, "_blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    m = m.withColumn("_iv", F.max(version).over(earlier)).withColumn("_it", F.max("ts_ms").over(earlier))
    m = m.join(blocks, [*key, "_blk"])
    prev = F.greatest(F.col("_iv"), F.col("_pv"))
    late = m.filter(prev.isNotNull() & (prev > version))
    return late.select(
        "topic", "partition", "offset", utf8_text(F.col("key")).alias("key"), "op",
        epoch_ms_to_timestamp(F.col("ts_ms")).alias("change_ts"),
        epoch_ms_to_timestamp(F.greatest(F.col("_it"), F.col("_pt"))).alias("newest_before_ts"),
        (F.unix_millis(F.col("timestamp")) - F.col("ts_ms")).alias("delay_ms"),
    )


def same_millisecond_changes(records: DataFrame) -> DataFrame:
    """Keys changed more than once in one millisecond; the largest lsn wins."""
    m = envelope_meta(records).filter(F.col("parsed")).select("topic", "key", "ts_ms", "lsn").distinct()
    g = m.groupBy("topic", "key", "ts_ms").agg(
        F.count("lsn").alias("changes"), F.max("lsn").alias("winning_lsn"))
    return g.filter(F.col("changes") >= 2).select(
        "topic", utf8_text(F.col("key")).alias("key"), "ts_ms", "changes", "winning_lsn")


def corrupt_change_records(records: DataFrame) -> DataFrame:
    """Records whose value is present but is not a JSON object, one per log position."""
    m = envelope_meta(records).filter(F.col("kind") == F.lit("corrupt")).dropDuplicates(POSITION)
    return m.select("topic", "partition", "offset", "timestamp", "key_text",
                    utf8_text(F.col("value")).alias("raw_value")).withColumnRenamed("key_text", "key")


QUARANTINE_TABLE = "bronze.corrupt_change_records"


def corrupt_change_records_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Write the quarantine table of undecodable records and return it."""
    lake = lake or Lake.scratch(spark, "quarantine")
    lake.replace(corrupt_change_records(_records(spark, folder)), QUARANTINE_TABLE)
    return lake.read(QUARANTINE_TABLE)


def change_log_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return change_log_profile(_records(spark, folder))


def bronze_backlog_job(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_backlog(_records(spark, folder), spark.read.parquet(f"{folder}/bronze_log.parquet"))


def bronze_log_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_log_audit(_records(spark, folder), spark.read.parquet(f"{folder}/bronze_log.parquet"))


def offset_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return offset_gaps(_records(spark, folder))


def capture_lag_by_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    return capture_lag_by_hour(_records(spark, folder))


def approx_capture_lag_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_capture_lag_percentiles(_records(spark, folder))


def approx_distinct_keys_changed_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_keys_changed(_records(spark, folder))


def most_changed_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return most_changed_keys(_records(spark, folder))


def replayed_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return replayed_records(_records(spark, folder))


def late_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_changes(_records(spark, folder))


def same_millisecond_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return same_millisecond_changes(_records(spark, folder))


# ---------------------------------------------------------------------------------------
# Check SQL (DuckDB) over change_records.

_META = """
raw AS (SELECT topic, partition, "offset", timestamp, key, value, try(decode(value)) AS t
        FROM change_records),
chk AS (SELECT *, CASE WHEN value IS NULL OR t IS NULL THEN false
                       WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS parsed
        FROM raw),
meta AS (
  SELECT topic, partition, "offset", timestamp, key, value, parsed,
         CASE WHEN parsed THEN json_extract_string(t, '$.op') END AS op,
         CASE WHEN parsed THEN TRY_CAST(json_extract_string(t, '$.ts_ms') AS BIGINT) END AS ts_ms,
         CASE WHEN parsed THEN TRY_CAST(json_extract_string(t, '$.source.lsn') AS BIGINT) END AS lsn,
         CASE WHEN parsed THEN TRY_CAST(json_extract_string(t, '$.source.ts_ms') AS BIGINT) END
           AS source_ts_ms,
         CASE WHEN value IS NULL THEN 'tombstone' WHEN NOT parsed THEN 'corrupt'
              ELSE json_extract_string(t, '$.op') END AS kind
  FROM chk),
once AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM meta WHERE parsed)"""

CHANGE_LOG_PROFILE_SQL = f"""WITH {_META}
SELECT topic, kind, count(*) AS records, count(DISTINCT (partition, "offset")) AS distinct_records,
       count(DISTINCT key) AS distinct_keys, make_timestamp(min(ts_ms) * 1000) AS first_change,
       make_timestamp(max(ts_ms) * 1000) AS last_change, min(timestamp) AS first_arrival,
       max(timestamp) AS last_arrival
FROM meta GROUP BY topic, kind"""

OFFSET_GAPS_SQL = """
WITH p AS (SELECT DISTINCT topic, partition, "offset" FROM change_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt FROM p)
SELECT topic, partition, "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1"""

CAPTURE_LAG_BY_HOUR_SQL = f"""WITH {_META}
SELECT topic, date_trunc('hour', timestamp) AS hour, count(*) AS records,
       avg(epoch_ms(timestamp) - source_ts_ms) AS avg_lag_ms,
       max(epoch_ms(timestamp) - source_ts_ms) AS max_lag_ms,
       count(*) FILTER (WHERE epoch_ms(timestamp) - source_ts_ms > 600000) AS late_records
FROM once GROUP BY ALL"""

MOST_CHANGED_KEYS_SQL = f"""WITH {_META},
d AS (SELECT DISTINCT topic, key, ts_ms, lsn FROM meta WHERE parsed),
c AS (SELECT topic, key, count(*) AS changes FROM d GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY topic ORDER BY changes DESC) AS INTEGER)
        AS change_rank FROM c)
SELECT topic, decode(key) AS key, changes, change_rank FROM r WHERE change_rank <= 10"""

REPLAYED_RECORDS_SQL = """
SELECT topic, partition, min("offset") AS first_offset, decode(key) AS key, max("offset") AS last_offset,
       count(*) AS copies, count(DISTINCT "offset") AS distinct_offsets
FROM change_records WHERE value IS NOT NULL
GROUP BY topic, partition, key, value HAVING count(*) > 1"""

LATE_CHANGES_SQL = f"""WITH {_META}
SELECT a.topic, a.partition, a."offset", decode(a.key) AS key, a.op,
       make_timestamp(a.ts_ms * 1000) AS change_ts, make_timestamp(max(b.ts_ms) * 1000) AS newest_before_ts,
       epoch_ms(a.timestamp) - a.ts_ms AS delay_ms
FROM once a JOIN once b
  ON a.topic = b.topic AND a.partition = b.partition AND a.key = b.key AND b."offset" < a."offset"
GROUP BY a.topic, a.partition, a."offset", a.key, a.op, a.ts_ms, a.lsn, a.timestamp
HAVING bool_or(b.ts_ms > a.ts_ms OR (b.ts_ms = a.ts_ms AND b.lsn > a.lsn))"""

SAME_MILLISECOND_CHANGES_SQL = f"""WITH {_META},
d AS (SELECT DISTINCT topic, key, ts_ms, lsn FROM meta WHERE parsed)
SELECT topic, decode(key) AS key, ts_ms, count(DISTINCT lsn) AS changes, max(lsn) AS winning_lsn
FROM d GROUP BY topic, key, ts_ms HAVING count(DISTINCT lsn) >= 2"""

CORRUPT_CHANGE_RECORDS_SQL = f"""WITH {_META}
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp,
       decode(key) AS key, coalesce(try(decode(value)), '') AS raw_value
FROM meta WHERE kind = 'corrupt'"""

BRONZE_BACKLOG_SQL = """
WITH b AS (SELECT _topic AS topic, _partition AS partition, max(_offset) AS bronze_offset FROM bronze_log GROUP BY ALL),
r AS (SELECT topic, partition, max("offset") AS last_offset FROM change_records GROUP BY ALL),
p AS (SELECT c.topic, c.partition, count(DISTINCT c."offset") AS n, min(c.timestamp) AS since
      FROM change_records c LEFT JOIN b ON c.topic = b.topic AND c.partition = b.partition
      WHERE b.bronze_offset IS NULL OR c."offset" > b.bronze_offset GROUP BY ALL)
SELECT topic, partition, last_offset, bronze_offset, coalesce(n, 0) AS pending_records, since AS pending_since
FROM r FULL JOIN b USING (topic, partition) LEFT JOIN p USING (topic, partition)
"""

BRONZE_LOG_AUDIT_SQL = """
WITH c AS (SELECT topic, partition, "offset", count(*) AS delivered FROM change_records GROUP BY ALL),
b AS (SELECT _topic, _partition, _offset, count(*) AS written FROM bronze_log GROUP BY ALL),
r AS (SELECT _topic AS topic, _partition AS partition, max(_offset) AS reach FROM bronze_log GROUP BY ALL)
SELECT topic, partition, "offset", delivered, coalesce(written, 0) AS written
FROM c JOIN r USING (topic, partition)
LEFT JOIN b ON topic = _topic AND partition = _partition AND "offset" = _offset
WHERE "offset" <= reach AND delivered != coalesce(written, 0)
"""
