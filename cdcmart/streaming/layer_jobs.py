"""Bronze and silver streaming jobs, one implementation for all five tables.

bronze: change topic -> decoded, flattened rows appended to ``bronze.<table>``.
silver: ``bronze.<table>`` as a stream -> per micro-batch upsert into ``silver.<table>_clean``.
Both are checkpointed, so a stopped query resumes where it left off, and both run with
any trigger; ``availableNow`` processes what is there and stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdcmart.operators.changes import bronze_rows
from cdcmart.operators.state import changes_from_bronze, latest_per_key, seed_changes, upsert
from cdcmart.sources.keyed_table import KeyedTable
from cdcmart.sources.lake import Lake
from cdcmart.sources.streams import append_table_sink, change_stream_source, foreach_batch_sink
from cdcmart.sources.tables import spread
from cdcmart.specs import DEFAULT_TOPIC_PREFIX, ORDER_PRODUCTS, SNAPSHOT_MS, TableSpec


def start_bronze(spark: SparkSession, source: str | None, spec: TableSpec, lake: Lake,
                 fmt: str = "parquet", max_per_trigger: int | None = None,
                 trigger: str | None = "availableNow", prefix: str = DEFAULT_TOPIC_PREFIX,
                 image: str = "whole", options: dict[str, str] | None = None) -> StreamingQuery:
    """Start the bronze log of one table; returns the running query.

    Every record is kept: exact repeats, re-sent records, tombstones and undecodable
    values (whose text lands in ``_corrupt_record``).
    """
    lake.ensure_namespaces()
    lake.claim(spec.bronze_table)
    records = change_stream_source(spark, source, spec.topic(prefix), fmt, max_per_trigger, options=options)
    rows = bronze_rows(records, spec, image)
    return append_table_sink(
        rows, spec.bronze_table, lake.table_dir(spec.bronze_table),
        lake.checkpoint(f"bronze_{spec.name}"), f"bronze_{spec.name}_{_suffix(lake)}", trigger,
    )


def _suffix(lake: Lake) -> str:
    return lake.root.rsplit("/", 1)[-1].replace("-", "_")


BUCKET = "_bucket"


def bucket_of(spec: TableSpec, buckets: int) -> Column:
    """Hash bucket of a row's key, from 0 to ``buckets`` - 1."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in spec.keys]), F.lit(buckets)).cast("int")


def apply_changes(lake: Lake, spec: TableSpec, changes: DataFrame, buckets: int | None = None) -> bool:
    """Fold a batch of state changes into the silver table; returns whether it wrote.

    An empty batch writes nothing. The first non-empty batch creates the table, delete rows
    included. Later batches append their newest change per key, and now and then the changes
    are merged into the table; ``silver_rows`` reads both.

    With ``buckets`` the table is partitioned by a hash of the key instead, and a batch rewrites
    the buckets its keys fall in. That suits batches whose keys lie in few buckets. A table
    without buckets gets them with the first such batch; their number must then stay the same.
    """
    state = KeyedTable(lake, spec.silver_table, spec.keys)
    changes = changes.persist()
    try:
        if not buckets:
            return state.put(changes)
        return not changes.isEmpty() and _rewrite_buckets(state, spec, changes, buckets)
    finally:
        changes.unpersist()


def _rewrite_buckets(state: KeyedTable, spec: TableSpec, changes: DataFrame, buckets: int) -> bool:
    lake, table, bucket = state.lake, state.table, bucket_of(spec, buckets)
    changes = changes.withColumn(BUCKET, bucket)
    if not lake.exists(table):
        lake.create_partitioned(latest_per_key(changes, spec.keys), table, BUCKET)
        return True
    current = lake.read(table)
    if BUCKET not in current.columns:
        state.merge()
        current = lake.read(table).withColumn(BUCKET, bucket)
        lake.create_partitioned(upsert(current, changes, spec.keys), table, BUCKET)
        return True
    if not current.limit(1000).filter(F.col(BUCKET) != bucket).isEmpty():
        raise ValueError(f"{table} was written with another number of buckets than {buckets}")
    touched = sorted(r[0] for r in changes.select(BUCKET).distinct().collect())
    current = current.filter(F.col(BUCKET).isin(touched))
    lake.replace_partitions(upsert(current, changes, spec.keys), table, BUCKET, touched)
    return True


def silver_rows(lake: Lake, spec: TableSpec) -> DataFrame:
    """The current row of every key of a silver table, deleted ones included."""
    return KeyedTable(lake, spec.silver_table, spec.keys).read()


def live_rows(lake: Lake, spec: TableSpec, include_deleted: bool = False) -> DataFrame:
    """Entity rows of a silver table as marts read them.

    Line items come partitioned by order, in parts that a task can hold when it joins them to orders.
    """
    state = KeyedTable(lake, spec.silver_table, spec.keys)
    rows = live(state.read(), spec, include_deleted)
    if spec.name != ORDER_PRODUCTS.name or state.reads_in_parts():
        return rows
    return spread(rows, spec.keys[0], lake.count(spec.silver_table))


def seed_silver(spark: SparkSession, spec: TableSpec, lake: Lake, snapshot: DataFrame,
                snapshot_ms: int = SNAPSHOT_MS, guard: str = "version", buckets: int | None = None) -> bool:
    """Apply the source extract as inserts at the snapshot time (older than any change).

    Into a missing table the extract is written directly: after removing repeated keys every
    seed row is already the newest change of its key, so no ordering step is needed. An
    existing table takes the seed through the guarded upsert like any other batch.
    """
    lake.ensure_namespaces()
    seed = seed_changes(snapshot.dropDuplicates(list(spec.keys)), spec, snapshot_ms, guard=guard)
    if lake.exists(spec.silver_table):
        return apply_changes(lake, spec, seed, buckets)
    if buckets:
        lake.create_partitioned(seed.withColumn(BUCKET, bucket_of(spec, buckets)), spec.silver_table, BUCKET)
    else:
        lake.replace(seed, spec.silver_table)
    return True


def start_silver(spark: SparkSession, spec: TableSpec, lake: Lake, guard: str = "version",
                 trigger: str | None = "availableNow",
                 max_files_per_trigger: int | None = None, buckets: int | None = None) -> StreamingQuery:
    """Start the silver upsert of one table from its bronze log; returns the running query.

    A micro-batch appends its newest change per key; see ``apply_changes`` for ``buckets``.

    Older or replayed changes never overwrite newer ones (``guard="version"`` compares
    (ts_ms, lsn, offset); ``guard="seconds"`` compares whole seconds only).
    """
    lake.ensure_namespaces()
    stream = lake.stream(spec.bronze_table, max_files_per_trigger)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        apply_changes(lake, spec, changes_from_bronze(batch, spec, guard), buckets)

    return foreach_batch_sink(stream, apply_batch, lake.checkpoint(f"silver_{spec.name}"),
                              f"silver_{spec.name}_{_suffix(lake)}", trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def build_silver(spark: SparkSession, source: str, spec: TableSpec, lake: Lake,
                 snapshot: DataFrame | None = None, guard: str = "version",
                 max_per_trigger: int | None = None, buckets: int | None = None) -> DataFrame:
    """Bronze then silver for one table, to the end of the available input.

    Returns the silver table with soft-deleted rows still flagged.
    """
    run_to_end(start_bronze(spark, source, spec, lake, max_per_trigger=max_per_trigger))
    if snapshot is not None and not lake.exists(spec.silver_table):
        seed_silver(spark, spec, lake, snapshot, guard=guard, buckets=buckets)
    run_to_end(start_silver(spark, spec, lake, guard, buckets=buckets))
    return silver_rows(lake, spec)


def silver_view(silver: DataFrame, spec: TableSpec) -> DataFrame:
    """The published silver columns (entity, updated_at, ingested_at, is_deleted)."""
    return silver.select(*spec.columns, "updated_at", "ingested_at", "is_deleted")


def live(silver: DataFrame, spec: TableSpec, include_deleted: bool = False) -> DataFrame:
    """Entity rows of a silver table, soft-deleted rows removed unless asked for."""
    if not include_deleted:
        silver = silver.filter(~F.col("is_deleted"))
    return silver.select(spec.columns)
