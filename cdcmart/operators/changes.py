"""Decoding change records into the bronze log, and encoding snapshots as change records.

All of it is per-row projection: no shuffle, so a bronze stream scales with the topic's
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcmart.functions.columns import parse_envelope, parse_object, utf8_text
from cdcmart.specs import (
    DEFAULT_TOPIC_PREFIX,
    SNAPSHOT_MS,
    SOURCE_SCHEMA,
    TableSpec,
    bronze_columns,
)


def parse_once(parsed: Column) -> Column:
    """Evaluate a parse exactly once per row.

    Filters on parsed fields would otherwise be pushed below the projection with the parse
    inlined into each predicate, running the JSON parser several times per record. Emitting
    the parsed value through a one-element generator keeps those filters above it.
    """
    return F.explode(F.array(parsed))


def records_for_topic(records: DataFrame, spec: TableSpec, prefix: str = DEFAULT_TOPIC_PREFIX) -> DataFrame:
    """Records of one table's topic; the equality filter reaches the Parquet scan."""
    return records.filter(F.col("topic") == F.lit(spec.topic(prefix)))


def decode_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Key and value as text plus the parsed envelope and a corrupt flag.

    Output columns: key_text, value_text, topic, partition, offset, timestamp, env, corrupt.
    ``corrupt`` is true when a value is present but is not a JSON object; ``env`` is then null.
    """
    value_text = F.col("value").cast("string")
    decoded = records.select(
        F.col("key").cast("string").alias("key_text"),
        value_text.alias("value_text"),
        "topic", "partition", "offset", "timestamp",
        parse_once(parse_envelope(value_text, spec.schema)).alias("env"),
    )
    return decoded.withColumn("corrupt", F.col("value_text").isNotNull() & F.col("env").isNull())


def row_image(spec: TableSpec, image: str = "whole") -> list[Column]:
    """Entity columns from the decoded envelope.

    image="whole": the after image when present, else the whole before image, so an update
    that sets a column to null keeps the null. image="column": per column, the after value
    else the before value (restores old values on null updates).
    """
    if image == "whole":
        chosen = F.coalesce(F.col("env.after"), F.col("env.before"))
        return [chosen[c].alias(c) for c in spec.columns]
    if image == "column":
        return [F.coalesce(F.col(f"env.after.{c}"), F.col(f"env.before.{c}")).alias(c) for c in spec.columns]
    raise ValueError(f"image must be 'whole' or 'column', not {image!r}")


def bronze_rows(records: DataFrame, spec: TableSpec, image: str = "whole",
                ingested_at: Column | None = None) -> DataFrame:
    """One bronze row per change record: entity columns, images as JSON, flattened metadata.

    Tombstones and undecodable values stay as rows; the latter keep their text in
    ``_corrupt_record``.
    """
    decoded = decode_records(records, spec)
    cols = row_image(spec, image) + [
        F.to_json(F.col("env.before")).alias("before_json"),
        F.to_json(F.col("env.after")).alias("after_json"),
        *[F.col(f"env.source.{f.name}").alias(f"_source_{f.name}") for f in SOURCE_SCHEMA.fields],
        F.col("env.op").alias("_op"),
        F.col("env.ts_ms").alias("_connector_ts_ms"),
        F.col("env.ts_us").alias("_connector_ts_us"),
        F.col("env.ts_ns").alias("_connector_ts_ns"),
        F.col("timestamp").alias("_kafka_timestamp"),
        F.col("topic").alias("_topic"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("_ingested_at"),
        F.when(F.col("corrupt"), utf8_text(F.col("value_text"))).alias("_corrupt_record"),
    ]
    out = decoded.select(cols)
    return out.select(bronze_columns(spec))


def parsed_changes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Decodable change records of one topic with their version fields.

    Columns: the entity columns (whole image), op, ts_ms (long), lsn, source_ts_ms (long),
    topic, partition, offset, timestamp, key_text. Tombstones and corrupt values are
    dropped; rows whose image lacks a key part are kept (callers filter as they need).
    """
    decoded = decode_records(records, spec).filter(F.col("env").isNotNull())
    return decoded.select(
        *row_image(spec, "whole"),
        F.col("env.op").alias("op"),
        F.col("env.ts_ms").try_cast("long").alias("ts_ms"),
        F.col("env.source.lsn").alias("lsn"),
        F.col("env.source.ts_ms").try_cast("long").alias("source_ts_ms"),
        "topic", "partition", "offset", "timestamp", "key_text",
    )


def snapshot_records(rows: DataFrame, spec: TableSpec, snapshot_ms: int = SNAPSHOT_MS,
                     prefix: str = DEFAULT_TOPIC_PREFIX) -> DataFrame:
    """One snapshot change record per distinct source row, in the change topic's format.

    key is the compact JSON of the key fields, partition the key (sum of key parts for
    composite keys) modulo 3, and value an envelope with op "r" and the row as its after
    image; decimals travel as text and null fields are written as null.
    """
    distinct = rows.select(spec.columns).distinct()
    after_fields = [
        (F.col(f.name).cast("string") if f.dataType.typeName() == "decimal" else F.col(f.name)).alias(f.name)
        for f in spec.schema.fields
    ]
    source = F.struct(
        F.lit(snapshot_ms).cast("long").alias("ts_ms"),
        F.lit("true").alias("snapshot"),
        F.lit("source").alias("schema"),
        F.lit(spec.name).alias("table"),
    )
    envelope = F.struct(
        F.lit(None).cast("string").alias("before"),
        F.struct(*after_fields).alias("after"),
        source.alias("source"),
        F.lit("r").alias("op"),
        F.lit(snapshot_ms).cast("long").alias("ts_ms"),
    )
    key_sum = sum((F.col(k) for k in spec.keys[1:]), F.col(spec.keys[0]))
    return distinct.select(
        F.lit(spec.topic(prefix)).alias("topic"),
        F.pmod(key_sum, F.lit(3)).cast("int").alias("partition"),
        F.to_json(F.struct(*[F.col(k) for k in spec.keys])).alias("key"),
        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("value"),
    )


def envelope_meta(records: DataFrame) -> DataFrame:
    """Topic-independent view of change records: the envelope's position fields and a kind.

    Columns: topic, partition, offset, timestamp, key, value, key_text, parsed (value is a
    JSON object), op, ts_ms, lsn, source_ts_ms and kind ("tombstone" for a null value,
    "corrupt" for a value that is not a JSON object, else the op).
    """
    value_text = F.col("value").cast("string")
    meta_schema = T.StructType([
        T.StructField("source", T.StructType([
            T.StructField("ts_ms", T.StringType(), True), T.StructField("lsn", T.LongType(), True)]), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("ts_ms", T.StringType(), True),
    ])
    df = records.select("topic", "partition", "offset", "timestamp", "key", "value",
                        parse_once(parse_object(value_text, meta_schema)).alias("_env"))
    df = df.withColumn("parsed", F.col("_env").isNotNull())
    return df.select(
        "topic", "partition", "offset", "timestamp", "key", "value",
        utf8_text(F.col("key")).alias("key_text"),
        "parsed",
        F.col("_env.op").alias("op"),
        F.col("_env.ts_ms").try_cast("long").alias("ts_ms"),
        F.col("_env.source.lsn").alias("lsn"),
        F.col("_env.source.ts_ms").try_cast("long").alias("source_ts_ms"),
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(~F.col("parsed"), F.lit("corrupt"))
        .otherwise(F.col("_env.op")).alias("kind"),
    )
