"""Streaming sources and sinks for change topics and layer tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdcmart.specs import RECORD_SCHEMA


def as_stream_glob(path: str) -> str:
    """A path a file stream can list whether it names a directory or a single file.

    The file source treats a plain path as its base directory; wrapping the last character
    in a character class turns it into a glob that matches exactly the same entry.
    """
    stripped = path.rstrip("/")
    if any(ch in stripped for ch in "*?[{"):
        return stripped
    return f"{stripped[:-1]}[{stripped[-1]}]"


def change_stream_source(spark: SparkSession, path: str | None = None, topic: str | None = None,
                         fmt: str = "parquet", max_per_trigger: int | None = None,
                         starting_offsets: str = "earliest",
                         options: dict[str, str] | None = None) -> DataFrame:
    """Change records of one topic as a stream, read from the earliest record.

    fmt="kafka" subscribes to ``topic`` (bootstrap servers and other settings in
    ``options``) and caps records per micro-batch with ``max_per_trigger``. File formats
    read record files with the record schema from ``path``, filter on ``topic`` and cap
    files per micro-batch instead. Columns: topic, partition, offset, timestamp, key, value.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", starting_offsets)
        if topic is not None:
            reader = reader.option("subscribe", topic)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load().select([f.name for f in RECORD_SCHEMA.fields])
    if path is None:
        raise ValueError("a file change stream needs a path")
    reader = spark.readStream.schema(RECORD_SCHEMA).format(fmt)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    records = reader.load(as_stream_glob(path))
    if topic is not None:
        records = records.filter(F.col("topic") == F.lit(topic))
    return records


def split_records(spark: SparkSession, path: str, target: str, max_records: int) -> str:
    """Copy record files to ``target`` with at most ``max_records`` records in each; returns ``target``.

    A file stream can cap the files of a micro-batch but not its records. Over these files a cap
    of one file is a cap of ``max_records`` records.
    """
    spark.read.schema(RECORD_SCHEMA).parquet(path).write.option("maxRecordsPerFile", max_records).parquet(target)
    return target


def table_stream_source(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A registered table as a stream: its existing rows, then rows appended later."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.table(table)


def _with_trigger(writer, trigger: str | None, interval: str | None = None):
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    if trigger == "processingTime":
        return writer.trigger(processingTime=interval or "0 seconds")
    return writer


def append_table_sink(df: DataFrame, table: str, path: str, checkpoint: str, query_name: str,
                      trigger: str | None = "availableNow", fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to a registered table under a named, checkpointed query.

    The file sink's commit log makes a replayed micro-batch write nothing twice.
    """
    writer = (df.writeStream.outputMode("append").format(fmt)
              .option("path", path).option("checkpointLocation", checkpoint).queryName(query_name))
    return _with_trigger(writer, trigger).toTable(table)


def foreach_batch_sink(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                       query_name: str | None, trigger: str | None = "availableNow",
                       output_mode: str = "append") -> StreamingQuery:
    """Hand each micro-batch to ``fn`` under a checkpointed query."""
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(fn)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    return _with_trigger(writer, trigger).start()
