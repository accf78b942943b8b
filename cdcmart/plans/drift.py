"""Fields and types that change records really carry, against the declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcmart.functions.columns import parse_object
from cdcmart.operators.changes import parse_once
from cdcmart.sources.tables import read_change_log
from cdcmart.specs import ALL_SPECS, DEFAULT_TOPIC_PREFIX

#: Both row images with every field they hold, declared or not, as its JSON text.
_FIELDS = T.MapType(T.StringType(), T.StringType())
_IMAGES = T.StructType([T.StructField("before", _FIELDS), T.StructField("after", _FIELDS)])


def _per_topic(values: dict[str, Column], topic: Column, default: Column) -> Column:
    out = default
    for name, value in values.items():
        out = F.when(topic == F.lit(name), value).otherwise(out)
    return out


def _json_type(text: Column, kind: Column) -> Column:
    """Name of a field's JSON type from its text and its variant type.

    A number is an integer when it is written without fraction or exponent, whatever its size.
    """
    number = F.when(text.rlike(r"^-?[0-9]+$"), "integer").otherwise("number")
    return (F.when(text.isNull(), "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object").otherwise(number))


def schema_drift(records: DataFrame, prefix: str = DEFAULT_TOPIC_PREFIX) -> DataFrame:
    """Per topic, field and JSON type: images that hold it, first and last arrival, and whether it is expected.

    Counted are the before and after images of every distinct record whose value is a JSON
    object. A declared column that an image lacks has the type ``missing``. New, dropped and
    retyped columns are the rows that aren't expected. In an object that repeats a name, which
    JSON leaves undefined, all fields count as strings unless null.
    """
    value = F.col("value").cast("string")
    declared = {s.topic(prefix): F.array(*[F.lit(c) for c in s.columns]) for s in ALL_SPECS}
    seen = records.select("topic", "partition", "offset", "timestamp", F.try_parse_json(value).alias("_json"),
                          parse_once(parse_object(value, _IMAGES)).alias("_images"))

    def types_of(image: str) -> Column:
        kinds = F.try_variant_get("_json", f"$.{image}", "map<string,variant>")
        found = F.transform(F.map_entries(F.col("_images")[image]), lambda e: F.struct(
            e["key"].alias("field"),
            _json_type(e["value"], F.coalesce(F.schema_of_variant(F.try_element_at(kinds, e["key"])), F.lit("STRING"))).alias("json_type")))
        columns = _per_topic(declared, F.col("topic"), F.array().cast("array<string>"))
        lacking = F.transform(F.array_except(columns, F.map_keys(F.col("_images")[image])),
                              lambda c: F.struct(c.alias("field"), F.lit("missing").alias("json_type")))
        return F.array_distinct(F.concat(found, lacking))

    # Types are found before copies of a record are removed: they are much smaller than its value.
    images = F.filter(F.array(types_of("before"), types_of("after")), lambda a: a.isNotNull())
    shapes = (seen.filter(F.col("_images").isNotNull())
              .select("topic", "partition", "offset", "timestamp", images.alias("_types"))
              .dropDuplicates(["topic", "partition", "offset"]))
    counts = (shapes.select("topic", "timestamp", F.explode(F.flatten("_types")).alias("_f"))
              .groupBy("topic", F.col("_f.field").alias("field"), F.col("_f.json_type").alias("json_type"))
              .agg(F.count("*").alias("images"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))

    whole = {s.topic(prefix): [f.name for f in s.schema if isinstance(f.dataType, (T.LongType, T.IntegerType))] for s in ALL_SPECS}
    is_declared = _per_topic({t: F.array_contains(c, F.col("field")) for t, c in declared.items()}, F.col("topic"), F.lit(False))
    is_whole = _per_topic({t: F.col("field").isin(c) for t, c in whole.items()}, F.col("topic"), F.lit(False))
    fits = (F.col("json_type") == "null") | (F.col("json_type") == F.when(is_whole, "integer").otherwise("string"))
    return counts.withColumn("expected", is_declared & fits)


def schema_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return schema_drift(read_change_log(spark, f"{folder}/change_records.parquet"))


def _declared_sql() -> str:
    rows = []
    for spec in ALL_SPECS:
        for f in spec.schema:
            kind = "integer" if isinstance(f.dataType, (T.LongType, T.IntegerType)) else "string"
            rows.append(f"('{spec.topic()}', '{f.name}', '{kind}')")
    return ", ".join(rows)


SCHEMA_DRIFT_SQL = f"""
WITH declared(topic, field, kind) AS (VALUES {_declared_sql()}),
raw AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, try(decode(value)) AS t FROM change_records),
good AS (SELECT * FROM raw WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END),
images AS (
  SELECT topic, partition, "offset", timestamp, side, json_extract(t, '$.' || side) AS image FROM good, (VALUES ('before'), ('after')) s(side)
  WHERE json_type(t, '$.' || side) = 'OBJECT'),
fields AS (SELECT *, unnest(json_keys(image)) AS field FROM images),
found AS (
  SELECT topic, partition, "offset", side, timestamp, field,
         CASE json_type(image, '$."' || field || '"') WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
              WHEN 'DOUBLE' THEN 'number' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'integer' END AS json_type FROM fields
  UNION ALL
  SELECT i.topic, partition, "offset", side, timestamp, d.field, 'missing' FROM images i JOIN declared d ON i.topic = d.topic
  WHERE NOT list_contains(json_keys(image), d.field))
SELECT f.topic, f.field, json_type, count(*) AS images, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       coalesce(bool_or(json_type IN ('null', kind)), false) AS expected
FROM found f LEFT JOIN declared d ON f.topic = d.topic AND f.field = d.field GROUP BY ALL"""
