"""Table specifications: the five source entities, their keys and the change envelope.

Every layer (bronze log, silver state, gold marts) is driven by these specs, so one
implementation of each algorithm serves all five tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Prefix of the change topics; a topic is the prefix followed by the source table name.
DEFAULT_TOPIC_PREFIX = "grocer.source."

# Moment of the source extract that seeds every state: 2026-03-01 00:00:00 UTC.
SNAPSHOT_MS = 1772323200000


@dataclass(frozen=True)
class TableSpec:
    """One source table.

    name: the entity's name in the change log (topic suffix and bronze table).
    snapshot: file name of the bulk extract that seeds the state.
    schema: the entity's columns, in source order.
    keys: primary key columns.
    silver: name of the maintained state table.
    """

    name: str
    snapshot: str
    schema: T.StructType
    keys: tuple[str, ...]
    silver: str

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.keys]

    def topic(self, prefix: str = DEFAULT_TOPIC_PREFIX) -> str:
        return prefix + self.name

    @property
    def bronze_table(self) -> str:
        return f"bronze.{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver.{self.silver}"


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AISLES = TableSpec(
    "aisles", "aisles",
    _schema(("aisle_id", T.LongType()), ("aisle", T.StringType())),
    ("aisle_id",), "aisles_clean",
)
DEPARTMENTS = TableSpec(
    "departments", "departments",
    _schema(("department_id", T.LongType()), ("department", T.StringType())),
    ("department_id",), "departments_clean",
)
PRODUCTS = TableSpec(
    "products", "products",
    _schema(("product_id", T.LongType()), ("product_name", T.StringType()),
            ("aisle_id", T.LongType()), ("department_id", T.LongType())),
    ("product_id",), "products_clean",
)
ORDERS = TableSpec(
    "orders", "shop_orders",
    _schema(("order_id", T.LongType()), ("user_id", T.LongType()), ("eval_set", T.StringType()),
            ("order_number", T.IntegerType()), ("order_dow", T.IntegerType()),
            ("order_hour_of_day", T.IntegerType()),
            ("days_since_prior_order", T.DecimalType(10, 0))),
    ("order_id",), "orders_clean",
)
ORDER_PRODUCTS = TableSpec(
    "order_products_prior", "order_products",
    _schema(("order_id", T.LongType()), ("product_id", T.LongType()),
            ("add_to_cart_order", T.LongType()), ("reordered", T.IntegerType())),
    ("order_id", "product_id"), "order_products_prior_clean",
)

ALL_SPECS: tuple[TableSpec, ...] = (AISLES, DEPARTMENTS, PRODUCTS, ORDERS, ORDER_PRODUCTS)


# Fields of the connector's source block, in envelope order.
SOURCE_SCHEMA = _schema(
    ("version", T.StringType()), ("connector", T.StringType()), ("name", T.StringType()),
    ("ts_ms", T.StringType()), ("ts_us", T.LongType()), ("ts_ns", T.LongType()),
    ("snapshot", T.StringType()), ("db", T.StringType()), ("sequence", T.StringType()),
    ("schema", T.StringType()), ("table", T.StringType()), ("txId", T.LongType()),
    ("lsn", T.LongType()), ("xmin", T.LongType()),
)

# Columns of a record read from a change topic.
RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

def envelope_schema(row: T.StructType) -> T.StructType:
    """The change envelope for one table's row schema.

    The top-level ``ts_ms`` is declared as text, so the number keeps its exact digits.
    """
    return T.StructType([
        T.StructField("before", row, True),
        T.StructField("after", row, True),
        T.StructField("source", SOURCE_SCHEMA, True),
        T.StructField("op", T.StringType(), True),
        T.StructField("ts_ms", T.StringType(), True),
        T.StructField("ts_us", T.LongType(), True),
        T.StructField("ts_ns", T.LongType(), True),
    ])


def bronze_columns(spec: TableSpec) -> list[str]:
    """Bronze column order: entity columns, then the log's metadata columns."""
    return spec.columns + [
        "before_json", "after_json",
        *[f"_source_{f.name}" for f in SOURCE_SCHEMA.fields],
        "_op", "_connector_ts_ms", "_connector_ts_us", "_connector_ts_ns",
        "_kafka_timestamp", "_topic", "_partition", "_offset", "_ingested_at",
        "_corrupt_record",
    ]
