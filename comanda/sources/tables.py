"""Declared schemas of the order tables and a typed, lazy table set."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, DoubleType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

# Declared column names and types of the twelve order tables, as the
# point-of-sale back office exports them.
SCHEMAS: dict[str, str] = {
    "stores": (
        "id BIGINT, brand_id BIGINT, sub_brand_id BIGINT, name STRING, city STRING, "
        "state STRING, district STRING, address_street STRING, address_number INT, "
        "zipcode STRING, latitude DECIMAL(9,6), longitude DECIMAL(9,6), is_active BOOLEAN, "
        "is_own BOOLEAN, is_holding BOOLEAN, creation_date DATE, created_at TIMESTAMP_NTZ"
    ),
    "channels": (
        "id BIGINT, brand_id BIGINT, name STRING, description STRING, type STRING, "
        "created_at TIMESTAMP_NTZ"
    ),
    "products": (
        "id BIGINT, brand_id BIGINT, sub_brand_id BIGINT, category_id BIGINT, name STRING, "
        "pos_uuid STRING, deleted_at TIMESTAMP_NTZ"
    ),
    "addon_items": (
        "id BIGINT, brand_id BIGINT, sub_brand_id BIGINT, category_id BIGINT, name STRING, "
        "pos_uuid STRING, deleted_at TIMESTAMP_NTZ"
    ),
    "payment_types": "id BIGINT, brand_id BIGINT, description STRING",
    "sale_orders": (
        "id BIGINT, store_id BIGINT, sub_brand_id BIGINT, customer_id BIGINT, "
        "channel_id BIGINT, cod_sale1 STRING, cod_sale2 STRING, created_at TIMESTAMP_NTZ, "
        "customer_name STRING, sale_status_desc STRING, total_amount_items DECIMAL(10,2), "
        "total_discount DECIMAL(10,2), total_increase DECIMAL(10,2), delivery_fee DECIMAL(10,2), "
        "service_tax_fee DECIMAL(10,2), total_amount DECIMAL(10,2), value_paid DECIMAL(10,2), "
        "production_seconds INT, delivery_seconds INT, people_quantity INT, "
        "discount_reason STRING, increase_reason STRING, origin STRING"
    ),
    "order_lines": (
        "id BIGINT, sale_id BIGINT, product_id BIGINT, quantity DOUBLE, base_price DOUBLE, "
        "total_price DOUBLE, observations STRING"
    ),
    "line_addons": (
        "id BIGINT, line_id BIGINT, parent_addon_id BIGINT, item_id BIGINT, "
        "option_group_id BIGINT, quantity DOUBLE, additional_price DOUBLE, price DOUBLE, "
        "amount DOUBLE, observations STRING"
    ),
    "payments": (
        "id BIGINT, sale_id BIGINT, payment_type_id BIGINT, value DECIMAL(10,2), "
        "is_online BOOLEAN, description STRING, currency STRING"
    ),
    "delivery_addresses": (
        "id BIGINT, sale_id BIGINT, delivery_sale_id BIGINT, street STRING, number STRING, "
        "complement STRING, formatted_address STRING, neighborhood STRING, city STRING, "
        "state STRING, country STRING, postal_code STRING, reference STRING, "
        "latitude DOUBLE, longitude DOUBLE"
    ),
    "order_changes": (
        "change_id BIGINT, sale_id BIGINT, changed_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ, "
        "sale_status_desc STRING, total_amount DECIMAL(10,2), total_discount DECIMAL(10,2), "
        "production_seconds INT, delivery_seconds INT, source STRING"
    ),
    "model_replies": (
        "reply_id BIGINT, store_id BIGINT, kind STRING, created_at TIMESTAMP_NTZ, text STRING"
    ),
}

# Columns that must never be null, besides each table's first column (its key).
REQUIRED: dict[str, list[str]] = {
    "stores": ["name"],
    "channels": ["name"],
    "products": ["name"],
    "addon_items": ["name"],
    "payment_types": ["description"],
    "sale_orders": ["store_id", "channel_id", "created_at", "sale_status_desc",
                    "total_amount_items", "total_amount"],
    "order_lines": ["sale_id", "product_id", "quantity", "base_price", "total_price"],
    "line_addons": ["line_id", "item_id", "quantity", "additional_price", "price"],
    "payments": ["sale_id", "value"],
    "delivery_addresses": ["sale_id"],
    "order_changes": ["sale_id", "changed_at", "ingested_at", "sale_status_desc", "total_amount"],
    "model_replies": ["kind", "created_at"],
}

# Foreign keys: (table, column) -> parent table whose ``id`` it references.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("sale_orders", "store_id", "stores"),
    ("sale_orders", "channel_id", "channels"),
    ("order_lines", "sale_id", "sale_orders"),
    ("order_lines", "product_id", "products"),
    ("line_addons", "line_id", "order_lines"),
    ("line_addons", "item_id", "addon_items"),
    ("line_addons", "parent_addon_id", "line_addons"),
    ("payments", "sale_id", "sale_orders"),
    ("payments", "payment_type_id", "payment_types"),
    ("delivery_addresses", "sale_id", "sale_orders"),
    ("order_changes", "sale_id", "sale_orders"),
    ("model_replies", "store_id", "stores"),
]

# Small, fixed-size dimension tables; Spark broadcasts them by their size.
DIMENSIONS = ("stores", "channels", "products", "addon_items", "payment_types")

TABLE_NAMES = tuple(SCHEMAS)

_TYPES: dict[str, DataType] = {"BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(),
                               "DOUBLE": DoubleType(), "BOOLEAN": BooleanType(),
                               "DATE": DateType(), "TIMESTAMP_NTZ": TimestampNTZType()}


def _column_type(text: str) -> DataType:
    if text.startswith("DECIMAL("):
        precision, scale = text[len("DECIMAL("):-1].split(",")
        return DecimalType(int(precision), int(scale))
    return _TYPES[text]


def _fields(ddl: str) -> list[tuple[str, str]]:
    """Split a flat ``name TYPE, ...`` column list (commas inside parentheses kept)."""
    fields, depth, current = [], 0, ""
    for ch in ddl + ",":
        depth += ch == "("
        depth -= ch == ")"
        if ch == "," and depth == 0:
            name, kind = current.strip().split(" ", 1)
            fields.append((name, kind.strip()))
            current = ""
        else:
            current += ch
    return fields


def schema_of(name: str) -> StructType:
    """The declared schema of one table as a StructType."""
    return StructType([StructField(n, _column_type(k)) for n, k in _fields(SCHEMAS[name])])


def key_of(name: str) -> str:
    """The first (key) column of a table."""
    return schema_of(name).fieldNames()[0]


@dataclass
class Tables:
    """The order tables of one source, read lazily with declared schemas.

    Tables come either from a folder of ``<name>.parquet`` files or from
    DataFrames handed in directly (derived or hand-made inputs).
    """

    spark: SparkSession
    path: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_path(cls, spark: SparkSession, path: str) -> "Tables":
        return cls(spark, path.rstrip("/"))

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, dict(frames))

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy where the given tables are replaced (e.g. merged orders)."""
        merged = dict(self.frames)
        merged.update(frames)
        return Tables(self.spark, self.path, merged)

    def has(self, name: str) -> bool:
        """True when the table was handed in or can be read from the folder."""
        return name in self.frames or self.path is not None

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.path is None:
                raise KeyError(f"table {name!r} was not provided")
            self.frames[name] = (self.spark.read.schema(schema_of(name))
                                 .parquet(f"{self.path}/{name}.parquet"))
        return self.frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def tables(spark: SparkSession, source: "str | Tables") -> Tables:
    """Accept a folder path or a ready ``Tables`` object."""
    if isinstance(source, Tables):
        return source
    return Tables.from_path(spark, source)


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a table from dicts with the declared schema (missing keys are null)."""
    schema = schema_of(name)
    data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)
