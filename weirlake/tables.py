"""Source table definitions shared by parsing, merging, decoding and validation."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TOPIC_PREFIX = "shop.public."
HEARTBEAT_TOPIC = "__heartbeat.shop"


class FieldKind(Enum):
    """Logical type of a source column, which determines how the connector encodes it."""

    ID = auto()
    INTEGER = auto()
    TEXT = auto()
    FLAG = auto()
    MONEY = auto()
    TIME = auto()


# Wire format types: money is a base64 string and time is microseconds since the epoch.
WIRE_TYPES = {
    FieldKind.ID: LongType(),
    FieldKind.INTEGER: IntegerType(),
    FieldKind.TEXT: StringType(),
    FieldKind.FLAG: BooleanType(),
    FieldKind.MONEY: StringType(),
    FieldKind.TIME: LongType(),
}


@dataclass(frozen=True)
class Field:
    """A source column and its database constraints."""

    name: str
    kind: FieldKind
    required: bool = False
    max_length: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """Definition of a CDC source table. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]
    topic_prefix: str = TOPIC_PREFIX

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def topic(self) -> str:
        return self.topic_prefix + self.name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def references(self) -> list[Field]:
        """The foreign key fields."""
        return [field for field in self.fields if field.parent]

    @property
    def row_schema(self) -> StructType:
        return StructType(
            [StructField(f.name, WIRE_TYPES[f.kind]) for f in self.fields]
        )

    @property
    def row_ddl(self) -> str:
        return ", ".join(
            f"{f.name} {WIRE_TYPES[f.kind].simpleString()}" for f in self.fields
        )

    @property
    def event_schema(self) -> StructType:
        """Schema of the change event fields retained in the bronze layer."""
        return (
            StructType()
            .add("before", self.row_schema)
            .add("after", self.row_schema)
            .add("op", StringType())
            .add("ts_ms", LongType())
        )

    @property
    def bronze_schema(self) -> StructType:
        return (
            StructType()
            .add("kafka_key", StringType())
            .add("before", self.row_schema)
            .add("after", self.row_schema)
            .add("operation", StringType())
            .add("event_timestamp", LongType())
            .add("topic", StringType())
            .add("kafka_partition", IntegerType())
            .add("kafka_offset", LongType())
            .add("kafka_timestamp", TimestampType())
            .add("processed_at", TimestampType())
        )

    @property
    def landed_schema(self) -> StructType:
        """Bronze schema as written at ingestion, adding malformed payloads and the partition date."""
        return self.bronze_schema.add("raw_value", StringType()).add(
            "landing_date", DateType()
        )

    def columns_of(self, kind: FieldKind) -> list[str]:
        return [field.name for field in self.fields if field.kind is kind]

    def widened(self, *fields: Field) -> TableSpec:
        """Return a copy of this spec with new source columns appended."""
        return replace(self, fields=self.fields + fields)


CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customer_id", FieldKind.ID),
        Field("first_name", FieldKind.TEXT, required=True, max_length=100),
        Field("last_name", FieldKind.TEXT, required=True, max_length=100),
        Field("email", FieldKind.TEXT, required=True, max_length=255),
        Field("city", FieldKind.TEXT, max_length=100),
        Field("country", FieldKind.TEXT, max_length=100),
        Field("created_at", FieldKind.TIME),
        Field("updated_at", FieldKind.TIME),
    ),
)
PRODUCTS = TableSpec(
    "products",
    (
        Field("product_id", FieldKind.ID),
        Field("product_name", FieldKind.TEXT, required=True, max_length=255),
        Field("category", FieldKind.TEXT, max_length=100),
        Field("price", FieldKind.MONEY, required=True),
        Field("stock", FieldKind.INTEGER),
        Field("created_at", FieldKind.TIME),
        Field("updated_at", FieldKind.TIME),
    ),
)
INVENTORY = TableSpec(
    "inventory",
    (
        Field("inventory_id", FieldKind.ID),
        Field("product_id", FieldKind.ID, required=True, parent="products"),
        Field("quantity", FieldKind.INTEGER, required=True),
        Field("updated_at", FieldKind.TIME),
    ),
)
ORDER_ITEMS = TableSpec(
    "order_items",
    (
        Field("order_item_id", FieldKind.ID),
        Field("order_id", FieldKind.ID, required=True, parent="orders"),
        Field("product_id", FieldKind.ID, required=True, parent="products"),
        Field("quantity", FieldKind.INTEGER, required=True),
        Field("unit_price", FieldKind.MONEY, required=True),
        Field("subtotal", FieldKind.MONEY, required=True),
    ),
)
ORDERS = TableSpec(
    "orders",
    (
        Field("order_id", FieldKind.ID),
        Field("customer_id", FieldKind.ID, required=True, parent="customers"),
        Field("order_date", FieldKind.TIME),
        Field("status", FieldKind.TEXT, required=True, max_length=30),
        Field("total_amount", FieldKind.MONEY, required=True),
        Field("updated_at", FieldKind.TIME),
    ),
)
PAYMENTS = TableSpec(
    "payments",
    (
        Field("payment_id", FieldKind.ID),
        Field("order_id", FieldKind.ID, required=True, parent="orders"),
        Field("payment_method", FieldKind.TEXT, max_length=50),
        Field("payment_status", FieldKind.TEXT, max_length=30),
        Field("amount", FieldKind.MONEY, required=True),
        Field("paid_at", FieldKind.TIME),
    ),
)

ALL_TABLES = (CUSTOMERS, PRODUCTS, INVENTORY, ORDER_ITEMS, ORDERS, PAYMENTS)

# Customer columns that contain personally identifiable information (PII).
PERSONAL_FIELDS = ("first_name", "last_name", "email", "city", "country")


@dataclass(frozen=True)
class Topics:
    """Names of the Kafka topics a connector publishes to."""

    prefix: str = TOPIC_PREFIX
    heartbeat: str = HEARTBEAT_TOPIC

    def bind(self, spec: TableSpec) -> TableSpec:
        return replace(spec, topic_prefix=self.prefix)

    @property
    def tables(self) -> list[TableSpec]:
        return [self.bind(spec) for spec in ALL_TABLES]

    @property
    def changes(self) -> list[str]:
        return [spec.topic for spec in self.tables]

    def table_of(self, topic: str) -> TableSpec:
        """Return the table spec for a CDC topic."""
        if topic not in self.changes:
            raise ValueError(f"no table is declared for topic {topic!r}")
        return self.tables[self.changes.index(topic)]
