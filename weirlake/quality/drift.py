"""Detect schema drift: fields that the declared schemas would silently drop or parse as null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, regexp_replace, when

from weirlake.operators.envelope import with_event, with_table_name
from weirlake.sources.dataset import open_dataset
from weirlake.tables import ALL_TABLES, FieldKind, TableSpec

# Expected JSON type for each field kind.
_JSON_TYPES = {
    FieldKind.ID: "number",
    FieldKind.INTEGER: "number",
    FieldKind.TEXT: "string",
    FieldKind.FLAG: "boolean",
    FieldKind.MONEY: "string",
    FieldKind.TIME: "number",
}

# Matches a JSON key (group 1), or a string value's opening quote and remainder (groups 2 and 3).
_NAME_OR_STRING = r"""("(?:[^"\\]++|\\.)*+"\s*+:)|(")((?:[^"\\]++|\\.)*+"?)"""

# Infers a value's JSON type from its first character. Strings must first be prefixed with a space.
_TYPE_OF_VALUE = """
    CASE left(coalesce(member.value, 'null'), 1)
        WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean'
        WHEN 'f' THEN 'boolean'
        WHEN ' ' THEN 'string'
        WHEN '[' THEN 'array'
        WHEN '{' THEN 'object'
        ELSE 'number'
    END
"""


def detect_schema_drift(
    messages: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Compare each field and JSON type observed in after images with the declared schema.

    Values are parsed as strings so that one field's contents can't break parsing of the others.
    """
    prefixed_json = regexp_replace(
        col("kafka_value").cast("string"), _NAME_OR_STRING, "$1$2 $3"
    )
    tagged_messages = with_table_name(messages, specs).withColumn(
        "kafka_value", prefixed_json
    )
    field_types_sql = f"""inline(array_distinct(transform(map_entries(event.after), member -> struct(
        member.key AS field_name, {_TYPE_OF_VALUE} AS json_type))))"""
    observed = (
        with_event(tagged_messages, "after map<string, string>")
        .selectExpr("table_name", "kafka_timestamp", field_types_sql)
        .groupBy("table_name", "field_name", "json_type")
        .agg(
            count("*").alias("messages"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
    )
    type_map_entries = ", ".join(
        f"'{spec.name}.{field.name}', '{_JSON_TYPES[field.kind]}'"
        for spec in specs
        for field in spec.fields
    )
    expected_type = expr(f"map({type_map_entries})[table_name || '.' || field_name]")
    drift = (
        when(isnull(expected_type), "new_field")
        .when(col("json_type").isin("null", expected_type), "none")
        .otherwise("wrong_type")
    )
    return observed.select(
        *observed.columns[:3], drift.alias("drift"), *observed.columns[3:]
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in raw messages, flagging drift from the row schemas."""
    broker = open_dataset(spark, data_dir).broker
    return detect_schema_drift(broker.read(broker.topics.changes), broker.topics.tables)
