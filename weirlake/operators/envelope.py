"""Parse change events from JSON message values."""

from collections.abc import Sequence
from enum import Enum, auto
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

from weirlake.tables import ALL_TABLES, TableSpec

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# The field name is random so that a message can't spoof the wrapper it is parsed in.
_FRAME = f"frame_{token_hex(6)}"


class EnvelopeFormat(Enum):
    """Location of the event in a message value: under ``payload``, at the top level, or either."""

    ENVELOPED = auto()
    FLAT = auto()
    EITHER = auto()


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse ``text`` into a struct column that is null unless the text is one valid JSON object.

    A field of the wrong type becomes null while the other fields are kept. ``from_json`` alone
    can't distinguish that from malformed JSON, and ignores trailing content. The text is therefore
    wrapped in an array and followed by a sentinel, which is only found after one complete value.
    Corrupt records are reparsed with an empty schema to check their syntax, so validity never
    depends on ``schema``.
    """
    wrapped_json = concat(lit(f'{{"{_FRAME}":['), text, lit(f',{{"{_FRAME}":true}}]}}'))
    parsed = col("_json")
    corrupt_record = col("_json.flawed")
    value, sentinel = (get(parsed[_FRAME], index) for index in (0, 1))
    is_well_formed = isnull(corrupt_record) | isnull(
        _parse_wrapped_json(corrupt_record, StructType()).flawed
    )
    is_valid = sentinel[_FRAME] & is_well_formed
    # The generator blocks predicate pushdown, so downstream filters don't parse the JSON again.
    return (
        df.withColumn(
            "_json", explode(array(_parse_wrapped_json(wrapped_json, schema)))
        )
        .withColumn(output_col, when(is_valid, value.dropFields(_FRAME)))
        .drop("_json")
    )


def with_event(
    messages: DataFrame,
    schema: StructType | str,
    envelope_format: EnvelopeFormat = EnvelopeFormat.EITHER,
) -> DataFrame:
    """Parse each message into an ``event`` struct matching ``schema`` and add a ``readable`` flag.

    If the value is not a valid JSON object, ``readable`` is false and ``event`` is null.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    value_schema = StructType(
        [] if envelope_format is EnvelopeFormat.ENVELOPED else list(schema)
    )
    if envelope_format is not EnvelopeFormat.FLAT:
        value_schema.add("payload", schema)

    enveloped = col("_value.payload")
    flat = struct(*[f"_value.{name}" for name in schema.names])
    event_by_format = {
        EnvelopeFormat.ENVELOPED: enveloped,
        EnvelopeFormat.FLAT: flat,
        EnvelopeFormat.EITHER: coalesce(enveloped, flat),
    }
    return (
        with_parsed_json(
            messages, "_value", col("kafka_value").cast("string"), value_schema
        )
        .withColumns(
            {"event": event_by_format[envelope_format], "readable": isnotnull("_value")}
        )
        .drop("_value")
    )


def with_table_name(
    messages: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Filter messages to the given tables' topics and add a ``table_name`` column."""
    topic_to_table = create_map(
        *[lit(value) for spec in specs for value in (spec.topic, spec.name)]
    )
    table_messages = messages.where(col("topic").isin([spec.topic for spec in specs]))
    return table_messages.withColumn("table_name", topic_to_table[col("topic")])


def _parse_wrapped_json(wrapped_json: Column, schema: StructType) -> Column:
    element_schema = StructType(list(schema)).add(_FRAME, BooleanType())
    wrapper_schema = (
        StructType().add(_FRAME, ArrayType(element_schema)).add("flawed", StringType())
    )
    return from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
