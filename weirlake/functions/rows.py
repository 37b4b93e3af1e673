"""Expressions for decoding, comparing and serializing source rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    equal_null,
    lit,
    timestamp_micros,
    to_json,
    when,
)

from weirlake.functions.money import decode_money
from weirlake.tables import FieldKind, TableSpec

_DECODERS = {FieldKind.MONEY: decode_money, FieldKind.TIME: timestamp_micros}


def decoded_columns(spec: TableSpec) -> list[Column]:
    """Return the table's columns with money decoded to decimals and times to timestamps."""
    return [_DECODERS.get(f.kind, col)(f.name).alias(f.name) for f in spec.fields]


def differing_fields(left: str, right: str, field_names: Iterable[str]) -> Column:
    """Return the names of the fields that differ between two struct columns (null-safe)."""
    diff_exprs = [
        when(~equal_null(f"{left}.{name}", f"{right}.{name}"), lit(name))
        for name in field_names
    ]
    return array_compact(array(*diff_exprs))


def to_compact_json(row: Column | str) -> Column:
    """Serialize a struct as JSON in schema order, omitting null fields."""
    return to_json(row, {"ignoreNullFields": "true"})


def with_json_images(log_df: DataFrame) -> DataFrame:
    """Serialize ``before`` and ``after`` as JSON strings so that all tables share one schema."""
    image_cols = ("before", "after")
    serialized_df = log_df.withColumns(
        {name: to_compact_json(name) for name in image_cols}
    )
    return serialized_df.withColumnsRenamed(
        {name: f"{name}_json" for name in image_cols}
    )
