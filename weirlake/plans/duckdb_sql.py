"""DuckDB reference queries for the end-to-end pipeline outputs."""

from weirlake.duckdb_sql import merged, money, combined_log_sql
from weirlake.gold.duckdb_sql import order_summary_sql
from weirlake.gold.order_summary import SUMMARY_COLUMNS
from weirlake.tables import ALL_TABLES, FieldKind, TableSpec

CAUGHT_UP_ORDER_SUMMARY = order_summary_sql(
    lambda spec: merged(spec, log=combined_log_sql(spec))
)

_EXPORTED_TYPES = {
    FieldKind.ID: "bigint",
    FieldKind.INTEGER: "int",
    FieldKind.TEXT: "string",
    FieldKind.MONEY: "decimal(15,2)",
    FieldKind.TIME: "timestamp",
}
_CONTROL_VALUES = {
    "string": "strlen({})",
    "decimal(15,2)": "{} * 100",
    "timestamp": "epoch_us({})",
}


def _manifest_sql(
    table_name: str, source_sql: str, column_types: dict[str, str]
) -> str:
    entries = [
        f"""struct_pack(
            column_name := '{name}', column_position := {position}, column_type := '{dtype}',
            row_count := count(*), null_count := count(*) - count({name}),
            control_total := coalesce(
                sum(({_CONTROL_VALUES.get(dtype, "{}").format(name)})::HUGEINT), 0
            )::DECIMAL(38, 0))"""
        for position, (name, dtype) in enumerate(column_types.items(), 1)
    ]
    return f"""
    SELECT '{table_name}' AS table_name, unnest([{", ".join(entries)}], recursive := true) FROM ({source_sql})"""


def _silver_manifest_sql(spec: TableSpec) -> str:
    decoders = {FieldKind.MONEY: money, FieldKind.TIME: "make_timestamp({})".format}
    columns = [
        f"{decoders.get(f.kind, str)(f's.{f.name}')} AS {f.name}" for f in spec.fields
    ]
    types = {field.name: _EXPORTED_TYPES[field.kind] for field in spec.fields}
    return _manifest_sql(
        spec.name, f"SELECT {', '.join(columns)} FROM {merged(spec)} AS s", types
    )


EXPORT_MANIFEST = " UNION ALL ".join(
    [
        *map(_silver_manifest_sql, ALL_TABLES),
        _manifest_sql("gold_order_summary", order_summary_sql(merged), SUMMARY_COLUMNS),
    ]
)
