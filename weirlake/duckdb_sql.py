"""SQL helpers for the ``duckdb_sql`` modules, which define a reference query for each job.

The reference queries ignore scalability and share no logic with the Spark jobs, so they serve as
both a readable specification and an independent check of each result. They read views named after
the input tables. No job depends on them.
"""

from collections.abc import Callable, Iterable

from weirlake.tables import ALL_TABLES, INVENTORY, Field, FieldKind, TableSpec

SILVER_TABLES = tuple(spec for spec in ALL_TABLES if spec is not INVENTORY)
OLDEST_FIRST = "event_timestamp NULLS FIRST, kafka_offset, kafka_partition"
NEWEST_FIRST = (
    "event_timestamp DESC NULLS LAST, kafka_offset DESC, kafka_partition DESC"
)
NOT_CANCELLED = "lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'"


def label(text: str) -> str:
    return f"lower(trim({text}, ' '))"


def money(text: str) -> str:
    """Decode base64-encoded signed big-endian cents to a decimal, or null if invalid."""
    hex_digits = f"hex(from_base64({text}))"
    return f"""CASE WHEN regexp_full_match({text}, '[A-Za-z0-9+/]{{2,11}}={{0,2}}')
                     AND length({text}) % 4 = 0
        THEN CAST(0.01 * TRY_CAST(('0x' || {hex_digits})::UBIGINT::HUGEINT
            - if({hex_digits} >= '8', 1::HUGEINT << (4 * length({hex_digits})), 0)
            AS DECIMAL(15, 0)) AS DECIMAL(15, 2)) END"""


def total(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(25, 2)"


def utc(timestamp: str) -> str:
    """Convert a timestamp to timezone-naive UTC for comparing results."""
    return f"make_timestamp(epoch_us({timestamp}))"


def month(micros: str) -> str:
    return f"date_trunc('month', make_timestamp({micros}))::DATE"


def differing_columns_sql(left: str, right: str, spec: TableSpec) -> str:
    """List the names of the columns that differ between two rows."""
    diff_exprs = [
        f"if({left}.{c} IS DISTINCT FROM {right}.{c}, ['{c}'], [])"
        for c in spec.columns
    ]
    return f"flatten([{', '.join(diff_exprs)}])"


def row_json(row: str) -> str:
    """Serialize a struct as JSON, dropping null fields by merge-patching an empty object."""
    return f"CASE WHEN {row} IS NOT NULL THEN json_merge_patch('{{}}', to_json({row}))::VARCHAR END"


def union_tables_sql(
    build_query: Callable[[TableSpec], str], specs: Iterable[TableSpec] = ALL_TABLES
) -> str:
    """Union one query per table, adding a leading ``table_name`` column."""
    queries = [
        f"SELECT '{spec.name}' AS table_name, * FROM ({build_query(spec)})"
        for spec in specs
    ]
    return f"({' UNION ALL '.join(queries)})"


def valid_events_sql(
    spec: TableSpec, where: str = "true", log: str | None = None
) -> str:
    """Select a log's valid events, deduplicated and with a ``record_key`` column."""
    return f"""(
        SELECT DISTINCT *, coalesce(after.{spec.key}, before.{spec.key}) AS record_key
        FROM {log or f"bronze_{spec.name}"}
        WHERE (operation = 'd' AND record_key IS NOT NULL
               OR operation IN ('c', 'u', 'r') AND after.{spec.key} IS NOT NULL) AND {where})"""


def timestamped_events_sql(spec: TableSpec) -> str:
    return valid_events_sql(spec, "event_timestamp IS NOT NULL")


def latest_events_sql(
    spec: TableSpec, where: str = "true", log: str | None = None
) -> str:
    return f"""(
        FROM {valid_events_sql(spec, where, log)} QUALIFY row_number() OVER (
            PARTITION BY record_key ORDER BY {NEWEST_FIRST}) = 1)"""


def merged(spec: TableSpec, where: str = "true", log: str | None = None) -> str:
    """Merge the change log into the silver table, with the position of each row's latest event."""
    unchanged_rows_sql = f"""
        UNION ALL BY NAME
        FROM silver_{spec.name} WHERE {spec.key} NOT IN (SELECT record_key FROM decided)"""
    return f"""(
        WITH decided AS {latest_events_sql(spec, where, log)}
        SELECT after.*, topic, kafka_partition, kafka_offset, event_timestamp
        FROM decided WHERE operation <> 'd' {"" if spec is INVENTORY else unchanged_rows_sql})"""


def messages(
    event_expr: str = "if(json_type(doc, 'payload') = 'OBJECT', doc->'payload', doc)",
    source: str = "cdc_messages",
) -> str:
    """Select CDC messages with ``doc`` (the value, if it is a JSON object) and its ``event``."""
    topics = ", ".join(f"'{spec.topic}'" for spec in ALL_TABLES)
    return f"""(
        SELECT *, replace(topic, 'shop.public.', '') AS table_name, {event_expr} AS event
        FROM (SELECT *, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS doc
              FROM (SELECT *, TRY_CAST(decode(kafka_value) AS JSON) AS parsed
                    FROM {source} WHERE topic IN ({topics}))))"""


def event_field_sql(path: str, kind: FieldKind) -> str:
    """Extract a field from ``event``, or null if it has the wrong JSON type."""
    text = f"json_extract_string(event, '$.{path}')"
    json_type = f"json_type(event, '$.{path}')"
    if kind in (FieldKind.TEXT, FieldKind.MONEY):
        return text
    if kind is FieldKind.FLAG:
        return f"if({json_type} = 'BOOLEAN', {text} = 'true', NULL)"
    sql_type = "INTEGER" if kind is FieldKind.INTEGER else "BIGINT"
    return f"if({json_type} IN ('BIGINT', 'UBIGINT'), TRY_CAST({text} AS {sql_type}), NULL)"


def bronze_rows_sql(spec: TableSpec, source: str | None = None) -> str:
    """Parse a topic's messages into bronze rows, without ``processed_at``."""
    return f"""(
        SELECT decode(kafka_key) AS kafka_key,
               {_row_image_sql("before", spec.fields)} AS before, {_row_image_sql("after", spec.fields)} AS after,
               {event_field_sql("op", FieldKind.TEXT)} AS operation,
               {event_field_sql("ts_ms", FieldKind.TIME)} AS event_timestamp,
               topic, kafka_partition, kafka_offset, {utc("kafka_timestamp")} AS kafka_timestamp
        FROM {source or messages()} WHERE topic = '{spec.topic}')"""


def combined_log_sql(spec: TableSpec, source: str | None = None) -> str:
    """Union a bronze table with its topic's messages.

    A message replaces any bronze row with the same key, partition, offset and event timestamp.
    """
    return f"""(
        WITH newer AS {valid_events_sql(spec, log=bronze_rows_sql(spec, source))}
        SELECT * EXCLUDE (record_key) FROM (
            FROM newer UNION ALL BY NAME
            FROM {valid_events_sql(spec)} AS given ANTI JOIN newer
              ON given.record_key = newer.record_key AND given.kafka_offset = newer.kafka_offset
             AND given.kafka_partition = newer.kafka_partition
             AND given.event_timestamp IS NOT DISTINCT FROM newer.event_timestamp))"""


def _row_image_sql(image_name: str, fields: Iterable[Field]) -> str:
    struct_fields = ", ".join(
        f"{f.name} := {event_field_sql(f'{image_name}.{f.name}', f.kind)}"
        for f in fields
    )
    return f"if(json_type(event, '$.{image_name}') = 'OBJECT', struct_pack({struct_fields}), NULL)"
