"""Helpers for building small test inputs and comparing results."""

import base64
import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb

from weirlake.reporting import create_report_df
from weirlake.sources.broker import MESSAGE_SCHEMA

START = datetime(2024, 10, 1, tzinfo=timezone.utc)


def run_cases_concurrently(request, test, check):
    """Run ``check`` with the parameters of each selected case of ``test``; return futures by name.

    Small Spark jobs spend most of their time waiting, so this is much faster than a sequential run.
    """
    cases = [
        item
        for item in request.session.items
        if getattr(item, "function", None) is test
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case.name: pool.submit(check, **case.callspec.params) for case in cases}


def name_of(function):
    return function.__name__


def get_query_plan(df):
    """Return the formatted query plan. Capturing ``explain`` output would not be thread-safe."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def encode_cents(cents):
    num_bytes = (cents + (cents < 0)).bit_length() // 8 + 1
    return base64.b64encode(cents.to_bytes(num_bytes, "big", signed=True)).decode()


def make_df(spark, rows, schema):
    return create_report_df(spark, list(rows), schema)


def make_silver_df(spark, spec, rows):
    return make_df(
        spark, [tuple(map(row.get, spec.columns)) for row in rows], spec.row_ddl
    )


def event(operation, event_timestamp, offset, after=None, before=None, partition=0):
    return {
        "operation": operation,
        "event_timestamp": event_timestamp,
        "kafka_offset": offset,
        "kafka_partition": partition,
        "after": after,
        "before": before,
        "kafka_timestamp": START + timedelta(seconds=offset),
        "processed_at": START + timedelta(seconds=offset),
    }


def make_message(topic, offset, value=None, seconds=0, partition=0, key=None):
    """Build a raw Kafka message with a broker timestamp ``seconds`` after ``START``."""
    return {
        "kafka_key": key,
        "kafka_value": json.dumps(value).encode() if isinstance(value, dict) else value,
        "topic": topic,
        "kafka_partition": partition,
        "kafka_offset": offset,
        "kafka_timestamp": START + timedelta(seconds=seconds),
    }


def make_bronze_df(spark, spec, events):
    columns = spec.bronze_schema.names
    rows = [
        tuple(map({"topic": spec.topic, **record}.get, columns)) for record in events
    ]
    return make_df(spark, rows, spec.bronze_schema.simpleString())


def make_messages_df(spark, topic, values, first_offset=0):
    def encode_value(value):
        if value is None or isinstance(value, bytes):
            return value
        return (value if isinstance(value, str) else json.dumps(value)).encode()

    rows = [
        (None, encode_value(value), topic, 0, offset, START + timedelta(hours=offset))
        for offset, value in enumerate(values, first_offset)
    ]
    return make_df(spark, rows, MESSAGE_SCHEMA)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*_*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def query(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def collect_sorted_rows(result):
    """Return the rows of a DataFrame or Arrow table as sorted tuples with naive UTC timestamps."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    rows = [tuple(map(_plain, row.values())) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual, expected):
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def copy_dataset_with_overrides(data_dir, target_dir, **overrides):
    """Copy a dataset using symlinks, replacing the given tables with SQL query results over it."""
    target_dir.mkdir()
    for path in Path(data_dir).glob("*_*.parquet"):
        if path.stem not in overrides:
            (target_dir / path.name).symlink_to(path)
    for table, sql in overrides.items():
        connect_duckdb(data_dir).execute(
            f"COPY ({sql}) TO '{target_dir}/{table}.parquet'"
        )
    return str(target_dir)


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that column names, types and rows match the result of the DuckDB query."""
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema)) == list(
        map(_type_name, expected.schema)
    )
    assert_same_rows(actual, expected)


def _type_name(field):
    name = str(field.type)
    if name.startswith("list"):
        return f"list of {field.type.value_type}"
    return name.replace(", tz=UTC", "")


def _plain(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    return tuple(map(_plain, value)) if isinstance(value, list) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, [_sort_key(item) for item in value])
    return (0, 0) if value is None else (1, value)


def _equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right
