"""Tests for parsing CDC events from message values. Valid and malformed messages are synthetic."""

import json
import re

import pytest

from tests.support import make_messages_df, get_query_plan, collect_sorted_rows
from weirlake.bronze.dead_letters import with_rejection_reason
from weirlake.bronze.ingest import parse_changes
from weirlake.bronze.peek import extract_event_fields
from weirlake.operators.envelope import EnvelopeFormat
from weirlake.tables import CUSTOMERS, INVENTORY

ROW = {"inventory_id": 2**40, "product_id": 7, "quantity": 3, "updated_at": 5}
EVENT = {"before": None, "after": ROW, "op": "c", "ts_ms": 1}
TEXT = json.dumps(EVENT)


def parse_and_collect(
    spark, values, *columns, spec=INVENTORY, form=EnvelopeFormat.EITHER
):
    events_df = parse_changes(make_messages_df(spark, spec.topic, values), spec, form)
    return [
        row[1:]
        for row in collect_sorted_rows(events_df.select("kafka_offset", *columns))
    ]


@pytest.mark.parametrize(
    ("form", "operations"),
    [
        (EnvelopeFormat.EITHER, ["c", "c"]),
        (EnvelopeFormat.ENVELOPED, ["c", None]),
        (EnvelopeFormat.FLAT, [None, "c"]),
    ],
)
def test_envelope_format_parses_only_matching_messages(spark, form, operations):
    values = [{"schema": {"op": "x"}, "payload": EVENT}, EVENT]
    assert parse_and_collect(spark, values, "operation", form=form) == [
        (op,) for op in operations
    ]


def test_payload_takes_precedence_only_if_it_is_an_object(spark):
    values = [
        {**EVENT, "payload": payload} for payload in ({"op": "u"}, {}, None, 3, "x", [])
    ]
    assert parse_and_collect(spark, values, "operation") == [
        ("u",),
        (None,),
        *[("c",)] * 4,
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    bad_quantities = ["3", "", 1.5, True, [3], {"n": 3}, 2**31]
    values = [
        {"payload": {**EVENT, "after": {**ROW, "quantity": qty}}}
        for qty in bad_quantities
    ]
    expected = ((2**40, 7, None, 5), "c", 1, None)
    columns = ("after", "operation", "event_timestamp", "raw_value")
    assert parse_and_collect(spark, values, *columns) == [expected] * len(
        bad_quantities
    )


def test_non_string_value_in_string_field_is_read_as_json_text(spark):
    values = [{"after": {"city": city}} for city in (12, True, 'a"\\é\n')]
    assert parse_and_collect(spark, values, "after.city", spec=CUSTOMERS) == [
        ("12",),
        ("true",),
        ('a"\\é\n',),
    ]


def test_non_object_row_image_is_null(spark):
    values = [{**EVENT, "after": image} for image in ([], [ROW], "text", 3)]
    assert parse_and_collect(spark, values, "after", "operation") == [(None, "c")] * 4


def test_malformed_message_yields_null_event_and_preserves_raw_value(spark):
    malformed = [
        *["", " ", "null", "7", '"text"', "not json", "[]", f"[{TEXT}]"],
        *[TEXT[:length] for length in range(1, len(TEXT))],
        *[
            TEXT + suffix
            for suffix in ("x", "}", "]}", '],"complete":true}', f",{TEXT}", TEXT)
        ],
        TEXT.replace('"', "'"),
        TEXT.replace(": 3", ": NaN"),
    ]
    actual = parse_and_collect(spark, malformed, "after", "operation", "raw_value")
    assert actual == [(None, None, text) for text in malformed]


def test_ingestion_and_dead_letter_validation_are_consistent(spark):
    values = [
        '{"op":"c","after":{"customer_id":1},"ts_ms":5}],"x":[1',
        '{"op":"c","after":{"customer_id":2},"ts_ms":5},{}]}',
        '{"op":"c","after":{"customer_id":3,"created_at":"x"},"ts_ms":5,"source":{"a":1,"a":2}}',
        '{"op":"c","after":{"customer_id":4,"created_at":"x"},"source":{"a":1e999,"b":[{}]}}',
    ]
    ids = parse_and_collect(spark, values, "after.customer_id", spec=CUSTOMERS)
    assert ids == [(None,), (None,), (3,), (4,)]
    result_df = with_rejection_reason(make_messages_df(spark, CUSTOMERS.topic, values))
    reasons = [
        reason
        for _, reason in collect_sorted_rows(result_df.select("kafka_offset", "reason"))
    ]
    assert reasons == ["not_json_object"] * 2 + [None] * 2


def test_extract_event_fields_returns_strings_without_a_schema(spark):
    values = [
        {"payload": {"after": {"id": raw_id}}} for raw_id in (12, " x ", None)
    ] + [None]
    fields_df = extract_event_fields(
        make_messages_df(spark, "any", values), {"id": "after.id"}
    )
    assert [row[-1] for row in collect_sorted_rows(fields_df)] == [
        "12",
        " x ",
        None,
        None,
    ]


def test_value_is_parsed_once_even_with_filters(spark, tmp_path):
    make_messages_df(spark, INVENTORY.topic, [EVENT]).write.parquet(
        str(tmp_path / "messages")
    )
    events_df = parse_changes(spark.read.parquet(str(tmp_path / "messages")), INVENTORY)
    plan = get_query_plan(events_df.where("operation = 'c' AND after.quantity > 0"))
    fallback_parse_count = len(re.findall(r"_json#\d+\.flawed, Some", plan))
    assert plan.count("from_json(") - fallback_parse_count == 1
