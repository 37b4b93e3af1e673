"""Tests for bronze ingestion and maintenance. All messages and customers are synthetic."""

import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import coalesce, from_json, isnotnull

from tests.support import (
    START,
    assert_same_rows,
    make_bronze_df,
    event,
    make_df,
    make_messages_df,
    collect_sorted_rows,
)
from weirlake import bronze
from weirlake.bronze.backfill import backfill
from weirlake.bronze.compaction import CompactionError, compact_log
from weirlake.bronze.dead_letters import (
    ACCEPTED,
    DEAD_LETTER,
    read_route,
    with_rejection_reason,
)
from weirlake.bronze.erasure import erase_fields, get_deleted_ids
from weirlake.bronze.feed import union_changes
from weirlake.bronze.ingest import BronzeLog
from weirlake.bronze.retention import apply_retention
from weirlake.operators.changes import apply_changes
from weirlake.sources.broker import (
    MESSAGE_SCHEMA,
    KafkaBroker,
    MessageArchive,
    from_kafka_columns,
)
from weirlake.sources.dataset import open_dataset
from weirlake.storage.versioned import VersionedTable
from weirlake.streaming.runner import UNTIL_CAUGHT_UP, await_all, start_append_stream
from weirlake.tables import ALL_TABLES, CUSTOMERS, ORDERS, PERSONAL_FIELDS


@pytest.fixture
def data(spark, odd_shop):
    return open_dataset(spark, odd_shop)


def test_kafka_options_default_to_earliest_offset_and_tolerate_data_loss(spark):
    broker = KafkaBroker(spark, "broker.test:9092", {"maxOffsetsPerTrigger": "5"})
    assert {
        "kafka.bootstrap.servers": "broker.test:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "5",
    }.items() <= broker.connector_options(["a", "b"]).items()
    backfill_opts = broker.connector_options(["a"], since_ms=7)
    assert (
        backfill_opts["startingTimestamp"],
        backfill_opts.get("startingOffsets"),
    ) == ("7", None)


def test_kafka_records_are_mapped_to_message_schema(spark):
    record = (b"key", b"value", "topic", 1, 2, START)
    columns = "key binary, value binary, topic string, partition int, offset bigint"
    kafka_df = make_df(
        spark, [(*record, 0)], f"{columns}, timestamp timestamp, timestampType int"
    )
    expected_df = make_df(spark, [record], MESSAGE_SCHEMA)
    assert from_kafka_columns(kafka_df).dtypes == expected_df.dtypes
    assert_same_rows(from_kafka_columns(kafka_df), expected_df)


def test_ingestion_runs_continuously_by_default_and_preserves_malformed_values(
    spark, tmp_path
):
    archive_path = str(tmp_path / "archive")
    make_messages_df(spark, ORDERS.topic, [{"op": "c"}, '{"op": "c']).write.parquet(
        archive_path
    )
    log = BronzeLog(spark, ORDERS, str(tmp_path / "orders"))
    query = log.start_landing(
        MessageArchive(spark, archive_path), str(tmp_path / "checkpoint")
    )
    while query.isActive and not query.lastProgress:
        time.sleep(0.1)
    assert query.isActive
    query.stop()
    ingested_df = log.read().select("operation", "raw_value", isnotnull("processed_at"))
    assert collect_sorted_rows(ingested_df) == [
        (None, '{"op": "c', True),
        ("c", None, True),
    ]


def test_stream_failure_stops_all_queries(spark, data, tmp_path):
    stream_df = data.broker.stream()
    failing_df = stream_df.selectExpr(
        "if(kafka_offset < 0, 0, raise_error('staged failure')) AS n"
    )
    queries = [
        start_append_stream(
            df, str(tmp_path / name), str(tmp_path / f"{name}_checkpoint")
        )
        for name, df in (("healthy", stream_df), ("failing", failing_df))
    ]
    with pytest.raises(StreamingQueryException, match="staged failure"):
        await_all(queries)
    assert not any(query.isActive for query in queries)


def test_rejection_reason_is_first_failed_check(spark):
    cases = [
        (None, "empty_value"),
        ("", "empty_value"),
        ("[]", "not_json_object"),
        ({"op": "C", "after": {"total_amount": "19.99"}}, "bad_operation"),
        (
            {"op": "u", "before": {"order_id": 1}, "after": {"order_id": "1"}},
            "missing_key",
        ),
        ({"op": "r", "after": {"order_id": 1, "total_amount": "19.99"}}, "bad_money"),
        ({"op": "d", "after": {"order_id": 1, "total_amount": "19.99"}}, None),
        ({"op": "c", "after": {"order_id": 1, "price": "of another table"}}, None),
    ]
    result_df = with_rejection_reason(
        make_messages_df(spark, ORDERS.topic, [v for v, _ in cases])
    )
    assert [row.reason for row in result_df.orderBy("kafka_offset").collect()] == [
        r for _, r in cases
    ]


def test_each_message_is_routed_exactly_once(spark, data, odd_shop, tmp_path):
    bronze.dead_letter_messages(spark, odd_shop, str(tmp_path))
    path = str(tmp_path / "routed_messages/messages")
    routed_df = read_route(spark, path, ACCEPTED).union(
        read_route(spark, path, DEAD_LETTER)
    )
    assert_same_rows(
        routed_df.drop("reason"), data.broker.read([spec.topic for spec in ALL_TABLES])
    )


def test_overlapping_and_repeated_backfills_ingest_each_message_once(
    spark, data, tmp_path
):
    def run_backfills(subdir, *ranges):
        for start, end in ranges:
            backfill(data.broker, ORDERS, str(tmp_path / subdir), start, end)
        return spark.read.parquet(str(tmp_path / subdir)).drop("processed_at")

    early = ("2024-11-26", "2024-11-28T13:00")
    late = ("2024-11-27T05:30", "2024-11-30")
    expected_df = run_backfills("at_once", (early[0], late[1]))
    assert not expected_df.isEmpty()
    assert_same_rows(run_backfills("in_parts", late, early, late), expected_df)


def test_backfill_rejects_streaming_sink_directory(spark, data, tmp_path):
    log = BronzeLog(spark, ORDERS, str(tmp_path / "orders"))
    await_all(
        [log.start_landing(data.broker, str(tmp_path / "checkpoint"), UNTIL_CAUGHT_UP)]
    )
    with pytest.raises(ValueError, match="belongs to a stream"):
        backfill(data.broker, ORDERS, log.path, "2024-11-26", "2024-11-30")


def test_compaction_removes_only_duplicates_and_is_idempotent(huge, odd_shop, tmp_path):
    log_df = open_dataset(huge, odd_shop).bronze(ORDERS)
    target = VersionedTable(huge, str(tmp_path))
    report = compact_log(log_df, target).collect()
    assert_same_rows(target.read().drop("landing_date"), log_df.distinct())
    assert sum(row.files_after for row in report) == len(target.read().inputFiles())
    assert all(row[1] == row[2] for row in compact_log(target.read(), target).collect())


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.where("kafka_offset <> 70"),
        lambda df: df.where("kafka_offset < 64"),
        lambda df: df.union(df.where("kafka_offset = 3")),
        lambda df: df.replace(3, 4, "kafka_offset"),
        lambda df: df.replace(99, 100, "kafka_offset"),
    ],
    ids=["lost", "block_lost", "repeated", "lost_and_repeated", "moved"],
)
def test_corrupt_compaction_output_is_not_published(spark, tmp_path, damage):
    class FaultyTable(VersionedTable):
        def draft(self, df, partition_by=()):
            return super().draft(damage(df), partition_by)

    log_df = make_bronze_df(
        spark, ORDERS, [event("c", 1, offset) for offset in range(100)]
    )
    target = FaultyTable(spark, str(tmp_path))
    with pytest.raises(CompactionError):
        compact_log(log_df, target)
    assert not target.exists()


def test_log_replays_to_same_state_after_retention(data):
    state_df = data.silver(ORDERS)
    log_df = data.bronze(ORDERS)
    retained_df = apply_retention(log_df, ORDERS, timedelta(hours=24))
    assert retained_df.count() < log_df.distinct().count()
    assert_same_rows(
        apply_changes(state_df, retained_df, ORDERS),
        apply_changes(state_df, log_df, ORDERS),
    )


def test_erasure_covers_both_row_images_and_skips_recreated_customers(spark):
    def make_customer(key):
        return {"customer_id": key, "email": "someone@x.test", "created_at": 7}

    def erase_pii(log_df):
        return erase_fields(
            log_df, CUSTOMERS, get_deleted_ids(log_df, CUSTOMERS), PERSONAL_FIELDS
        )

    events = [
        event("c", 1, 0, make_customer(1)),
        event("d", 2, 1, before=make_customer(1)),
        event("d", 1, 2, before=make_customer(2)),
        event("c", 2, 3, make_customer(2)),
        event("u", 3, 4, make_customer(2), before=make_customer(1)),
    ]
    erased_df = erase_pii(make_bronze_df(spark, CUSTOMERS, events))
    emails_df = erased_df.select(
        "kafka_offset", coalesce("before.email", "after.email")
    )
    assert [offset for offset, email in collect_sorted_rows(emails_df) if email] == [
        2,
        3,
    ]
    assert_same_rows(erase_pii(erased_df.drop("erased")), erased_df)


def test_change_feed_row_images_round_trip_through_json(data):
    log_df = data.bronze(CUSTOMERS)
    feed_df = union_changes({CUSTOMERS: log_df, ORDERS: data.bronze(ORDERS)})
    images = [
        from_json(f"{name}_json", CUSTOMERS.row_schema) for name in ("before", "after")
    ]
    parsed_df = feed_df.where("table_name = 'customers'").select(
        "kafka_offset", *images
    )
    assert_same_rows(parsed_df, log_df.select("kafka_offset", "before", "after"))
