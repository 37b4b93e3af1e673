"""Table repairs, quality gates and exports on synthetic data, including reruns."""

import random
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_shop import write_shop
from tests.support import (
    START,
    make_bronze_df,
    encode_cents,
    event,
    make_message,
    collect_sorted_rows,
)
from weirlake import bronze, gold, live, monitoring, plans, silver
from weirlake.functions.times import epoch_micros
from weirlake.plans.export import find_latest_export
from weirlake.silver.table import SilverTable
from weirlake.sources.stored import read_table
from weirlake.tables import CUSTOMERS, ORDERS

pytestmark = pytest.mark.usefixtures("side_by_side")


def update(order_id, ts_ms, status=None, op="u"):
    return {"op": op, "ts_ms": ts_ms, "after": {"order_id": order_id, "status": status}}


def test_redrive_does_not_overwrite_newer_changes(spark, tmp_path):
    payloads = [
        b"{",
        b"{",
        b"{",
        b"{",
        None,
        update(2, 9, "newer"),
        update(3, 9, op="d"),
    ]
    attempts = [
        (0, b"worse"),
        (0, update(1, 5, "mended")),
        (1, update(2, 5)),
        (2, update(3, 5)),
    ]
    attempts += [
        (3, update(4, 5)),
        (3, update(4, 5, op="x")),
        (5, update(2, 99, "unasked")),
    ]
    repairs = [
        make_message(ORDERS.topic, offset, payload) for offset, payload in attempts
    ]
    data_dir = write_shop(
        tmp_path,
        bronze={ORDERS: [event("u", 5, 0, {"order_id": 1, "status": "tied"})]},
        messages=[
            make_message(ORDERS.topic, offset, payload)
            for offset, payload in enumerate(payloads)
        ],
        repairs=[
            repair | {"repair_id": repair_id, "repaired_value": repair["kafka_value"]}
            for repair_id, repair in enumerate(repairs)
        ],
    )
    for _ in range(2):
        assert [
            row[2:]
            for row in collect_sorted_rows(
                silver.dead_letter_redrive(spark, data_dir, data_dir)
            )
        ] == [
            (0, 1, "applied", None, 1, '{"order_id":1,"status":"mended"}'),
            (1, 2, "superseded", None, 2, '{"order_id":2,"status":"newer"}'),
            (2, 3, "superseded", None, 3, None),
            (3, 5, "rejected", "bad_operation", None, None),
            (4, None, "unrepaired", "empty_value", None, None),
        ]
    dead_letters_df = read_table(spark, f"{data_dir}/redrive/remaining_dead_letters")
    assert collect_sorted_rows(dead_letters_df.select("kafka_offset")) == [(3,), (4,)]


def test_replay_ingests_each_message_exactly_once(spark, tmp_path):
    payloads = {
        0: update(9, 9),
        2: update(1, 5, "a"),
        3: update(1, 5, "a"),
        5: update(2, 4),
    }
    payloads |= {6: update(3, 1, op="d"), 8: update(1, 9, "outside")}
    data_dir = write_shop(
        tmp_path,
        bronze={
            ORDERS: [
                event("u", 5, 3, {"order_id": 1}),
                event("u", 5, 0, {"order_id": 2}),
            ]
        },
        messages=[
            make_message(ORDERS.topic, offset, payload)
            for offset, payload in payloads.items()
        ],
    )
    silver.silver_replay_offsets(
        spark, data_dir, data_dir, '{"shop.public.orders": {"0": [3, 5]}}'
    )
    assert collect_sorted_rows(
        silver.silver_replay_offsets(spark, data_dir, data_dir)
    ) == [
        ("orders", 1, 2, "upserted", '{"order_id":1,"status":"a"}'),
        ("orders", 2, 1, "stale", '{"order_id":2}'),
        ("orders", 3, 1, "deleted", None),
    ]
    ingested_offsets = spark.read.parquet(f"{data_dir}/replay/bronze/orders").select(
        "kafka_offset"
    )
    assert collect_sorted_rows(ingested_offsets) == [(2,), (3,), (5,), (6,)]


def test_resync_respects_delete_limit_and_stale_events_do_not_restore_rows(
    spark, tmp_path
):
    snapshot = [event("r", 1, 10 + key, {"order_id": key}) for key in range(8)]
    snapshot.append(event(None, 1, 30) | {"kafka_key": '{"order_id":8}'})
    pre_restart_event = event("u", 1, 9, {"order_id": 9})
    data_dir = write_shop(
        tmp_path,
        silver={ORDERS: [(8,)], CUSTOMERS: [(1,)]},
        bronze={ORDERS: [pre_restart_event, *snapshot]},
    )
    held_row = ("customers", 1, '{"customer_id":1}', "held", 1)
    for expected in [held_row, ("orders", 9, '{"order_id":9}', "removed", 9)], [
        held_row
    ]:
        resync_report = silver.silver_snapshot_resync(
            spark, data_dir, data_dir, "2024-10-01 00:00:10"
        )
        assert collect_sorted_rows(resync_report) == expected

    table = SilverTable(spark, ORDERS, f"{data_dir}/resync/silver/orders")
    restart_ms = epoch_micros(START) // 1000 + 10_000
    for ts_ms, expected_count in ((restart_ms - 1, 0), (restart_ms, 1)):
        table.merge(
            make_bronze_df(spark, ORDERS, [event("c", ts_ms, 40, {"order_id": 9})])
        )
        assert table.lookup(9).count() == expected_count


def test_failed_quality_gate_leaves_gold_unchanged(spark, tmp_path):
    orders = [
        (key, 1, None, "paid" if key else None, encode_cents(1)) for key in range(10)
    ]
    data_dir = write_shop(
        tmp_path, silver={ORDERS: orders, CUSTOMERS: [(1, "", "", "")]}
    )
    report = gold.gold_quality_gate(spark, data_dir, data_dir, "9,10,0")
    assert collect_sorted_rows(report.where("failed_rows > 0")) == [
        (0, "order_status", 10, 1, False, False, 10),
        (9, "order_status", 10, 1, False, False, None),
        (10, "order_status", 10, 1, True, True, 10),
    ]
    assert read_table(spark, f"{data_dir}/gated_gold/quality_reports").count() == 27


def test_export_writes_plain_parquet_and_supersedes_previous_export(spark, tmp_path):
    orders = [
        (1, None, 7, "né", encode_cents(1999)),
        (2, None, None, None, "19.99"),
        (3,),
    ]
    change_log = [event("d", 1, 0, before={"order_id": 3})]
    data_dir = write_shop(
        tmp_path, silver={ORDERS: orders}, bronze={ORDERS: change_log}
    )
    export_dirs = set()
    for _ in range(2):
        manifest = plans.lake_parquet_export(spark, data_dir, data_dir).where(
            "table_name = 'orders'"
        )
        column_stats = collect_sorted_rows(
            manifest.select("column_position", "null_count", "control_total")
        )
        assert column_stats == [
            (1, 0, 3),
            (2, 2, 0),
            (3, 1, 7),
            (4, 1, 3),
            (5, 1, 1999),
            (6, 2, 0),
        ]
        export_dirs.add(find_latest_export(spark, f"{data_dir}/parquet_export/exports"))
    exported_tables = [
        pq.read_table(f"{export_dir}/orders") for export_dir in export_dirs
    ]
    assert [sorted(table["order_id"].to_pylist()) for table in exported_tables] == [
        [1, 2]
    ] * 2
    assert str(exported_tables[0]["order_date"].type) == "timestamp[us, tz=UTC]"


def test_erasure_lists_versions_pending_purge(spark, odd_shop, tmp_path):
    first_run_files = bronze.customer_erasure(
        spark, odd_shop, str(tmp_path)
    ).inputFiles()
    bronze.customer_erasure(spark, odd_shop, str(tmp_path))
    ((purge_dir,),) = collect_sorted_rows(
        read_table(spark, f"{tmp_path}/customer_erasure/folders_to_purge")
    )
    assert {Path(file).parent.name for file in first_run_files} == {
        Path(purge_dir).name
    }


def test_change_counts_handle_extreme_negative_event_time(spark, tmp_path):
    data_dir = write_shop(
        tmp_path, messages=[make_message(ORDERS.topic, 0, update(1, -9223000000000000))]
    )
    counts = live.stream_change_counts(spark, data_dir)
    assert collect_sorted_rows(counts.select("messages", "late_messages")) == [(1, 1)]


def make_transaction_message(tx_id, partition, offset, seconds=0):
    payload = {"op": "u", "source": {"txId": tx_id}, "ts_ms": offset}
    return make_message(ORDERS.topic, offset, payload, seconds, partition)


def collect_consistent_cut(spark, base_dir, messages):
    data_dir = write_shop(base_dir, messages=messages)
    cut = monitoring.transaction_consistent_cut(
        spark, data_dir, horizon=START.isoformat()
    )
    return [row[2:] for row in collect_sorted_rows(cut)]


@pytest.mark.parametrize("seed", range(3))
def test_consistent_cut_is_maximal(spark, tmp_path, seed):
    rng = random.Random(seed)
    partition_logs = [
        [rng.choice([None, n, n + 1]) for n in range(8)] for _ in range(3)
    ]
    horizons = [rng.randint(4, 8) for _ in partition_logs]
    messages = [
        make_transaction_message(
            tx_id, partition, offset, offset == horizons[partition]
        )
        for partition, log in enumerate(partition_logs)
        for offset, tx_id in enumerate(log)
    ]

    def is_consistent(end_offsets):
        included_tx_ids = {
            tx_id
            for log, end in zip(partition_logs, end_offsets)
            for tx_id in log[:end]
        }
        return included_tx_ids & {
            tx_id
            for log, end in zip(partition_logs, end_offsets)
            for tx_id in log[end:]
        } <= {None}

    expected = max(
        filter(is_consistent, product(*(range(end + 1) for end in horizons))), key=sum
    )
    assert (
        tuple(
            included_count
            for _, included_count, _ in collect_consistent_cut(
                spark, tmp_path, messages
            )
        )
        == expected
    )


def test_consistent_cut_handles_long_transaction_chain_and_ignores_redeliveries(
    spark, tmp_path
):
    complete_tx_message = make_transaction_message(-1, 0, 0)
    interleaved_messages = [
        make_transaction_message(n, 0, offset)
        for n in range(1, 2001)
        for offset in (2 * n, 2 * n + 3)
    ]
    late_messages = [
        make_transaction_message(2000, 1, 0, seconds=1),
        complete_tx_message | {"kafka_offset": 9000},
    ]
    assert collect_consistent_cut(
        spark, tmp_path, [complete_tx_message, *interleaved_messages, *late_messages]
    ) == [(0, 1, 4001), (None, 0, 0)]
