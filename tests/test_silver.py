"""Silver merge tests using hand-written and random change logs. All customer data is synthetic."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    make_bronze_df,
    event,
    get_query_plan,
    collect_sorted_rows,
    make_silver_df,
)
from weirlake import silver
from weirlake.concurrency import run_in_parallel
from weirlake.operators.changes import apply_changes, key_by_operation, latest_per_key
from weirlake.silver.evolution import LOYALTY_CUSTOMERS
from weirlake.silver.maintenance import optimize_and_vacuum, replay_log
from weirlake.silver.table import SilverTable, union_ranked_feeds
from weirlake.sources.dataset import open_dataset
from weirlake.sources.parquet import stream_parquet
from weirlake.sources.stored import read_table
from weirlake.storage.versioned import SchemaChangeError
from weirlake.streaming.runner import (
    UNTIL_CAUGHT_UP,
    BatchId,
    await_all,
    start_foreach_batch,
)
from weirlake.tables import CUSTOMERS, ORDER_ITEMS, Field, FieldKind, TableSpec


def make_customer(customer_id, city=None):
    return {"customer_id": customer_id, "city": city}


CREATE_EVENT = event("c", 1, 1, make_customer(4, "Ashby"))
UPDATE_EVENT = event("u", 2, 2, make_customer(4, "Brill"))
DELETE_EVENT = event("d", 3, 3, before=make_customer(4))


@pytest.fixture
def table(spark, tmp_path):
    return SilverTable(spark, CUSTOMERS, str(tmp_path / "customers"))


def merge(table, *batches):
    for events in batches:
        table.merge(make_bronze_df(table.spark, table.spec, events))


def collect_customer_cities(df):
    rows = df.select("customer_id", "city").collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_insert_update_delete_in_separate_batches(table):
    for change, expected in (
        (CREATE_EVENT, {4: "Ashby"}),
        (UPDATE_EVENT, {4: "Brill"}),
        (DELETE_EVENT, {}),
    ):
        merge(table, [change])
        assert collect_customer_cities(table.rows()) == expected


def test_late_update_does_not_restore_deleted_row_after_compaction(table):
    merge(table, [CREATE_EVENT], [DELETE_EVENT])
    table.compact()
    merge(table, [UPDATE_EVENT])
    assert collect_customer_cities(table.rows()) == {}
    merge(table, [event("c", 4, 4, make_customer(4, "Crewe"))])
    assert collect_customer_cities(table.rows()) == {4: "Crewe"}


def test_merge_orders_by_timestamp_nulls_first_then_offset_then_partition(table):
    newer_events = [
        event("u", 0, 1, make_customer(1, "won")),
        event("u", 5, 4, make_customer(2, "won")),
        event("r", 5, 5, make_customer(3, "won"), partition=1),
    ]
    older_events = [
        event("u", None, 2, make_customer(1, "lost")),
        event("u", 5, 3, make_customer(2, "lost"), partition=1),
        event("u", 5, 5, make_customer(3, "lost")),
    ]
    merge(table, newer_events, older_events)
    assert collect_customer_cities(table.rows()) == {1: "won", 2: "won", 3: "won"}


def test_later_feed_takes_precedence_on_tie(spark, table):
    feeds = [
        make_bronze_df(spark, CUSTOMERS, [event("u", 1, 1, make_customer(1, city))])
        for city in "zab"
    ]
    table.merge(union_ranked_feeds(*feeds))
    assert collect_customer_cities(table.rows()) == {1: "b"}


def test_events_override_seed_rows_and_reseeding_is_noop(spark, table):
    table.seed(
        make_silver_df(
            spark, CUSTOMERS, [make_customer(key, "start") for key in (1, 2, 3, 5)]
        )
    )
    merge(
        table,
        [
            event("u", None, 0, make_customer(1)),
            event("d", None, 1, before=make_customer(2)),
        ],
    )
    table.seed(make_silver_df(spark, CUSTOMERS, [make_customer(9)]))
    assert collect_customer_cities(table.rows()) == {1: None, 3: "start", 5: "start"}


def test_key_rules_differ_for_delete_with_conflicting_image_ids(spark, table, tmp_path):
    op_keyed_table = SilverTable(
        spark, CUSTOMERS, str(tmp_path / "other"), key_by_operation
    )
    events = [event("c", 1, key, make_customer(key)) for key in (1, 2)]
    events.append(event("d", 2, 3, after=make_customer(1), before=make_customer(2)))
    merge(table, events)
    merge(op_keyed_table, events)
    assert (
        collect_customer_cities(table.rows()),
        collect_customer_cities(op_keyed_table.rows()),
    ) == ({2: None}, {1: None})


@pytest.mark.parametrize("seed", range(3))
def test_merge_is_idempotent_and_independent_of_batching_and_order(spark, table, seed):
    rng = random.Random(seed)
    choice, events, expected = rng.choice, [], {}
    for offset in range(300):
        operation = choice("cuurd")
        row = make_customer(choice([1] * 15 + list(range(30))), str(offset))
        image = {"before" if operation == "d" else "after": row}
        events.append(event(operation, choice([None, *range(1, 20)]), offset, **image))
    for change in sorted(
        events, key=lambda e: (e["event_timestamp"] or 0, e["kafka_offset"])
    ):
        if change["operation"] == "d":
            expected.pop(change["before"]["customer_id"], None)
        else:
            expected[change["after"]["customer_id"]] = change["after"]["city"]

    rng.shuffle(events)
    batches = [events[:200], events[200:205], events[205:260], events[260:]]
    merge(table, *batches[:2])
    table.compact()
    merge(table, *batches[2:], choice(batches))
    assert collect_customer_cities(table.rows()) == expected
    assert (
        collect_customer_cities(
            apply_changes(None, make_bronze_df(spark, CUSTOMERS, events), CUSTOMERS)
        )
        == expected
    )


def test_invalid_events_are_quarantined_once_and_not_applied(table):
    invalid_events = [
        event("U", 9, 10, make_customer(4)),
        event(None, 9, 11),
        event("u", 9, 12, before=make_customer(4)),
    ]
    merge(table, [CREATE_EVENT, *invalid_events], invalid_events, [])
    assert collect_customer_cities(table.rows()) == {4: "Ashby"}
    assert collect_sorted_rows(
        table.quarantined().select("kafka_offset", "reason")
    ) == [
        (10, "bad_operation"),
        (11, "bad_operation"),
        (12, "missing_key"),
    ]


def test_merge_records_metrics_and_skips_replayed_batch(spark, table):
    batch_df = make_bronze_df(
        spark,
        CUSTOMERS,
        [CREATE_EVENT, DELETE_EVENT, event("c", 1, 9, make_customer(5))],
    )
    table.merge(batch_df, BatchId("query", 0))
    table.merge(batch_df, BatchId("query", 0))
    (version,) = table.history()
    assert (version.metrics["upserts"], version.metrics["deletes"]) == (1, 1)


def test_recovers_from_crash_and_checkpoint_loss(spark, table, tmp_path):
    log_path = str(tmp_path / "bronze")
    checkpoint = str(tmp_path / "checkpoint")
    for batch in (
        [CREATE_EVENT, event("c", 1, 0, make_customer(5, "Deal"))],
        [DELETE_EVENT],
        [UPDATE_EVENT],
    ):
        make_bronze_df(spark, CUSTOMERS, batch).coalesce(1).write.parquet(
            log_path, mode="append"
        )
    stream_df = stream_parquet(spark, log_path, maxFilesPerTrigger=1)

    def merge_then_crash(batch_df, batch_id):
        table.merge(batch_df, batch_id)
        raise RuntimeError("staged crash")

    with pytest.raises(StreamingQueryException, match="staged crash"):
        await_all(
            [
                start_foreach_batch(
                    stream_df, merge_then_crash, checkpoint, UNTIL_CAUGHT_UP
                )
            ]
        )
    assert collect_customer_cities(table.rows()) == {4: "Ashby", 5: "Deal"}

    await_all([table.start_merging(stream_df, checkpoint, UNTIL_CAUGHT_UP)])
    assert (table.latest().number, collect_customer_cities(table.rows())) == (
        3,
        {5: "Deal"},
    )

    with pytest.raises(ValueError, match="resume"):
        replay_log(table, log_path, checkpoint)
    replay_log(table, log_path, str(tmp_path / "new_checkpoint"), maxFilesPerTrigger=1)
    assert (table.latest().number, collect_customer_cities(table.rows())) == (
        6,
        {5: "Deal"},
    )


def test_rebuild_drops_corrupt_rows_and_allows_further_merges(spark, table):
    merge(table, [event("c", 99, 99, make_customer(7, "damage"))])
    table.rebuild(make_bronze_df(spark, CUSTOMERS, [CREATE_EVENT, DELETE_EVENT]))
    merge(table, [UPDATE_EVENT, event("c", 5, 5, make_customer(7, "Ely"))])
    assert collect_customer_cities(table.rows()) == {7: "Ely"}


def test_changes_between_versions_exclude_unchanged_rows(table):
    merge(table, [event("c", 1, key, make_customer(key, "old")) for key in (1, 2, 3)])
    start_version = table.latest()
    snapshot = {1: "old", 2: "new", 5: "new"}
    snapshot_events = [
        event("r", 2, key, make_customer(key, city)) for key, city in snapshot.items()
    ]
    merge(table, [*snapshot_events, event("d", 2, 9, before=make_customer(3))])
    changes_df = table.changes_between(start_version, table.latest())
    assert collect_sorted_rows(
        changes_df.selectExpr("customer_id", "old.city AS was", "new.city")
    ) == [
        (2, "old", "new"),
        (3, "old", None),
        (5, None, "new"),
    ]


def test_added_column_is_null_for_existing_rows(table):
    merge(table, [CREATE_EVENT])
    evolved_table = table.evolve(LOYALTY_CUSTOMERS)
    merge(
        evolved_table, [event("c", 1, 2, {**make_customer(5), "loyalty_tier": "gold"})]
    )
    assert collect_sorted_rows(
        evolved_table.rows().select("customer_id", "loyalty_tier")
    ) == [(4, None), (5, "gold")]


@pytest.mark.parametrize("last_field", [(), (Field("updated_at", FieldKind.TEXT),)])
def test_schema_evolution_rejects_column_drop_or_type_change(table, last_field):
    with pytest.raises(SchemaChangeError, match="updated_at"):
        table.evolve(TableSpec("customers", CUSTOMERS.fields[:-1] + last_field))


def test_compaction_runs_concurrently_with_merges_and_reads(spark, table):
    merge(table, [CREATE_EVENT], [UPDATE_EVENT])
    snapshot_df = table.rows()
    maintenance_table = SilverTable(spark, CUSTOMERS, table.folder.path)
    tasks = [
        lambda: merge(
            table, *[[event("c", 1, key, make_customer(key))] for key in (10, 11, 12)]
        ),
        lambda: [
            optimize_and_vacuum(maintenance_table, timedelta(hours=1)) for _ in range(2)
        ],
    ]
    run_in_parallel(spark, lambda task: task(), tasks)
    assert collect_customer_cities(snapshot_df) == {4: "Brill"}
    assert collect_customer_cities(table.rows()) == {
        4: "Brill",
        10: None,
        11: None,
        12: None,
    }


def test_optimize_job_removes_old_files_and_preserves_rows(spark, odd_shop, tmp_path):
    (report,) = silver.silver_optimize_and_vacuum(
        spark, odd_shop, str(tmp_path), 0
    ).collect()
    assert report.stored_rows_after < report.stored_rows_before
    assert (report.files_freed, report.bytes_freed) == (
        report.files_before,
        report.bytes_before,
    )

    dataset = open_dataset(spark, odd_shop)
    actual_df = read_table(spark, str(tmp_path / "silver/order_items")).select(
        ORDER_ITEMS.columns
    )
    expected_df = apply_changes(
        dataset.silver(ORDER_ITEMS), dataset.bronze(ORDER_ITEMS), ORDER_ITEMS
    )
    assert_same_rows(actual_df, expected_df)


def test_optimize_honours_retention_and_skips_compacted_table(
    spark, odd_shop, tmp_path
):
    (default_run,) = silver.silver_optimize_and_vacuum(spark, odd_shop).collect()
    assert (default_run.files_freed, default_run.files_retained) == (
        0,
        default_run.files_before,
    )

    (first_run,) = silver.silver_optimize_and_vacuum(
        spark, odd_shop, str(tmp_path)
    ).collect()
    files = set(tmp_path.rglob("*.parquet"))
    (second_run,) = silver.silver_optimize_and_vacuum(
        spark, odd_shop, str(tmp_path), 0
    ).collect()
    assert (
        set(tmp_path.rglob("*.parquet")) == files
        and second_run.version == first_run.version
    )
    assert (first_run.bytes_reclaimable, second_run.bytes_reclaimable) == (
        0,
        first_run.bytes_before,
    )


def test_lookup_pushes_down_filter_and_is_read_only(spark, odd_shop, tmp_path):
    customers = silver.silver_merge_customers(spark, odd_shop, str(tmp_path)).collect()
    files = set(tmp_path.rglob("*"))
    lookup_df = silver.customer_lookup(
        spark, odd_shop, str(tmp_path), customers[0].customer_id
    )
    assert f"EqualTo(customer_id,{customers[0].customer_id})" in get_query_plan(
        lookup_df
    )
    assert collect_customer_cities(lookup_df) == {
        customers[0].customer_id: customers[0].city
    }
    assert set(tmp_path.rglob("*")) == files


def test_undecodable_prices_are_quarantined_with_raw_value(spark, shop, tmp_path):
    typed_df = silver.silver_typed_products(spark, shop, str(tmp_path))
    flagged_df = typed_df.where("price_undecodable").select("product_id")
    raw_df = spark.read.parquet(f"{shop}/silver_products.parquet").join(
        flagged_df, "product_id"
    )
    quarantined_df = read_table(spark, str(tmp_path / "undecodable_prices"))
    assert not flagged_df.isEmpty()
    assert_same_rows(
        quarantined_df.drop("column_name"), raw_df.select("product_id", "price")
    )


def test_hot_key_is_reduced_before_the_shuffle(spark, odd_shop):
    bronze_df = open_dataset(spark, odd_shop).bronze(CUSTOMERS)
    assert "row_number(), 1, Partial" in get_query_plan(
        latest_per_key(bronze_df, ["kafka_key"])
    )
