"""Pipeline configuration and execution, stream supervision, and the CLI."""

import re
import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQueryManager

from tests.statements import REFERENCE_QUERIES
from tests.support import (
    assert_same_rows,
    make_messages_df,
    query,
    collect_sorted_rows,
    make_silver_df,
)
from weirlake import (
    bronze,
    cli,
    gold,
    history,
    live,
    monitoring,
    plans,
    quality,
    silver,
)
from weirlake.concurrency import run_in_parallel
from weirlake.config import LakeConfig
from weirlake.jobs import JOBS
from weirlake.operators.changes import apply_changes
from weirlake.plans.lakehouse import Lakehouse, ValidationError, require_consistent
from weirlake.silver.duckdb_sql import CUSTOMERS_FROM_LOG
from weirlake.silver.table import SilverTable
from weirlake.sources.broker import KafkaBroker
from weirlake.sources.dataset import open_dataset
from weirlake.streaming.runner import UNTIL_CAUGHT_UP, await_all, start_foreach_batch
from weirlake.streaming.supervisor import StreamSupervisor
from weirlake.tables import ALL_TABLES, CUSTOMERS, INVENTORY, ORDERS, TableSpec, Topics

# The host and the secret are dummy test values.
CONFIG_TOML = """
bronze_dir = "${LAKE}/bronze"
silver_dir = "${LAKE}/silver"
gold_dir = "${LAKE}/gold"
checkpoint_dir = "${LAKE}/checkpoints"
message_archive = "${LAKE}/archive"
topic_prefix = "other.prefix."

[kafka_options]
"kafka.ssl.key.password" = "${SECRET}"
"""


@pytest.fixture
def config_file(tmp_path, monkeypatch):
    monkeypatch.setenv("LAKE", str(tmp_path))
    monkeypatch.setenv("SECRET", "made-up-secret")
    (tmp_path / "lake.toml").write_text(CONFIG_TOML)
    return str(tmp_path / "lake.toml")


@pytest.fixture
def command(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns stdout."""

    def run(*args):
        timezone_key = "spark.sql.session.timeZone"
        cli.main([*args, "--conf", f"{timezone_key}={spark.conf.get(timezone_key)}"])
        return capsys.readouterr().out

    return run


def send_order(spark, config, offset, status):
    change = {"op": "u", "ts_ms": offset, "after": {"order_id": 1, "status": status}}
    messages = make_messages_df(spark, "other.prefix.orders", [change], offset)
    messages.write.parquet(config.message_archive, mode="append")


def test_config_reads_secrets_from_environment_and_omits_them_from_repr(config_file):
    config = LakeConfig.load(config_file)
    assert config.kafka_options == {"kafka.ssl.key.password": "made-up-secret"}
    assert "made-up-secret" not in repr(config)
    with pytest.raises(ValueError, match="exactly one"):
        replace(config, kafka_servers="broker.test:9092")


def test_example_config_reads_from_kafka(spark, monkeypatch):
    for name in ("KAFKA_SERVERS", "S3_ENDPOINT", "S3_ACCESS_KEY", "S3_SECRET_KEY"):
        monkeypatch.setenv(name, "made-up")
    config = LakeConfig.load(str(Path(__file__).parents[1] / "examples/lake.toml"))
    assert (
        config.broker(spark).connector_options([])["kafka.bootstrap.servers"]
        == "made-up"
    )


def test_unwritable_storage_fails_pipeline_before_streams_start(
    spark, config_file, tmp_path
):
    (tmp_path / "gold").write_text("a file where a folder should be")
    with pytest.raises(Py4JJavaError):
        Lakehouse(spark, LakeConfig.load(config_file)).catch_up()
    assert not (tmp_path / "checkpoints").exists()


def test_validation_fails_without_gold_order_summary(spark, config_file):
    with pytest.raises(ValidationError, match="gold_order_summary"):
        require_consistent(Lakehouse(spark, LakeConfig.load(config_file)).validate())


def test_running_streams_propagate_changes_to_silver(spark, config_file):
    config = LakeConfig.load(config_file)
    lake = Lakehouse(spark, config)
    trigger = "100 milliseconds"
    send_order(spark, config, 0, "pending")
    merge_query = lake.start_merging(ORDERS, trigger)
    ingest_query = lake.start_landing(ORDERS, trigger)
    try:
        for offset, status in enumerate(["paid", "shipped"], 1):
            send_order(spark, config, offset, status)
            ingest_query.processAllAvailable()
            merge_query.processAllAvailable()
            assert collect_sorted_rows(lake.silver[ORDERS].rows().select("status")) == [
                (status,)
            ]
    finally:
        ingest_query.stop()
        merge_query.stop()


def test_restarted_pipeline_evolves_schema_with_new_column(spark, config_file):
    config = LakeConfig.load(config_file)
    old_spec = TableSpec("orders", ORDERS.fields[:2])
    existing_table = SilverTable(spark, old_spec, f"{config.silver_dir}/orders")
    existing_table.seed(make_silver_df(spark, old_spec, [{"order_id": 2}]))
    send_order(spark, config, 0, "paid")

    lake = Lakehouse(spark, config)
    for start_stream in (lake.start_landing, lake.start_merging):
        await_all([start_stream(ORDERS, UNTIL_CAUGHT_UP)])
    orders = lake.silver[ORDERS].rows().select("order_id", "status")
    assert collect_sorted_rows(orders) == [(1, "paid"), (2, None)]


def test_lookup_reflects_each_merged_change(spark, config_file):
    config = LakeConfig.load(config_file)
    lake = Lakehouse(spark, config)
    for offset, city in enumerate(["Ashby", "Brill"]):
        change = {"op": "u", "ts_ms": offset, "after": {"customer_id": 9, "city": city}}
        messages = make_messages_df(spark, "other.prefix.customers", [change], offset)
        messages.write.parquet(config.message_archive, mode="append")
        for start_stream in (lake.start_landing, lake.start_merging):
            await_all([start_stream(CUSTOMERS, UNTIL_CAUGHT_UP)])
        assert collect_sorted_rows(silver.customer_lookup(spark, config_file)) == [
            (9, None, city, offset)
        ]


def test_raw_message_jobs_use_configured_topic_prefix(spark, config_file, odd_shop):
    renamed_topic = expr("replace(topic, 'shop.public.', 'other.prefix.')")
    messages = (
        open_dataset(spark, odd_shop).broker.read().withColumn("topic", renamed_topic)
    )
    messages.write.parquet(LakeConfig.load(config_file).message_archive)
    jobs = [
        bronze.backfill_orders_range,
        bronze.bronze_ingest_customers_flat,
        bronze.dead_letter_messages,
        bronze.topic_peek_customers,
        live.stream_drop_redeliveries,
        live.stream_low_stock_watchlist,
        monitoring.source_transactions,
        quality.schema_drift_report,
    ]
    counts = run_in_parallel(spark, lambda job: job(spark, config_file).count(), jobs)
    counts[live.stream_change_counts] = live.stream_change_counts(
        spark, config_file
    ).count()
    for job, count in counts.items():
        assert count and [(count,)] == query(
            odd_shop, f"SELECT count(*) FROM ({REFERENCE_QUERIES[job]})"
        )


def test_replay_ingests_only_offsets_missing_from_bronze(spark, config_file):
    config = LakeConfig.load(config_file)
    send_order(spark, config, 0, "pending")
    await_all([Lakehouse(spark, config).start_landing(ORDERS, UNTIL_CAUGHT_UP)])
    send_order(spark, config, 2, "paid")
    offsets = '{"other.prefix.orders": {"0": [0, 5]}}'
    replayed_df = silver.silver_replay_offsets(spark, config_file, offsets=offsets)
    assert collect_sorted_rows(replayed_df) == [
        ("orders", 1, 2, "upserted", '{"order_id":1,"status":"paid"}')
    ]
    bronze_df = open_dataset(spark, config_file).bronze(ORDERS)
    assert collect_sorted_rows(bronze_df.select("kafka_offset")) == [(0,), (2,)]


def test_quality_gate_blocks_gold_refresh_on_invalid_silver(spark, config_file):
    lake = Lakehouse(
        spark, replace(LakeConfig.load(config_file), max_failure_percent=50)
    )
    lake.silver[ORDERS].seed(make_silver_df(spark, ORDERS, [{"order_id": 1}]))
    with pytest.raises(ValidationError, match="order_status"):
        lake.refresh_gold()
    assert not lake.gold.exists() and lake.quality_reports.read().count() == 9


def test_kafka_options_select_only_connector_topics_and_requested_offsets(spark):
    broker = KafkaBroker(spark, "broker.test:9092", topics=Topics("a.b.", "beat"))
    pattern = broker.connector_options([])["subscribePattern"]
    candidate_topics = ["a.b.orders", "beat", "axb.orders", "other"]
    assert [
        topic for topic in candidate_topics if re.fullmatch(pattern, topic)
    ] == candidate_topics[:2]
    options = broker.range_options("t", {2: (5, 9)})
    assert (options["assign"], options["endingOffsets"]) == (
        '{"t": [2]}',
        '{"t": {"2": 10}}',
    )
    assert "subscribe" not in options


def test_pipeline_commands(spark, config_file, command):
    config = LakeConfig.load(config_file)
    send_order(spark, config, 0, "delivered")
    assert "delivered" in command("pipeline", "catch-up", "--config", config_file)
    assert "added" in command("pipeline", "gold-changes", "--config", config_file)
    assert "delivered" in command(
        "run", "order_status_daily_counts", "--data-dir", config_file
    )
    assert "files_freed" in command("pipeline", "optimize", "--config", config_file)
    for path in (config.bronze_path(ORDERS), config.silver_path(ORDERS)):
        assert "delivered" in command("table", "show", "--path", path)
    assert "compact" in command(
        "table", "history", "--path", config.silver_path(ORDERS)
    )
    changes = command(
        "table", "changes", "--path", config.silver_path(ORDERS), "--table", "orders"
    )
    assert "insert" in changes and "delivered" in changes


def test_jobs_run_against_pipeline_tables(spark, odd_shop, tmp_path):
    folders = ("bronze", "silver", "gold", "checkpoint")
    settings = {f"{name}_dir": tmp_path / name for name in folders}
    settings |= {"starting_silver": odd_shop, "earlier_bronze": odd_shop}
    settings["message_archive"] = f"{odd_shop}/cdc_messages.parquet"
    config_path = tmp_path / "lake.toml"
    config_path.write_text(
        "\n".join(f'{key} = "{value}"' for key, value in settings.items())
    )
    summary_df = plans.lakehouse_end_to_end(spark, str(config_path))
    assert_same_rows(gold.gold_order_summary(spark, str(config_path)), summary_df)

    lake = open_dataset(spark, str(config_path))
    initial_orders_df = history.orders_as_of_time(spark, str(config_path), "2000-01-01")
    assert_same_rows(
        initial_orders_df, history.orders_as_of_time(spark, odd_shop, "2000-01-01")
    )
    replayed_df = apply_changes(
        lake.before_log(INVENTORY), lake.bronze(INVENTORY), INVENTORY
    )
    assert_same_rows(replayed_df, lake.silver_tables()[INVENTORY])

    streamed_df = live.stream_daily_revenue(spark, str(config_path))
    assert_same_rows(
        streamed_df,
        gold.gold_daily_sales(spark, str(config_path)).select(streamed_df.columns),
    )


def test_job_parameters_are_exposed_as_cli_options(shop, command):
    ((customer_id,),) = query(
        shop, f"SELECT max(customer_id) FROM ({CUSTOMERS_FROM_LOG})"
    )
    output = command(
        "run", "customer_lookup", "--data-dir", shop, "--customer-id", str(customer_id)
    )
    assert f"|{customer_id} " in output


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(JOBS) <= set(help_tokens)


def test_progress_log_records_input_rows_for_every_batch(spark, odd_shop):
    log_entries = plans.stream_progress_log(spark, odd_shop).collect()
    expected = {}
    for spec in ALL_TABLES:
        ((message_count,),) = query(
            odd_shop, f"SELECT count_if(topic = '{spec.topic}') FROM cdc_messages"
        )
        ((initial_bronze_count,),) = query(
            odd_shop, f"SELECT count(*) FROM bronze_{spec.name}"
        )
        expected |= {
            f"bronze.{spec.name}": message_count,
            f"silver.{spec.name}": message_count + initial_bronze_count,
        }
    assert {entry.stream: entry.input_rows for entry in log_entries} == expected
    assert all(
        entry.event == "batch" and entry.duration_ms > 0 for entry in log_entries
    )


@pytest.fixture
def supervise(spark, odd_shop, tmp_path):
    """Provide a function that runs one supervised stream with the given batch handler."""

    def run(supervisor, batch_handler):
        events = open_dataset(spark, odd_shop).bronze_stream(ORDERS)
        checkpoint = str(tmp_path / "checkpoint")
        supervisor.run(
            {
                "one": lambda: start_foreach_batch(
                    events, batch_handler, checkpoint, UNTIL_CAUGHT_UP
                )
            }
        )

    return run


def get_supervisor_events(supervisor):
    log_entries = supervisor.metrics.read().orderBy("recorded_at").collect()
    return [(entry.event, entry.retries) for entry in log_entries]


def test_failed_stream_is_restarted(spark, tmp_path, supervise):
    supervisor = StreamSupervisor(spark, str(tmp_path / "metrics"))
    divisors = iter([0, 1])
    supervise(supervisor, lambda *_: 1 / next(divisors))
    assert get_supervisor_events(supervisor) == [("failure", 0), ("batch", 1)]


def test_failure_and_batch_are_logged_without_listener_events(
    spark, tmp_path, supervise, monkeypatch
):
    for method in ("addListener", "removeListener"):
        monkeypatch.setattr(StreamingQueryManager, method, lambda *_: None)
    supervisor = StreamSupervisor(spark, str(tmp_path / "metrics"))
    divisors = iter([0, 1])
    supervise(supervisor, lambda *_: 1 / next(divisors))
    assert get_supervisor_events(supervisor) == [("failure", 0), ("batch", 1)]


def test_supervisor_raises_after_max_retries(spark, tmp_path, supervise):
    supervisor = StreamSupervisor(spark, str(tmp_path / "metrics"), max_retries=1)
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        supervise(supervisor, lambda *_: 1 / 0)
    assert get_supervisor_events(supervisor) == [("failure", 0), ("failure", 1)]


def test_stall_raises_one_alert(spark, tmp_path, supervise):
    supervisor = StreamSupervisor(
        spark, str(tmp_path / "metrics"), stall_after=timedelta(seconds=3)
    )
    supervise(supervisor, lambda *_: time.sleep(7))
    assert get_supervisor_events(supervisor) == [("stall", 0), ("batch", 0)]
