"""Table validation, persisted rule failures, checksums and late-arriving parent records."""

from tests.support import (
    make_bronze_df,
    event,
    query,
    copy_dataset_with_overrides,
    collect_sorted_rows,
    make_silver_df,
)
from weirlake import quality
from weirlake.gold.duckdb_sql import ORDER_SUMMARY
from weirlake.gold.order_summary import SUMMARY_COLUMNS
from weirlake.quality.arrival import find_late_parents
from weirlake.quality.checksums import find_mismatched_ranges, compute_range_checksums
from weirlake.sources.stored import read_table
from weirlake.tables import ALL_TABLES, CUSTOMERS, INVENTORY, ORDERS, PAYMENTS, PRODUCTS


def test_validation_continues_after_missing_and_corrupt_tables(
    spark, odd_shop, tmp_path
):
    corrupt_dir = copy_dataset_with_overrides(
        odd_shop, tmp_path / "damaged", silver_products="SELECT 1"
    )
    # Deliberately corrupt the Parquet file.
    (tmp_path / "damaged/silver_products.parquet").write_text("no Parquet file")
    report = {
        row[0]: row[1:]
        for row in quality.validate_lake_tables(spark, corrupt_dir).collect()
    }

    for spec in (INVENTORY, PRODUCTS):
        *table_stats, error = report.pop(spec.name)
        assert table_stats == [False, None, None] and error
    readable_tables = {
        s.name: (s.columns, f"silver_{s.name}") for s in ALL_TABLES if s.name in report
    }
    readable_tables["gold_order_summary"] = (
        list(SUMMARY_COLUMNS),
        f"({ORDER_SUMMARY})",
    )
    assert len(report) == len(readable_tables) == 5
    for name, (columns, source) in readable_tables.items():
        ((count,),) = query(odd_shop, f"SELECT count(*) FROM {source}")
        assert report[name] == (True, columns, count, None)


def test_empty_tables_are_readable(spark, empty_shop):
    report = quality.validate_lake_tables(spark, empty_shop)
    assert report.where("readable AND row_count = 0").count() == 6


def test_failing_row_ids_are_persisted(spark, odd_shop, tmp_path):
    quality.dq_column_rules(spark, odd_shop, str(tmp_path))
    failures = read_table(spark, str(tmp_path / "quality/rule_failures"))
    length_failures = failures.where(
        "column_name = 'payment_method' AND rule = 'max_length'"
    )
    expected_sql = (
        "SELECT payment_id FROM silver_payments WHERE length(payment_method) > 50"
    )
    assert (
        collect_sorted_rows(length_failures.select("record_id"))
        == sorted(query(odd_shop, expected_sql))
        != []
    )


def test_checksums_identify_exactly_the_mismatched_ranges(spark):
    def compute_checksums(names_by_id):
        fields = ("customer_id", "first_name", "last_name")
        rows = [dict(zip(fields, (key, *name))) for key, name in names_by_id.items()]
        return compute_range_checksums(
            make_silver_df(spark, CUSTOMERS, rows), CUSTOMERS, ids_per_range=10
        )

    source = dict.fromkeys(range(-10, 50), ("ab", ""))
    replica = source | {-1: ("a", "b"), 15: ("ab", None), 77: ("ab", "")}
    del replica[30]
    mismatched_ranges = find_mismatched_ranges(
        compute_checksums(source), compute_checksums(replica)
    )
    assert collect_sorted_rows(mismatched_ranges) == [(-1,), (1,), (3,), (7,)]


def test_parent_is_late_only_if_new_and_ingested_after_its_child(spark):
    # Each event's ingestion time is the start time plus its offset in seconds.
    orders = [
        event("c", 1, offset, {"order_id": key})
        for key, offset in [(1, 50), (2, 60), (3, 0)]
    ]
    payments = [
        event("c", 1, key, {"payment_id": key, "order_id": key}) for key in (1, 2, 3, 4)
    ]
    events_by_table = {ORDERS: orders, PAYMENTS: payments}
    late_parents_df = find_late_parents(
        {ORDERS: make_silver_df(spark, ORDERS, [{"order_id": 1}])},
        {
            spec: make_bronze_df(spark, spec, events)
            for spec, events in events_by_table.items()
        },
    )
    assert collect_sorted_rows(
        late_parents_df.select("child_table", "child_id", "wait_seconds")
    ) == [("payments", 2, 58)]
