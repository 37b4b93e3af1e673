"""Data quality gate that blocks publishing the order summary when silver fails validation."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, current_timestamp, isnull, zeroifnull

from weirlake.functions.money import decode_money
from weirlake.gold.order_summary import SUMMARY_INPUTS, refresh_order_summary
from weirlake.operators.changes import Tables, union_all
from weirlake.reporting import create_report_df
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import job_folder
from weirlake.storage.versioned import VersionedTable
from weirlake.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS

_REPORT_SCHEMA = (
    "limit_percent int, check_name string, checked_rows bigint, failed_rows bigint,"
    " passed boolean, published boolean, gold_rows bigint"
)

_TABLE_BY_CHECK = {
    "customer_fields": CUSTOMERS,
    "customer_email": CUSTOMERS,
    "order_customer": ORDERS,
    "order_status": ORDERS,
    "order_total": ORDERS,
    "payment_order": PAYMENTS,
    "payment_amount": PAYMENTS,
    "item_order": ORDER_ITEMS,
    "item_product": ORDER_ITEMS,
}


class CheckResult(NamedTuple):
    name: str
    checked_rows: int
    failed_rows: int

    def passes(self, limit_percent: int) -> bool:
        return 100 * self.failed_rows <= limit_percent * self.checked_rows


class QualityGate:
    """Validates a silver snapshot and, if it passes, publishes the summary from that snapshot."""

    def __init__(self, silver: Tables, gold: VersionedTable, reports: VersionedTable):
        self.silver = silver
        self.gold = gold
        self.reports = reports
        counts = dict(_counts(silver).collect())
        self._input_rows = sum(
            counts[spec.name] for spec in set(_TABLE_BY_CHECK.values())
        )
        self.checks = [
            CheckResult(name, counts[spec.name], counts[name])
            for name, spec in _TABLE_BY_CHECK.items()
        ]

    def failures(self, limit_percent: int) -> list[CheckResult]:
        return [check for check in self.checks if not check.passes(limit_percent)]

    def run(self, limit_percent: int) -> DataFrame:
        """Overwrite gold unless a check's failure rate exceeds ``limit_percent``.

        The quality report is stored and returned in either case.
        """
        published = not self.failures(limit_percent)
        if published:
            refresh_order_summary(self.silver, self.gold, self._input_rows)
        gold_rows = self.gold.latest().stored_rows if self.gold.exists() else None
        report_rows = [
            (limit_percent, *check, check.passes(limit_percent), published, gold_rows)
            for check in self.checks
        ]
        report = create_report_df(self.gold.spark, report_rows, _REPORT_SCHEMA)
        self.reports.append(
            report.withColumn("checked_at", current_timestamp()).coalesce(1)
        )
        return report


def gold_quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit_percents: str = "1,10",
) -> DataFrame:
    """Run the quality gate once per limit, publishing the order summary only if all checks pass."""
    dataset = open_dataset(spark, data_dir)
    job_dir = job_folder(spark, output_dir, "gated_gold")
    gate = QualityGate(
        {spec: dataset.silver(spec) for spec in SUMMARY_INPUTS},
        VersionedTable(spark, f"{job_dir}/order_summary"),
        VersionedTable(spark, f"{job_dir}/quality_reports"),
    )
    return union_all([gate.run(int(limit)) for limit in limit_percents.split(",")])


def _counts(silver: Tables) -> DataFrame:
    """Compute table row counts and check failure counts in a single query, keyed by name."""
    has_missing_field = isnull("first_name") | isnull("last_name") | isnull("email")
    row_checks = {
        CUSTOMERS: {"customer_fields": has_missing_field},
        ORDERS: {
            "order_status": isnull("status"),
            "order_total": isnull(decode_money("total_amount")),
        },
        PAYMENTS: {"payment_amount": isnull(decode_money("amount"))},
        ORDER_ITEMS: {"item_product": isnull("product_id")},
    }
    email_counts = silver[CUSTOMERS].where("email IS NOT NULL").groupBy("email").count()
    failing_groups = {
        "customer_email": email_counts.where("count > 1"),
        "order_customer": _count_orphans(
            silver[ORDERS], silver[CUSTOMERS], "customer_id"
        ),
        "payment_order": _count_orphans(silver[PAYMENTS], silver[ORDERS], "order_id"),
        "item_order": _count_orphans(silver[ORDER_ITEMS], silver[ORDERS], "order_id"),
    }
    total = zeroifnull(F.sum("count"))
    counts = [
        _aggregate_and_unpivot(df, {name: total}) for name, df in failing_groups.items()
    ]
    for spec, checks in row_checks.items():
        failures = {name: count_if(condition) for name, condition in checks.items()}
        counts.append(
            _aggregate_and_unpivot(silver[spec], {spec.name: count("*"), **failures})
        )
    return union_all(counts)


def _count_orphans(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Count child rows per missing parent key. Aggregating before the join avoids skew."""
    return (
        child_df.groupBy(join_key)
        .count()
        .join(parent_df.select(join_key), join_key, "anti")
    )


def _aggregate_and_unpivot(df: DataFrame, agg_exprs: dict[str, Column]) -> DataFrame:
    aggregated = df.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    return aggregated.unpivot([], list(agg_exprs), "name", "total")
