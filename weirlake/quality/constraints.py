"""Validate silver tables against source database constraints, which silver does not enforce."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    length,
    when,
)

from weirlake.functions.money import decode_money, is_undecodable
from weirlake.operators.changes import Tables, union_tables, union_all
from weirlake.operators.joins import join_parent
from weirlake.reporting import create_report_df
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import job_folder, materialize
from weirlake.storage.versioned import publish
from weirlake.tables import ORDER_ITEMS, ORDERS, FieldKind, TableSpec


@dataclass(frozen=True)
class ColumnRule:
    column: str
    name: str
    fails: Column


def build_column_rules(spec: TableSpec) -> list[ColumnRule]:
    """Derive column validation rules from a table spec."""
    rules = []
    for field in spec.fields:
        if field.required:
            rules.append(ColumnRule(field.name, "not_null", isnull(field.name)))
        if field.max_length is not None:
            too_long = length(field.name) > field.max_length
            rules.append(ColumnRule(field.name, "max_length", too_long))
        if field.kind is FieldKind.MONEY:
            rules.append(ColumnRule(field.name, "money", is_undecodable(field.name)))
    return rules


def rule_failures(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per record and violated rule, using a single table scan."""
    violations = [
        when(
            rule.fails, expr(f"('{rule.column}' AS column_name, '{rule.name}' AS rule)")
        )
        for rule in build_column_rules(spec)
    ]
    results = rows.select(col(spec.key).alias("record_id"), inline(array(*violations)))
    return results.where("rule IS NOT NULL")


def build_rule_report(silver: Tables, failures: DataFrame) -> DataFrame:
    """Return checked and failed row counts for every rule, including rules with no failures."""
    rule_key = ["table_name", "column_name", "rule"]
    rules = create_report_df(
        failures.sparkSession,
        [
            (spec.name, rule.column, rule.name)
            for spec in silver
            for rule in build_column_rules(spec)
        ],
        "table_name string, column_name string, rule string",
    )
    row_counts = (
        union_tables(silver, lambda df, _: df.select()).groupBy("table_name").count()
    )
    failure_stats = failures.groupBy(*rule_key).agg(
        count("*").alias("failed_rows"), F.min("record_id").alias("first_failed_id")
    )
    return (
        rules.join(row_counts, "table_name", "left")
        .join(failure_stats, rule_key, "left")
        .fillna(0, ["count", "failed_rows"])
        .selectExpr(
            *rule_key, "count AS checked_rows", "failed_rows", "first_failed_id"
        )
    )


def find_orphans(silver: Tables) -> DataFrame:
    """Return one row per record and foreign key whose parent record is missing."""
    specs_by_name = {spec.name: spec for spec in silver}

    def find_unmatched_keys(
        spec: TableSpec, column: str, parent: TableSpec
    ) -> DataFrame:
        foreign_keys = silver[spec].selectExpr(
            f"'{spec.name}' AS child_table",
            f"{spec.key} AS child_id",
            f"'{column}' AS column_name",
            f"{column} AS missing_id",
        )
        parent_keys = silver[parent].selectExpr(f"{parent.key} AS missing_id")
        foreign_keys = foreign_keys.where("missing_id IS NOT NULL")
        return join_parent(
            foreign_keys, parent_keys, "missing_id", "anti", spread_by="child_id"
        )

    orphans = materialize(
        union_all(
            find_unmatched_keys(spec, field.name, specs_by_name[field.parent])
            for spec in silver
            for field in spec.references
            if field.parent in specs_by_name
        )
    )
    join_keys = ["child_table", "column_name", "missing_id"]
    orphan_counts = orphans.groupBy(*join_keys).agg(
        count("*").alias("orphans_of_parent")
    )
    return join_parent(
        orphans, orphan_counts, join_keys, "inner", spread_by="child_id"
    ).select(
        "child_table", "child_id", "column_name", "missing_id", "orphans_of_parent"
    )


def check_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders that don't reconcile with their line items, with the first failed check."""
    is_mispriced = col("subtotal") != col("quantity") * col("unit_price")
    line_stats = (
        items.withColumns(
            {name: decode_money(name) for name in ("unit_price", "subtotal")}
        )
        .groupBy("order_id")
        .agg(
            F.sum("subtotal").alias("lines_total"),
            count("*").alias("line_count"),
            count(is_mispriced).alias("known_lines"),
            count_if(is_mispriced).alias("bad_lines"),
        )
    )
    finding = (
        when(col("line_count") == 0, "no_lines")
        .when(
            expr("total_amount IS NULL OR known_lines < line_count"), "unknown_amount"
        )
        .when(col("bad_lines") > 0, "line_mismatch")
        .when(col("total_amount") != col("lines_total"), "total_mismatch")
    )
    return (
        orders.withColumn("total_amount", decode_money("total_amount"))
        .join(line_stats, "order_id", "left")
        .fillna(0, ["line_count", "bad_lines"])
        .withColumn("finding", finding)
        .where("finding IS NOT NULL")
        .select(
            "order_id",
            "finding",
            "total_amount",
            "lines_total",
            "line_count",
            "bad_lines",
        )
    )


def dq_column_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check silver against not-null, length and money rules; publish the failures and a report."""
    silver = open_dataset(spark, data_dir).silver_tables()
    folder = job_folder(spark, output_dir, "quality")
    failures = publish(union_tables(silver, rule_failures), folder, "rule_failures")
    return publish(build_rule_report(silver, failures), folder, "rule_report")


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the silver rows whose parent record is missing."""
    return find_orphans(open_dataset(spark, data_dir).silver_tables())


def dq_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with mispriced line items or a total that doesn't match their line items."""
    dataset = open_dataset(spark, data_dir)
    return check_order_totals(dataset.silver(ORDERS), dataset.silver(ORDER_ITEMS))
