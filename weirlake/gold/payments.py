"""Gold-layer payment reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    max_by,
    struct,
    timestamp_micros,
    try_divide,
    when,
    zeroifnull,
)

from weirlake.functions.money import decode_money, money_or_zero, sum_money
from weirlake.functions.text import label
from weirlake.functions.times import (
    SECOND_US,
    floor_div,
    duration_to_micros,
    micros_to_month,
)
from weirlake.operators.joins import join_parent
from weirlake.operators.ordered import OrderedGroups, previous_non_null
from weirlake.sources.dataset import open_dataset
from weirlake.storage.versioned import publish
from weirlake.tables import ORDERS, PAYMENTS


def order_payment_balance(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each order's total with the amount received, net of refunds."""
    has_paid_at = isnotnull("paid_at")
    payment_totals = (
        payments.withColumn("amount", when(has_paid_at, decode_money("amount")))
        .groupBy("order_id")
        .agg(
            count("*").alias("payment_count"),
            F.sum("amount").alias("net_received"),
            bool_or(has_paid_at & isnull("amount")).alias("moved_unknown"),
            max_by("payment_method", "payment_id").alias("last_payment_method"),
        )
    )
    balance = (col("total_amount") - money_or_zero("net_received")).cast(
        "decimal(25,2)"
    )
    balance_state = (
        when(isnull("total_amount") | col("moved_unknown"), "unknown")
        .when(balance == 0, "settled")
        .when(balance > 0, "underpaid")
        .otherwise("overpaid")
    )
    return (
        orders.withColumn("total_amount", decode_money("total_amount"))
        .join(payment_totals, "order_id", "left")
        .select(
            "order_id",
            col("status").alias("order_status"),
            "total_amount",
            zeroifnull("payment_count").alias("payment_count"),
            money_or_zero("net_received").alias("net_received"),
            balance.alias("balance"),
            balance_state.alias("balance_state"),
            "last_payment_method",
        )
    )


def payment_methods(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate payment outcomes and paid amounts by order month and payment method.

    A failed payment counts as recovered if a later payment for the same order succeeded.
    """
    is_paid = col("status") == "paid"
    is_failed = col("status") == "failed"
    attempts = payments.withColumn("status", label("payment_status")).select(
        "payment_id",
        "order_id",
        "status",
        label("payment_method").alias("payment_method"),
        when(is_paid, decode_money("amount")).alias("paid_amount"),
    )
    paid_ids = attempts.where(is_paid).select(
        "order_id", col("payment_id").alias("last_paid_id")
    )
    order_months = orders.select(
        "order_id", micros_to_month("order_date").alias("order_month")
    )
    per_order = (
        order_months.unionByName(paid_ids, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.max("order_month").alias("order_month"),
            F.max("last_paid_id").alias("last_paid_id"),
        )
    )
    is_recovered = is_failed & (col("last_paid_id") > col("payment_id"))
    return (
        join_parent(attempts, per_order, "order_id", spread_by="payment_id")
        .groupBy("order_month", "payment_method")
        .agg(
            count("*").alias("payment_count"),
            count_if(is_paid).alias("paid_count"),
            count_if(is_failed).alias("failed_count"),
            try_divide(count_if(is_failed), count_if(is_paid | is_failed)).alias(
                "failure_rate"
            ),
            count_if(is_recovered).alias("recovered_count"),
            sum_money("paid_amount").alias("paid_amount"),
        )
    )


def double_charges(payments: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return paid charges within ``max_gap`` of the previous one for the same order and amount."""
    charges = (
        payments.where(label("payment_status") == "paid")
        .dropna(subset=["order_id", "paid_at"])
        .select(
            "payment_id", "order_id", decode_money("amount").alias("amount"), "paid_at"
        )
    )
    gap_us = col("paid_at") - col("earlier.paid_at")
    is_duplicate = when(col("amount") > 0, gap_us <= duration_to_micros(max_gap))
    return (
        OrderedGroups.of(charges, ["order_id", "amount"], ["paid_at", "payment_id"])
        .scan(earlier=previous_non_null(struct("payment_id", "paid_at")))
        .rows.where(is_duplicate)
        .select(
            "payment_id",
            "order_id",
            "amount",
            timestamp_micros("paid_at").alias("paid_at"),
            col("earlier.payment_id").alias("earlier_payment_id"),
            floor_div(gap_us, SECOND_US).alias("seconds_apart"),
        )
    )


def gold_order_payment_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile payments with order totals, producing exactly one row per order."""
    dataset = open_dataset(spark, data_dir)
    balances = order_payment_balance(dataset.silver(ORDERS), dataset.silver(PAYMENTS))
    return publish(balances, output_dir, "gold/order_payment_balance")


def gold_payment_methods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report monthly failures, recoveries and amounts collected per payment method."""
    dataset = open_dataset(spark, data_dir)
    method_metrics = payment_methods(dataset.silver(PAYMENTS), dataset.silver(ORDERS))
    return publish(method_metrics, output_dir, "gold/payment_methods")


def payment_double_charges(
    spark: SparkSession, data_dir: str, within_minutes: int = 10
) -> DataFrame:
    """Find refund candidates: duplicate charges made at most ``within_minutes`` apart."""
    payments = open_dataset(spark, data_dir).silver(PAYMENTS)
    return double_charges(payments, timedelta(minutes=within_minutes))
