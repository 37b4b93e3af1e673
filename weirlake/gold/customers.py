"""Customer reports. Orders are pre-aggregated per customer to avoid skew from hot keys."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    months_between,
    timestamp_micros,
    when,
    zeroifnull,
)

from weirlake.functions.money import decode_money, money_or_zero, sum_money
from weirlake.functions.text import is_cancelled
from weirlake.functions.times import micros_to_date, micros_to_month
from weirlake.operators.ranks import value_counts, with_count_below
from weirlake.operators.sizing import reusable
from weirlake.sources.dataset import open_dataset
from weirlake.storage.versioned import publish
from weirlake.tables import CUSTOMERS, ORDERS, PAYMENTS

_SCORE_LEVELS = 5


def customer_lifetime_value(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return lifetime order totals per customer. Net payments include cancelled orders."""
    paid_by_order = (
        payments.where("paid_at IS NOT NULL")
        .groupBy("order_id")
        .agg(F.sum(decode_money("amount")).alias("paid"))
    )
    not_cancelled = ~col("cancelled")
    customer_totals = (
        orders.withColumn("cancelled", is_cancelled())
        .select(
            "order_id",
            "customer_id",
            "cancelled",
            when(not_cancelled, decode_money("total_amount")).alias("amount"),
            when(not_cancelled, timestamp_micros("order_date")).alias("ordered_at"),
        )
        .join(paid_by_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            count_if(not_cancelled).alias("order_count"),
            count_if("cancelled").alias("cancelled_orders"),
            F.sum("amount").alias("ordered_amount"),
            F.sum("paid").alias("net_paid"),
            F.min("ordered_at").alias("first_order_at"),
            F.max("ordered_at").alias("last_order_at"),
        )
    )
    return customers.join(customer_totals, "customer_id", "left").select(
        "customer_id",
        *[zeroifnull(name).alias(name) for name in ("order_count", "cancelled_orders")],
        *[money_or_zero(name).alias(name) for name in ("ordered_amount", "net_paid")],
        "first_order_at",
        "last_order_at",
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by each customer's first order month."""
    active_months = (
        filter_attributed_orders(orders)
        .where(~is_cancelled())
        .select("customer_id", micros_to_month("order_date").alias("month"))
        .distinct()
    )
    # In both windows, each partition holds at most one row per month.
    cohorts = (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_customers"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "active_customers",
        (col("active_customers") / col("cohort_size")).alias("retention"),
    )


def filter_attributed_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null ``customer_id`` and ``order_date``."""
    return orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL")


def rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) metrics for each buyer.

    Recency is the number of days from the buyer's last order to the latest order overall.
    """
    orders = filter_attributed_orders(orders)
    last_order_date = micros_to_date(F.max("order_date"))
    as_of_date = orders.select(last_order_date).scalar()
    metrics = orders.groupBy("customer_id").agg(
        last_order_date.alias("last_date"),
        count("*").alias("frequency"),
        sum_money(decode_money("total_amount")).alias("monetary"),
    )
    recency = datediff(as_of_date, "last_date").alias("recency_days")
    return metrics.select("customer_id", recency, "frequency", "monetary")


def customer_rfm(orders: DataFrame) -> DataFrame:
    """Assign each buyer a quintile score for recency, frequency and monetary value.

    Scores are monotonic in the ranked value, so ranking the distinct values yields at most five
    exact thresholds per measure. Scoring customers against these thresholds needs no sort or join.
    """
    metrics = reusable(rfm_metrics(orders.where(~is_cancelled())))
    rank_exprs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    unpivoted = metrics.withColumns(rank_exprs).unpivot(
        [], list(rank_exprs), "measure", "merit"
    )
    ranked = with_count_below(
        value_counts(unpivoted, ["measure"], "merit"), ["measure"], "merit"
    )
    thresholds = (
        ranked.withColumn("buyers", metrics.select(count("*")).scalar())
        .groupBy(
            "measure", expr(f"1 + {_SCORE_LEVELS} * below DIV buyers").alias("score")
        )
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def build_score_expr(measure: str) -> Column:
        measure_thresholds = [row for row in thresholds if row.measure == measure]
        scores = [
            when(rank_exprs[measure] >= row.least, row.score)
            for row in measure_thresholds
        ]
        return array_max(array(lit(1), *scores))

    return metrics.withColumns(
        {measure: build_score_expr(measure) for measure in rank_exprs}
    )


def gold_customer_lifetime_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise each customer's orders and net payments to date."""
    tables = map(open_dataset(spark, data_dir).silver, (CUSTOMERS, ORDERS, PAYMENTS))
    return publish(
        customer_lifetime_value(*tables), output_dir, "gold/customer_lifetime_value"
    )


def gold_cohort_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure what share of each month's first-time buyers order again in later months."""
    orders = open_dataset(spark, data_dir).silver(ORDERS)
    return publish(cohort_retention(orders), output_dir, "gold/cohort_retention")


def gold_customer_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend against all other buyers."""
    orders = open_dataset(spark, data_dir).silver(ORDERS)
    return publish(customer_rfm(orders), output_dir, "gold/customer_rfm")
