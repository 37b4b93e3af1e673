"""Demand forecasts per category."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from weirlake.functions.text import label
from weirlake.functions.times import micros_to_date
from weirlake.ml.evaluation import publish_evaluation
from weirlake.operators.joins import join_parent
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import job_folder, materialize
from weirlake.storage.versioned import publish
from weirlake.tables import ORDER_ITEMS, ORDERS, PRODUCTS

_SEASONALITY_WINDOW_DAYS = 84
_LEVEL_WINDOW_DAYS = 28


def aggregate_daily_units(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum the ``units`` ordered per ``category`` and ``day``, omitting days with no orders."""
    order_dates = orders.select(
        "order_id", micros_to_date("order_date").alias("day")
    ).dropna()
    categories = products.select(
        "product_id", label("category").alias("category")
    ).dropna()
    valid_items = items.where("quantity IS NOT NULL")
    return (
        join_parent(
            valid_items, order_dates, "order_id", "inner", spread_by="order_item_id"
        )
        .groupBy("product_id", "day")
        .agg(F.sum("quantity").alias("units"))
        .join(categories, "product_id")
        .groupBy("category", "day")
        .agg(F.sum("units").alias("units"))
    )


def forecast_units(
    daily_units: DataFrame, last_known: date, horizon_days: int
) -> DataFrame:
    """Return forecast, actual and baseline units for the days after ``last_known``.

    The forecast is the category's recent level times a shop-wide weekday seasonality factor. Both
    are medians, so outliers such as bulk orders or sale days don't distort the following weeks.
    The baseline is the mean of the last four weeks.
    """
    daily_units = daily_units.select(
        "category", datediff("day", lit(last_known)).alias("ahead"), "units"
    )
    day_offsets = explode(
        sequence(lit(1 - _SEASONALITY_WINDOW_DAYS), lit(horizon_days))
    )
    series = (
        daily_units.where("ahead <= 0")
        .select("category")
        .distinct()
        .withColumn("ahead", day_offsets)
        .join(daily_units, ["category", "ahead"], "left")
        .withColumns({"units": zeroifnull("units"), "weekday": pmod("ahead", lit(7))})
    )

    def mask_to_level_window(value: Column) -> Column:
        return when(col("ahead").between(1 - _LEVEL_WINDOW_DAYS, 0), value)

    # Both stay small: each window partition has one row per day offset, and the broadcast has seven.
    category_window = Window.partitionBy("category")
    level = median(mask_to_level_window(try_divide("units", "factor"))).over(
        category_window
    )
    return (
        series.join(broadcast(_weekday_factors(series)), "weekday")
        .withColumn("forecast_units", greatest(level * col("factor"), lit(0.0)))
        .withColumn(
            "baseline_units",
            avg(mask_to_level_window(col("units"))).over(category_window),
        )
        .where("ahead > 0")
        .select(
            "category",
            date_add(lit(last_known), "ahead").alias("forecast_date"),
            col("units").alias("actual_units"),
            "forecast_units",
            "baseline_units",
        )
    )


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_known: str = "2024-09-16",
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast daily units per product category two weeks ahead, for stock planning."""
    tables = map(open_dataset(spark, data_dir).silver, (ORDER_ITEMS, ORDERS, PRODUCTS))
    daily_units = materialize(aggregate_daily_units(*tables))
    folder = job_folder(spark, output_dir, "ml/demand_forecast")
    forecast = forecast_units(daily_units, date.fromisoformat(last_known), horizon_days)
    published = publish(forecast, folder, "forecast")
    metrics = published.selectExpr(
        "sum(abs(forecast_units - actual_units)) AS absolute_error",
        "sum(abs(baseline_units - actual_units)) AS baseline_absolute_error",
    )
    publish_evaluation(metrics, folder)
    return published.drop("baseline_units")


def _weekday_factors(series: DataFrame) -> DataFrame:
    """Return each weekday's median ratio of daily units to that week's daily mean."""
    daily_totals = (
        series.where("ahead <= 0")
        .groupBy("ahead", "weekday")
        .agg(F.sum("units").alias("units"))
    )
    week_mean = avg("units").over(Window.partitionBy(expr("ahead DIV 7")))
    return (
        daily_totals.withColumn("ratio", try_divide("units", week_mean))
        .groupBy("weekday")
        .agg(coalesce(median("ratio"), lit(1.0)).alias("factor"))
    )
