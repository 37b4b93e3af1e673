"""Bronze ingestion volume and lag metrics. None of these jobs reads the before/after row images."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    lit,
    median,
    percentile_approx,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

from weirlake.functions.times import (
    HOUR_US,
    timestamp_to_date,
    floor_div,
    truncate_to_hour,
)
from weirlake.operators.changes import POSITION_COLUMNS, Tables, union_tables
from weirlake.operators.offsets import aggregate_offset_bitmaps
from weirlake.sources.dataset import open_dataset
from weirlake.storage.versioned import publish

_OPERATION_COUNTERS = {
    "creates": "c",
    "updates": "u",
    "deletes": "d",
    "snapshot_reads": "r",
}

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def hourly_metrics(logs: Tables) -> DataFrame:
    """Return row, batch and per-operation event counts and max lag by table and ingestion hour."""
    records = _union_logs(logs, "processed_at", "operation", _lag_ms().alias("lag"))
    aggregations = [count("*").alias("copies"), F.max("lag").alias("lag")]
    batch_keys = ["table_name", "processed_at"]
    bitmaps = aggregate_offset_bitmaps(
        records, [*batch_keys, "operation", "kafka_partition"], *aggregations
    )

    def count_events(condition: Column) -> Column:
        return F.sum(when(condition, bit_count("bits")).otherwise(0))

    operation = coalesce("operation", lit(""))
    counters = {
        "events": count_events(lit(True)),
        **{
            name: count_events(operation == code)
            for name, code in _OPERATION_COUNTERS.items()
        },
        "other_events": count_events(~operation.isin(*_OPERATION_COUNTERS.values())),
    }
    batch_metrics = bitmaps.groupBy(*batch_keys).agg(
        F.sum("copies").alias("copies"),
        *[counter.alias(name) for name, counter in counters.items()],
        F.max("lag").alias("lag"),
    )
    return batch_metrics.groupBy(
        "table_name", truncate_to_hour("processed_at").alias("landing_hour")
    ).agg(
        F.sum("copies").alias("landed_rows"),
        count("*").alias("batches"),
        *[F.sum(name).alias(name) for name in counters],
        F.max("lag").alias("max_lag_ms"),
    )


def lag_percentiles(logs: Tables) -> DataFrame:
    """Return approximate lag percentiles and the exact maximum by table and ingestion date."""
    records = _union_logs(
        logs,
        timestamp_to_date("processed_at").alias("landing_date"),
        _lag_ms().alias("lag"),
    )
    percentiles = percentile_approx("lag", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY)
    return (
        records.where("lag IS NOT NULL")
        .distinct()
        .groupBy("table_name", "landing_date")
        .agg(
            count("*").alias("events"),
            *[
                percentiles[i].alias(name)
                for i, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])
            ],
            F.max("lag").alias("max_ms"),
        )
    )


def detect_volume_anomalies(logs: Tables, mad_multiplier: float = 4) -> DataFrame:
    """Flag outlier hourly event counts by median absolute deviation (MAD) for that hour of day.

    Using medians prevents an outage or a snapshot from skewing its own baseline. All windows run
    over hourly aggregates, so their size is independent of event volume.
    """
    events = _union_logs(
        logs, floor_div(unix_micros("kafka_timestamp"), HOUR_US).alias("busy_hour")
    )
    next_active_hour = lead("busy_hour").over(
        Window.partitionBy("table_name").orderBy("busy_hour")
    )
    hourly_counts = (
        aggregate_offset_bitmaps(events, ["table_name", "busy_hour", "kafka_partition"])
        .groupBy("table_name", "busy_hour")
        .agg(F.sum(bit_count("bits")).alias("count"))
        .withColumn("last_quiet_hour", coalesce(next_active_hour - 1, "busy_hour"))
        .withColumn("hour", explode(sequence("busy_hour", "last_quiet_hour")))
        .withColumn("events", expr("if(hour = busy_hour, count, 0)"))
    )
    hour_of_day_window = Window.partitionBy("table_name", pmod("hour", lit(24)))
    deviation = col("events") - col("usual_events")
    threshold = mad_multiplier * greatest("usual_deviation", lit(1))
    status = (
        when(deviation > threshold, "high")
        .when(deviation < -threshold, "low")
        .otherwise("normal")
    )
    return (
        hourly_counts.withColumn(
            "usual_events", median("events").over(hour_of_day_window)
        )
        .withColumn(
            "usual_deviation", median(F.abs(deviation)).over(hour_of_day_window)
        )
        .select(
            "table_name",
            timestamp_micros(col("hour") * HOUR_US).alias("hour_start"),
            "events",
            "usual_events",
            "usual_deviation",
            status.alias("verdict"),
        )
    )


def ingest_hourly_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report hourly ingestion volume, operation mix, duplicates and max lag per bronze table."""
    metrics = hourly_metrics(open_dataset(spark, data_dir).bronze_logs())
    return publish(metrics, output_dir, "monitoring/hourly_metrics")


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag from change event to bronze ingestion."""
    return lag_percentiles(open_dataset(spark, data_dir).bronze_logs())


def change_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours with anomalous change volume per table, e.g. outages, snapshots, bulk updates."""
    return detect_volume_anomalies(open_dataset(spark, data_dir).bronze_logs())


def _union_logs(logs: Tables, *columns: Column | str) -> DataFrame:
    return union_tables(logs, lambda log, _: log.select(*POSITION_COLUMNS, *columns))


def _lag_ms() -> Column:
    return unix_millis("processed_at") - col("event_timestamp")
