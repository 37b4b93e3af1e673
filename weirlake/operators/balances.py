"""End-of-day balances from a change log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    expr,
    lead,
    sequence,
    struct,
    zeroifnull,
)

from weirlake.functions.times import DAY_MS, floor_div
from weirlake.operators.changes import (
    EVENT_ORDER,
    is_delete,
    latest_per_key,
    get_timestamped_events,
)
from weirlake.operators.joins import repartition_for_grouping
from weirlake.tables import TableSpec


def daily_balances(
    snapshot: DataFrame | None,
    change_log: DataFrame,
    spec: TableSpec,
    group: Column,
    amount: Column,
) -> DataFrame:
    """Return the count of ``records`` and total ``amount`` per ``group`` at the end of each ``day``.

    ``group`` and ``amount`` are expressions over the ``after`` struct. ``snapshot`` is the table
    state before the change log, if any. Days range from the log's first event to its last;
    a group is omitted on days when it has no records.

    Records are never exploded by day. Each end-of-day version is added to its group once and
    subtracted once, and only the running totals are forward-filled over days without changes.
    Every window partition, by record or by group, has at most one row per day.
    """
    events = get_timestamped_events(change_log, spec).withColumn(
        "day", floor_div("event_timestamp", DAY_MS)
    )
    first_day, last_day = (
        events.select(agg_fn("day")).scalar() for agg_fn in (F.min, F.max)
    )
    measures = [group.alias("group"), amount.alias("amount")]
    versions = events.select(
        "record_key", *EVENT_ORDER, "day", is_delete().alias("deleted"), *measures
    )
    if snapshot is not None:
        initial_versions = snapshot.select(
            spec.key, struct(*spec.columns).alias("after")
        ).select(col(spec.key).alias("record_key"), first_day.alias("day"), *measures)
        versions = versions.unionByName(initial_versions, allowMissingColumns=True)

    record_window = Window.partitionBy("record_key").orderBy("day")
    daily_deltas = (
        latest_per_key(
            repartition_for_grouping(versions, "record_key"), ["record_key", "day"]
        )
        .withColumn("left_on", lead("day").over(record_window))
        .where("deleted IS NOT TRUE")
        .selectExpr("group", "amount", "stack(2, day, 1L, left_on, -1L) AS (day, sign)")
        .where("day IS NOT NULL")
        .groupBy("group", "day")
        .agg(F.sum("sign").alias("records"), expr("sum(sign * amount)").alias("amount"))
    )
    group_window = Window.partitionBy("group").orderBy("day")
    balances = daily_deltas.withColumns(
        {
            "next_move": lead("day").over(group_window),
            "records": F.sum("records").over(group_window),
            "amount": zeroifnull(F.sum("amount").over(group_window)),
        }
    )
    return (
        balances.where("records > 0")
        .withColumn("through", coalesce(col("next_move") - 1, last_day))
        .select(
            "group",
            explode(sequence("day", "through")).alias("day"),
            "records",
            "amount",
        )
        .withColumn("day", date_from_unix_date("day"))
    )
