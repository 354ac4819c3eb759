"""Service quality metrics: on-time rates, peak runner load and possible duplicate orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import rounded_ratio, integer_divide
from tillwise.functions.times import truncate_to_day, elapsed_seconds, weekday_name
from tillwise.operators.evaluation import prevent_filter_pushdown
from tillwise.operators.joins import lookup, union_by_name, drop_null_rows
from tillwise.operators.numbering import with_group_row_number
from tillwise.operators.temporal import Side, Total, compute_running_aggregates
from tillwise.plans.delivery.runs import (
    get_delivered_runs,
    build_order_headers,
    aggregate_customer_orders,
)
from tillwise.scratch import materialize

PROMISED_MINUTES = 45
REPEAT_WINDOW_MINUTES = 10

_MINUTES_PER_DAY = 24 * 60
# Upper bound on the gap between any two pickups, so longer trips need no end timestamp.
_CALENDAR_MINUTES = 10_000 * 366 * _MINUTES_PER_DAY


def compute_on_time_rates(
    lines: DataFrame, runs: DataFrame, promised_minutes: int = PROMISED_MINUTES
) -> DataFrame:
    """Compute the percentage of on-time deliveries by order weekday and hour.

    Delivery time is measured from the order's earliest line, through pickup, to the end of the
    trip. Exceeding `promised_minutes` by even one second is late. Runs are deduplicated, and
    deliveries with an unparseable time or a pickup before the order time are excluded.
    """
    pickups = prevent_filter_pushdown(get_delivered_runs(runs.distinct()), "pickup_at")
    joined = lookup(pickups, build_order_headers(lines), "order_id")
    travel_seconds = F.col("minutes").cast("decimal(20,0)") * 60
    is_on_time = (
        elapsed_seconds("order_time", "pickup_at") + travel_seconds
        <= promised_minutes * 60
    )
    group_cols = weekday_name("order_time").alias("weekday"), F.hour(
        "order_time"
    ).alias("hour_of_day")
    return (
        joined.filter(F.col("pickup_at") >= F.col("order_time"))
        .groupBy(*group_cols)
        .agg(
            F.count("minutes").alias("deliveries"),
            F.count_if(is_on_time).alias("on_time"),
        )
        .filter(F.col("deliveries") > 0)
        .withColumn(
            "percent_on_time", rounded_ratio(F.col("on_time") * 100, "deliveries")
        )
    )


def compute_runner_peak_load(runs: DataFrame) -> DataFrame:
    """Compute deliveries started and peak concurrent deliveries at pickup, per runner and day.

    A peak above 1 indicates a double-booked courier, or the number of active riders in a
    third-party fleet. Runs are deduplicated, and a trip's end time is exclusive regardless of its
    duration. Trips with a zero or unparseable duration count as `unmeasured` and are active only
    during the second of their pickup.
    """
    delivered = get_delivered_runs(runs.distinct()).select(
        "runner_id", "pickup_at", "minutes"
    )
    trips = materialize(delivered.fillna({"minutes": 0}), "trips")
    minutes = F.when(F.col("minutes") <= _CALENDAR_MINUTES, F.col("minutes"))
    unmeasured = (F.col("minutes") == 0).cast("int")
    duration = F.make_dt_interval(
        days=integer_divide(minutes, F.lit(_MINUTES_PER_DAY)).cast("int"),
        mins=(minutes % _MINUTES_PER_DAY).cast("int"),
        secs=unmeasured,
    )
    start = F.col("pickup_at")
    counters = {"begun": F.lit(1), "unmeasured": unmeasured}
    events = union_by_name(
        trips.withColumns({"time": start, "change": F.lit(1), **counters}),
        trips.withColumns({"time": start + duration, "change": F.lit(-1)}),
    )
    measures = {"under_way": Total("change", Side.UP_TO)}
    timeline = compute_running_aggregates(
        events, ["runner_id"], "time", measures, list(counters)
    )
    return (
        drop_null_rows(timeline, "begun")
        .groupBy("runner_id", truncate_to_day("time").alias("pickup_date"))
        .agg(
            F.sum("begun").alias("deliveries"),
            F.max("under_way").alias("peak_load"),
            F.sum("unmeasured").alias("unmeasured"),
        )
    )


def find_quick_repeat_orders(
    lines: DataFrame, within_minutes: int = REPEAT_WINDOW_MINUTES
) -> DataFrame:
    """Find possible duplicates: orders placed soon after one with the same customer and item count.

    Ties on order time are broken by ascending order id.
    """
    group_keys = ["customer_id", "items"]
    order_by = [F.asc("order_time"), F.asc("order_id")]
    orders = materialize(aggregate_customer_orders(lines), "customer-orders")
    numbered = with_group_row_number(orders, group_keys, order_by, "place")
    previous = numbered.select(
        *group_keys, F.col("place") + 1, "order_id", "order_time"
    )
    previous = previous.toDF(*group_keys, "place", "previous_order_id", "previous_time")
    with_previous = lookup(numbered, previous, [*group_keys, "place"]).drop("place")
    return with_previous.filter(
        elapsed_seconds("previous_time", "order_time") <= within_minutes * 60
    )
