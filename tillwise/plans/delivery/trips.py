"""Delivery duration, distance and speed metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import nulls_last
from tillwise.functions.numbers import (
    to_hundredths,
    rounded_mean,
    rounded_ratio,
    regression_slope,
)
from tillwise.functions.times import elapsed_minutes, minute_component
from tillwise.operators.joins import lookup, union_by_name, drop_null_rows
from tillwise.operators.numbering import with_group_row_number
from tillwise.plans.delivery.runs import (
    get_delivered_runs,
    get_valid_trips,
    build_order_headers,
    aggregate_placed_orders,
)

# Slopes below this magnitude are treated as floating-point noise.
SLOPE_TOLERANCE = 1e-12


def _km_per_min() -> Column:
    return rounded_ratio("km", "minutes").alias("km_per_min")


def compute_customer_averages(
    lines: DataFrame, runs: DataFrame, **measures: str
) -> DataFrame:
    """Average the given measures ('minutes' or 'km') per customer, rounded to 2 decimals.

    Values are deduplicated per order and runner, so extra pizzas and duplicate runs add no weight.
    """
    delivered = get_delivered_runs(runs)
    distinct_values = union_by_name(
        *(
            delivered.select("order_id", "runner_id", measure).distinct()
            for measure in measures.values()
        )
    )
    partial_aggs, mean_aggs = [], []
    for output_col, measure in measures.items():
        total_col = f"{measure}_total"
        count_col = f"{measure}_count"
        partial_aggs += [
            F.sum(to_hundredths(measure)).alias(total_col),
            F.count(measure).alias(count_col),
        ]
        mean_aggs.append(
            rounded_mean(F.sum(total_col), F.sum(count_col)).alias(output_col)
        )
    orders = lines.select("order_id", "customer_id").distinct()
    order_totals = lookup(
        orders, distinct_values.groupBy("order_id").agg(*partial_aggs), "order_id"
    )
    return order_totals.groupBy("customer_id").agg(*mean_aggs)


def duration_range(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row with the min, max and range of delivery durations for orders with lines."""
    duration_bounds = (
        get_delivered_runs(runs)
        .groupBy("order_id")
        .agg(F.min("minutes").alias("shortest"), F.max("minutes").alias("longest"))
    )
    return (
        duration_bounds.join(build_order_headers(lines), "order_id")
        .agg(
            F.min("shortest").alias("min_duration"),
            F.max("longest").alias("max_duration"),
        )
        .withColumn("difference", F.col("max_duration") - F.col("min_duration"))
    )


def compute_delivery_speed(runs: DataFrame) -> DataFrame:
    """Compute each delivered run's speed; null if a measure is unparseable or the duration is 0."""
    return get_delivered_runs(runs).select("runner_id", "order_id", _km_per_min())


def compute_runner_speed_trend(runs: DataFrame) -> DataFrame:
    """Compute each runner's mean speed and the least-squares slope of speed on delivery number."""
    valid_trips = drop_null_rows(get_valid_trips(runs), "runner_id").filter(
        F.col("minutes") > 0
    )
    order_by = nulls_last("pickup_at", "order_id", "km", "minutes")
    speed = F.col("km").cast("double") / F.col("minutes")
    slope = regression_slope(speed, "delivery_no")
    return (
        with_group_row_number(
            valid_trips, ["runner_id"], order_by, "delivery_no", sized_by=runs
        )
        .groupBy("runner_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.avg(speed).alias("mean_speed"),
            F.when(F.abs(slope) < SLOPE_TOLERANCE, 0.0).otherwise(slope).alias("slope"),
        )
    )


def build_delivery_summary(
    lines: DataFrame, runs: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return one row per delivered order with its customer, runner, rating, wait, speed and size.

    An order with conflicting lines, runs or ratings gets one row per distinct combination.
    `time_btw_order_pickup` is the legacy minute component of `elapsed_min`.
    """
    # This no-op filter makes both branches depend on the count, so they share a scan and shuffle.
    placed_orders = aggregate_placed_orders(lines).filter(F.col("pizzas") > 0)
    order_sizes = build_order_headers(placed_orders).select(
        "order_id", F.col("items").alias("number_pizza")
    )
    trips = get_delivered_runs(runs).select(
        "order_id", "runner_id", "pickup_at", "minutes", "km"
    )
    distinct_ratings = ratings.select("order_id", "runner_id", "rating").distinct()
    trips_with_size = lookup(trips.distinct(), order_sizes, "order_id")
    trips_with_rating = lookup(
        trips_with_size, distinct_ratings, ["order_id", "runner_id"], "left"
    )
    elapsed = elapsed_minutes("order_time", "pickup_at")
    return lookup(placed_orders, trips_with_rating, "order_id").select(
        "customer_id",
        "order_id",
        "runner_id",
        "rating",
        "order_time",
        F.col("pickup_at").alias("pickup_time"),
        minute_component(elapsed).alias("time_btw_order_pickup"),
        elapsed.alias("elapsed_min"),
        F.col("minutes").alias("duration"),
        F.col("km").cast("double").alias("distance"),
        _km_per_min(),
        "number_pizza",
    )
