"""Reading the hand-typed run records, and matching them with order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.parsing import (
    NULL_TEXT,
    blank_to_null,
    parse_km,
    parse_minutes,
    parse_timestamp,
)
from tillwise.operators.evaluation import prevent_filter_pushdown, with_missing_columns
from tillwise.operators.joins import lookup, drop_null_rows


def is_delivered() -> Column:
    """Whether a run has any pickup text, even an unreadable one. `cancellation` has no say."""
    return F.isnotnull("pickup_time") & (F.col("pickup_time") != NULL_TEXT)


def parse_runs(runs: DataFrame) -> DataFrame:
    """Runs with `pickup_at`, `km` and `minutes` beside the raw text. Unused ones cost nothing.

    Runs that were stored with these values are not parsed again.
    """
    values = {
        "pickup_at": parse_timestamp("pickup_time"),
        "km": parse_km("distance"),
        "minutes": parse_minutes("duration"),
    }
    return with_missing_columns(runs, values)


def get_delivered_runs(runs: DataFrame) -> DataFrame:
    """The delivered runs, parsed."""
    return parse_runs(runs.filter(is_delivered()))


def get_valid_trips(runs: DataFrame) -> DataFrame:
    """The runs with a real pickup time and a positive distance, as ids and parsed values."""
    parsed = ("pickup_at", "km", "minutes")
    trips = prevent_filter_pushdown(
        get_delivered_runs(runs).select("order_id", "runner_id", *parsed), *parsed
    )
    return drop_null_rows(trips, "pickup_at").filter(F.col("km") > 0)


def count_deliveries_per_order(runs: DataFrame) -> DataFrame:
    """The number of `deliveries` of each order that has any."""
    delivered = drop_null_rows(runs, "order_id").filter(is_delivered())
    return delivered.groupBy("order_id").agg(F.count("*").alias("deliveries"))


def with_delivery_weight(
    rows: DataFrame, runs: DataFrame, how: str = "inner"
) -> DataFrame:
    """The rows of delivered orders, with `deliveries` as a weight in place of repeated rows.

    A 'left' join keeps the other rows too, with a null weight.
    """
    return lookup(rows, count_deliveries_per_order(runs), "order_id", how)


def aggregate_run_outcomes(runs: DataFrame, *keys: str) -> DataFrame:
    """Whether any run was `delivered`, for each combination of non-null keys."""
    outcome = F.max(is_delivered()).alias("delivered")
    return drop_null_rows(runs, *keys).groupBy(*keys).agg(outcome)


def pizza_count(lines: DataFrame) -> Column:
    """The aggregate that counts pizzas, be it over lines or over their `placed_orders`."""
    return F.sum("pizzas") if "pizzas" in lines.columns else F.count("*")


def aggregate_placed_orders(lines: DataFrame) -> DataFrame:
    """The number of `pizzas` per order, customer and time: all that waits and trips need."""
    placed = drop_null_rows(lines, "order_id").groupBy(
        "order_id", "customer_id", "order_time"
    )
    return placed.agg(pizza_count(lines).alias("pizzas"))


def build_order_headers(lines: DataFrame) -> DataFrame:
    """One row per order: its number of `items`, earliest `order_time` and lowest `customer_id`."""
    return (
        drop_null_rows(lines, "order_id")
        .groupBy("order_id")
        .agg(
            pizza_count(lines).alias("items"),
            F.min("order_time").alias("order_time"),
            F.min("customer_id").alias("customer_id"),
        )
    )


def aggregate_customer_orders(lines: DataFrame) -> DataFrame:
    """Each known customer's orders, with the number of timed `items` and the earliest time."""
    return (
        drop_null_rows(lines, "customer_id", "order_id", "order_time")
        .groupBy("customer_id", "order_id")
        .agg(F.count("*").alias("items"), F.min("order_time").alias("order_time"))
    )


def clean_runs(runs: DataFrame) -> DataFrame:
    """Every run with typed values beside the raw text, flagged if delivered but `unreadable`."""
    incomplete = F.isnull("pickup_at") | F.isnull("km") | F.isnull("minutes")
    return parse_runs(runs).select(
        *runs.columns,
        is_delivered().alias("delivered"),
        "pickup_at",
        F.col("km").cast("double").alias("distance_km"),
        F.col("minutes").alias("duration_min"),
        blank_to_null("cancellation").alias("reason"),
        (is_delivered() & incomplete).alias("unreadable"),
    )
