"""Counts of ordered and delivered pizzas: overall, by customer, by type and by time period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.functions.id_lists import has_id
from tillwise.functions.parsing import is_blank
from tillwise.functions.times import truncate_to_hour, weekday_name
from tillwise.operators.joins import lookup, merge_summaries
from tillwise.plans.delivery.runs import (
    count_deliveries_per_order,
    is_delivered,
    with_delivery_weight,
)


def count_orders(lines: DataFrame) -> DataFrame:
    """Return one row with the number of pizzas ordered and the number of distinct orders."""
    return lines.agg(
        F.count("*").alias("items"), F.count_distinct("order_id").alias("orders")
    )


def count_pickups(runs: DataFrame) -> DataFrame:
    """Return one row counting distinct raw `pickup_time` values in all and in delivered runs."""
    return (
        runs.select("pickup_time")
        .distinct()
        .agg(
            F.count("pickup_time").alias("pickup_values"),
            F.count_if(is_delivered()).alias("delivered_pickups"),
        )
    )


def count_delivered_items(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row with total pizzas delivered and the per-order max with a non-null pizza id."""
    order_sizes = lines.groupBy("order_id").agg(
        F.count("*").alias("items"), F.count("pizza_id").alias("pizzas")
    )
    return order_sizes.join(count_deliveries_per_order(runs), "order_id").agg(
        zero_if_null(F.sum(F.col("items") * F.col("deliveries"))).alias(
            "delivered_items"
        ),
        F.max(F.col("pizzas") * F.col("deliveries")).alias("max_items"),
    )


def compute_summary_counts(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Combine the order, pickup and delivery counts into one row."""
    summaries = (
        count_orders(lines),
        count_pickups(runs),
        count_delivered_items(lines, runs),
    )
    return merge_summaries([], *summaries)


def count_customer_items(lines: DataFrame) -> DataFrame:
    """Count pizzas ordered per customer and pizza id, including cancelled orders."""
    return lines.groupBy("customer_id", "pizza_id").agg(F.count("*").alias("items"))


def _aggregate_items_by_name(
    counts: DataFrame, pizza_names: DataFrame, *group_keys: str
) -> DataFrame:
    """Sum `items` by pizza name, once per matching name row. Unmatched ids group under null."""
    name_counts = pizza_names.groupBy("pizza_id", "pizza_name").agg(
        F.count("*").alias("copies")
    )
    return (
        lookup(counts, name_counts, "pizza_id", "left")
        .groupBy(*group_keys, "pizza_name")
        .agg(F.sum(F.col("items") * F.coalesce("copies", F.lit(1))).alias("items"))
    )


def count_customer_items_by_name(lines: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Count pizzas ordered per customer and pizza name, including cancelled orders."""
    return _aggregate_items_by_name(
        lines.withColumn("items", F.lit(1)), pizza_names, "customer_id"
    )


def delivered_by_type(
    lines: DataFrame, runs: DataFrame, pizza_names: DataFrame
) -> DataFrame:
    """Count delivered pizzas per pizza name."""
    delivered = with_delivery_weight(lines, runs).groupBy("pizza_id")
    return _aggregate_items_by_name(
        delivered.agg(F.sum("deliveries").alias("items")), pizza_names
    )


def _is_legacy_change(list_column: str) -> Column:
    return ~is_blank(list_column).eqNullSafe(True)


def count_customer_changes(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each customer's delivered `items` and those with `any` or `both` types of change.

    A change is a topping id in `exclusions` or `extras`. `legacy_any` and `legacy_both` use the
    legacy rule, which treats anything but '' or 'null' as a change, even free text or SQL NULL.
    """
    flags = {}
    for prefix, is_change in (("", has_id), ("legacy_", _is_legacy_change)):
        has_exclusions = is_change("exclusions")
        has_extras = is_change("extras")
        flags |= {
            f"{prefix}any": has_exclusions | has_extras,
            f"{prefix}both": has_exclusions & has_extras,
        }
    weight = F.col("deliveries")
    counts = [
        F.sum(F.when(F.col(name), weight).otherwise(0)).alias(name) for name in flags
    ]
    delivered = with_delivery_weight(lines.withColumns(flags), runs)
    return delivered.groupBy("customer_id").agg(F.sum(weight).alias("items"), *counts)


def count_modified_items(change_counts: DataFrame, legacy: bool = False) -> DataFrame:
    """Unpivot `count_customer_changes` output into non-zero 'modified' and 'unmodified' counts."""
    modified = F.col("legacy_any" if legacy else "any")
    value_columns = [
        modified.alias("modified"),
        (F.col("items") - modified).alias("unmodified"),
    ]
    return change_counts.unpivot("customer_id", value_columns, "mod", "items").filter(
        F.col("items") > 0
    )


def count_items_with_both_changes(change_counts: DataFrame) -> DataFrame:
    """Return one row totalling pizzas with exclusions and extras from `count_customer_changes`."""
    return change_counts.agg(zero_if_null(F.sum("both")).alias("items"))


def both_changes_by_rule(change_counts: DataFrame) -> DataFrame:
    """Total the pizzas with both changes by the legacy rule (`items`) and by id (`items_asked`)."""
    return change_counts.agg(
        zero_if_null(F.sum("legacy_both")).alias("items"),
        zero_if_null(F.sum("both")).alias("items_asked"),
    )


def _count_items_by_period(lines: DataFrame, period: Column) -> DataFrame:
    return lines.groupBy(period).agg(F.count("pizza_id").alias("items"))


def hourly_volume(lines: DataFrame) -> DataFrame:
    """Count order lines with a non-null `pizza_id` per calendar hour."""
    return _count_items_by_period(
        lines, truncate_to_hour("order_time").alias("hour_start")
    )


def hour_of_day_volume(lines: DataFrame) -> DataFrame:
    """Count order lines with a non-null `pizza_id` per hour of day, across all dates."""
    return _count_items_by_period(lines, F.hour("order_time").alias("hour_of_day"))


def weekday_volume(lines: DataFrame) -> DataFrame:
    """Count order lines with a non-null `pizza_id` per day of week."""
    return _count_items_by_period(lines, weekday_name("order_time").alias("weekday"))
