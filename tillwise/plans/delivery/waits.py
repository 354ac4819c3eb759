"""Wait times from order placement to pickup.

Older reports kept only the minute component of the interval, so 75 minutes showed as 15. Results
marked "legacy" preserve this for reconciliation. All others use whole elapsed minutes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.times import elapsed_minutes, elapsed_seconds, minute_component
from tillwise.operators.joins import lookup, union_by_name, drop_null_rows
from tillwise.plans.delivery import crowded_orders
from tillwise.plans.delivery.runs import (
    get_delivered_runs,
    build_order_headers,
    pizza_count,
)
from tillwise.scratch import materialize

# Orders with more distinct timestamps than this on both sides are treated as skewed and skip the
# pairwise join; see `crowded_orders`.
SKEWED_ORDER_RUNS_SETTING = "spark.tillwise.crowdedOrderRuns"
DEFAULT_SKEWED_ORDER_RUNS = 50

_JoinStrategy = Callable[[DataFrame, DataFrame], DataFrame]


def _route_orders_by_skew(
    lines: DataFrame,
    runs: DataFrame,
    default_join: _JoinStrategy,
    skew_join: _JoinStrategy,
    *run_keys: str,
) -> DataFrame:
    """Aggregate lines and runs by timestamp, then route each order to the default or skew join."""
    ordered = lines.groupBy("order_id", "order_time").agg(
        pizza_count(lines).alias("lines")
    )
    pickups = get_delivered_runs(runs).groupBy("order_id", "pickup_at", *run_keys)
    picked_up = materialize(pickups.agg(F.count("*").alias("runs")), "pickup-times")
    skewed_ids = _find_skewed_order_ids(ordered, picked_up)
    if skewed_ids.isEmpty():
        return default_join(ordered, picked_up)
    unskewed = (
        lookup(df, skewed_ids, "order_id", "left_anti") for df in (ordered, picked_up)
    )
    skewed = (
        lookup(df, skewed_ids, "order_id", "left_semi") for df in (ordered, picked_up)
    )
    return union_by_name(
        default_join(*unskewed),
        skew_join(*(materialize(df, "crowded-times") for df in skewed)),
    )


def _find_skewed_order_ids(ordered: DataFrame, picked_up: DataFrame) -> DataFrame:
    """Find order ids skewed on both join sides. Lines are scanned only if the runs are skewed."""
    conf = ordered.sparkSession.conf
    threshold = int(conf.get(SKEWED_ORDER_RUNS_SETTING, str(DEFAULT_SKEWED_ORDER_RUNS)))

    def find_ids_above_threshold(df: DataFrame) -> DataFrame:
        counts = drop_null_rows(df, "order_id").groupBy("order_id").count()
        return counts.filter(F.col("count") > threshold).select("order_id")

    candidates = find_ids_above_threshold(picked_up)
    if candidates.isEmpty():
        return candidates.limit(0)
    return materialize(
        find_ids_above_threshold(lookup(ordered, candidates, "order_id", "left_semi")),
        "crowded-orders",
    )


def _compute_pairwise_waits(ordered: DataFrame, picked_up: DataFrame) -> DataFrame:
    elapsed = elapsed_minutes("order_time", "pickup_at")
    pair_count = F.col("lines") * F.col("runs")
    return lookup(ordered, picked_up, "order_id").withColumns(
        {"elapsed": elapsed, "pairs": pair_count}
    )


def _compute_pairwise_minute_fields(
    ordered: DataFrame, picked_up: DataFrame
) -> DataFrame:
    return _compute_pairwise_waits(ordered, picked_up).select(
        "runner_id",
        (minute_component("elapsed") * F.col("pairs")).alias("total"),
        F.when(F.isnotnull("elapsed"), F.col("pairs")).alias("timed"),
    )


def legacy_pickup_delay(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Average the minute component of the wait per runner, weighted by pizza count."""
    strategies = _compute_pairwise_minute_fields, crowded_orders.minute_field_totals
    by_runner = _route_orders_by_skew(lines, runs, *strategies, "runner_id").groupBy(
        "runner_id"
    )
    return by_runner.agg(
        (F.sum("total").cast("double") / F.sum("timed")).alias("pickup_avg_min")
    )


def pickup_delay(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Average the wait from an order's earliest line over each runner's distinct pickups."""
    pickups = (
        get_delivered_runs(runs).select("order_id", "runner_id", "pickup_at").distinct()
    )
    return (
        lookup(pickups, build_order_headers(lines), "order_id")
        .groupBy("runner_id")
        .agg(F.avg(elapsed_minutes("order_time", "pickup_at")).alias("pickup_avg_min"))
    )


def prep_time_by_size(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the mean wait of delivered orders, grouped by pizza count.

    Each distinct wait of an order counts once. `pizza_time` uses the legacy minute component, and
    `pizza_time_asked` uses elapsed minutes.
    """
    orders = (
        _route_orders_by_skew(
            lines, runs, _compute_pairwise_waits, crowded_orders.distinct_waits
        )
        .groupBy("order_id", "elapsed")
        .agg(F.sum("pairs").alias("pairs"))
        .groupBy("order_id")
        .agg(
            F.sum("pairs").alias("number_pizza"),
            F.sum("elapsed").alias("elapsed_total"),
            F.count("elapsed").alias("elapsed_values"),
            F.sum_distinct(minute_component("elapsed")).alias("field_total"),
            F.count_distinct(minute_component("elapsed")).alias("field_values"),
        )
    )
    return orders.groupBy("number_pizza").agg(
        F.try_divide(F.sum("field_total"), F.sum("field_values")).alias("pizza_time"),
        F.try_divide(F.sum("elapsed_total"), F.sum("elapsed_values")).alias(
            "pizza_time_asked"
        ),
    )


def fit_prep_time_regression(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Fit a linear regression of minutes to first pickup on order size, returning one row."""
    pickups = (
        get_delivered_runs(runs)
        .groupBy("order_id")
        .agg(F.min("pickup_at").alias("pickup_at"))
    )
    valid_orders = drop_null_rows(
        build_order_headers(lines).join(pickups, "order_id"), "order_time", "pickup_at"
    )
    minutes = elapsed_seconds("order_time", "pickup_at").cast("double") / 60
    stddev_product = F.stddev_pop("items") * F.stddev_pop("minutes")
    return valid_orders.withColumn("minutes", minutes).agg(
        F.count("*").alias("orders"),
        F.regr_intercept("minutes", "items").alias("intercept_min"),
        F.regr_slope("minutes", "items").alias("min_per_pizza"),
        F.try_divide(F.covar_pop("minutes", "items"), stddev_product).alias(
            "correlation"
        ),
    )
