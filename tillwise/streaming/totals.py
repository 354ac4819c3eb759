"""Running aggregations maintained by the streaming jobs.

All results are independent of row order. Running an aggregation in batch mode over the full
input gives the result that its streaming query must converge to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.functions.times import elapsed_minutes, truncate_to_hour
from tillwise.operators.joins import lookup, union_by_name, drop_null_rows
from tillwise.plans.delivery.pricing import DEFAULT_PRICES, PriceList
from tillwise.plans.delivery.runners import with_success_rate
from tillwise.plans.delivery.runs import is_delivered, parse_runs
from tillwise.plans.restaurant.points import DEFAULT_SCHEME, PointsScheme
from tillwise.plans.restaurant.purchases import filter_on_menu, aggregate_visits


def hourly_pizza_totals(
    lines: DataFrame, prices: PriceList = DEFAULT_PRICES
) -> DataFrame:
    """Aggregate item count and list value by calendar hour and pizza, skipping null order times."""
    return (
        drop_null_rows(lines, "order_time")
        .groupBy(truncate_to_hour("order_time").alias("hour_start"), "pizza_id")
        .agg(F.count("*").alias("items"))
        .withColumn("ordered_value", F.col("items") * prices.list_price())
    )


def join_dates(members: DataFrame) -> DataFrame:
    """Return one row per member with their distinct enrollment dates."""
    by_customer = drop_null_rows(members, "customer_id", "join_date").groupBy(
        "customer_id"
    )
    return by_customer.agg(F.collect_set("join_date").alias("join_dates"))


def points_balances(
    purchases: DataFrame, enrollments: DataFrame, scheme: PointsScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return the points balance and latest on-menu order date for each non-null customer ID.

    Balances include promotional points. `enrollments` is the output of `join_dates`. It is joined
    to daily aggregates, which limits skew even when many people share a loyalty card.
    """

    def is_in_promo_period(join_date: Column) -> Column:
        return F.datediff("order_date", join_date).between(0, scheme.promo_days - 1)

    visits = aggregate_visits(drop_null_rows(filter_on_menu(purchases), "customer_id"))
    return (
        lookup(visits, enrollments, "customer_id", "left")
        .withColumn("in_promo", F.exists("join_dates", is_in_promo_period))
        .groupBy("customer_id")
        .agg(
            zero_if_null(F.sum(scheme.promoted_points())).alias("points"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def order_statuses(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each order's item count, status and wait time, whether lines or runs arrive first.

    A stream-stream join would keep every row of both inputs in state indefinitely. Aggregating
    their union stores only four values per order.
    """
    events = union_by_name(
        lines.select("order_id", "order_time", F.lit(True).alias("is_line")),
        parse_runs(runs).select(
            "order_id", "pickup_at", is_delivered().alias("delivered")
        ),
    )
    delivered = F.max("delivered")
    status = (
        F.when(delivered, "delivered")
        .when(~delivered, "cancelled")
        .otherwise("waiting")
    )
    return (
        drop_null_rows(events, "order_id")
        .groupBy("order_id")
        .agg(
            F.count("is_line").alias("items"),
            F.min("order_time").alias("order_time"),
            status.alias("status"),
            F.min("pickup_at").alias("pickup_at"),
        )
        .withColumn("wait_min", elapsed_minutes("order_time", "pickup_at"))
    )


def runner_order_success(runs: DataFrame) -> DataFrame:
    """Return each runner's delivery success rate over distinct orders, ignoring duplicate runs.

    Each run emits an "assigned" event and, if successful, a "delivered" event. Neither can be
    reversed, so counting the deduplicated events requires no retractions.
    """
    event_types = F.array(F.lit("assigned"), F.when(is_delivered(), "delivered"))
    events = runs.select("runner_id", "order_id", F.explode(event_types).alias("fact"))
    counts = (
        drop_null_rows(events, *events.columns)
        .dropDuplicates()
        .groupBy("runner_id")
        .agg(
            *(
                F.count_if(F.col("fact") == name).alias(name)
                for name in ("assigned", "delivered")
            )
        )
    )
    return with_success_rate(counts)
