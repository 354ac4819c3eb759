"""Customer retention after a cancelled order."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import flag_matches
from tillwise.operators.temporal import Nearest, Side, Total, inequality_join
from tillwise.plans.delivery.runs import (
    aggregate_customer_orders,
    aggregate_run_outcomes,
)
from tillwise.scratch import materialize

FOLLOW_UP_WINDOW = datetime.timedelta(hours=168)


def find_orders_around_cancellation(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return cancelled orders with the customer's previous order, next order and next-week order count.

    An order is cancelled if it has runs and none was delivered. Orders with the same timestamp
    are neither before nor after each other, and ties are broken by the lowest order ID.
    """
    undelivered = aggregate_run_outcomes(runs, "order_id").filter(~F.col("delivered"))
    flagged = flag_matches(
        aggregate_customer_orders(lines), undelivered, ["order_id"], "cancelled"
    )
    orders = materialize(flagged, "customer-orders")
    history = orders.withColumn("orders", F.lit(1))
    # Probe the history twice per cancellation: at the order time and at the end of the follow-up window.
    probe_times = F.explode(
        F.array("order_time", F.col("order_time") + F.lit(FOLLOW_UP_WINDOW))
    )
    probes = orders.filter("cancelled").select("*", probe_times.alias("moment"))
    measures = {
        "previous": Nearest("order_id", Side.BEFORE),
        "next": Nearest("order_id", Side.AFTER),
        "orders_so_far": Total("orders", Side.UP_TO),
    }
    is_order_time = F.col("moment") == F.col("order_time")
    return (
        inequality_join(
            probes, history, ["customer_id"], "moment", "order_time", measures
        )
        .groupBy("customer_id", "order_id", "order_time")
        .agg(
            F.max(F.when(is_order_time, F.col("previous"))).alias("previous_order_id"),
            F.max(F.when(is_order_time, F.col("next"))).alias("next_order_id"),
            (F.max("orders_so_far") - F.min("orders_so_far")).alias(
                "orders_within_week"
            ),
        )
    )
