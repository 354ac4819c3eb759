"""Functions that start the streaming jobs on streams from any source.

Each function returns without awaiting termination. See `sinks.upsert_stream` for `interval`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.jobs import corrections
from tillwise.plans.delivery.ingredients import (
    compute_daily_topping_demand,
    explode_recipe_portions,
)
from tillwise.plans.delivery.pricing import DEFAULT_PRICES, PriceList
from tillwise.plans.restaurant.points import DEFAULT_SCHEME, PointsScheme
from tillwise.plans.restaurant.purchases import BONUS_DISH, add_menu_prices
from tillwise.sources.dataset import Dataset
from tillwise.sources.schemas import RUNS, SCHEMAS
from tillwise.streaming import totals
from tillwise.streaming.sinks import (
    RunningJob,
    accumulate_stream,
    append_stream,
    for_each_batch,
    upsert_stream,
)

HOURLY_TOTALS = "hourly_pizza_totals"
UNTIMED_LINES = "untimed_lines"
POINTS_BALANCES = "points_balances"
JOIN_DATES = "join_dates"
ORDER_STATUSES = "order_statuses"
TOPPING_DEMAND = "daily_topping_demand"
RUNNER_SUCCESS = "runner_order_success"
RUN_CORRECTIONS = "run_corrections"


def start_hourly_volume(
    order_lines: DataFrame,
    output: Dataset,
    interval: str | None = None,
    prices: PriceList = DEFAULT_PRICES,
) -> RunningJob:
    """Maintain pizza counts and list value by hour and pizza type.

    Order lines with a null `order_time` are written to a separate table.
    """
    hourly_totals = totals.hourly_pizza_totals(order_lines, prices)
    job = upsert_stream(
        hourly_totals, output, HOURLY_TOTALS, ["hour_start", "pizza_id"], interval
    )
    null_time_lines = order_lines.filter(F.isnull("order_time"))
    return job.with_query(
        append_stream(null_time_lines, output, UNTIMED_LINES, interval)
    )


def start_points_balances(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    output: Dataset,
    interval: str | None = None,
    bonus_dish: str = BONUS_DISH,
    scheme: PointsScheme = DEFAULT_SCHEME,
) -> RunningJob:
    """Maintain each customer's points balance, using a snapshot of `members` taken at startup."""
    # Materialize once to avoid re-aggregating all members in every micro-batch.
    join_dates = output.table(JOIN_DATES).replace(totals.join_dates(members))

    def compute_batch_points(batch_df: DataFrame) -> DataFrame:
        return totals.points_balances(
            add_menu_prices(batch_df, menu, bonus_dish), join_dates, scheme
        )

    merge_fns = {
        "points": lambda new, old: new + zero_if_null(old),
        "last_order_date": F.greatest,
    }
    return accumulate_stream(
        sales, compute_batch_points, merge_fns, output, POINTS_BALANCES, interval
    )


def start_order_pickups(
    order_lines: DataFrame,
    runs: DataFrame,
    output: Dataset,
    interval: str | None = None,
) -> RunningJob:
    """Maintain each order's status and pickup wait time from streams of order lines and runs."""
    statuses = totals.order_statuses(order_lines, runs)
    return upsert_stream(statuses, output, ORDER_STATUSES, ["order_id"], interval)


def start_ingredient_demand(
    order_lines: DataFrame,
    recipes: DataFrame,
    toppings: DataFrame,
    output: Dataset,
    interval: str | None = None,
) -> RunningJob:
    """Maintain the daily demand for each topping."""
    demand = compute_daily_topping_demand(
        order_lines, explode_recipe_portions(recipes, toppings), toppings
    )
    return upsert_stream(
        demand, output, TOPPING_DEMAND, ["order_date", "topping_id"], interval
    )


def start_runner_success(
    runs: DataFrame, output: Dataset, interval: str | None = None
) -> RunningJob:
    """Maintain each runner's success rate over distinct orders."""
    success_rates = totals.runner_order_success(runs)
    return upsert_stream(success_rates, output, RUNNER_SUCCESS, ["runner_id"], interval)


def start_run_corrections(
    changes: DataFrame,
    runs: DataFrame,
    order_lines: DataFrame,
    output: Dataset,
    interval: str | None = None,
    prices: PriceList = DEFAULT_PRICES,
) -> RunningJob:
    """Maintain a corrected copy of the runs table and the daily revenue derived from it."""
    table = output.table(RUNS)
    if not table.exists():
        table.replace(runs)
    corrections.ensure_daily_revenue(
        order_lines, table.read(SCHEMAS[RUNS]), output, prices
    )

    def apply_changes(batch_df: DataFrame, _batch_id: int) -> None:
        corrections.refresh_stale_revenue(
            order_lines, corrections.merge_changes(batch_df, output), output, prices
        )

    query = for_each_batch(changes, apply_changes, output, RUN_CORRECTIONS, interval)
    return RunningJob(table, SCHEMAS[RUNS], (query,))
