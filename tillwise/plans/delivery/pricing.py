"""Revenue, runner pay and profit for delivered pizzas.

Fractional amounts stay decimal here; `cast_to_double` converts them for callers that need floats.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.functions.id_lists import id_list
from tillwise.functions.times import truncate_to_day, truncate_to_week
from tillwise.operators.joins import flag_matches, lookup, drop_null_rows
from tillwise.operators.skew import replicate_rows
from tillwise.plans.delivery.runs import (
    get_delivered_runs,
    count_deliveries_per_order,
    with_delivery_weight,
)
from tillwise.plans.delivery.tickets import with_line_number

COST_COLUMNS = ("list_price", "base_cost", "extra_cost", "surcharge")

# Reference date for aligning pay weeks. Any pay week's start date works; this one is a Friday.
PAY_WEEK_ANCHOR = datetime.date(2021, 1, 1)


@dataclass(frozen=True)
class PriceList:
    """Pricing configuration, with prices in whole currency units.

    The list price identifies the premium pizza by id. The base cost, used for fees and profit,
    identifies it by name, so any other id with that name is also premium.
    """

    premium_pizza_id: int = 1
    premium_pizza_name: str = "Forge Feast"
    premium_price: int = 12
    standard_price: int = 10
    extra_fee: int = 1
    surcharged_topping_id: int = 4
    surcharge: int = 1
    pay_per_km: Decimal = Decimal("0.30")

    def price(self, is_premium: Column) -> Column:
        """Return the pizza price, defaulting to the standard price when `is_premium` is null."""
        return F.when(is_premium, self.premium_price).otherwise(self.standard_price)

    def list_price(self) -> Column:
        """Return the price based on `pizza_id`."""
        return self.price(F.col("pizza_id") == self.premium_pizza_id)


DEFAULT_PRICES = PriceList()


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast the given columns to double. Apply after aggregation to keep sums exact."""
    return df.withColumns({name: F.col(name).cast("double") for name in columns})


def with_costs(
    lines: DataFrame, pizza_names: DataFrame, prices: PriceList = DEFAULT_PRICES
) -> DataFrame:
    """Add non-null `list_price`, `base_cost`, `extra_cost` and `surcharge` columns.

    Every id in `extras` incurs the fee, even if unknown or excluded. The surcharge applies at most
    once per line.
    """
    premium_pizzas = pizza_names.filter(
        F.col("pizza_name") == prices.premium_pizza_name
    )
    extra_ids = F.col("extra_ids")
    has_surcharge = F.array_contains(extra_ids, prices.surcharged_topping_id)
    return (
        flag_matches(lines, premium_pizzas, ["pizza_id"], "is_premium")
        .withColumn("extra_ids", id_list("extras"))
        .select(
            *lines.columns,
            prices.list_price().alias("list_price"),
            prices.price(F.col("is_premium")).alias("base_cost"),
            (F.size(extra_ids) * prices.extra_fee).alias("extra_cost"),
            F.when(has_surcharge, prices.surcharge).otherwise(0).alias("surcharge"),
        )
    )


def compute_line_costs(
    lines: DataFrame, pizza_names: DataFrame, prices: PriceList = DEFAULT_PRICES
) -> DataFrame:
    """Return the order id, customer id, line number and `COST_COLUMNS` for each line."""
    line_costs = with_costs(with_line_number(lines), pizza_names, prices)
    return line_costs.select("order_id", "customer_id", "rnum", *COST_COLUMNS)


def price_delivered_lines(
    lines: DataFrame,
    runs: DataFrame,
    pizza_names: DataFrame,
    prices: PriceList = DEFAULT_PRICES,
) -> DataFrame:
    """Return each `compute_line_costs` row once per delivered run of its order."""
    line_costs = compute_line_costs(lines, pizza_names, prices)
    return replicate_rows(with_delivery_weight(line_costs, runs), "deliveries")


def sum_revenue(costs: DataFrame) -> DataFrame:
    """Return one row with each pricing scheme's revenue, weighting `COST_COLUMNS` by `deliveries`."""
    list_total, base_total, extras_total, surcharge_total = (
        F.sum(F.col(name) * F.col("deliveries")) for name in COST_COLUMNS
    )
    return costs.agg(
        list_total.alias("base_revenue"),
        (base_total + extras_total).alias("revenue_with_extras"),
        (base_total + extras_total + surcharge_total).alias("revenue_with_surcharge"),
    )


def compute_revenue(
    lines: DataFrame,
    runs: DataFrame,
    pizza_names: DataFrame,
    prices: PriceList = DEFAULT_PRICES,
) -> DataFrame:
    """Apply `sum_revenue` to per-order totals, avoiding line numbering and row replication."""
    by_order = with_costs(lines, pizza_names, prices).groupBy("order_id")
    order_totals = by_order.agg(*(F.sum(name).alias(name) for name in COST_COLUMNS))
    return sum_revenue(order_totals.join(count_deliveries_per_order(runs), "order_id"))


def order_profit(
    lines: DataFrame,
    runs: DataFrame,
    pizza_names: DataFrame,
    prices: PriceList = DEFAULT_PRICES,
) -> DataFrame:
    """Compute the order's base cost minus runner pay per delivered run; null if `km` is null."""
    line_costs = with_costs(lines, pizza_names, prices)
    order_revenue = line_costs.groupBy("order_id").agg(
        F.sum("base_cost").alias("takings")
    )
    profit = F.col("takings") - F.col("km") * F.lit(prices.pay_per_km)
    return lookup(get_delivered_runs(runs), order_revenue, "order_id").select(
        "order_id", profit.alias("profit")
    )


def total_profit(profits: DataFrame) -> DataFrame:
    """Return one row with the total profit from `order_profit` output."""
    return profits.agg(F.sum("profit").alias("profit"))


def compute_daily_revenue(
    lines: DataFrame, runs: DataFrame, prices: PriceList = DEFAULT_PRICES
) -> DataFrame:
    """Compute pizzas ordered, pizzas delivered and revenue at list price per order date."""
    line_prices = lines.select(
        "order_id",
        truncate_to_day("order_time").alias("order_date"),
        prices.list_price().alias("price"),
    )
    return (
        with_delivery_weight(line_prices, runs, "left")
        .groupBy("order_date")
        .agg(
            F.count("*").alias("items"),
            zero_if_null(F.sum("deliveries")).alias("delivered_items"),
            zero_if_null(F.sum(F.col("deliveries") * F.col("price"))).alias("revenue"),
        )
    )


def compute_runner_weekly_pay(
    runs: DataFrame, prices: PriceList = DEFAULT_PRICES
) -> DataFrame:
    """Compute weekly pay per runner from deduplicated runs. `unpriced` counts null `km` values."""
    payable_runs = get_delivered_runs(drop_null_rows(runs, "runner_id").distinct())
    return (
        payable_runs.groupBy(
            "runner_id",
            truncate_to_week("pickup_at", PAY_WEEK_ANCHOR).alias("week_start"),
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(F.isnull("km")).alias("unpriced"),
            zero_if_null(F.sum("km")).alias("total_km"),
        )
        .withColumn("pay", F.round(F.col("total_km") * F.lit(prices.pay_per_km), 2))
    )
