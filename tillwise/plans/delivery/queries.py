"""Entry points for the delivery queries. Each reads its inputs from the dataset in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.plans.delivery import (
    cancellations,
    estimates,
    ingredients,
    orders,
    pricing,
    recipes,
    runners,
    service,
    tickets,
    trips,
    waits,
)
from tillwise.plans.delivery.pricing import DEFAULT_PRICES, PriceList
from tillwise.sources.dataset import read_table, read_tables
from tillwise.sources.schemas import (
    ORDER_LINES,
    PIZZA_NAMES,
    RATINGS,
    RECIPES,
    RUNNERS,
    RUNS,
    TOPPINGS,
)

# Orders


def items_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pizzas ordered."""
    return orders.count_orders(read_table(spark, data_dir, ORDER_LINES)).select("items")


def orders_placed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct orders placed."""
    return orders.count_orders(read_table(spark, data_dir, ORDER_LINES)).select(
        "orders"
    )


def pickup_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct raw `pickup_time` values across all runs, including the string 'null'."""
    counts = orders.count_pickups(read_table(spark, data_dir, RUNS))
    return counts.select(F.col("pickup_values").alias("pickups"))


def delivered_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct raw `pickup_time` values across delivered runs."""
    counts = orders.count_pickups(read_table(spark, data_dir, RUNS))
    return counts.select(F.col("delivered_pickups").alias("pickups"))


def largest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum number of pizzas delivered for a single order."""
    return orders.count_delivered_items(
        *read_tables(spark, data_dir, ORDER_LINES, RUNS)
    ).select("max_items")


def customer_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pizzas ordered per customer and pizza id."""
    return orders.count_customer_items(read_table(spark, data_dir, ORDER_LINES))


def customer_item_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pizzas ordered per customer and pizza name."""
    return orders.count_customer_items_by_name(
        *read_tables(spark, data_dir, ORDER_LINES, PIZZA_NAMES)
    )


def delivered_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered pizzas per pizza name."""
    return orders.delivered_by_type(
        *read_tables(spark, data_dir, ORDER_LINES, RUNS, PIZZA_NAMES)
    )


def _load_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.count_customer_changes(
        *read_tables(spark, data_dir, ORDER_LINES, RUNS)
    )


def modified_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's delivered pizzas with and without an extra or excluded topping."""
    return orders.count_modified_items(_load_customer_changes(spark, data_dir))


def legacy_modified_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count modified and unmodified pizzas per customer by the legacy rule (null is a change)."""
    return orders.count_modified_items(
        _load_customer_changes(spark, data_dir), legacy=True
    )


def items_with_both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered pizzas with both an excluded and an extra topping."""
    return orders.count_items_with_both_changes(_load_customer_changes(spark, data_dir))


def both_changes_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered pizzas with both exclusions and extras, by the legacy and id-based rules."""
    return orders.both_changes_by_rule(_load_customer_changes(spark, data_dir))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pizzas ordered per calendar hour."""
    return orders.hourly_volume(read_table(spark, data_dir, ORDER_LINES))


def hour_of_day_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pizzas ordered per hour of day."""
    return orders.hour_of_day_volume(read_table(spark, data_dir, ORDER_LINES))


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pizzas ordered per day of week."""
    return orders.weekday_volume(read_table(spark, data_dir, ORDER_LINES))


def orders_around_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's orders before and after a cancelled order."""
    return cancellations.find_orders_around_cancellation(
        *read_tables(spark, data_dir, ORDER_LINES, RUNS)
    )


# Runners, wait times and trips


def weekly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runner registrations per week of year."""
    return runners.weekly_signups(read_table(spark, data_dir, RUNNERS))


def runner_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered runs per runner."""
    return runners.runner_deliveries(read_table(spark, data_dir, RUNS))


def runner_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of assigned runs that each runner delivered."""
    return runners.runner_success_rate(read_table(spark, data_dir, RUNS))


def pickup_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each runner's average pickup delay in minutes."""
    return waits.pickup_delay(*read_tables(spark, data_dir, ORDER_LINES, RUNS))


def legacy_pickup_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each runner's legacy pickup delay: averaged per pizza, ignoring whole hours."""
    return waits.legacy_pickup_delay(*read_tables(spark, data_dir, ORDER_LINES, RUNS))


def prep_time_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average prep time by order size, as the legacy minute field and elapsed minutes."""
    return waits.prep_time_by_size(*read_tables(spark, data_dir, ORDER_LINES, RUNS))


def elapsed_prep_time_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average elapsed minutes from order to pickup by order size."""
    avg_prep_times = prep_time_by_size(spark, data_dir)
    return avg_prep_times.select(
        "number_pizza", F.col("pizza_time_asked").alias("pizza_time")
    )


def prep_time_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the minutes of prep time that each additional pizza adds to an order."""
    return waits.fit_prep_time_regression(
        *read_tables(spark, data_dir, ORDER_LINES, RUNS)
    )


def customer_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average delivery duration per customer."""
    lines, runs = read_tables(spark, data_dir, ORDER_LINES, RUNS)
    return trips.compute_customer_averages(lines, runs, delivery_time_min="minutes")


def customer_avg_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average delivery distance per customer."""
    lines, runs = read_tables(spark, data_dir, ORDER_LINES, RUNS)
    return trips.compute_customer_averages(lines, runs, avg_distance_km="km")


def customer_delivery_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average delivery duration and distance per customer."""
    lines, runs = read_tables(spark, data_dir, ORDER_LINES, RUNS)
    return trips.compute_customer_averages(
        lines, runs, delivery_time_min="minutes", avg_distance_km="km"
    )


def duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between the longest and shortest delivery durations."""
    return trips.duration_range(*read_tables(spark, data_dir, ORDER_LINES, RUNS))


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed of each delivery."""
    return trips.compute_delivery_speed(read_table(spark, data_dir, RUNS))


def runner_speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each runner's speed trend across consecutive deliveries."""
    return trips.compute_runner_speed_trend(read_table(spark, data_dir, RUNS))


def delivery_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full summary of each delivery, with pickup delay in elapsed minutes only."""
    summary = trips.build_delivery_summary(
        *read_tables(spark, data_dir, ORDER_LINES, RUNS, RATINGS)
    )
    return summary.withColumn("time_btw_order_pickup", F.col("elapsed_min")).drop(
        "elapsed_min"
    )


# Service


def on_time_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    promised_minutes: int = service.PROMISED_MINUTES,
) -> DataFrame:
    """Compute the on-time delivery rate for each hour of the week."""
    return service.compute_on_time_rates(
        *read_tables(spark, data_dir, ORDER_LINES, RUNS), promised_minutes
    )


def runner_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent deliveries per runner and day."""
    return service.compute_runner_peak_load(read_table(spark, data_dir, RUNS))


def quick_repeat_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    within_minutes: int = service.REPEAT_WINDOW_MINUTES,
) -> DataFrame:
    """Find orders placed up to `within_minutes` after a same-size order by the same customer."""
    return service.find_quick_repeat_orders(
        read_table(spark, data_dir, ORDER_LINES), within_minutes
    )


# Recipes, tickets and ingredients


def max_recipe_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of items in the longest recipe."""
    return recipes.max_recipe_length(read_table(spark, data_dir, RECIPES))


def recipe_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipes in long format, each padded to the maximum recipe length."""
    return recipes.explode_recipe_slots(read_table(spark, data_dir, RECIPES))


def recipe_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard toppings for each pizza."""
    return recipes.get_recipe_ingredients(
        *read_tables(spark, data_dir, RECIPES, TOPPINGS)
    )


def common_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each topping across recipes."""
    return recipes.count_recipe_ingredients(
        *read_tables(spark, data_dir, RECIPES, TOPPINGS)
    )


def top_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently added topping."""
    return recipes.get_most_frequent_topping(
        *read_tables(spark, data_dir, ORDER_LINES, TOPPINGS), "extras"
    )


def top_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently excluded topping."""
    return recipes.get_most_frequent_topping(
        *read_tables(spark, data_dir, ORDER_LINES, TOPPINGS), "exclusions"
    )


def topping_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exclusion and addition rates per pizza and topping."""
    return recipes.compute_topping_change_rates(
        *read_tables(spark, data_dir, ORDER_LINES, RECIPES)
    )


def numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its line number within the order."""
    return tickets.with_line_number(read_table(spark, data_dir, ORDER_LINES))


def line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per excluded or extra topping on each order line."""
    return tickets.explode_line_changes(numbered_lines(spark, data_dir))


def line_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kitchen ticket description for each order line."""
    enriched = tickets.with_pizza_and_topping_names(
        *read_tables(spark, data_dir, ORDER_LINES, PIZZA_NAMES, TOPPINGS)
    )
    return tickets.line_descriptions(enriched)


def line_ingredient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity of each ingredient on each ordered pizza."""
    pizza_names, pizza_recipes, toppings = read_tables(
        spark, data_dir, PIZZA_NAMES, RECIPES, TOPPINGS
    )
    lines = tickets.with_pizza_name(numbered_lines(spark, data_dir), pizza_names)
    portions = ingredients.explode_recipe_portions(pizza_recipes, toppings)
    return ingredients.count_line_ingredients(lines, portions, toppings)


def line_ingredient_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alphabetical ingredient list for each ordered pizza."""
    pizza_names, pizza_recipes, toppings = read_tables(
        spark, data_dir, PIZZA_NAMES, RECIPES, TOPPINGS
    )
    lines = tickets.with_pizza_name(
        read_table(spark, data_dir, ORDER_LINES), pizza_names
    )
    portions = ingredients.explode_recipe_portions(pizza_recipes, toppings)
    return ingredients.format_line_ingredients(lines, portions, toppings)


# Prices and pay


def priced_lines(
    spark: SparkSession, data_dir: str, *, prices: PriceList = DEFAULT_PRICES
) -> DataFrame:
    """Return the base cost, extras cost and surcharge for each delivered pizza."""
    line_costs = pricing.price_delivered_lines(
        *read_tables(spark, data_dir, ORDER_LINES, RUNS, PIZZA_NAMES), prices
    )
    return line_costs.drop("list_price")


def base_revenue(
    spark: SparkSession, data_dir: str, *, prices: PriceList = DEFAULT_PRICES
) -> DataFrame:
    """Compute revenue from delivered pizzas at list price."""
    totals = pricing.compute_revenue(
        *read_tables(spark, data_dir, ORDER_LINES, RUNS, PIZZA_NAMES), prices
    )
    return totals.select(F.col("base_revenue").alias("revenue"))


def revenue_with_extras(
    spark: SparkSession, data_dir: str, *, prices: PriceList = DEFAULT_PRICES
) -> DataFrame:
    """Compute revenue from delivered pizzas, including a fee for each extra."""
    totals = pricing.compute_revenue(
        *read_tables(spark, data_dir, ORDER_LINES, RUNS, PIZZA_NAMES), prices
    )
    return totals.select(F.col("revenue_with_extras").alias("revenue"))


def revenue_with_surcharge(
    spark: SparkSession, data_dir: str, *, prices: PriceList = DEFAULT_PRICES
) -> DataFrame:
    """Compute revenue from delivered pizzas, including extras fees and the topping surcharge."""
    totals = pricing.compute_revenue(
        *read_tables(spark, data_dir, ORDER_LINES, RUNS, PIZZA_NAMES), prices
    )
    return totals.select(F.col("revenue_with_surcharge").alias("revenue"))


def order_profit(
    spark: SparkSession, data_dir: str, *, prices: PriceList = DEFAULT_PRICES
) -> DataFrame:
    """Compute the profit on each delivery after runner pay."""
    profits = pricing.order_profit(
        *read_tables(spark, data_dir, ORDER_LINES, RUNS, PIZZA_NAMES), prices
    )
    return pricing.cast_to_double(profits, "profit")


def total_profit(
    spark: SparkSession, data_dir: str, *, prices: PriceList = DEFAULT_PRICES
) -> DataFrame:
    """Compute the total profit across all deliveries after runner pay."""
    profits = pricing.order_profit(
        *read_tables(spark, data_dir, ORDER_LINES, RUNS, PIZZA_NAMES), prices
    )
    return pricing.cast_to_double(pricing.total_profit(profits), "profit")


def runner_weekly_pay(
    spark: SparkSession, data_dir: str, *, prices: PriceList = DEFAULT_PRICES
) -> DataFrame:
    """Compute each runner's pay per week (Friday to Thursday)."""
    pay = pricing.compute_runner_weekly_pay(read_table(spark, data_dir, RUNS), prices)
    return pricing.cast_to_double(pay, "total_km", "pay")


# Estimates


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and order counts per month and overall."""
    return estimates.estimate_monthly_customers(
        read_table(spark, data_dir, ORDER_LINES)
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery duration percentiles per runner."""
    return estimates.estimate_delivery_percentiles(read_table(spark, data_dir, RUNS))


def frequent_customisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently ordered pizza customisations that are candidates for the menu."""
    return estimates.find_frequent_customisations(
        read_table(spark, data_dir, ORDER_LINES)
    )
