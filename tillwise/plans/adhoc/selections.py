"""Ad hoc filter and projection queries."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.id_lists import id_list
from tillwise.functions.parsing import BLANK_TEXTS, NULL_TEXT, is_blank
from tillwise.functions.times import date_literal, truncate_to_month
from tillwise.operators.joins import lookup
from tillwise.operators.ranking import first_per_group
from tillwise.plans.delivery.runs import (
    get_delivered_runs,
    is_delivered,
    build_order_headers,
)
from tillwise.plans.restaurant.purchases import (
    BONUS_DISH,
    filter_on_menu,
    add_menu_prices,
)
from tillwise.sources.dataset import read_table, read_tables
from tillwise.sources.raw_rows import validate_rows, get_valid_rows
from tillwise.sources.schemas import ORDER_LINES, MENU, RAW_ROWS, RUNS, SALES

# Inclusive upper bound of each delivery zone, in km.
NEAR_KM = 3
MID_RANGE_KM = 10


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all order lines with their declared schema."""
    return read_table(spark, data_dir, ORDER_LINES)


def branch_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the valid order lines that the raw feed would load, without writing anything."""
    return get_valid_rows(
        validate_rows(read_table(spark, data_dir, RAW_ROWS), [ORDER_LINES]), ORDER_LINES
    )


def dispatch_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all runs to the dispatch sheet schema."""
    return read_table(spark, data_dir, RUNS).select(
        F.lit("pizza").alias("service"),
        F.col("order_id").alias("job_id"),
        F.col("runner_id").alias("courier_id"),
        is_delivered().alias("done"),
    )


def lines_with_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add counts of excluded and extra toppings to each order line."""
    removed_count = F.size(id_list("exclusions"))
    added_count = F.size(id_list("extras"))
    lines = read_table(spark, data_dir, ORDER_LINES)
    return lines.select("*", removed_count.alias("removed"), added_count.alias("added"))


def expensive_non_bonus_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    above_price: int = 20,
    since: datetime.date = datetime.date(2021, 1, 1),
) -> DataFrame:
    """Return sales on or after `since` of named, non-bonus dishes priced over `above_price`."""
    sales, menu = read_tables(spark, data_dir, SALES, MENU)
    dishes = menu.filter(
        (F.col("price") > above_price) & (F.col("product_name") != BONUS_DISH)
    )
    return lookup(
        sales.filter(F.col("order_date") >= date_literal(since)), dishes, "product_id"
    )


def contradictory_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs with both a pickup and a cancellation reason, or explicitly with neither."""
    has_pickup = F.col("pickup_time") != NULL_TEXT
    has_reason = ~is_blank("cancellation")
    runs = read_table(spark, data_dir, RUNS)
    return runs.filter((has_pickup & has_reason) | (~has_pickup & ~has_reason))


def blank_extras_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by `extras IN ('', 'null', NULL)`, which is true or null, never false."""
    blank_flag = F.col("extras").isin(*BLANK_TEXTS, None).alias("is_blank")
    return (
        read_table(spark, data_dir, ORDER_LINES)
        .groupBy(blank_flag)
        .agg(F.count("*").alias("items"))
    )


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs per non-blank cancellation reason."""
    runs_with_reason = read_table(spark, data_dir, RUNS).filter(
        ~is_blank("cancellation")
    )
    return runs_with_reason.groupBy("cancellation").agg(F.count("*").alias("runs"))


def incomplete_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that have a customer ID but a null date or product ID."""
    is_incomplete = F.isnull("order_date") | F.isnull("product_id")
    return read_table(spark, data_dir, SALES).filter(
        F.isnotnull("customer_id") & is_incomplete
    )


def picked_up_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered runs with their raw, unparsed values."""
    return read_table(spark, data_dir, RUNS).filter(is_delivered())


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each delivery to a zone based on its distance."""
    km = F.col("km")
    zone = (
        F.when(km <= NEAR_KM, "near")
        .when(km <= MID_RANGE_KM, "middle")
        .when(km > MID_RANGE_KM, "far")
        .otherwise("unknown")
    )
    delivered = get_delivered_runs(read_table(spark, data_dir, RUNS))
    return delivered.select("order_id", "runner_id", zone.alias("zone"))


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by their number of items."""
    headers = build_order_headers(read_table(spark, data_dir, ORDER_LINES))
    return headers.groupBy("items").agg(F.count("*").alias("orders"))


def daily_and_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily restaurant revenue with the corresponding monthly total."""
    daily_revenue = (
        filter_on_menu(add_menu_prices(*read_tables(spark, data_dir, SALES, MENU)))
        .groupBy("order_date", truncate_to_month("order_date").alias("month"))
        .agg(F.sum("spent").alias("takings"))
    )
    monthly_revenue = daily_revenue.groupBy("month").agg(
        F.sum("takings").alias("month_takings")
    )
    return daily_revenue.join(monthly_revenue, "month").drop("month")


def longest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries with the maximum duration, including ties."""
    delivered = get_delivered_runs(read_table(spark, data_dir, RUNS))
    max_minutes = delivered.agg(F.max("minutes")).scalar()
    return delivered.filter(F.col("minutes") == max_minutes).select(
        "order_id", "runner_id", "minutes"
    )


def distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of order, customer and order time in the order lines."""
    lines = read_table(spark, data_dir, ORDER_LINES)
    return lines.select("order_id", "customer_id", "order_time").distinct()


def first_delivery_per_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each runner's earliest delivery; unparseable pickups sort last and order ID breaks ties."""
    delivered = get_delivered_runs(read_table(spark, data_dir, RUNS))
    pickups = delivered.select("runner_id", "order_id", "pickup_at")
    return first_per_group(pickups, ["runner_id"], ["pickup_at", "order_id"])
