"""Report jobs that run a set of related queries and publish each result as a table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.joins import merge_summaries
from tillwise.plans.delivery import orders, pricing, runners, trips, waits
from tillwise.plans.delivery.runs import (
    parse_runs,
    aggregate_placed_orders,
    with_delivery_weight,
)
from tillwise.plans.restaurant import membership, points, purchases
from tillwise.plans.restaurant.summary import build_customer_summary
from tillwise.scratch import materialize
from tillwise.sources import schemas
from tillwise.sources.dataset import Dataset
from tillwise.sources.schemas import ORDER_LINES, RUNS


def loyalty_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    bonus_dish: str = purchases.BONUS_DISH,
    scheme: points.PointsScheme = points.DEFAULT_SCHEME,
    as_of: datetime.date = points.STATEMENT_DATE,
    excluded_customer: str = points.EXCLUDED_CUSTOMER,
) -> DataFrame:
    """Publish all restaurant report tables and return the per-customer summary."""
    input_tables = schemas.SALES, schemas.MENU, schemas.MEMBERS
    sales, menu, members = Dataset(spark, data_dir).read_checked(*input_tables)
    output = Dataset.for_output(spark, output_dir)
    # Most queries only need customer-day grain, so price and aggregate the sales once.
    priced_sales = purchases.add_menu_prices(sales, menu, bonus_dish)
    visits = output.table("visits").replace(purchases.aggregate_visits(priced_sales))
    report_tables = {
        "customer_summary": build_customer_summary(visits, members, menu, scheme),
        "customer_spend": purchases.customer_spend(visits),
        "customer_visit_days": purchases.customer_visit_days(visits),
        "first_purchase": purchases.first_purchase(visits, menu),
        "top_product": purchases.top_product(sales, menu),
        "top_product_buyers": purchases.top_product_buyers(sales),
        "favourite_products": purchases.favourite_products(sales),
        "first_member_purchase": membership.first_member_purchase(
            visits, members, menu
        ),
        "last_premember_purchases": membership.last_premember_purchases(
            sales, members, menu
        ),
        "last_premember_purchase_one": membership.last_premember_purchase_one(
            visits, members, menu
        ),
        "premember_totals": membership.premember_totals(visits, members),
        "loyalty_points": points.loyalty_points(visits, scheme),
        "member_statement": points.member_statement(visits, members, as_of, scheme),
        "legacy_promo_points": points.legacy_promo_points(
            visits, members, excluded_customer, scheme
        ),
    }
    return output.publish(report_tables)["customer_summary"]


def order_metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all order volume report tables and return a single row of summary counts."""
    lines, runs = Dataset(spark, data_dir).read_checked(ORDER_LINES, RUNS)
    output = Dataset.for_output(spark, output_dir)
    change_counts = output.table("customer_changes").replace(
        orders.count_customer_changes(lines, runs)
    )
    report_tables = {
        "order_headlines": orders.compute_summary_counts(lines, runs),
        "customer_item_counts": orders.count_customer_items(lines),
        "runner_deliveries": runners.runner_deliveries(runs),
        "modified_item_counts": orders.count_modified_items(change_counts),
        "legacy_modified_item_counts": orders.count_modified_items(
            change_counts, legacy=True
        ),
        "both_changes_by_rule": orders.both_changes_by_rule(change_counts),
        "hourly_volume": orders.hourly_volume(lines),
        "hour_of_day_volume": orders.hour_of_day_volume(lines),
        "weekday_volume": orders.weekday_volume(lines),
    }
    return output.publish(report_tables)["order_headlines"]


def runner_experience_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all runner, wait time and trip report tables and return the runner scorecard."""
    input_tables = schemas.RUNNERS, RUNS, schemas.RATINGS, ORDER_LINES
    registered_runners, runs, ratings, lines = Dataset(spark, data_dir).read_checked(
        *input_tables
    )
    # Materialize so each large table is scanned and parsed or aggregated once for all queries.
    runs = materialize(parse_runs(runs), "parsed-runs")
    lines = materialize(aggregate_placed_orders(lines), "placed-orders")
    report_tables = {
        "runner_scorecard": runners.build_runner_scorecard(
            registered_runners, runs, ratings, lines
        ),
        "runner_speed_trend": trips.compute_runner_speed_trend(runs),
        "prep_time_by_size": waits.prep_time_by_size(lines, runs),
        "customer_delivery_averages": trips.compute_customer_averages(
            lines, runs, delivery_time_min="minutes", avg_distance_km="km"
        ),
        "pickup_delay": waits.pickup_delay(lines, runs),
        "legacy_pickup_delay": waits.legacy_pickup_delay(lines, runs),
        "duration_range": trips.duration_range(lines, runs),
        "delivery_speed": trips.compute_delivery_speed(runs),
        "runner_success_rate": runners.runner_success_rate(runs),
        "weekly_signups": runners.weekly_signups(registered_runners),
    }
    return Dataset.for_output(spark, output_dir).publish(report_tables)[
        "runner_scorecard"
    ]


def revenue_and_profit_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    prices: pricing.PriceList = pricing.DEFAULT_PRICES,
) -> DataFrame:
    """Publish priced lines and per-order profit; return revenue by scheme and total profit.

    Each delivered line is written once, with its order's delivery count in `deliveries`.
    """
    lines, runs, pizza_names = Dataset(spark, data_dir).read_checked(
        ORDER_LINES, RUNS, schemas.PIZZA_NAMES
    )
    output = Dataset.for_output(spark, output_dir)
    line_costs = pricing.compute_line_costs(lines, pizza_names, prices)
    published = output.publish(
        {
            "priced_lines": with_delivery_weight(line_costs, runs),
            "order_profit": pricing.order_profit(lines, runs, pizza_names, prices),
        }
    )
    totals = merge_summaries(
        [],
        pricing.sum_revenue(published["priced_lines"]),
        pricing.total_profit(published["order_profit"]),
    )
    return output.table("revenue_and_profit").replace(
        pricing.cast_to_double(totals, "profit")
    )
