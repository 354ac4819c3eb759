"""Entry points for the restaurant queries, each run against the dataset in `data_dir`."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.restaurant import baskets, membership, points, purchases
from tillwise.plans.restaurant.points import DEFAULT_SCHEME, PointsScheme
from tillwise.plans.restaurant.purchases import (
    BONUS_DISH,
    add_menu_prices,
    aggregate_visits,
)
from tillwise.sources.dataset import read_table, read_tables
from tillwise.sources.schemas import MEMBERS, MENU, SALES


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total spend per customer."""
    return purchases.customer_spend(
        add_menu_prices(*read_tables(spark, data_dir, SALES, MENU))
    )


def customer_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct visit days per customer."""
    return purchases.customer_visit_days(read_table(spark, data_dir, SALES))


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first dish each customer purchased."""
    sales, menu = read_tables(spark, data_dir, SALES, MENU)
    return purchases.first_purchase(add_menu_prices(sales, menu), menu)


def top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling dish and its sales count."""
    return purchases.top_product(*read_tables(spark, data_dir, SALES, MENU))


def top_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who bought the best seller, with their purchase counts."""
    return purchases.top_product_buyers(read_table(spark, data_dir, SALES))


def favourite_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most purchased products, including ties."""
    return purchases.favourite_products(read_table(spark, data_dir, SALES))


def first_member_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first dish each member purchased after joining."""
    sales, menu, members = read_tables(spark, data_dir, SALES, MENU, MEMBERS)
    return membership.first_member_purchase(
        aggregate_visits(add_menu_prices(sales, menu)), members, menu
    )


def last_premember_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dishes each member purchased on their last visit before joining."""
    return membership.last_premember_purchases(
        *read_tables(spark, data_dir, SALES, MEMBERS, MENU)
    )


def last_premember_purchase_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single last dish each member purchased before joining, with its date and price."""
    sales, menu, members = read_tables(spark, data_dir, SALES, MENU, MEMBERS)
    visits = aggregate_visits(add_menu_prices(sales, menu))
    return membership.last_premember_purchase_one(visits, members, menu)


def premember_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's item count and total spend before joining."""
    sales, menu, members = read_tables(spark, data_dir, SALES, MENU, MEMBERS)
    return membership.premember_totals(add_menu_prices(sales, menu), members)


def member_visit_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member count and spend for each visit number."""
    sales, menu, members = read_tables(spark, data_dir, SALES, MENU, MEMBERS)
    return membership.member_visit_spend(
        aggregate_visits(add_menu_prices(sales, menu)), members
    )


def membership_spend_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare members' visits and spend in their first four weeks with the previous four."""
    sales, menu, members = read_tables(spark, data_dir, SALES, MENU, MEMBERS)
    return membership.compute_membership_spend_lift(
        aggregate_visits(add_menu_prices(sales, menu)), members
    )


def member_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly member retention for each join-month cohort."""
    return membership.compute_member_cohort_retention(
        *read_tables(spark, data_dir, SALES, MEMBERS)
    )


def loyalty_points(
    spark: SparkSession,
    data_dir: str,
    *,
    bonus_dish: str = BONUS_DISH,
    scheme: PointsScheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return each customer's loyalty points, excluding the new-member promotion."""
    sales, menu = read_tables(spark, data_dir, SALES, MENU)
    return points.loyalty_points(add_menu_prices(sales, menu, bonus_dish), scheme)


def legacy_promo_points(
    spark: SparkSession,
    data_dir: str,
    *,
    excluded_customer: str = points.EXCLUDED_CUSTOMER,
    bonus_dish: str = BONUS_DISH,
    scheme: PointsScheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return points under the legacy rule: each of a promotion day's n sales counts n times."""
    sales, menu, members = read_tables(spark, data_dir, SALES, MENU, MEMBERS)
    visits = aggregate_visits(add_menu_prices(sales, menu, bonus_dish))
    return points.legacy_promo_points(
        visits, members, excluded_customer, scheme, sized_by=sales
    )


def member_statement(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime.date = points.STATEMENT_DATE,
    bonus_dish: str = BONUS_DISH,
    scheme: PointsScheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return each member's points as of the statement date, including the first-week promotion."""
    sales, menu, members = read_tables(spark, data_dir, SALES, MENU, MEMBERS)
    return points.member_statement(
        add_menu_prices(sales, menu, bonus_dish), members, as_of, scheme
    )


def points_after_lapses(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime.date | None = None,
    lapse_days: int = points.POINTS_EXPIRY_DAYS,
    bonus_dish: str = BONUS_DISH,
    scheme: PointsScheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return the points each customer would lose if points expired after prolonged inactivity."""
    sales, menu = read_tables(spark, data_dir, SALES, MENU)
    visits = aggregate_visits(add_menu_prices(sales, menu, bonus_dish))
    return points.points_after_lapses(visits, as_of, lapse_days, scheme)


def flag_promo_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales made to members and sales made in their first week of membership."""
    return points.flag_promo_week_sales(*read_tables(spark, data_dir, SALES, MEMBERS))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of up to four products purchased in the same visit."""
    return baskets.find_frequent_itemsets(read_table(spark, data_dir, SALES))
