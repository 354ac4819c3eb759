"""Member purchases before and after enrolment.

A customer may have enrolled more than once, so each function states which enrolment it uses.
`visits` are purchases with one row per customer and day; see `purchases.aggregate_visits`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.functions.times import truncate_to_month, calendar_months_between
from tillwise.operators.joins import (
    lookup,
    force_sort_merge_join,
    union_by_name,
    drop_null_rows,
)
from tillwise.operators.ranking import first_per_group, last_per_group
from tillwise.operators.skew import repartition_and_group
from tillwise.operators.temporal import Side, Total, compute_running_aggregates
from tillwise.plans.restaurant.purchases import first_purchase, filter_on_menu


def get_enrolment_date_ranges(members: DataFrame) -> DataFrame:
    """Return the earliest and latest `join_date` for each member with a dated enrolment."""
    enrolments = drop_null_rows(members, "customer_id", "join_date")
    date_bounds = F.min("join_date").alias("join_date"), F.max("join_date").alias(
        "last_join_date"
    )
    return force_sort_merge_join(
        repartition_and_group(enrolments, "customer_id").agg(*date_bounds)
    )


def first_member_purchase(
    visits: DataFrame, members: DataFrame, menu: DataFrame
) -> DataFrame:
    """Return each member's first on-menu dish on or after their earliest enrolment."""
    joined = visits.join(get_enrolment_date_ranges(members), "customer_id")
    return first_purchase(
        joined.filter(F.col("order_date") >= F.col("join_date")), menu
    )


def _filter_before_last_enrolment(visits: DataFrame, members: DataFrame) -> DataFrame:
    joined = visits.join(get_enrolment_date_ranges(members), "customer_id")
    return joined.filter(F.col("order_date") < F.col("last_join_date")).select(
        *visits.columns
    )


def last_premember_purchases(
    sales: DataFrame, members: DataFrame, menu: DataFrame
) -> DataFrame:
    """Return all dishes from each member's last visit before their latest enrolment.

    The visit is selected from all sales, so a visit with only off-menu products yields no rows.
    """
    visit_dates = sales.select("customer_id", "order_date").distinct()
    last_visit_dates = (
        _filter_before_last_enrolment(visit_dates, members)
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("order_date"))
    )
    last_visit_sales = lookup(
        force_sort_merge_join(sales), last_visit_dates, ["customer_id", "order_date"]
    )
    return lookup(last_visit_sales, menu, "product_id").select(
        "customer_id", "product_name"
    )


def last_premember_purchase_one(
    visits: DataFrame, members: DataFrame, menu: DataFrame
) -> DataFrame:
    """Return each member's last dish before their latest enrolment, with the next enrolment date.

    Ties are broken by lowest product id, then by smallest name and price.
    """
    dishes = filter_on_menu(visits).select(
        "customer_id", "order_date", F.col("dish_id").alias("product_id")
    )
    last_purchases = last_per_group(
        _filter_before_last_enrolment(dishes, members), ["customer_id"], ["order_date"]
    )
    with_next_enrolment = (
        lookup(force_sort_merge_join(members), last_purchases, "customer_id")
        .filter(F.col("join_date") > F.col("order_date"))
        .groupBy("customer_id", "order_date", "product_id")
        .agg(F.min("join_date").alias("join_date"))
    )
    product_details = first_per_group(menu, ["product_id"], ["product_name", "price"])
    return lookup(with_next_enrolment, product_details, "product_id").select(
        "customer_id", "join_date", "order_date", "product_id", "product_name", "price"
    )


def premember_totals(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Sum items and spend before enrolment, counting each purchase once per later enrolment."""
    menu_purchases = filter_on_menu(purchases)
    events = union_by_name(
        menu_purchases.select(
            "customer_id", F.col("order_date").alias("date"), "items", "spent"
        ),
        members.select(
            "customer_id", F.col("join_date").alias("date"), F.lit(1).alias("joins")
        ),
    )
    prior_totals = {name: Total(name, Side.BEFORE) for name in ("items", "spent")}
    timeline = compute_running_aggregates(
        events, ["customer_id"], "date", prior_totals, tallies=["joins"]
    )
    return (
        drop_null_rows(timeline, "joins", "items")
        .groupBy("customer_id")
        .agg(
            F.sum(F.col("items") * F.col("joins")).alias("items"),
            F.sum(F.col("spent") * F.col("joins")).alias("total_spent"),
        )
    )


def member_visit_spend(visits: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the member count and total spend by visit number since the earliest enrolment."""
    visit_no = F.row_number().over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return (
        visits.join(get_enrolment_date_ranges(members), "customer_id")
        .filter(F.col("order_date") >= F.col("join_date"))
        .withColumn("visit_no", visit_no)
        .groupBy("visit_no")
        .agg(
            F.count("*").alias("members"),
            zero_if_null(F.sum("spent")).alias("total_spent"),
        )
    )


def compute_membership_spend_lift(
    visits: DataFrame, members: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compare each member's visits and spend before and after their earliest enrolment.

    Both periods span `window_days`, and the enrolment date falls in the later one.
    """
    day_offset = F.datediff("order_date", "join_date")
    is_before = day_offset.between(-window_days, -1)
    is_after = day_offset.between(0, window_days - 1)
    spent = F.col("spent")
    return (
        get_enrolment_date_ranges(members)
        .join(visits, "customer_id", "left")
        .groupBy("customer_id", "join_date")
        .agg(
            F.count_if(is_before).alias("visits_before"),
            F.count_if(is_after).alias("visits_after"),
            zero_if_null(F.sum(F.when(is_before, spent))).alias("spent_before"),
            zero_if_null(F.sum(F.when(is_after, spent))).alias("spent_after"),
        )
        .withColumn("spend_change", F.col("spent_after") - F.col("spent_before"))
    )


def compute_member_cohort_retention(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort that made a purchase in each month since joining."""
    cohorts = get_enrolment_date_ranges(members).withColumn(
        "cohort_month", truncate_to_month("join_date")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    monthly_activity = sales.groupBy(
        "customer_id", truncate_to_month("order_date").alias("month")
    ).agg(F.max("order_date").alias("last_visit"))
    active_counts = (
        monthly_activity.join(cohorts, "customer_id")
        .filter(F.col("last_visit") >= F.col("join_date"))
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(F.count("*").alias("active_members"))
    )
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_members",
        (F.col("active_members") / F.col("cohort_size")).alias("retention"),
    )
