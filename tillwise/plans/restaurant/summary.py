"""Per-customer summary of purchases, membership and loyalty points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.operators.joins import merge_summaries
from tillwise.plans.restaurant.membership import get_enrolment_date_ranges
from tillwise.plans.restaurant.points import DEFAULT_SCHEME, PointsScheme
from tillwise.plans.restaurant.purchases import first_purchase


def build_customer_summary(
    visits: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    scheme: PointsScheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return one row per customer with a purchase or an enrolment.

    The "premember" columns cover visits before the customer's earliest enrolment.
    """
    is_premember = F.col("order_date") < F.col("join_date")
    purchase_totals = (
        visits.join(get_enrolment_date_ranges(members), "customer_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("order_date").alias("visit_days"),
            F.sum("spent").alias("total_spent"),
            F.sum(scheme.regular_points()).alias("points"),
            F.sum(F.when(is_premember, F.col("items"))).alias("premember_items"),
            F.sum(F.when(is_premember, F.col("spent"))).alias("premember_spent"),
        )
    )
    # Enrolments with a null customer_id identify no customer, so their join dates are ignored.
    join_dates = members.groupBy("customer_id").agg(
        F.min(F.when(F.isnotnull("customer_id"), F.col("join_date"))).alias("join_date")
    )
    return merge_summaries(
        ["customer_id"], purchase_totals, join_dates, first_purchase(visits, menu)
    ).select(
        "customer_id",
        "join_date",
        zero_if_null("visit_days").alias("visit_days"),
        "total_spent",
        "points",
        F.col("product_name").alias("first_product"),
        zero_if_null("premember_items").alias("premember_items"),
        "premember_spent",
    )
