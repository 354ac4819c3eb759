"""Loyalty points: a rate per currency unit, multiplied for the bonus dish and for new members."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.functions.times import date_literal
from tillwise.operators.joins import (
    partitioned_lookup,
    force_sort_merge_join,
    drop_null_rows,
)
from tillwise.operators.skew import estimate_partition_count
from tillwise.operators.temporal import expand_intervals_to_days
from tillwise.plans.restaurant.membership import get_enrolment_date_ranges
from tillwise.plans.restaurant.purchases import filter_on_menu

STATEMENT_DATE = datetime.date(2021, 1, 31)
EXCLUDED_CUSTOMER = ""
POINTS_EXPIRY_DAYS = 90


@dataclass(frozen=True)
class PointsScheme:
    """Rules for earning points. The bonus dish and promotion multipliers do not stack."""

    rate: int = 10
    multiplier: int = 2
    promo_days: int = 7

    def points(self, eligible_spend: Column) -> Column:
        """Compute points for `spent`, applying the multiplier to the `eligible_spend` portion."""
        return (
            F.col("spent") + zero_if_null(eligible_spend) * (self.multiplier - 1)
        ) * self.rate

    def regular_points(self) -> Column:
        """Compute points for a purchase outside any promotion."""
        return self.points(F.col("bonus_spent"))

    def promoted_points(self) -> Column:
        """Compute points including promotions. Requires `in_promo` from `add_promotion_columns`."""
        eligible_spend = F.when(F.col("in_promo"), F.col("spent")).otherwise(
            F.col("bonus_spent")
        )
        return self.points(eligible_spend)


DEFAULT_SCHEME = PointsScheme()


def build_promotion_days(
    members: DataFrame, scheme: PointsScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return one row per customer and date in the promotion period of any of their enrolments."""
    return expand_intervals_to_days(
        members, ["customer_id"], "join_date", scheme.promo_days, "order_date"
    )


def add_promotion_columns(
    df: DataFrame, promotion_days: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Add `in_promo`, `promo_day` and the active `promotions` count from `build_promotion_days`."""
    column_mapping = {"days_since_start": "promo_day", "open_intervals": "promotions"}
    promotion_days = promotion_days.withColumnsRenamed(column_mapping)
    joined = partitioned_lookup(
        df, promotion_days, ["customer_id", "order_date"], "left", sized_by
    )
    return joined.withColumn("in_promo", F.isnotnull("promo_day"))


def loyalty_points(
    purchases: DataFrame, scheme: PointsScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Compute each customer's points, ignoring the new-member promotion."""
    total_points = F.sum(scheme.regular_points()).alias("points")
    return filter_on_menu(purchases).groupBy("customer_id").agg(total_points)


def member_statement(
    purchases: DataFrame,
    members: DataFrame,
    as_of: datetime.date = STATEMENT_DATE,
    scheme: PointsScheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Compute each member's points, with promotions, for purchases on or before `as_of`."""
    purchases_to_date = filter_on_menu(purchases).filter(
        F.col("order_date") <= date_literal(as_of)
    )
    balances = (
        add_promotion_columns(purchases_to_date, build_promotion_days(members, scheme))
        .groupBy("customer_id")
        .agg(F.sum(scheme.promoted_points()).alias("points"))
    )
    member_ids = drop_null_rows(members, "customer_id").select("customer_id")
    member_ids = member_ids.repartition(
        estimate_partition_count(member_ids), "customer_id"
    ).distinct()
    return balances.join(force_sort_merge_join(member_ids), "customer_id")


def points_after_lapses(
    visits: DataFrame,
    as_of: datetime.date | None = None,
    expiry_days: int = POINTS_EXPIRY_DAYS,
    scheme: PointsScheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Split each non-null customer's regular points on `as_of` into `lapsed` and `balance`.

    Models the impact of expiring all points after more than `expiry_days` without a visit.
    `as_of` defaults to the latest visit date in the data, so every dated sale is included.
    """
    as_of_date = (
        date_literal(as_of) if as_of else visits.agg(F.max("order_date")).scalar()
    )
    latest_first = Window.partitionBy("customer_id").orderBy(F.desc("order_date"))
    gap_days = F.datediff(
        F.coalesce(F.lag("order_date").over(latest_first), "today"), "order_date"
    )
    is_expired = F.col("longest_absence_since") > expiry_days
    points = scheme.regular_points()
    return (
        drop_null_rows(visits, "customer_id")
        .withColumn("today", as_of_date)
        .filter(F.col("order_date") <= F.col("today"))
        .withColumn("absence", gap_days)
        .withColumn("longest_absence_since", F.max("absence").over(latest_first))
        .groupBy("customer_id")
        .agg(
            zero_if_null(F.sum(F.when(is_expired, points))).alias("lapsed"),
            zero_if_null(F.sum(F.when(~is_expired, points))).alias("balance"),
        )
    )


def legacy_promo_points(
    visits: DataFrame,
    members: DataFrame,
    excluded_customer: str = EXCLUDED_CUSTOMER,
    scheme: PointsScheme = DEFAULT_SCHEME,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute points under the legacy rules, for reconciliation with older statements.

    This differs from `member_statement` in four ways. On a promotion day, points are
    multiplied by that day's sale count and active promotion count. Dishes with a null name earn
    the bonus. There is no cut-off date. All customers except `excluded_customer` are included,
    whether or not they are members.

    Unless `visits` is materialized, pass the source sales as `sized_by`; they are cheaper to count.
    """
    fanout = F.col("sales") * F.col("promotions")
    promo_points = fanout * scheme.points(F.col("spent"))
    regular_points = scheme.points(
        zero_if_null("bonus_spent") + zero_if_null("unnamed_spent")
    )
    eligible_visits = filter_on_menu(visits).filter(
        F.col("customer_id") != excluded_customer
    )
    return (
        add_promotion_columns(
            eligible_visits, build_promotion_days(members, scheme), sized_by
        )
        .groupBy("customer_id")
        .agg(
            F.sum(
                F.when(F.col("in_promo"), promo_points).otherwise(regular_points)
            ).alias("promotion")
        )
    )


def flag_promo_week_sales(
    sales: DataFrame, members: DataFrame, scheme: PointsScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return one row per sale with its membership status and promotion day on the order date."""
    joined = partitioned_lookup(
        sales, get_enrolment_date_ranges(members), ["customer_id"], "left"
    )
    is_member = (F.col("join_date") <= F.col("order_date")).eqNullSafe(True)
    flagged = joined.select(*sales.columns, is_member.alias("is_member"))
    return add_promotion_columns(
        flagged, build_promotion_days(members, scheme), sized_by=sales
    ).select(*flagged.columns, "in_promo", "promo_day")
