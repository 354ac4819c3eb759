"""Ad hoc queries that join, union and reshape tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.functions.id_lists import item_id
from tillwise.functions.times import truncate_to_day
from tillwise.operators.joins import (
    flag_matches,
    lookup,
    lookup_columns,
    union_by_name,
    with_group_aggregates,
    drop_null_rows,
)
from tillwise.operators.ranking import filter_group_max
from tillwise.operators.temporal import (
    Side,
    Total,
    asof_join,
    inequality_join,
    interval_join,
)
from tillwise.plans.delivery.runs import get_delivered_runs
from tillwise.plans.delivery.tickets import (
    CHANGE_SLOTS,
    build_topping_catalogue,
    with_change_slots,
)
from tillwise.plans.quality.missing import FREE_TEXT_COLUMNS
from tillwise.plans.restaurant.membership import get_enrolment_date_ranges
from tillwise.plans.restaurant.points import DEFAULT_SCHEME
from tillwise.sources import schemas
from tillwise.sources.dataset import read_table, read_tables
from tillwise.sources.schemas import ORDER_LINES, MEMBERS, MENU, RATINGS, RUNS, SALES

_CUSTOMER_KEYS = ["customer_id"]
_RUN_KEYS = ["order_id", "runner_id"]


def sales_with_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to all menu rows with the same `product_id`."""
    return lookup(*read_tables(spark, data_dir, SALES, MENU), "product_id")


def lines_with_pizza_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each order line to all pizza names with the same `pizza_id`."""
    return lookup(
        *read_tables(spark, data_dir, ORDER_LINES, schemas.PIZZA_NAMES),
        "pizza_id",
        "left",
    )


def runs_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join runs to deduplicated ratings on order and runner."""
    runs, ratings = read_tables(spark, data_dir, RUNS, RATINGS)
    return lookup(
        runs.select(*_RUN_KEYS, "pickup_time"), ratings.distinct(), _RUN_KEYS, "left"
    )


def runs_with_feedback_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each run has a non-null rating, without duplicating runs."""
    runs, ratings = read_tables(spark, data_dir, RUNS, RATINGS)
    return flag_matches(
        runs.select(*_RUN_KEYS),
        drop_null_rows(ratings, "rating"),
        _RUN_KEYS,
        "is_rated",
    )


def dish_sales_to_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dish's total sales and its sales to customers who had already enrolled."""
    sales, menu, members = read_tables(spark, data_dir, SALES, MENU, MEMBERS)
    counts = (
        lookup(sales, get_enrolment_date_ranges(members), _CUSTOMER_KEYS, "left")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sales"),
            F.count_if(F.col("order_date") >= F.col("join_date")).alias("member_sales"),
        )
    )
    totals = [F.sum(name).alias(name) for name in ("sales", "member_sales")]
    return lookup(menu, counts, "product_id").groupBy("product_name").agg(*totals)


def sales_around_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each enrolment, count the customer's sales before the join date and on or after it."""
    members, sales = read_tables(spark, data_dir, MEMBERS, SALES)
    measures = {
        "sales_before": Total("sale", Side.BEFORE),
        "sales_since": Total("sale", Side.FROM),
    }
    sale_events = sales.withColumn("sale", F.lit(1))
    counts = inequality_join(
        members, sale_events, _CUSTOMER_KEYS, "join_date", "order_date", measures
    )
    return counts.withColumns({name: zero_if_null(name) for name in measures})


def first_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales in the first week of each enrolment, with the day within that week."""
    sales, members = read_tables(spark, data_dir, SALES, MEMBERS)
    promo_days = DEFAULT_SCHEME.promo_days
    return interval_join(
        sales, members, _CUSTOMER_KEYS, "order_date", "join_date", promo_days
    )


def visit_before_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products from the customer's last visit before each distinct enrolment."""
    members, sales = read_tables(spark, data_dir, MEMBERS, SALES)
    sale_counts = sales.groupBy(*sales.columns).agg(F.count("*").alias("sales"))
    return asof_join(
        members.distinct(),
        sale_counts,
        _CUSTOMER_KEYS,
        "join_date",
        "order_date",
        Side.BEFORE,
    )


def visit_after_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's first visit on or after each enrolment, with its lowest product ID."""
    members, sales = read_tables(spark, data_dir, MEMBERS, SALES)
    visits = sales.groupBy("customer_id", "order_date").agg(
        F.min("product_id").alias("product_id")
    )
    return asof_join(
        members, visits, _CUSTOMER_KEYS, "join_date", "order_date", Side.FROM, "left"
    )


def busiest_days_per_pizza(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates with the highest volume for each pizza, including ties."""
    daily_counts = (
        drop_null_rows(
            read_table(spark, data_dir, ORDER_LINES), "pizza_id", "order_time"
        )
        .groupBy("pizza_id", truncate_to_day("order_time").alias("order_date"))
        .agg(F.count("*").alias("items"))
    )
    return filter_group_max(daily_counts, ["pizza_id"], "items")


def named_change_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the topping names for each order line's four change slots."""
    lines, toppings = read_tables(spark, data_dir, ORDER_LINES, schemas.TOPPINGS)
    topping_ids = [item_id(slot).alias(slot) for slot in CHANGE_SLOTS]
    slots = with_change_slots(lines).select("order_id", "pizza_id", *topping_ids)
    output_names = {slot: f"{slot}_name" for slot in CHANGE_SLOTS}
    return lookup_columns(slots, build_topping_catalogue(toppings), output_names).drop(
        *CHANGE_SLOTS
    )


def lines_with_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line that has a non-null order ID, with its order's pizza count."""
    lines = read_table(spark, data_dir, ORDER_LINES).select(
        "order_id", "customer_id", "pizza_id"
    )
    return with_group_aggregates(
        lines, ["order_id"], F.count("*").alias("number_pizza")
    )


def unpivoted_run_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each run's free-text columns to one row per field, keeping nulls."""
    runs = read_table(spark, data_dir, RUNS)
    return runs.unpivot(_RUN_KEYS, list(FREE_TEXT_COLUMNS[RUNS]), "field", "value")


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union order lines, pickups and corrections into a single event log."""
    lines, runs, changes = read_tables(
        spark, data_dir, ORDER_LINES, RUNS, schemas.RUN_CHANGES
    )

    def to_events(df: DataFrame, event_type: str, time_col: str) -> DataFrame:
        return df.select(
            "order_id",
            F.lit(event_type).alias("event"),
            F.col(time_col).alias("event_time"),
        )

    return union_by_name(
        to_events(lines, "ordered", "order_time"),
        to_events(get_delivered_runs(runs), "picked_up", "pickup_at"),
        to_events(changes, "corrected", "changed_at"),
    )
