"""Ad hoc aggregation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.times import WEEKDAYS, truncate_to_month
from tillwise.operators.joins import lookup
from tillwise.plans.restaurant.purchases import filter_on_menu, add_menu_prices
from tillwise.sources.dataset import read_table, read_tables
from tillwise.sources.schemas import ORDER_LINES, MENU, RATINGS, SALES


def daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per day and product."""
    sales = read_table(spark, data_dir, SALES)
    return sales.groupBy("order_date", "product_id").agg(F.count("*").alias("sales"))


def monthly_pizza_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pizzas ordered per month."""
    month = truncate_to_month("order_time").alias("month")
    return (
        read_table(spark, data_dir, ORDER_LINES)
        .groupBy(month)
        .agg(F.count("*").alias("items"))
    )


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the total sales count and date range."""
    return read_table(spark, data_dir, SALES).agg(
        F.count("*").alias("sales"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating records and non-null ratings per runner."""
    by_runner = read_table(spark, data_dir, RATINGS).groupBy("runner_id")
    return by_runner.agg(
        F.count("*").alias("records"), F.count("rating").alias("marks")
    )


def distinct_customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct customers who bought each product."""
    by_product = read_table(spark, data_dir, SALES).groupBy("product_id")
    return by_product.agg(F.count_distinct("customer_id").alias("customers"))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue per product on the menu."""
    purchases = filter_on_menu(
        add_menu_prices(*read_tables(spark, data_dir, SALES, MENU))
    )
    by_product = purchases.groupBy(F.col("dish_id").alias("product_id"))
    return by_product.agg(F.sum("spent").alias("takings"))


def weekend_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each customer's weekend and workday spend; sales with a null date count towards neither."""
    purchases = filter_on_menu(
        add_menu_prices(*read_tables(spark, data_dir, SALES, MENU))
    )
    is_weekend = F.weekday("order_date") >= WEEKDAYS.index("saturday")
    spent = F.col("spent")
    return purchases.groupBy("customer_id").agg(
        F.sum(F.when(is_weekend, spent).otherwise(0)).alias("weekend_spent"),
        F.sum(F.when(~is_weekend, spent).otherwise(0)).alias("workday_spent"),
    )


def mean_runner_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each runner's mean rating, including out-of-range ratings."""
    by_runner = read_table(spark, data_dir, RATINGS).groupBy("runner_id")
    return by_runner.agg(F.avg("rating").alias("mean_rating"))


def customer_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first and last visit dates and the days between them."""
    return (
        read_table(spark, data_dir, SALES)
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_visit"),
            F.max("order_date").alias("last_visit"),
        )
        .withColumn("span_days", F.datediff("last_visit", "first_visit"))
    )


def largest_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's maximum daily sales count and total sales count."""
    visits = (
        read_table(spark, data_dir, SALES).groupBy("customer_id", "order_date").count()
    )
    return visits.groupBy("customer_id").agg(
        F.max("count").alias("largest_visit"), F.sum("count").alias("sales")
    )


def dishes_tried(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each customer's distinct dish names in sorted order; menu size bounds the length."""
    sales, menu = read_tables(spark, data_dir, SALES, MENU)
    dishes = menu.select("product_id", "product_name").distinct()
    customer_dishes = (
        lookup(sales, dishes, "product_id")
        .select("customer_id", "product_name")
        .distinct()
    )
    names = F.expr("listagg(product_name, ', ') WITHIN GROUP (ORDER BY product_name)")
    return customer_dishes.groupBy("customer_id").agg(names.alias("dishes"))
