"""Ad hoc sorting, ranking and top-k queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import nulls_last
from tillwise.operators.ranking import top_k
from tillwise.plans.restaurant.purchases import (
    customer_spend,
    filter_on_menu,
    add_menu_prices,
)
from tillwise.sources.dataset import read_table, read_tables
from tillwise.sources.schemas import ORDER_LINES, MENU, RATINGS, SALES


def first_pizza_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first pizza that each customer ordered."""
    sort_cols = ["order_time", "order_id", "pizza_id"]
    window = Window.partitionBy("customer_id").orderBy(*nulls_last(*sort_cols))
    # Spark applies the rank filter in every task before the shuffle, so skewed customer keys stay cheap.
    ranked = read_table(spark, data_dir, ORDER_LINES).withColumn(
        "place", F.row_number().over(window)
    )
    return ranked.filter(F.col("place") == 1).select("customer_id", *sort_cols)


def rating_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rating per runner, sorted by runner, then by rating descending with nulls first."""
    return (
        read_table(spark, data_dir, RATINGS)
        .groupBy("runner_id", "rating")
        .agg(F.count("*").alias("times"))
        .orderBy(F.asc_nulls_last("runner_id"), F.desc_nulls_first("rating"))
    )


def customers_by_dish_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's item count and spend, sorted by mean dish price descending."""
    mean_price = F.col("total_spent") / F.col("items")
    return (
        filter_on_menu(add_menu_prices(*read_tables(spark, data_dir, SALES, MENU)))
        .groupBy("customer_id")
        .agg(F.sum("items").alias("items"), F.sum("spent").alias("total_spent"))
        .orderBy(F.desc_nulls_last(mean_price), F.asc_nulls_last("customer_id"))
    )


def top_spenders(spark: SparkSession, data_dir: str, *, places: int = 10) -> DataFrame:
    """Return the top customers by total spend."""
    spend = customer_spend(add_menu_prices(*read_tables(spark, data_dir, SALES, MENU)))
    return top_k(spend, "total_spent", ["customer_id"], places)
