"""Write the delivery tables: cleaned runs, ratings, order headers and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.delivery import trips
from tillwise.plans.delivery.cube import build_sales_cube
from tillwise.plans.delivery.pricing import DEFAULT_PRICES, PriceList
from tillwise.plans.delivery.runners import validate_ratings
from tillwise.plans.delivery.runs import clean_runs, build_order_headers
from tillwise.sources.dataset import Dataset
from tillwise.sources.schemas import ORDER_LINES, RATINGS, RUNS

CLEAN_RUNS = "clean_runner_orders"
ORDER_HEADERS = "order_headers"
DELIVERY = "delivery"
SALES_CUBE = "delivery_sales_cube"


def clean_runner_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write runs with parsed timestamps and measurements alongside the raw strings."""
    (runs,) = Dataset(spark, data_dir).read_checked(RUNS)
    return (
        Dataset.for_output(spark, output_dir)
        .table(CLEAN_RUNS)
        .replace(clean_runs(runs))
    )


def store_order_headers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per order, with its size, timestamp and customer."""
    (lines,) = Dataset(spark, data_dir).read_checked(ORDER_LINES)
    return (
        Dataset.for_output(spark, output_dir)
        .table(ORDER_HEADERS)
        .replace(build_order_headers(lines))
    )


def ratings_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ratings table without filtering and return its rows with validation results."""
    ratings, runs = Dataset(spark, data_dir).read_checked(RATINGS, RUNS)
    stored_ratings = (
        Dataset.for_output(spark, output_dir).table(RATINGS).replace(ratings)
    )
    return validate_ratings(stored_ratings, runs)


def delivery_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a summary of successful deliveries, including timing, distance, speed and rating."""
    inputs = Dataset(spark, data_dir).read_checked(ORDER_LINES, RUNS, RATINGS)
    table = Dataset.for_output(spark, output_dir).table(DELIVERY)
    return table.replace(trips.build_delivery_summary(*inputs))


def delivery_sales_cube(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    prices: PriceList = DEFAULT_PRICES,
) -> DataFrame:
    """Write the dashboard cube of delivered sales by month, pizza and runner, with subtotals."""
    lines, runs = Dataset(spark, data_dir).read_checked(ORDER_LINES, RUNS)
    table = Dataset.for_output(spark, output_dir).table(SALES_CUBE)
    return table.replace(build_sales_cube(lines, runs, prices))
