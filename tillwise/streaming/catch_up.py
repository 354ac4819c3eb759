"""Entry points for running the streaming jobs on a schedule over a dataset's directories.

Each invocation reads the files that have landed since the last one with the same `output_dir`,
updates the stored table in micro-batches, and returns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.corrections import union_runs_and_revenue
from tillwise.sources.dataset import Dataset
from tillwise.sources.schemas import (
    ORDER_LINES,
    MEMBERS,
    MENU,
    RECIPES,
    RUN_CHANGES,
    RUNS,
    SALES,
    TOPPINGS,
)
from tillwise.streaming import jobs
from tillwise.streaming.sources import stream_table


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the count and list value of pizzas ordered, by hour and pizza type."""
    order_lines = stream_table(Dataset(spark, data_dir), ORDER_LINES)
    return jobs.start_hourly_volume(
        order_lines, Dataset.for_output(spark, output_dir)
    ).wait()


def stream_points_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each customer's points balance."""
    source = Dataset(spark, data_dir)
    output = Dataset.for_output(spark, output_dir)
    menu, members = source.read_checked(MENU, MEMBERS)
    return jobs.start_points_balances(
        stream_table(source, SALES), menu, members, output
    ).wait()


def stream_order_pickups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each order's status and pickup wait time."""
    source = Dataset(spark, data_dir)
    output = Dataset.for_output(spark, output_dir)
    order_lines = stream_table(source, ORDER_LINES)
    runs = stream_table(source, RUNS)
    return jobs.start_order_pickups(order_lines, runs, output).wait()


def stream_ingredient_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily demand for each topping."""
    source = Dataset(spark, data_dir)
    output = Dataset.for_output(spark, output_dir)
    order_lines = stream_table(source, ORDER_LINES)
    recipes, toppings = source.read_checked(RECIPES, TOPPINGS)
    return jobs.start_ingredient_demand(order_lines, recipes, toppings, output).wait()


def stream_runner_success(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each runner's success rate, deduplicating resent runs."""
    runs = stream_table(Dataset(spark, data_dir), RUNS)
    return jobs.start_runner_success(runs, Dataset.for_output(spark, output_dir)).wait()


def stream_run_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply incoming changes to the stored runs and their daily revenue, and return both."""
    source = Dataset(spark, data_dir)
    output = Dataset.for_output(spark, output_dir)
    runs, order_lines = source.read_checked(RUNS, ORDER_LINES)
    jobs.start_run_corrections(
        stream_table(source, RUN_CHANGES), runs, order_lines, output
    ).wait()
    return union_runs_and_revenue(output)
