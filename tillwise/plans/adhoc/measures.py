"""Ad hoc queries that compute date, time, distance and pay metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import times
from tillwise.functions.numbers import rounded_ratio
from tillwise.operators.joins import lookup
from tillwise.plans.delivery.pricing import DEFAULT_PRICES
from tillwise.plans.delivery.runs import (
    get_delivered_runs,
    build_order_headers,
    parse_runs,
)
from tillwise.plans.restaurant.points import DEFAULT_SCHEME
from tillwise.sources.dataset import read_table, read_tables
from tillwise.sources.schemas import ORDER_LINES, MEMBERS, RUNS, SALES


def promotion_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the inclusive promotion end date to each enrolment."""
    promo_end = F.date_add("join_date", DEFAULT_SCHEME.promo_days - 1)
    return read_table(spark, data_dir, MEMBERS).withColumn("promo_end", promo_end)


def hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct orders picked up in each calendar hour."""
    hour = times.truncate_to_hour("pickup_at").alias("hour_start")
    delivered = get_delivered_runs(read_table(spark, data_dir, RUNS))
    return delivered.groupBy(hour).agg(F.count_distinct("order_id").alias("pickups"))


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count restaurant sales by day of the week."""
    weekday = times.weekday_name("order_date").alias("weekday")
    return (
        read_table(spark, data_dir, SALES)
        .groupBy(weekday)
        .agg(F.count("*").alias("sales"))
    )


def weekly_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolments by week of the year, with weeks numbered from 1 January."""
    week = times.week_from_jan1("join_date").alias("weekly")
    return (
        read_table(spark, data_dir, MEMBERS)
        .groupBy(week)
        .agg(F.count("*").alias("enrolments"))
    )


def pickup_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's pickup time as a raw string and as a parsed timestamp."""
    runs = parse_runs(read_table(spark, data_dir, RUNS))
    return runs.select("order_id", "pickup_time", "pickup_at")


def run_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's distance and duration as numeric values."""
    runs = parse_runs(read_table(spark, data_dir, RUNS))
    return runs.select("order_id", F.col("km").cast("double"), "minutes")


def _pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, runs = read_tables(spark, data_dir, ORDER_LINES, RUNS)
    return lookup(get_delivered_runs(runs), build_order_headers(lines), "order_id")


def pickup_wait_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact seconds from each order's earliest line to each of its pickups."""
    wait = times.elapsed_seconds("order_time", "pickup_at").cast("double")
    return _pickups(spark, data_dir).select(
        "order_id", "runner_id", wait.alias("wait_sec")
    )


def pickup_wait_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup's wait in minutes, with the minute component shown in legacy reports."""
    elapsed = times.elapsed_minutes("order_time", "pickup_at")
    return _pickups(spark, data_dir).select(
        "order_id",
        elapsed.alias("elapsed_min"),
        times.minute_component(elapsed).alias("minute_field"),
    )


def delivery_pay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the runner's pay and effective hourly rate for each delivery."""
    pay = (F.col("km") * F.lit(DEFAULT_PRICES.pay_per_km)).cast("double")
    return get_delivered_runs(read_table(spark, data_dir, RUNS)).select(
        "order_id",
        pay.alias("pay"),
        F.try_divide(pay * 60, "minutes").alias("pay_per_hour"),
    )


def runner_mean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each runner's mean delivery distance, rounded exactly to 2 decimal places."""
    by_runner = get_delivered_runs(read_table(spark, data_dir, RUNS)).groupBy(
        "runner_id"
    )
    return by_runner.agg(rounded_ratio(F.sum("km"), F.count("km")).alias("mean_km"))
