"""Runner metrics: signups, delivery success rates and ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.functions.numbers import rounded_ratio
from tillwise.functions.times import week_from_jan1
from tillwise.operators.joins import lookup, merge_summaries, drop_null_rows
from tillwise.plans.delivery.runs import (
    get_delivered_runs,
    is_delivered,
    build_order_headers,
    aggregate_run_outcomes,
)

MIN_RATING = 1
MAX_RATING = 5


def is_valid_rating() -> Column:
    """Return whether `rating` is within the valid range, or null if `rating` is null."""
    return F.col("rating").between(MIN_RATING, MAX_RATING)


def with_success_rate(counts: DataFrame) -> DataFrame:
    """Add `percent_success` to counts of `assigned` and `delivered` runs."""
    return counts.withColumn(
        "percent_success", rounded_ratio(F.col("delivered") * 100, "assigned")
    )


def weekly_signups(runners: DataFrame) -> DataFrame:
    """Count registrations per week of year, combining the same week number across years."""
    week = week_from_jan1("registration_date").alias("weekly")
    return runners.groupBy(week).agg(F.count("*").alias("signups"))


def runner_deliveries(runs: DataFrame) -> DataFrame:
    """Count delivered runs per runner, omitting runners with no deliveries."""
    return (
        runs.filter(is_delivered())
        .groupBy("runner_id")
        .agg(F.count("*").alias("delivered"))
    )


def runner_success_rate(runs: DataFrame) -> DataFrame:
    """Compute the success rate for each non-null `runner_id` with at least one delivery."""
    counts = (
        drop_null_rows(runs, "runner_id")
        .groupBy("runner_id")
        .agg(
            F.count("*").alias("assigned"),
            F.count_if(is_delivered()).alias("delivered"),
        )
    )
    return with_success_rate(counts.filter(F.col("delivered") > 0))


def validate_ratings(ratings: DataFrame, runs: DataFrame) -> DataFrame:
    """Add a `finding` column with the first validation rule each rating fails, or 'ok'."""
    join_keys = ["order_id", "runner_id"]
    finding = (
        F.when(F.isnull("delivered"), "no_run")
        .when(F.isnull("rating"), "unrated")
        .when(~is_valid_rating(), "out_of_range")
        .when(~F.col("delivered"), "not_delivered")
        .otherwise("ok")
    )
    joined = lookup(
        ratings, aggregate_run_outcomes(runs, *join_keys), join_keys, "left"
    )
    return joined.select(*ratings.columns, finding.alias("finding"))


def build_runner_scorecard(
    runners: DataFrame, runs: DataFrame, ratings: DataFrame, lines: DataFrame
) -> DataFrame:
    """Build one row of metrics per registered or assigned runner. Null ids form a single group."""
    registrations = runners.groupBy("runner_id").agg(
        F.min("registration_date").alias("registration_date"),
        F.count("*").alias("registrations"),
    )
    assigned_counts = runs.groupBy("runner_id").agg(F.count("*").alias("assigned"))
    delivery_stats = (
        lookup(get_delivered_runs(runs), build_order_headers(lines), "order_id", "left")
        .groupBy("runner_id")
        .agg(
            F.count("*").alias("delivered"),
            F.sum("items").alias("delivered_items"),
            F.sum("km").cast("double").alias("total_km"),
            F.min("minutes").alias("min_minutes"),
            F.max("minutes").alias("max_minutes"),
        )
    )
    valid_ratings = ratings.filter(is_valid_rating())
    avg_ratings = valid_ratings.groupBy("runner_id").agg(
        F.avg("rating").alias("avg_rating")
    )
    return (
        merge_summaries(
            ["runner_id"], registrations, assigned_counts, delivery_stats, avg_ratings
        )
        .filter(F.isnotnull("registrations") | F.isnotnull("assigned"))
        .drop("registrations")
        .withColumns(
            {
                name: zero_if_null(name)
                for name in ("assigned", "delivered", "delivered_items")
            }
        )
    )
