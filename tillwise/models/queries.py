"""Entry points that fit each model on the dataset in `data_dir`.

Models that take a `cutoff` are trained only on data before that date, so their predictions from
the cutoff onwards can be evaluated against actual outcomes.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.times import date_literal, truncate_to_day
from tillwise.models import (
    cancellation,
    churn,
    demand,
    duration,
    ratings,
    recommendations,
    segments,
)
from tillwise.plans.delivery.runs import get_valid_trips
from tillwise.scratch import materialize
from tillwise.sources.dataset import Dataset, read_table, read_tables
from tillwise.sources.schemas import ORDER_LINES, MENU, RATINGS, RUNS, SALES

CUTOFF = datetime.date(2021, 10, 1)

DURATION_MODEL = "delivery_duration_model"
RISK_MODEL = "cancellation_risk_model"
CHURN_MODEL = "customer_churn_model"


def _split_at_cutoff(
    rows: DataFrame, time: str, cutoff: datetime.date
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = truncate_to_day(time) < date_literal(cutoff)
    return rows.filter(is_before_cutoff), rows.filter(~is_before_cutoff)


def adjusted_runner_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each runner's rating, adjusted for customer rating bias."""
    return ratings.compute_adjusted_runner_ratings(
        *read_tables(spark, data_dir, RATINGS, ORDER_LINES)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurant customers into five segments by recency, frequency and volume."""
    return segments.segment_customers(read_table(spark, data_dir, SALES))


def product_recommendations(
    spark: SparkSession, data_dir: str, *, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Recommend five new products per customer, based on purchases by similar customers."""
    sales, menu = read_tables(spark, data_dir, SALES, MENU)
    train_df, _ = _split_at_cutoff(sales, "order_date", cutoff)
    return recommendations.recommend_products(train_df, menu)


def pizza_demand_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Return forecast and actual daily demand for each pizza over the next four weeks."""
    return demand.forecast_demand(read_table(spark, data_dir, ORDER_LINES), cutoff)


def delivery_duration_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Fit and save the delivery duration model, and return predictions for the held-out runs."""
    trips = materialize(get_valid_trips(read_table(spark, data_dir, RUNS)), "trips")
    train_df, test_df = _split_at_cutoff(trips, "pickup_at", cutoff)
    model_table = Dataset.for_output(spark, output_dir).table(DURATION_MODEL)
    duration.fit(train_df).save(model_table)
    return duration.predict(duration.load(model_table), test_df).select(
        "order_id",
        "runner_id",
        "pickup_at",
        F.col("km").cast("double").alias("distance_km"),
        F.col("minutes").alias("actual_min"),
        "predicted_min",
    )


def cancellation_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Fit and save the cancellation model, and return risk scores for the held-out assignments."""
    assignments = cancellation.build_assignment_outcomes(
        *read_tables(spark, data_dir, ORDER_LINES, RUNS)
    )
    train_df, test_df = _split_at_cutoff(
        materialize(assignments, "assignments"), "order_time", cutoff
    )
    model_table = Dataset.for_output(spark, output_dir).table(RISK_MODEL)
    cancellation.fit(train_df).save(model_table)
    predictions = cancellation.predict(cancellation.load(model_table), test_df)
    return predictions.select("order_id", "runner_id", "cancelled", "risk")


def customer_churn_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Fit and save the churn model, and return each customer's churn risk."""
    visits = materialize(
        churn.get_visit_days(read_table(spark, data_dir, SALES)), "visit-days"
    )
    model_table = Dataset.for_output(spark, output_dir).table(CHURN_MODEL)
    churn.fit(visits, cutoff).save(model_table)
    predictions = churn.predict(
        churn.load(model_table), churn.build_snapshots(visits, [cutoff])
    )
    return predictions.select("customer_id", "last_visit", "churned", "risk")
