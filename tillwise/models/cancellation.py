"""Predict the probability that an order assigned to a runner is not delivered.

A logistic regression models the order's hour and size. Per-runner and per-customer offsets then
scale the odds by the smoothed ratio of observed to expected cancellations.
"""

from __future__ import annotations

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.models.linear import LinearModel, one_hot_encode
from tillwise.operators.joins import lookup, drop_null_rows
from tillwise.plans.delivery.runs import build_order_headers, aggregate_run_outcomes
from tillwise.scratch import materialize
from tillwise.sources.stored_table import StoredTable

FEATURES = {"log_size": "log1p(items)", **one_hot_encode("hour", "hour", range(24))}

# Prior strength: an id's history starts to outweigh the prior at this many expected cancellations.
PRIOR_CANCELLATIONS = {"runner_id": 3.0, "customer_id": 6.0}


def build_assignment_outcomes(order_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per timestamped order and runner, flagged `cancelled` if no run was delivered."""
    orders = drop_null_rows(build_order_headers(order_lines), "order_time")
    assignments = lookup(
        aggregate_run_outcomes(runs, "order_id", "runner_id"), orders, "order_id"
    )
    return assignments.withColumn("cancelled", ~F.col("delivered")).drop("delivered")


def _with_order_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", F.hour("order_time"))


def fit(assignments: DataFrame) -> LinearModel:
    """Fit the model on known outcomes from `build_assignment_outcomes`."""
    train_df = _with_order_hour(assignments)
    cancellations = F.count_if("cancelled")
    total = F.count("*")
    # Pre-aggregate so the solver iterates over one row per hour and size, not per assignment.
    # Additive smoothing keeps the weights finite when only one class is observed.
    smoothed_rate = (cancellations + 0.01) / (total + 0.02)
    aggregated = train_df.groupBy("hour", "items").agg(
        smoothed_rate.alias("label"), total.alias("weight")
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=0.01, tol=1e-3
    )
    model = LinearModel.fit(estimator, materialize(aggregated, "risk-cells"), FEATURES)
    expected = F.sum(_chance())
    for key, prior in PRIOR_CANCELLATIONS.items():
        model = model.with_offsets(
            train_df, key, F.log((cancellations + prior) / (expected + prior))
        )
    return model


def _chance() -> Column:
    return 1 / (1 + F.exp(-F.col("score")))


def load(table: StoredTable) -> LinearModel:
    """Load the model saved in `table`."""
    return LinearModel.load(table, FEATURES, list(PRIOR_CANCELLATIONS))


def predict(model: LinearModel, assignments: DataFrame) -> DataFrame:
    """Add the cancellation `risk`, using only `order_time`, `items`, `runner_id` and `customer_id`."""
    return model.score(_with_order_hour(assignments)).select(
        *assignments.columns, _chance().alias("risk")
    )
