"""Predict churn: the probability that a restaurant customer makes no visit in the next 90 days.

A logistic regression is trained on point-in-time snapshots from several historical dates. Each
snapshot pairs a customer's visit features as of that date with whether they then churned.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import array_literal
from tillwise.functions.times import date_literal
from tillwise.models.linear import LinearModel
from tillwise.operators.joins import drop_null_rows
from tillwise.scratch import materialize
from tillwise.sources.stored_table import StoredTable

HORIZON_DAYS = 90
SNAPSHOT_SPACING_DAYS = 45

FEATURES = {
    "absence": "log1p(absence)",
    "absence_squared": "pow(log1p(absence), 2) / 5",
    "visits": "log(visits)",
    "recent_visits": "log1p(recent_visits)",
    "tenure": "log1p(tenure)",
    "came_once": "visits = 1",
    "visits_missed": "log1p(absence * visits / (tenure - absence + 30))",
}


def get_visit_days(sales: DataFrame) -> DataFrame:
    """Return the distinct purchase dates of each known customer."""
    return (
        drop_null_rows(sales, "customer_id", "order_date").drop("product_id").distinct()
    )


def build_snapshots(visits: DataFrame, dates: Sequence[datetime.date]) -> DataFrame:
    """Build visit features and a `churned` label as of each date, for customers seen before it."""
    as_of = F.explode(array_literal([date.isoformat() for date in dates], "date"))
    age_days = F.datediff("as_of", "order_date")
    past_age_days = F.when(age_days > 0, age_days)
    return (
        visits.withColumn("as_of", as_of)
        .groupBy("customer_id", "as_of")
        .agg(
            F.count(past_age_days).alias("visits"),
            F.count_if(past_age_days <= HORIZON_DAYS).alias("recent_visits"),
            F.min(past_age_days).alias("absence"),
            F.max(past_age_days).alias("tenure"),
            (F.count_if(age_days.between(1 - HORIZON_DAYS, 0)) == 0).alias("churned"),
        )
        .filter(F.col("visits") > 0)
        .withColumn("last_visit", F.date_sub("as_of", "absence"))
    )


def fit(
    visits: DataFrame, cutoff: datetime.date, num_snapshots: int = 6
) -> LinearModel:
    """Fit the model on `num_snapshots` dates whose 90-day label windows end before `cutoff`."""
    lookbacks = (
        HORIZON_DAYS + index * SNAPSHOT_SPACING_DAYS for index in range(num_snapshots)
    )
    dates = [cutoff - datetime.timedelta(days=lookback) for lookback in lookbacks]
    snapshots = build_snapshots(
        visits.filter(F.col("order_date") < date_literal(cutoff)), dates
    )
    # Label smoothing keeps the weights finite when only one class is observed.
    train_df = snapshots.withColumn(
        "label", F.when(F.col("churned"), 0.999).otherwise(0.001)
    )
    estimator = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3)
    return LinearModel.fit(estimator, materialize(train_df, "snapshots"), FEATURES)


def load(table: StoredTable) -> LinearModel:
    """Load the model saved in `table`."""
    return LinearModel.load(table, FEATURES, [])


def predict(model: LinearModel, snapshots: DataFrame) -> DataFrame:
    """Add the churn `risk` to rows from `build_snapshots`, using only the visit features."""
    risk = 1 / (1 + F.exp(-F.col("score")))
    return model.score(snapshots).select(*snapshots.columns, risk.alias("risk"))
