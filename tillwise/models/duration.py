"""Predict delivery duration in minutes.

Log duration is modelled as a quadratic in log distance, plus an hourly traffic effect and a
per-runner offset. Fitting on the log scale predicts the median, which suits absolute error.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import clamp
from tillwise.models.linear import LinearModel, one_hot_encode
from tillwise.sources.stored_table import StoredTable

FEATURES = {
    "log_km": "log1p(km)",
    "log_km_squared": "pow(log1p(km), 2)",
    **one_hot_encode("hour", "hour(pickup_at)", range(24)),
}

# Pseudo-count of average trips that shrinks each runner's offset toward zero.
PRIOR_TRIPS = 3
# Clip log-scale residuals to limit the effect of a mistyped duration on a runner's offset.
MAX_RESIDUAL = 0.7
# Keeps predictions finite and positive for distances far beyond any seen in training.
LOG_MINUTES_RANGE = (0.0, 20.0)


def fit(trips: DataFrame, max_residual: float = MAX_RESIDUAL) -> LinearModel:
    """Fit the model on trips from `runs.get_valid_trips` that have a positive duration."""
    train_df = trips.filter(F.col("minutes") > 0).withColumn("label", F.log("minutes"))
    model = LinearModel.fit(
        LinearRegression(solver="normal", regParam=1e-4), train_df, FEATURES
    )
    residual = clamp(F.col("label") - F.col("score"), -max_residual, max_residual)
    return model.with_offsets(
        train_df, "runner_id", F.sum(residual) / (F.count("*") + PRIOR_TRIPS)
    )


def load(table: StoredTable) -> LinearModel:
    """Load the model saved in `table`."""
    return LinearModel.load(table, FEATURES, ["runner_id"])


def predict(
    model: LinearModel,
    trips: DataFrame,
    log_range: tuple[float, float] = LOG_MINUTES_RANGE,
) -> DataFrame:
    """Add `predicted_min`, using only `km`, `pickup_at` and `runner_id`."""
    minutes = F.exp(clamp("score", *log_range))
    return model.score(trips).withColumn("predicted_min", minutes).drop("score")
