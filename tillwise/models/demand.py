"""Forecast daily demand for each pizza type.

Per-pizza daily counts are mostly noise, while weekly seasonality, yearly seasonality and trend are
shared. A Poisson regression therefore forecasts the daily total, which is allocated by each pizza's
recent share. After the first aggregation, the cost is independent of the input size.
"""

from __future__ import annotations

import datetime

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import array_literal, zero_if_null
from tillwise.functions.times import date_literal, truncate_to_day
from tillwise.models.linear import LinearModel, one_hot_encode
from tillwise.operators.joins import drop_null_rows
from tillwise.scratch import materialize

# All history is used, but each day's weight decays exponentially with these half-lives.
TOTAL_HALF_LIFE_DAYS = 365
SHARE_HALF_LIFE_DAYS = 120
# A short gap in orders indicates low demand; a long one indicates a closure or an outlier date.
INACTIVITY_HALF_LIFE_DAYS = 7
# Strength of the prior that shrinks trend and seasonality to zero, in equivalent days and items.
PRIOR_DAYS = 0.25
PRIOR_ITEMS = 10

# Weekday features are scaled up so regularisation barely affects them. The trend is in years from
# the last order. It saturates slowly into the past and within months into the future.
FEATURES = {
    **{
        name: f"10 * int({indicator})"
        for name, indicator in one_hot_encode(
            "day_in_week", "pmod(day, 7)", range(7)
        ).items()
    },
    "trend": "if(since_last < 0, 5 * tanh(since_last / 1826), tanh(since_last / 91) / 4)",
    **{func: f"{func}(2 * pi() * day / 365.25)" for func in ("sin", "cos")},
}


def forecast_demand(
    order_lines: DataFrame, start: datetime.date, horizon_days: int = 28
) -> DataFrame:
    """Forecast `horizon_days` days from `start` per previously ordered pizza, using only prior data.

    `actual_items` holds the observed count for the same day, for evaluating the forecast.
    """
    day = F.datediff(truncate_to_day("order_time"), date_literal(start)).alias("day")
    grouped = drop_null_rows(order_lines, "pizza_id", "order_time").groupBy(
        "pizza_id", day
    )
    daily_counts = materialize(grouped.agg(F.count("*").alias("items")), "daily-demand")
    history = daily_counts.filter(F.col("day") < 0)
    first_day, last_day = history.agg(F.min("day"), F.max("day")).first()
    forecast = (
        []
        if first_day is None
        else _forecast_totals(history, first_day, last_day, horizon_days)
    )
    totals = F.posexplode(array_literal(forecast, "double"))
    return (
        _estimate_pizza_shares(history, last_day or 0)
        .select("*", totals.alias("day", "total"))
        .join(
            daily_counts.filter(F.col("day").between(0, horizon_days - 1)),
            ["pizza_id", "day"],
            "left",
        )
        .select(
            "pizza_id",
            F.date_add(date_literal(start), "day").alias("order_date"),
            zero_if_null("items").alias("actual_items"),
            (F.col("share") * F.col("total")).alias("forecast_items"),
        )
    )


def _decay_weight(age: Column, half_life: int) -> Column:
    return F.pow(F.lit(0.5), age / half_life)


def _estimate_pizza_shares(history: DataFrame, last_day: int) -> DataFrame:
    recency_weight = _decay_weight(last_day - F.col("day"), SHARE_HALF_LIFE_DAYS)
    weights = history.groupBy("pizza_id").agg(
        F.sum(F.col("items") * recency_weight).alias("weight")
    )
    share = F.col("weight") / weights.agg(F.sum("weight")).scalar()
    return weights.select("pizza_id", share.alias("share"))


def _forecast_totals(
    history: DataFrame, first_day: int, last_day: int, horizon_days: int
) -> list[float]:
    """Forecast total daily demand, training on one row per calendar day regardless of input size."""
    spark = history.sparkSession
    totals = history.groupBy("day").agg(F.sum("items").alias("n"))
    calendar = (
        spark.range(first_day, 0, numPartitions=1)
        .toDF("day")
        .join(totals, "day", "left")
    )
    day = F.col("day")
    since_last = (day - last_day).alias("since_last")
    inactive_days = day - F.max(F.when(F.isnotnull("n"), day)).over(
        Window.orderBy("day")
    )
    recency_weight = _decay_weight(
        F.greatest(last_day - day, F.lit(0)), TOTAL_HALF_LIFE_DAYS
    )
    weight = recency_weight * _decay_weight(inactive_days, INACTIVITY_HALF_LIFE_DAYS)
    train_df = calendar.select(
        "day", since_last, zero_if_null("n").alias("label"), weight.alias("weight")
    )
    train_df = materialize(train_df, "daily-totals")
    weighted_days, weighted_items = train_df.agg(
        F.sum("weight"), F.expr("sum(weight * label)")
    ).first()
    reg_param = PRIOR_DAYS / weighted_days + PRIOR_ITEMS / weighted_items
    estimator = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=reg_param, tol=1e-4
    )
    model = LinearModel.fit(estimator, train_df, FEATURES)
    forecast = model.score(
        spark.range(horizon_days, numPartitions=1).toDF("day").select("day", since_last)
    )
    return [
        value for _, value in sorted(forecast.select("day", F.exp("score")).collect())
    ]
