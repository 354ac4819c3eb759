"""Customer segmentation by recency, frequency and volume."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.models.clustering import ClusteringModel
from tillwise.operators.joins import drop_null_rows
from tillwise.scratch import materialize

FEATURE_COLUMNS = ("items", "visit_days", "recency_days")


def summarise_customer_activity(sales: DataFrame) -> DataFrame:
    """Return each customer's item count, number of visit days and recency.

    Sales with a null customer or date are ignored. Recency is the number of days from the
    customer's last visit to the latest visit by any customer.
    """
    valid_sales = drop_null_rows(sales, "customer_id", "order_date")
    customers = valid_sales.groupBy("customer_id").agg(
        F.count("*").alias("items"),
        F.count_distinct("order_date").alias("visit_days"),
        F.max("order_date").alias("last_visit"),
    )
    recency = F.datediff(valid_sales.agg(F.max("order_date")).scalar(), "last_visit")
    return customers.withColumn("recency_days", recency).drop("last_visit")


def segment_customers(
    sales: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return `summarise_customer_activity` with a k-means `segment`, numbered by ascending volume.

    The features are small integers, so many customers share a feature vector. The model is fitted
    on the distinct vectors, weighted by customer count.
    """
    activity = materialize(summarise_customer_activity(sales), "activity")
    if activity.isEmpty():
        return activity.withColumn("segment", F.lit(0))
    features = _standardise_features(activity)
    weighted_df = materialize(activity.groupBy(*FEATURE_COLUMNS).count(), "points")
    features_df = weighted_df.withColumn("features", features)
    model = ClusteringModel.fit(
        features_df, num_segments, weightCol="count", seed=seed, maxIter=100, tol=0.01
    )
    return model.assign(activity.withColumn("features", features), "segment").drop(
        "features"
    )


def _standardise_features(activity: DataFrame) -> Column:
    """Return a vector of log features scaled to mean 0 and variance 1; constant ones become 0."""
    log_cols = [F.log1p(name) for name in FEATURE_COLUMNS]
    stats = activity.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    scaled_cols = [
        (col - mean) / (stddev or 1.0) for col, (mean, stddev) in zip(log_cols, stats)
    ]
    return array_to_vector(F.array(*scaled_cols))
