"""Recommendations for products a customer has not yet purchased.

Customers are clustered by purchase history, and products are ranked by their number of buyers in
each cluster. A customer gets their cluster's top products, excluding those already purchased.
There are no pairwise customer comparisons, and array sizes are bounded by the size of the menu.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.models.clustering import ClusteringModel
from tillwise.operators.joins import lookup, drop_null_rows
from tillwise.scratch import materialize


def recommend_products(
    sales: DataFrame,
    menu: DataFrame,
    top_n: int = 5,
    num_clusters: int = 16,
    seed: int = 1,
    num_features: int = 2048,
    max_iterations: int = 15,
) -> DataFrame:
    """Return the top unpurchased menu products for each known customer with a menu purchase.

    Products are hashed into `num_features` features, which bounds the size of the cluster
    centres. Clustering runs for at most `max_iterations` iterations.
    """
    products = drop_null_rows(menu, "product_id").select("product_id").distinct()
    histories = (
        lookup(drop_null_rows(sales, "customer_id"), products, "product_id")
        .groupBy("customer_id")
        .agg(F.collect_set("product_id").alias("tried"))
    )
    histories = materialize(histories, "histories")
    customers = _with_taste_cluster(
        histories, num_clusters, num_features, seed=seed, maxIter=max_iterations
    )
    rankings = materialize(
        _rank_products_by_cluster(customers, products, num_clusters), "rankings"
    )
    top_products = F.slice(F.array_except("ranking", "tried"), 1, top_n)
    return (
        lookup(customers, rankings, "taste")
        .select("customer_id", F.posexplode(top_products).alias("index", "product_id"))
        .select("customer_id", (F.col("index") + 1).alias("place"), "product_id")
    )


def _with_taste_cluster(
    histories: DataFrame, num_clusters: int, num_features: int, **kmeans_params
) -> DataFrame:
    if histories.isEmpty():
        return histories.withColumn("taste", F.lit(0))
    # IDF down-weights popular products, which reveal little about a customer's preferences.
    stages = [
        HashingTF(
            inputCol="tried", outputCol="dishes", numFeatures=num_features, binary=True
        ),
        IDF(inputCol="dishes", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
    ]
    features_df = Pipeline(stages=stages).fit(histories).transform(histories)
    model = ClusteringModel.fit(features_df, num_clusters, tol=0.01, **kmeans_params)
    return model.assign(features_df, "taste").select(*histories.columns, "taste")


def _rank_products_by_cluster(
    customers: DataFrame, products: DataFrame, num_clusters: int
) -> DataFrame:
    """Rank all products by buyer count in each cluster, breaking ties by overall buyer count."""
    cluster_counts = F.array(
        *(F.count_if(F.col("taste") == cluster) for cluster in range(num_clusters))
    )
    buyer_counts = (
        customers.select("taste", F.explode("tried").alias("product_id"))
        .groupBy("product_id")
        .agg(cluster_counts.alias("counts"))
    )
    counts = F.coalesce("counts", F.array_repeat(F.lit(0), num_clusters))
    total_buyers = F.aggregate(
        "counts", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        products.join(buyer_counts, "product_id", "left")
        .select(
            "product_id",
            zero_if_null(total_buyers).alias("all_buyers"),
            F.posexplode(counts).alias("taste", "buyers"),
        )
        .groupBy("taste")
        .agg(_collect_ranked_products().alias("ranking"))
    )


def _collect_ranked_products() -> Column:
    sort_key = F.struct(-F.col("buyers"), -F.col("all_buyers"), "product_id")
    return F.sort_array(F.collect_list(sort_key))["product_id"]
