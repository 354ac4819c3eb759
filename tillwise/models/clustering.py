"""K-means clustering that handles small and empty inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import array_literal


@dataclass(frozen=True)
class ClusteringModel:
    """K-means over a `features` vector column. If `model` is None, there is a single cluster."""

    model: KMeansModel | None

    @classmethod
    def fit(
        cls, points: DataFrame, max_clusters: int, **kmeans_params
    ) -> ClusteringModel:
        """Fit `max_clusters` clusters, capped at the number of distinct points.

        MLlib fails if it finds fewer centres than requested, so initialisation runs one step per
        centre. The HyperLogLog distinct count is exact in the range where the cap applies.
        """
        sketch = F.hll_sketch_agg(F.xxhash64("features"))
        (distinct_count,) = points.agg(F.hll_sketch_estimate(sketch)).first()
        k = min(max_clusters, distinct_count)
        if k < 2:
            return cls(None)
        return cls(KMeans(k=k, initSteps=k, **kmeans_params).fit(points))

    def assign(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the id of each row's nearest cluster, numbered from 0 in sorted centre order."""
        if self.model is None:
            return df.withColumn(output_col, F.lit(0))
        centres = [tuple(centre) for centre in self.model.clusterCenters()]
        cluster_ids = array_literal(
            [sorted(centres).index(centre) for centre in centres], "int"
        )
        predictions = self.model.transform(df)
        return predictions.withColumn(
            output_col, F.get(cluster_ids, "prediction")
        ).drop("prediction")
