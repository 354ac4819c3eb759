"""A linear model with per-id offsets, such as one per runner.

MLlib fits the small set of dense features. Id cardinality grows with the data, so offsets are kept
in a DataFrame and joined at scoring time. The whole model is saved as one table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from tillwise.functions.columns import zero_if_null
from tillwise.operators.joins import lookup, union_by_name, drop_null_rows
from tillwise.scratch import materialize
from tillwise.sources.literals import create_literal_df
from tillwise.sources.stored_table import StoredTable

INTERCEPT = "intercept"

# Feature weights have a null `level`. Offsets store the id column name in `term`, the id in `level`.
_MODEL_SCHEMA = (
    StructType()
    .add("term", StringType())
    .add("level", LongType())
    .add("weight", DoubleType())
)


def one_hot_encode(
    prefix: str, expression: str, values: Sequence[int]
) -> dict[str, str]:
    """Build one indicator feature per value of a SQL expression."""
    return {f"{prefix}_{value}": f"{expression} = {value}" for value in values}


@dataclass(frozen=True)
class LinearModel:
    """A fitted model. `features` maps names to non-null SQL expressions, `weights` to coefficients."""

    features: Mapping[str, str]
    weights: Mapping[str, float]
    offsets: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, estimator: Estimator, rows: DataFrame, features: Mapping[str, str]
    ) -> LinearModel:
        """Fit a linear MLlib estimator to the `label` column. Empty input gives all-zero weights."""
        if rows.isEmpty():
            return cls(features, dict.fromkeys([INTERCEPT, *features], 0.0))
        feature_array = F.expr(
            f"array({', '.join(f'double({expr})' for expr in features.values())})"
        )
        fitted = estimator.fit(
            rows.withColumn("features", array_to_vector(feature_array))
        )
        weights = dict(
            zip(features, map(float, fitted.coefficients.toArray()), strict=True)
        )
        return cls(features, {INTERCEPT: fitted.intercept, **weights})

    def with_offsets(
        self, rows: DataFrame, key: str, offset_expr: Column
    ) -> LinearModel:
        """Add one offset per `key` from the aggregate `offset_expr`, which may reference `score`."""
        scored = self.score(drop_null_rows(rows, key))
        offsets_df = materialize(
            scored.groupBy(key).agg(offset_expr.alias("offset")), "offsets"
        )
        return replace(self, offsets={**self.offsets, key: offsets_df})

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the linear predictor as `score`. Unseen ids get an offset of 0."""
        terms = {INTERCEPT: "1", **self.features}
        score_sql = " + ".join(
            f"{self.weights[name]!r}D * double({terms[name]})" for name in terms
        )
        scored = rows.withColumn("score", F.expr(score_sql))
        for key, offsets_df in self.offsets.items():
            scored = (
                lookup(scored, offsets_df, key, "left")
                .withColumn("score", F.col("score") + zero_if_null("offset"))
                .drop("offset")
            )
        return scored

    def save(self, table: StoredTable) -> None:
        """Atomically overwrite the model stored in `table`."""
        weights = [(term, None, weight) for term, weight in self.weights.items()]
        offsets = (
            offsets_df.select(F.lit(key), key, "offset").toDF(*_MODEL_SCHEMA.names)
            for key, offsets_df in self.offsets.items()
        )
        table.replace(
            union_by_name(
                create_literal_df(table.spark, weights, _MODEL_SCHEMA).coalesce(1),
                *offsets,
            )
        )

    @classmethod
    def load(
        cls, table: StoredTable, features: Mapping[str, str], keys: Sequence[str]
    ) -> LinearModel:
        """Load a saved model that was fitted with these features and offset keys."""
        model_df = table.read(_MODEL_SCHEMA)
        weights = dict(
            model_df.filter(F.isnull("level")).select("term", "weight").collect()
        )
        if set(weights) != {INTERCEPT, *features}:
            raise ValueError(
                f"The model in {table.folder} was fitted with other features"
            )
        offsets = {
            key: model_df.filter(F.col("term") == key)
            .select("level", "weight")
            .toDF(key, "offset")
            for key in keys
        }
        return cls(features, weights, offsets)
