"""Operators for selecting first, last and top-ranked rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import nulls_last, nulls_last_key


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group by ascending `order_by`, with nulls sorted last.

    This uses an aggregation, so each task shuffles one candidate per group regardless of group
    size. `order_by` should break all ties between distinct rows.
    """
    first_row = F.min_by(F.struct(*df.columns), nulls_last_key(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("_row")).select("_row.*")


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group by ascending `order_by`, with nulls sorted first."""
    last_row = F.max_by(F.struct(*df.columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(last_row.alias("_row")).select("_row.*")


def filter_group_max(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the rows with the maximum `value_col` in each group, including ties.

    Spark applies the rank filter within each partition before the shuffle, so only each
    partition's top-ranked rows are shuffled.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc_nulls_last(value_col))
    ranked_df = df.withColumn("_rank", F.rank().over(window))
    return ranked_df.filter(F.col("_rank") == 1).drop("_rank")


def top_k(
    df: DataFrame, value_col: str, tiebreakers: Sequence[str], k: int = 1
) -> DataFrame:
    """Return the top `k` rows by descending `value_col`, then ascending `tiebreakers`, nulls last."""
    return df.orderBy(F.desc_nulls_last(value_col), *nulls_last(*tiebreakers)).limit(k)
