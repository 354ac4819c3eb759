"""Helpers for detecting and handling data skew when partitioning by key."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# A partition is skewed if its row count exceeds both this setting and
# OVERLOAD_FACTOR times the mean partition size.
HOT_TASK_ROWS_SETTING = "spark.tillwise.hotTaskRows"
DEFAULT_HOT_TASK_ROWS = 50_000
OVERLOAD_FACTOR = 2
# Target rows per partition for operations that hold all their rows in memory.
TASK_ROWS_SETTING = "spark.tillwise.taskRows"
DEFAULT_TASK_ROWS = 250_000

Transform = Callable[[DataFrame], DataFrame]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame) -> int:
    """Count the rows and return a partition count that bounds the mean rows per partition.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, which can leave millions
    of narrow rows in one.
    """
    return max(get_shuffle_partitions(df), math.ceil(df.count() / _get_task_rows(df)))


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition before `groupBy` to bound the rows per task when there are many small groups.

    Otherwise Spark's partial aggregation before the shuffle holds every group in a file split.
    """
    return df.repartition(estimate_partition_count(df), *keys).groupBy(*keys)


def estimate_salt_buckets(df: DataFrame, keys: Sequence[str], tasks: int) -> Column:
    """Return the number of salt buckets each key needs to avoid skew across `tasks` partitions.

    Only per-partition counts are collected, so keys in the same partition as a hot key are
    salted too.
    """
    partition_id = _hash_partition_id(keys, tasks)
    target_rows = _get_task_rows(df)
    skewed_counts = (
        df.groupBy(partition_id)
        .count()
        .filter(F.col("count") > OVERLOAD_FACTOR * target_rows)
        .collect()
    )
    if not skewed_counts:
        return F.lit(1)
    entries = (
        F.lit(x)
        for index, count in skewed_counts
        for x in (index, math.ceil(count / target_rows))
    )
    return F.coalesce(F.try_element_at(F.create_map(*entries), partition_id), F.lit(1))


def route_by_skew(
    df: DataFrame,
    keys: Sequence[str],
    usual: Transform,
    hot: Transform,
    sized_by: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Apply `hot` to groups in skewed partitions and `usual` to all other groups.

    `usual` processes each group in a single task, and AQE splits hot keys in joins but not in
    windows. An initial pass over the keys therefore counts the rows per partition, shuffling only
    the counts. Only skewed partitions incur the cost of `hot`; with none, the plan is just `usual`.

    If `df` is expensive to compute, pass its source table as `sized_by` to count instead.
    `tasks` is the partition count that `usual` uses, if it differs from the session's.
    """
    tasks = tasks or get_shuffle_partitions(df)
    partition_id = _hash_partition_id(keys, tasks)
    row_counts = dict(
        (df if sized_by is None else sized_by).groupBy(partition_id).count().collect()
    )
    threshold = max(
        _get_hot_task_rows(df), OVERLOAD_FACTOR * sum(row_counts.values()) / tasks
    )
    skewed_partitions = [
        index for index, count in row_counts.items() if count > threshold
    ]
    if not skewed_partitions:
        return usual(df)
    is_skewed = partition_id.isin(skewed_partitions)
    return usual(df.filter(~is_skewed)).unionByName(hot(df.filter(is_skewed)))


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times and drop that column. Counts must be positive.

    Rows with a large count are expanded across many tasks. A join would not do this reliably:
    identical rows compress so well that AQE may not detect the skew.
    """
    chunk_size = _get_hot_task_rows(df)
    num_copies = F.col(count_col)
    chunk_start = F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(chunk_size)))
    chunks_df = (
        df.filter(num_copies > chunk_size)
        .withColumn("_first", chunk_start)
        .repartition(get_shuffle_partitions(df), "_first", *df.columns)
        .withColumn(count_col, F.least(num_copies - F.col("_first"), F.lit(chunk_size)))
    )
    bounded_df = df.filter(num_copies <= chunk_size).unionByName(
        chunks_df.drop("_first")
    )
    return bounded_df.withColumn(
        count_col, F.explode(F.sequence(F.lit(1), num_copies))
    ).drop(count_col)


def _hash_partition_id(keys: Sequence[str], tasks: int) -> Column:
    return F.pmod(F.hash(*keys), F.lit(tasks))


def _get_task_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _get_hot_task_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_TASK_ROWS_SETTING, str(DEFAULT_HOT_TASK_ROWS))
    )
