"""Row numbering that avoids moving a whole table or a skewed group into one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import array_literal
from tillwise.operators.joins import lookup
from tillwise.operators.skew import route_by_skew, get_shuffle_partitions
from tillwise.scratch import checkpoint, materialize


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a consecutive, 1-based row number by `order_by` as the bigint column `output_col`.

    The result is globally sorted across at most `num_partitions` range partitions.
    """
    return (
        _number_by_range_partition(df, order_by, num_partitions)
        .drop("_slice")
        .withColumnRenamed("_place", output_col)
    )


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number by `order_by` within each group, including groups with null keys.

    Non-skewed groups use a window. Skewed groups are sorted across the cluster, and each row is
    numbered relative to the start of its group. See `route_by_skew` for `sized_by`.
    """

    def number_with_window(groups_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return groups_df.withColumn(output_col, row_number.cast("bigint"))

    def number_with_range_partitions(groups_df: DataFrame) -> DataFrame:
        numbered_df = _number_by_range_partition(
            groups_df, [*map(F.asc, keys), *order_by]
        )
        # Salt the join with the partition id, repeating a group's start for each partition it spans.
        salted_keys = [*keys, "_slice"]
        group_start = F.min(F.min("_place")).over(Window.partitionBy(*keys))
        starts_df = materialize(
            numbered_df.groupBy(*salted_keys).agg(group_start.alias("_start")),
            "group-starts",
        )
        row_number = F.col("_place") - F.col("_start") + 1
        joined_df = lookup(numbered_df, starts_df, salted_keys, match_nulls=True)
        return joined_df.select(*groups_df.columns, row_number.alias(output_col))

    return route_by_skew(
        df, keys, number_with_window, number_with_range_partitions, sized_by
    )


def _number_by_range_partition(
    df: DataFrame, order_by: Sequence[Column], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort, adding the partition id `_slice` and global row number `_place`.

    Each partition is offset by the row counts of those before it, so one row per partition is
    collected. The data is checkpointed because the range boundaries could change on recomputation.
    """
    num_partitions = num_partitions or get_shuffle_partitions(df)
    # The source partition id breaks ties between equal rows and is stable across task retries.
    sorted_df = checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(num_partitions, *order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets, next_row_number = [0] * num_partitions, 1
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += row_count
    row_number = F.col("_serial") + F.get(array_literal(offsets, "bigint"), "_slice")
    return sorted_df.withColumn("_place", row_number).drop("_serial")
