"""Temporal joins on a key and a time predicate: inequality, as-of and interval joins.

A join with a residual condition compares every left row with every right row of the same key.
These implementations scale with the sum of the input sizes rather than their product.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillwise.functions.times import truncate_to_day
from tillwise.operators.joins import (
    lookup,
    partitioned_lookup,
    force_sort_merge_join,
    union_by_name,
    drop_null_rows,
)
from tillwise.operators.skew import (
    repartition_and_group,
    route_by_skew,
    estimate_partition_count,
)


class Side(Enum):
    """The time range to include, relative to a reference time."""

    BEFORE = "<"
    UP_TO = "<="
    FROM = ">="
    AFTER = ">"

    @property
    def looks_back(self) -> bool:
        return self in (Side.BEFORE, Side.UP_TO)

    @property
    def strict(self) -> Side:
        """The same direction, excluding the reference time."""
        return Side.BEFORE if self.looks_back else Side.AFTER


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """An aggregate of one column over preceding or following events; null if there are none."""

    column: str
    side: Side

    @abstractmethod
    def at_moment(self) -> Column:
        """Aggregate events that share a timestamp."""

    @abstractmethod
    def along(self, value_col: str) -> Column:
        """Return the window function over per-timestamp values, ordered farthest to nearest."""

    @abstractmethod
    def of_day(self, value_col: str, time_col: str) -> Column:
        """Roll up per-timestamp values into a daily aggregate for use by other days."""

    @abstractmethod
    def merge(self, nearer: Column, farther: Column) -> Column:
        """Merge the partial aggregates of two adjacent time ranges."""


class Total(RunningAggregate):
    """The running sum of the column."""

    def at_moment(self) -> Column:
        return F.sum(self.column)

    def along(self, value_col: str) -> Column:
        return F.sum(value_col)

    def of_day(self, value_col: str, time_col: str) -> Column:
        return F.sum(value_col)

    def merge(self, nearer: Column, farther: Column) -> Column:
        return F.coalesce(nearer + farther, nearer, farther)


class Nearest(RunningAggregate):
    """The column's nearest non-null value in time; ties resolve to the minimum value."""

    def at_moment(self) -> Column:
        return F.min(self.column)

    def along(self, value_col: str) -> Column:
        return F.last(value_col, ignorenulls=True)

    def of_day(self, value_col: str, time_col: str) -> Column:
        nearest_by = F.max_by if self.side.looks_back else F.min_by
        return nearest_by(value_col, F.when(F.isnotnull(value_col), F.col(time_col)))

    def merge(self, nearer: Column, farther: Column) -> Column:
        return F.coalesce(nearer, farther)


def compute_running_aggregates(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, RunningAggregate],
    tallies: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key and time, with each running aggregate evaluated at that time.

    Columns in `tallies` are summed per key and time, not cumulatively. Rows with a null key or
    time are dropped.

    Events are pre-aggregated by key and time. If `time_col` is a date, this limits even a hot key
    to one row per day. For timestamps, the partition count scales with the input size, and hot keys
    are windowed one day at a time, then merged with the aggregates of the other days.
    """

    def pre_aggregate(df: DataFrame) -> DataFrame:
        agg_exprs = [agg.at_moment().alias(name) for name, agg in aggregates.items()]
        return df.groupBy(*keys, time_col).agg(
            *agg_exprs, *(F.sum(c).alias(c) for c in tallies)
        )

    valid_df = drop_null_rows(events_df, *keys, time_col)
    if isinstance(events_df.schema[time_col].dataType, DateType):
        return _aggregate_over_window(
            pre_aggregate(valid_df), keys, time_col, aggregates
        )
    num_partitions = estimate_partition_count(valid_df)
    return route_by_skew(
        valid_df,
        keys,
        usual=lambda df: _aggregate_over_window(
            pre_aggregate(df.repartition(num_partitions, *keys)),
            keys,
            time_col,
            aggregates,
        ),
        hot=lambda df: _aggregate_over_daily_windows(
            pre_aggregate(df), keys, time_col, aggregates
        ),
        tasks=num_partitions,
    )


def _aggregate_over_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    def build_window(direction: Side) -> WindowSpec:
        # An expanding frame is evaluated in linear time, so forward windows sort descending.
        sort_order = F.asc(time_col) if direction.looks_back else F.desc(time_col)
        frame_end = -1 if direction is direction.strict else Window.currentRow
        return (
            Window.partitionBy(*keys)
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return df.withColumns(
        {
            name: agg.along(name).over(build_window(agg.side))
            for name, agg in aggregates.items()
        }
    )


def _aggregate_over_daily_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    with_day_df = df.withColumn("_day", truncate_to_day(time_col))
    day_keys = [*keys, "_day"]
    daily_exprs = []
    cross_day_aggs = {}
    merged_exprs = {}
    for name, agg in aggregates.items():
        cross_day_col = f"_other_{name}"
        daily_exprs.append(agg.of_day(name, time_col).alias(cross_day_col))
        cross_day_aggs[cross_day_col] = replace(agg, side=agg.side.strict)
        merged_exprs[name] = agg.merge(F.col(name), F.col(cross_day_col))
    cross_day_df = _aggregate_over_window(
        with_day_df.groupBy(*day_keys).agg(*daily_exprs), keys, "_day", cross_day_aggs
    )
    intraday_df = _aggregate_over_window(with_day_df, day_keys, time_col, aggregates)
    return (
        intraday_df.join(cross_day_df, day_keys)
        .withColumns(merged_exprs)
        .drop("_day", *cross_day_aggs)
    )


def inequality_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Enrich each left row with aggregates of the earlier or later right rows with the same key.

    Both time columns must have the same type. Null keys and times never match.
    """
    right_cols = dict.fromkeys([*keys, *(agg.column for agg in aggregates.values())])
    events_df = union_by_name(
        right_df.select(*right_cols, F.col(right_time_col).alias("_time")),
        left_df.select(
            *keys, F.col(left_time_col).alias("_time"), F.lit(1).alias("_asked")
        ),
    )
    running_aggs_df = compute_running_aggregates(
        events_df, keys, "_time", aggregates, tallies=["_asked"]
    )
    left_aggs_df = drop_null_rows(running_aggs_df, "_asked")
    lookup_df = left_aggs_df.select(
        *keys, F.col("_time").alias(left_time_col), *aggregates
    )
    return lookup(left_df, lookup_df, [*keys, left_time_col], "left")


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    direction: Side,
    how: str = "inner",
) -> DataFrame:
    """Join each left row by key to the right rows nearest in time in the given direction.

    All right rows tied for the nearest time are kept. For a single match, deduplicate `right_df`
    by key and time first. The inputs must share no columns other than the join keys.
    """
    nearest_time_agg = {right_time_col: Nearest(right_time_col, direction)}
    matched_df = inequality_join(
        left_df, right_df, keys, left_time_col, right_time_col, nearest_time_agg
    )
    return lookup(matched_df, right_df, [*keys, right_time_col], how)


def expand_intervals_to_days(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    days: int,
    date_col: str,
) -> DataFrame:
    """Expand intervals of `days` days starting at `start_col` into one row per key and date.

    `open_intervals` counts the intervals covering the date, and `days_since_start` is the offset
    from the latest of their starts. The result is larger than the input, so it is never broadcast.
    """
    if days < 1:
        raise ValueError("An interval lasts at least one day")
    offset = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    exploded_df = (
        drop_null_rows(intervals_df, *keys, start_col)
        .select(*keys, start_col, offset.alias("_offset"))
        .select(*keys, F.date_add(start_col, "_offset").alias(date_col), "_offset")
    )
    agg_exprs = F.count("*").alias("open_intervals"), F.min("_offset").alias(
        "days_since_start"
    )
    return force_sort_merge_join(
        repartition_and_group(exploded_df, *keys, date_col).agg(*agg_exprs)
    )


def interval_join(
    events_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    start_col: str,
    days: int,
    how: str = "inner",
) -> DataFrame:
    """Join events to intervals by key and date, adding the columns of `expand_intervals_to_days`.

    Overlapping intervals do not duplicate events.
    """
    interval_days_df = expand_intervals_to_days(
        intervals_df, keys, start_col, days, date_col
    )
    return partitioned_lookup(events_df, interval_days_df, [*keys, date_col], how)
