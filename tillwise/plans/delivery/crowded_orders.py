"""Exact wait times for skewed order IDs shared by many runs, such as a placeholder ID.

Two metrics are defined over all (line, run) pairs of an order. A normal order has only a few
pairs, but a hot key can have too many to materialize. These functions compute the same metrics
without building the cross product. Both take the DataFrames prepared by `waits`:

- `ordered`: the number of `lines` per `order_id` and `order_time`;
- `picked_up`: the number of `runs` per `order_id` and `pickup_at`, which has whole-second precision.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.times import truncate_to_day
from tillwise.operators.joins import lookup, union_by_name, drop_null_rows
from tillwise.operators.skew import get_shuffle_partitions
from tillwise.operators.temporal import Side, Total, inequality_join

# Timestamps are bucketed into blocks of this many days; a task processes two blocks at a time.
BLOCK_DAYS = 32
_MINUTES_PER_DAY = 24 * 60


def minute_field_totals(ordered: DataFrame, picked_up: DataFrame) -> DataFrame:
    """Return each runner's partial sums of wait minute components (`total`) and pair counts (`timed`).

    A wait's minute component is the pickup's minute of the hour minus the order's, corrected for
    borrows in the subtraction. The uncorrected term is aggregated per side. Each correction applies
    if one part of the order time exceeds the pickup's, so it only needs a line count per pickup.
    """
    # Use decimals because the pair count can overflow a bigint.
    line_count = F.col("lines")
    run_count = F.col("runs").cast("decimal(19,0)")
    order_totals = ordered.groupBy("order_id").agg(
        F.sum(F.when(F.isnotnull("order_time"), line_count)).alias("lines"),
        F.sum(F.minute("order_time") * line_count).alias("clock_minutes"),
    )
    uncorrected = lookup(picked_up, order_totals, "order_id").select(
        "runner_id",
        (
            (F.minute("pickup_at") * line_count - F.col("clock_minutes")) * run_count
        ).alias("total"),
        F.when(F.isnotnull("pickup_at"), line_count * run_count).alias("timed"),
    )
    correction_counts = inequality_join(
        picked_up.select("*", _minute_corrections("pickup_at")),
        ordered.select("*", _minute_corrections("order_time")),
        ["order_id", "correction", "equal_in"],
        "greater_in",
        "greater_in",
        {"lines": Total("lines", Side.AFTER)},
    )
    corrections = drop_null_rows(correction_counts, "lines").select(
        "runner_id", (F.col("minutes") * line_count * run_count).alias("total")
    )
    return union_by_name(uncorrected, corrections)


def _minute_corrections(time_col: str) -> Column:
    """Generate one row per correction rule, with the `minutes` to add.

    A rule applies when both sides match on `equal_in` and the order's `greater_in` is larger.
    """

    def make_timestamp(minute: Column, second: Column) -> Column:
        reference_midnight = F.lit("2000-01-01").cast("timestamp_ntz")
        return reference_midnight + F.make_dt_interval(mins=minute, secs=second)

    timestamp = F.col(time_col)
    second = F.extract(F.lit("SECOND"), time_col)
    constant_key = make_timestamp(F.lit(0), F.lit(0))
    time_in_minute = make_timestamp(F.lit(0), second)
    time_in_hour = make_timestamp(F.minute(time_col), second)
    rules = {
        "seconds borrow a minute": (time_in_minute, constant_key, -1),
        "minutes borrow an hour": (time_in_hour, constant_key, 60),
        "a negative wait counts down from zero": (timestamp, constant_key, -59),
        "and loses nothing if it is whole minutes": (timestamp, time_in_minute, -1),
        "and is zero if it is whole hours": (timestamp, time_in_hour, 60),
    }
    stack_args = [
        F.lit(value) for name, rule in rules.items() for value in (name, *rule)
    ]
    stacked = F.stack(F.lit(len(rules)), *stack_args)
    return stacked.alias("correction", "greater_in", "equal_in", "minutes")


def distinct_waits(ordered: DataFrame, picked_up: DataFrame) -> DataFrame:
    """Return each order's `elapsed` waits, possibly with duplicates, and partial counts of its `pairs`.

    The earliest and latest timestamps in each minute are enough to produce every distinct wait,
    so the work is bounded by the date range rather than the row count.
    """
    starts = _build_minute_blocks(ordered, "order_time").toDF(
        "order_id", "start_block", "starts"
    )
    ends = _build_minute_blocks(picked_up, "pickup_at").toDF(
        "order_id", "end_block", "ends"
    )
    waits = _make_block_wait_udf()(
        "starts", "ends", F.col("end_block") - F.col("start_block")
    )
    order_waits = (
        lookup(starts, ends, "order_id")
        .repartition(
            get_shuffle_partitions(ordered), "order_id", "start_block", "end_block"
        )
        .select("order_id", F.explode(waits).alias("elapsed"))
    )
    line_counts = ordered.groupBy("order_id").agg(F.sum("lines").alias("lines"))
    pair_count = (F.col("lines") * F.col("runs")).alias("pairs")
    return union_by_name(
        order_waits,
        lookup(picked_up, line_counts, "order_id").select("order_id", pair_count),
    )


def _build_minute_blocks(df: DataFrame, time_col: str) -> DataFrame:
    """Build a flat array of (minute offset in block, first tick, last tick) per order and block.

    Tick 2s is exactly second s of the minute; tick 2s + 1 is any time strictly between s and s + 1.
    """
    day = F.unix_date(truncate_to_day(time_col))
    second = F.extract(F.lit("SECOND"), time_col)
    minute = (
        F.pmod(day, F.lit(BLOCK_DAYS)) * _MINUTES_PER_DAY
        + F.hour(time_col) * 60
        + F.minute(time_col)
    )
    tick = (F.floor(second) + F.ceil(second)).cast("int")
    return (
        drop_null_rows(df, time_col)
        .groupBy(
            "order_id", F.floor(day / BLOCK_DAYS).alias("block"), minute.alias("minute")
        )
        .agg(F.min(tick).alias("first"), F.max(tick).alias("last"))
        .groupBy("order_id", "block")
        .agg(F.flatten(F.collect_list(F.array("minute", "first", "last"))))
    )


def _make_block_wait_udf() -> Callable[..., Column]:
    # Nested functions are pickled by value, so executors do not need this package installed.
    block_size = BLOCK_DAYS * _MINUTES_PER_DAY
    sentinel = 1000

    def compute_waits(
        starts: np.ndarray, ends: np.ndarray, block_offset: int
    ) -> np.ndarray:
        minutes, first_ticks, last_ticks = starts.reshape(-1, 3).T
        earliest = np.full(block_size, sentinel, np.int16)
        latest = np.full(block_size, -sentinel, np.int16)
        earliest[block_size - 1 - minutes], latest[block_size - 1 - minutes] = (
            first_ticks,
            last_ticks,
        )
        # For each difference in minutes, track the max and min of (end tick - start tick).
        max_diff = np.full(2 * block_size, -sentinel, np.int16)
        min_diff = np.full(2 * block_size, sentinel, np.int16)
        for minute, first_end, last_end in ends.reshape(-1, 3).tolist():
            window = slice(minute, minute + block_size)
            np.maximum(max_diff[window], last_end - earliest, out=max_diff[window])
            np.minimum(min_diff[window], first_end - latest, out=min_diff[window])
        (matched_idx,) = np.nonzero(min_diff <= max_diff)
        minute_diffs = matched_idx - (block_size - 1) + block_offset * block_size
        wait_minutes = (
            minute_diffs
            + np.stack([min_diff[matched_idx], max_diff[matched_idx]]) / 120
        )
        return np.unique(np.trunc(wait_minutes)).astype(np.int64)

    @F.pandas_udf("array<bigint>")
    def compute_waits_udf(
        starts: pd.Series, ends: pd.Series, block_offsets: pd.Series
    ) -> pd.Series:
        return pd.Series(list(map(compute_waits, starts, ends, block_offsets)))

    return compute_waits_udf
