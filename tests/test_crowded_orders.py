"""Tests that wait metrics stay exact and scale when order lines and runs share a skewed order ID."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from tests.support.duck import assert_matches_sql
from tests.support.tables import collect_rows, time, write_dataset
from tillwise.plans.delivery import queries, waits
from tillwise.sources.schemas import ORDER_LINES, RUNS
from tillwise.sql_specs import build_sql_spec


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset skewed on orders 1 to 4. Order 3 has no timestamped lines; 4 has no lines."""
    rng = random.Random(1)

    def generate_timestamp():
        # Use few distinct offsets so that many waits fall on or near minute and hour boundaries.
        return time("1969-12-30") + datetime.timedelta(
            days=rng.choice([0, 1, 2, 33, 34, 400]),
            hours=rng.choice([0, 1, 23]),
            minutes=rng.choice([0, 1, 17, 59]),
            seconds=rng.choice([0, 1, 30, 59]),
        )

    def generate_order_time():
        return generate_timestamp() + datetime.timedelta(
            microseconds=rng.choice([0, 0, 1, 999_999])
        )

    lines = [
        (rng.choice([1] * 30 + [2, 5]), 1, 1, "", "", generate_order_time())
        for _ in range(200)
    ]
    lines += [(order_id, 1, 1, "", "", None) for order_id in (1, 3)]
    skewed_order_ids = [1, 2, 3, 4] * 60
    pickups = [
        (order_id, rng.choice([None, 1, 2, order_id + 10]), str(generate_timestamp()))
        for order_id in skewed_order_ids
    ]
    pickups += [
        (5, 1, str(generate_timestamp())),
        (1, 1, "null"),
        (1, 1, "pending"),
        (1, 9, "pending"),
    ]
    runs = [(*pickup, None, None, None) for pickup in pickups]
    return write_dataset(
        tmp_path_factory.mktemp("crowded"), {ORDER_LINES: lines, RUNS: runs}
    )


@pytest.mark.parametrize(
    "question", [queries.legacy_pickup_delay, queries.prep_time_by_size]
)
def test_wait_metrics_match_all_pairs_sql(spark, crowded_dir, question):
    assert_matches_sql(
        question(spark, crowded_dir), build_sql_spec(question), crowded_dir
    )


def test_hot_key_does_not_materialise_forty_billion_pairs(spark):
    # One order line per second for 56 hours, then one pickup per second for another 56 hours.
    row_count = 56 * 3600
    timestamp_col = F.expr("timestamp_ntz'2021-01-01' + make_dt_interval(0, 0, 0, id)")
    order_id_col = F.lit(0).alias("order_id")
    lines_df = spark.range(row_count).select(
        order_id_col, timestamp_col.alias("order_time")
    )
    runs_df = spark.range(row_count, 2 * row_count).select(
        order_id_col,
        F.lit(7).alias("runner_id"),
        timestamp_col.cast("string").alias("pickup_time"),
        *(F.lit("").alias(name) for name in ("distance", "duration")),
    )
    max_wait_minutes = (2 * row_count - 1) // 60
    assert collect_rows(waits.legacy_pickup_delay(lines_df, runs_df)) == [(7, 29.5)]
    assert collect_rows(waits.prep_time_by_size(lines_df, runs_df)) == [
        (row_count**2, 29.5, max_wait_minutes / 2)
    ]
